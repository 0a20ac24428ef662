"""Tests for the generic operators on skewed inputs."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from dealsync.operators.components import connected_components
from dealsync.operators.latest import keep_first_n, keep_latest
from dealsync.operators.numbering import number_by_position, number_rows
from dealsync.operators.packing import pack_lines
from dealsync.operators.sequences import sum_since_reset, with_lag, with_preceding_sum
from dealsync.operators.skew import skew_join, find_hot_keys
from tests.plain.blocks import pack
from tests.support import assert_same_rows, frame

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key bigint, id bigint, value bigint"


@pytest.fixture
def sequences():
    """Map each key to its (id, value) pairs in id order. Ids start dense, then become extremely sparse."""
    rng = random.Random(1)
    by_key = defaultdict(list)
    for row_id in [*range(-300, 300), *(2**62 + 3 * i for i in range(20))]:
        by_key[rng.choice([0, 0, 1, rng.randrange(80)])].append(
            (row_id, rng.randrange(40))
        )
    return by_key


@pytest.fixture
def rows(spark, sequences):
    data = [(key, *record) for key, records in sequences.items() for record in records]
    return frame(spark, data, SCHEMA)


@pytest.fixture
def hot(rows):
    return find_hot_keys(rows, ["key"], order="id")


def test_hot_keys_are_detected_and_split_into_bounded_slices(rows, hot):
    assert {row.key for row in rows.where(hot.is_hot).collect()} == {0, 1}
    (max_slice_size,) = (
        hot.sliced(rows).groupBy(*hot.groups).count().agg(F.max("count")).first()
    )
    assert max_slice_size <= 40


def test_keep_latest_and_keep_first_n(rows, sequences):
    expected_latest = [
        (key, *records[-1], len(records)) for key, records in sequences.items()
    ]
    assert_same_rows(keep_latest(rows, ["key"], "id", count_as="n"), expected_latest)
    expected_first = [
        (key, *record) for key, records in sequences.items() for record in records[:3]
    ]
    assert_same_rows(keep_first_n(rows, ["key"], "id", 3), expected_first)


def test_salted_join_matches_regular_join(spark, rows):
    lookup_df = frame(
        spark, [(key, -key) for key in range(0, 80, 2)], "key bigint, fact int"
    )
    for how in ("inner", "left"):
        assert_same_rows(
            skew_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
        )


def test_lag_crosses_slice_boundaries(rows, hot, sequences):
    expected = [
        (key, *record, previous[1])
        for key, records in sequences.items()
        for previous, record in pairwise([(None, None), *records])
    ]
    assert_same_rows(with_lag(rows, hot, "value", "previous"), expected)


def test_preceding_sum_crosses_slice_boundaries(rows, hot, sequences):
    expected = [
        (key, *record, total)
        for key, records in sequences.items()
        for record, total in zip(
            records, accumulate((value for _, value in records), initial=0)
        )
    ]
    totals_df = with_preceding_sum(hot.sliced(rows), hot, ["id"], col("value"), "total")
    assert_same_rows(totals_df.select(*rows.columns, "total"), expected)


def test_sum_since_reset_discards_earlier_slices(rows, hot, sequences):
    expected = []
    for key, records in sequences.items():
        last_reset_id = max(
            (row_id for row_id, value in records if value == 7), default=None
        )
        total = sum(
            value
            for row_id, value in records
            if last_reset_id is None or row_id >= last_reset_id
        )
        expected.append((key, total, len(records), last_reset_id, records[-1][0]))
    assert_same_rows(
        sum_since_reset(rows, hot, col("value") == 7, col("value")), expected
    )


def test_number_rows_is_consecutive_and_spreads_ties_across_partitions(spark):
    values_df = spark.range(0, 900, 1, 9).selectExpr("IF(id % 3 = 0, id, 450) AS value")
    numbered_df = number_rows(values_df, [desc("value")], "n", start=5)
    expected = enumerate(
        sorted((value for (value,) in values_df.collect()), reverse=True), 5
    )
    assert [tuple(row) for row in numbered_df.collect()] == list(expected)
    partition_sizes = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 300
    assert number_rows(values_df.limit(0), ["value"], "n").collect() == []


def test_number_by_position_evaluates_input_once_and_balances_partitions(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_computed_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    # Adjacent positions of this magnitude are indistinguishable when cast to double.
    positions_df = spark.range(0, 9_000, 1, 3).selectExpr(
        f"{2**60} - id * 7 % 9000 AS at"
    )
    df = positions_df.mapInArrow(count_computed_rows, positions_df.schema)
    numbered_df = number_by_position(df, col("at"), positions_df, "n")
    expected = enumerate(range(2**60 - 8_999, 2**60 + 1), 1)
    assert [tuple(row) for row in numbered_df.collect()] == list(expected)
    partition_sizes = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 2_000
    assert n_computed.value == 9_000


@pytest.mark.parametrize(
    "outlined", [range(0), range(-9_000, 9_000), range(50_000, 60_000)]
)
def test_only_selected_rows_are_numbered_regardless_of_position_estimate(
    spark, outlined
):
    data = [
        (5_000, True),
        (None, True),
        (-7, False),
        (-5_000, True),
        (3, None),
        (4, True),
    ]
    numbered_df = number_by_position(
        frame(spark, data, "id long, chosen boolean"),
        col("id"),
        spark.range(outlined.start, outlined.stop),
        "n",
        only=col("chosen"),
    )
    expected = [(1, None), (2, -5_000), (3, 4), (4, 5_000), (None, -7), (None, 3)]
    assert_same_rows(numbered_df.select("n", "id"), expected)


@pytest.mark.parametrize("lengths", [[1], [1, 2, 9], [24], [25], [3, 49, 50]])
def test_sliced_packing_matches_sequential_packing(spark, sequences, lengths):
    rng = random.Random(2)
    lines_by_key = {
        key: [(row_id, "🏠" * rng.choice(lengths)) for row_id, _ in records]
        for key, records in sequences.items()
    }
    data = [
        (key, row_id, line, False)
        for key in lines_by_key
        for row_id, line in lines_by_key[key]
    ]
    lines_df = frame(spark, data, "key bigint, id bigint, line string, alone boolean")
    hot_keys = find_hot_keys(lines_df, ["key"], order="id")
    expected = [
        (key, block_no, block)
        for key in lines_by_key
        for block_no, block in enumerate(
            pack([line for _, line in lines_by_key[key]], 50), 1
        )
    ]
    assert_same_rows(
        pack_lines(hot_keys.sliced(lines_df), hot_keys, ["id"], 50), expected
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    graphs = {
        "chain": [(i, i + 1) for i in range(300)],
        "star": [(0, i) for i in range(1, 200)],
        "ring": [(i, (i + 1) % 9) for i in range(9)],
        "pair": [(0, 1), (1, 0)],
    }
    edges = [(f"{name} {a}", f"{name} {b}") for name in graphs for a, b in graphs[name]]
    edges_df = frame(spark, edges, "a string, b string").repartition(8)
    labels = dict(connected_components(edges_df).collect())
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(node.split()[0] == label.split()[0] for node, label in labels.items())
    assert len(set(labels.values())) == len(graphs)
