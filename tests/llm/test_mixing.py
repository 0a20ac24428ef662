"""Test source mixing against hand-computed targets and a sort-based reference sample."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from dealsync.llm.mixing import SourceMixer, assign_round_robin_weights
from dealsync.llm.shingles import word_count
from tests.llm.support import make_docs_df
from tests.support import assert_same_rows, frame

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_round_robin_in_code_point_order(spark):
    docs_df = make_docs_df(
        spark,
        [(1, name, 1) for name in ("é", None, "b", "Z", "a", "b")],
        SIZED_DOCS_SCHEMA,
    )
    expected = [("Z", 3.0), ("a", 1.0), ("b", 2.0), ("é", 3.0), (None, 1.0)]
    assert_same_rows(assign_round_robin_weights(docs_df, (3, 1, 2)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_samples_each_source_in_pareto_rank_order(spark):
    rng = random.Random(4)
    rows = [(i, "hot", (10, 20, 80)[i % 3]) for i in range(6_000)]
    rows += [(-i, None, rng.randint(1, 400)) for i in range(1, 300)]
    rows += [
        (7_000, "small", 500),
        (7_001, "mid", 40_000),
        (7_002, "void", None),
        (None, "stray", 9),
    ]
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size or 0
    weights_df = frame(
        spark,
        [("hot", 2), (None, 0.5), ("small", 3), ("mid", 1), ("void", 1)],
        WEIGHTS_SCHEMA,
    )
    mixer = SourceMixer(volume=1.0, max_copies=2)
    docs_df = make_docs_df(spark, rows, SIZED_DOCS_SCHEMA)
    copies_df = mixer.count_copies(docs_df, mixer.plan(docs_df, weights_df))
    by_source = defaultdict(list)
    for row in copies_df.withColumn(
        "luck", xxhash64(lit(0), "doc_id", "size")
    ).collect():
        by_source[row.source].append(row)

    # "small" hits the max_copies cap immediately; "mid" hits it once that excess is redistributed.
    remaining_budget = source_sizes.total() - 1_000 - 80_000
    targets = {
        "small": 1_000,
        "mid": 80_000,
        "hot": 0.8 * remaining_budget,
        None: 0.2 * remaining_budget,
        "void": 0,
        "stray": 0,
    }
    assert {
        source: source_rows[0].target for source, source_rows in by_source.items()
    } == pytest.approx(targets)
    assert [
        by_source[name][0].copies for name in ("small", "mid", "void", "stray")
    ] == [2, 2, 0, 0]

    def pareto_rank(row):
        uniform = (row.luck % 2**64) / 2**64
        probability = row.expected_copies
        return uniform / (1 - uniform) * (1 - probability) / probability

    for source in ("hot", None):
        ranked_rows = sorted(by_source[source], key=pareto_rank)
        copies = [row.copies for row in ranked_rows]
        assert copies == sorted(copies, reverse=True)
        assert sum(
            row.expected_copies * row.size for row in ranked_rows
        ) == pytest.approx(targets[source])
        sampled_size = sum(row.copies * row.size for row in ranked_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in ranked_rows) / 2
        )

    probabilities = {row.size: row.expected_copies for row in by_source["hot"]}
    assert probabilities[80] == 1 and math.isclose(
        probabilities[20], 2 * probabilities[10]
    )
    for size, probability in probabilities.items():
        sampling_rate = mean(row.copies for row in by_source["hot"] if row.size == size)
        assert sampling_rate == pytest.approx(probability, abs=0.03)


def test_upsampling_replicates_entire_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (None, None, "x " * 50_000),
        (3, "b", "x"),
    ]
    docs_df = make_docs_df(spark, rows, "doc_id long, source string, text string")
    weights_df = frame(spark, [("a", 1), (None, 1), ("b", 0)], WEIGHTS_SCHEMA)
    mixed_df = SourceMixer(volume=9, max_copies=2).mix(
        docs_df.withColumn("copy_no", lit("old")), word_count("text"), weights_df
    )
    expected = [
        (*row, copy_no)
        for row in docs_df.collect()
        if row.source != "b"
        for copy_no in (1, 2)
    ]
    assert_same_rows(mixed_df, expected)


@pytest.mark.parametrize(("volume", "copies"), [(0.4, 0), (0.6, 1)])
def test_ties_and_huge_documents_at_cutoff_round_to_nearest(spark, volume, copies):
    docs_df = make_docs_df(
        spark, [(1, "tied", 10**11)] * 10 + [(2, "huge", 10**12)], SIZED_DOCS_SCHEMA
    )
    mixer = SourceMixer(volume)
    copies_df = mixer.count_copies(
        docs_df, mixer.plan(docs_df, assign_round_robin_weights(docs_df, [1]))
    )
    assert_same_rows(
        copies_df.select("doc_id", "copies"), [(1, copies)] * 10 + [(2, copies)]
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_docs_df(spark, [], SIZED_DOCS_SCHEMA)
    mixed_df = SourceMixer(1.5, 2).mix(
        docs_df, col("size"), assign_round_robin_weights(docs_df, [1])
    )
    assert (mixed_df.columns, mixed_df.collect()) == ([*docs_df.columns, "copy_no"], [])
