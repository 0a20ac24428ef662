"""Test that equal keys are matched within a chunk, across chunks and across tasks."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dealsync.llm import key_matching
from dealsync.llm.buffers import mix
from tests.support import assert_same_rows, frame


@pytest.fixture(params=[2_048, 4], ids=["one hop", "three hops"])
def entries(spark, monkeypatch, request):
    """Provide skewed rows (a third share one key) and a source that emits them in small chunks."""
    monkeypatch.setattr(key_matching, "CHUNK_ENTRIES", 64)
    monkeypatch.setattr(key_matching, "FAN_OUT", request.param)
    rng = random.Random(1)
    rows = [
        (i - 500, rng.randrange(2000) if i % 3 else 7, i % 4 == 0) for i in range(3000)
    ]

    def generate_entries(batch):
        for chunk in (batch[start : start + 20] for start in range(0, len(batch), 20)):
            keys = chunk["kind"].to_numpy().view(np.uint64)
            ids = chunk["id"].to_numpy()
            indexed = chunk["indexed"].to_numpy(zero_copy_only=False)
            yield {
                "key": mix(keys),
                "check": keys,
                "id": ids,
                "place": ids % 5,
                "indexed": indexed,
            }

    df = frame(spark, rows, "id long, kind long, indexed boolean").repartition(3)
    return rows, (df, generate_entries, len(rows))


def test_entries_sharing_an_indexed_key_are_reported_once(entries):
    rows, args = entries
    key_counts = Counter(key for _, key, _ in rows)
    indexed_keys = {key for _, key, is_indexed in rows if is_indexed}
    reported = Counter(row.id for row in key_matching.find_shared_keys(*args).collect())
    assert max(reported.values()) == 1
    assert {
        i for i, key, _ in rows if key_counts[key] > 1 and key in indexed_keys
    } <= set(reported)
    assert set(reported) < {i for i, key, _ in rows if key_counts[key] > 1}


def test_each_duplicate_references_an_earlier_occurrence(entries):
    rows, args = entries
    key_by_id = {i: key for i, key, _ in rows}
    ids_by_key = defaultdict(list)
    for i, key in key_by_id.items():
        ids_by_key[key].append(i)
    matches = key_matching.find_earlier_occurrences(*args).collect()
    assert sorted(row.id for row in matches) == sorted(
        i for ids in ids_by_key.values() for i in ids[1:]
    )
    assert all(
        row.source_id < row.id and key_by_id[row.source_id] == key_by_id[row.id]
        for row in matches
    )


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, capsys):
    df = spark.range(0, 900, 1, 9).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "id % 2 AS text"
    )
    joined_df = key_matching.join_shared_keys(
        df, frame(spark, [(0, 5), (2, 6)], "id long, keys int")
    )
    joined_df.explain()
    assert re.search(r"Exchange .*\n.*partial_max", capsys.readouterr().out)
    assert_same_rows(joined_df, [(0, 1, 5), (2, 0, 6)])
