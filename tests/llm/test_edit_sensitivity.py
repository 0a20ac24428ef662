"""Test the fingerprint query's edits and neighbour comparisons against plain Python."""

from hashlib import sha256
from statistics import mean

import pyarrow.parquet as pq
import pytest

from dealsync.llm.edit_sensitivity import compare_with_edits
from dealsync.llm.queries import document_fingerprints
from tests.llm.support import make_docs_df
from tests.support import make_arrow_table, assert_same_rows, table_rows


def run_and_verify(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in table_rows(data_dir, "documents")
    }
    ids = sorted(texts)
    rows = sorted(document_fingerprints(spark, data_dir).collect())
    assert [row.doc_id for row in rows] == ids
    for row, neighbour_id in zip(rows, ids[-1:] + ids):
        text = texts[row.doc_id]
        half = len(texts[row.doc_id]) // 2
        edited = text[: len(text) - half] + texts[neighbour_id][:half]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            sha256(edited.encode()).hexdigest(),
        )
        assert row.near_next == 1 or text != texts[neighbour_id]
    return rows


@pytest.mark.usefixtures("as_if_large")
def test_replacing_half_the_text_gives_one_third_jaccard_similarity(spark, sample_dir):
    rows = run_and_verify(spark, sample_dir)
    assert mean(row.near_edited for row in rows) == pytest.approx(1 / 3, abs=0.04)
    assert mean(row.near_next for row in rows) < 0.01


@pytest.mark.parametrize(
    "texts", [[], ["🏠ñ alone"], [None, "", "a", "🏠" * 9, "same", "same"]]
)
def test_edge_case_tables(spark, tmp_path, texts):
    rows = [(2**62 + i, text) for i, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(rows, "doc_id long, text string"),
        tmp_path / "documents.parquet",
    )
    run_and_verify(spark, str(tmp_path))


def test_duplicate_and_null_ids(spark):
    rows = [(3, "aa"), (2, "cc"), (2, "bb"), (2, "bb"), (None, "dd")]
    edits_df = compare_with_edits(make_docs_df(spark, rows)).select("doc_id", "edited")
    assert_same_rows(
        edits_df, [(3, "ab"), (2, "bb"), (2, "bc"), (2, "cd"), (None, "da")]
    )
