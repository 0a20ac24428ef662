"""End-to-end tests of the corpus pipeline on sample documents with injected edge cases."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import COLLIDING_COLUMNS
from tests.support import make_arrow_table, table_rows

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
)

# Fake credential, used only for testing.
TOKEN = "5be0c1a97d3f42e68a0b91c7d4e2f3a6"


def run_pipeline(spark, input_dir, docs, benchmark_items):
    pq.write_table(make_arrow_table(docs, SCHEMA), input_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table(benchmark_items, "item_id long, text string"),
        input_dir / "benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(input_dir))


def test_applies_every_stage_and_keeps_clean_documents(spark, sample_dir, tmp_path):
    docs_by_suffix = {
        row["text"][-80:]: row for row in table_rows(sample_dir, "documents")[:40]
    }
    clean_docs = [
        (i, row["text"], row["lang"], None)
        for i, row in enumerate(docs_by_suffix.values())
    ]
    clean_docs = [row for row in clean_docs if "token" not in row[1].lower()]
    longest_text, lang = max(
        (row[1:3] for row in clean_docs), key=lambda pair: len(pair[0])
    )
    reversed_words = longest_text.split()[::-1]
    benchmark_text = " ".join(reversed_words[:20])
    injected_docs = [
        (100, None, None, None),
        (101, "1 2 3", lang, None),
        (106, "", lang, None),
        (102, longest_text, lang, None),
        (103, longest_text + " and the end", None, None),
        (104, " ".join([*reversed_words[300:400], benchmark_text]), lang, None),
        (105, " ".join([*reversed_words[100:200], f"token={TOKEN}"]), lang, None),
        (None, " ".join(reversed_words[200:300]), lang, None),
    ]
    output_rows = run_pipeline(
        spark,
        tmp_path,
        clean_docs + clean_docs[:1] + injected_docs,
        [(1, benchmark_text)],
    ).collect()

    expected_texts = {row[0]: row[1] for row in clean_docs + injected_docs[-2:]}
    expected_texts[105] = expected_texts[105].replace(TOKEN, "[SECRET]")
    assert {row.doc_id: row.text for row in output_rows} == expected_texts
    assert all(row.n_chars == len(row.text) for row in output_rows)
    assert set(Counter((row.doc_id, row.copy_no) for row in output_rows).values()) == {
        1
    }
    word_counts = [len(text.split()) for text in expected_texts.values()]
    assert (
        abs(sum(len(row.text.split()) for row in output_rows) - 1.5 * sum(word_counts))
        <= max(word_counts) / 2
    )


def test_processes_very_long_texts_without_truncation(spark, sample_dir, tmp_path):
    longest_doc = max(
        table_rows(sample_dir, "documents"), key=lambda row: row["n_chars"]
    )
    text_a, text_b = (
        " ".join(random.Random(seed).choices(longest_doc["text"].split(), k=100_000))
        for seed in (1, 2)
    )
    benchmark_text = "an item at the very end of a long text"
    texts = [f"{text_a} token={TOKEN}", text_a, f"{text_b} {benchmark_text}"]
    docs = [
        (doc_id, text, longest_doc["lang"], "books")
        for doc_id, text in enumerate(texts)
    ]
    output_rows = run_pipeline(spark, tmp_path, docs, [(1, benchmark_text)]).collect()
    assert {(row.doc_id, row.text) for row in output_rows} == {
        (0, f"{text_a} token=[SECRET]")
    }


def test_handles_empty_input(spark, tmp_path):
    output_df = run_pipeline(spark, tmp_path, [], [(1, "an item of six plain words")])
    assert output_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *COLLIDING_COLUMNS,
        "copy_no",
    ]
    assert output_df.isEmpty()
