"""Synthetic text generators and brute-force reference implementations of the operators."""

import random
import re
from hashlib import sha256
from itertools import combinations

import duckdb

from tests.support import assert_same_rows, frame

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMNS = (
    "id",
    "key",
    "keys",
    "words",
    "size",
    "digest",
    "group",
    "rank",
    "start",
    "spans",
    "hash",
    "score",
    "draw",
    "label",
    "weight",
    "target",
    "copies",
    "place",
    "count",
    "a.b",
    "x y",
)


def make_words(n, seed, vocabulary=5000):
    """Generate ``n`` synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def make_text(n, seed, vocabulary=5000):
    return " ".join(make_words(n, seed, vocabulary))


def make_docs_df(spark, rows, schema=DOCS_SCHEMA):
    """Build a three-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = [
        name for name in COLLIDING_COLUMNS if not re.search(rf"\b{name}\b", schema)
    ]
    full_schema = ", ".join([schema, *(f"`{name}` string" for name in extra_columns)])
    return frame(
        spark, [(*row, *["extra"] * len(extra_columns)) for row in rows], full_schema
    ).repartition(3)


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def assert_matches_corpus_sql(result, data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def encode_texts_by_id(rows):
    """Map each non-null id to its UTF-8 encoded text, in id order."""
    return dict(
        sorted(
            (doc_id, (text or "").encode())
            for doc_id, text in rows
            if doc_id is not None
        )
    )


def find_repeated_word_positions(rows, window):
    """Map each id to the word positions covered by an n-gram that has occurred before."""
    seen, repeated_positions = set(), {}
    for doc_id, text in encode_texts_by_id(rows).items():
        words, repeated_positions[doc_id] = text.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                repeated_positions[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return repeated_positions


def remove_repeated_bytes(rows, length):
    """Yield each row's id, byte size, spans found in an earlier document and remaining bytes."""
    seen, masks = set(), {}
    for doc_id, text in encode_texts_by_id(rows).items():
        substrings = [
            text[start : start + length] for start in range(len(text) - length + 1)
        ]
        masks[doc_id] = bytearray(len(text))
        for start, substring in enumerate(substrings):
            if substring in seen:
                masks[doc_id][start : start + length] = b"x" * length
        seen.update(substrings)
    for doc_id, text in rows:
        data = (text or "").encode()
        mask = masks.get(doc_id, bytes(len(data)))
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", mask)
        ], remaining


def shingles(own, width=5):
    return {
        tuple(own[start : start + width])
        for start in range(max(len(own) - width + 1, bool(own)))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left and right else 0.0


def min_reachable_nodes(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicate_components(rows, threshold):
    """Return each row's id, shingle count, component id and whether it is the representative."""
    shingle_sets = {
        doc_id: shingles(text.lower().split())
        for doc_id, text in encode_texts_by_id(rows).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= threshold
    ]
    components = min_reachable_nodes(shingle_sets, edges)
    return [
        (
            i,
            len(shingles((text or "").encode().lower().split())),
            components.get(i),
            components.get(i) == i,
        )
        for i, text in rows
    ]
