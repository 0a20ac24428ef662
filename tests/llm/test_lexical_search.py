"""Test the trie search against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsync.llm import queries, queries_sql
from dealsync.llm.document_trie import DocumentTrie, TopK, Postings, Query
from dealsync.llm.lexical_search import LexicalSearch
from tests import support
from tests.llm.support import assert_matches_corpus_sql, make_docs_df, make_text
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_ranking(docs, items, k):
    doc_tfs = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs = len(doc_tfs)
    n_terms = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)
    terms_by_item = defaultdict(list)
    for item_id, text in set(items):
        terms_by_item[item_id] += terms(text)
    for item_id, query_terms in terms_by_item.items():
        scores = []
        for doc_id, tfs in doc_tfs:
            length_norm = 75 + 25 * tfs.total() * n_docs // n_terms
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * tfs[term] // (1000 * tfs[term] + 12 * length_norm))
                for term in query_terms
            )
            scores += [(-score, doc_id)] if score and doc_id is not None else []
        for rank, (negated_score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item_id, rank, doc_id, -negated_score


def search(vectors, norms, weights, k):
    """Return the trie's top k, the brute-force top k and the number of node bounds computed."""
    ids = np.random.default_rng(0).permutation(len(vectors))
    postings = [
        (doc, term, tf)
        for doc, vector in enumerate(vectors)
        for term, tf in vector.items()
    ]
    trie = DocumentTrie(ids, np.array(norms), Postings(*np.array(postings).T))
    top_k = TopK(k)
    n_bounded = trie.search(Query(*np.array(sorted(weights.items())).T), top_k)
    scores = (
        sum(
            weights.get(term, 0) * (10**9 * tf // (1000 * tf + 12 * norm))
            for term, tf in vector.items()
        )
        for vector, norm in zip(vectors, norms)
    )
    expected = sorted((-score, doc_id) for score, doc_id in zip(scores, ids) if score)[
        :k
    ]
    return list(zip(-top_k.scores, top_k.ids)), expected, n_bounded


COUNTS_STRATEGY = st.dictionaries(
    st.sampled_from([0, 1, 2, 3, 256, 70_000]), st.integers(1, 3), min_size=1
)
NORMS_STRATEGY = st.sampled_from([75, 400])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(COUNTS_STRATEGY, NORMS_STRATEGY), min_size=1),
    COUNTS_STRATEGY,
    st.integers(1, 5),
)
def test_pruning_preserves_top_k(docs, weights, k):
    actual, expected, _ = search(*zip(*docs), weights, k)
    assert actual == expected


def test_search_prunes_most_of_a_large_trie():
    rng = random.Random(1)
    zipf_weights = [1 / rank for rank in range(1, 500)]
    vectors = [
        Counter(
            4 * term + doc % 4 for term in rng.choices(range(499), zipf_weights, k=30)
        )
        for doc in range(8_000)
    ]
    weights = {4 * term: 100 * term for term in (1, 5, 40, 200, 300)}
    actual, expected, n_bounded = search(vectors, [100] * 8_000, weights, 10)
    assert actual == expected and n_bounded < 1_500


@pytest.mark.parametrize(
    "searcher", [LexicalSearch(), LexicalSearch(3, 150, trie_postings=40)]
)
def test_edge_case_ranking_matches_brute_force(spark, searcher):
    docs = [(i, make_text(5 + i % 40, i, vocabulary=60)) for i in range(150)]
    docs += [(i, "w1 w2 copied") for i in range(300, 200, -1)]
    docs += [
        (500, None),
        (501, ""),
        (502, "?!"),
        (None, "copied w7"),
        *[(503, "twice")] * 2,
    ]
    docs += [
        (504, "ÑANDÚ ñandú It's_A-b\0c 🏠 x"),
        (-5, make_text(200_000, 1) + " tail"),
    ]
    items = [(i, make_text(9, -i, vocabulary=70)) for i in range(1, 6)]
    items += [
        (6, "copied COPIED"),
        (7, None),
        (8, ""),
        (9, "nowhere"),
        (None, "tail twice"),
    ]
    items += [*[(10, "ÑandÚ")] * 2, (10, "it B 🏠 X")]
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = searcher.rank(
            make_docs_df(spark, docs), make_docs_df(spark, items, ITEM_SCHEMA)
        )
    assert_same_rows(result, reference_ranking(docs, items, searcher.top))


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "?")]),
    ],
)
def test_no_matches_returns_empty_result_with_schema(spark, docs, items):
    result = LexicalSearch().rank(
        make_docs_df(spark, docs), make_docs_df(spark, items, ITEM_SCHEMA)
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert result.collect() == []


def test_term_in_every_document_has_zero_weight(spark):
    docs_df = spark.range(1_000).selectExpr(
        "id AS doc_id", "IF(id = 7, 'all rare', 'all') AS text"
    )
    result = LexicalSearch().rank(
        docs_df, make_docs_df(spark, [(1, "all"), (2, "all rare")], ITEM_SCHEMA)
    )
    assert_same_rows(result.drop("score"), [(2, 1, 7)])


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    result = queries.lexical_search(spark, sample_dir)
    assert_matches_corpus_sql(result, sample_dir, queries_sql.LEXICAL_SEARCH)
