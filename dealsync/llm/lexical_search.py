"""Top-k document retrieval for a set of query texts, using BM25 in integer arithmetic.

One pass reduces each document to a vector over the query vocabulary and collects corpus statistics.
Each task then builds tries from its document vectors and searches them for every query; see
``document_trie``. Only each task's top-k hits per query are shuffled, never texts or vectors.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from dealsync.llm.buffers import Texts, Words, chunk_by_bytes, flatten_lists
from dealsync.llm.document_trie import DocumentTrie, TopK, Postings, Query
from dealsync.llm.frames import select_id_and_bytes, checkpoint_and_release_shuffle
from dealsync.session import checkpoint_with_metrics, create_small_df

# Byte translation table that lowercases A to Z and maps non-alphanumeric ASCII to a space.
_TERM_BYTE_TABLE = np.frombuffer(
    bytes(
        (
            byte
            if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
            else ord(" ")
        )
        for byte in range(256)
    ).lower(),
    np.uint8,
)

# Texts are tokenized in chunks of this size. The vocabulary is hashed once per chunk.
_CHUNK_BYTES = 1 << 20

_VECTORS_SCHEMA = "id long, n_terms long, terms array<int>, tfs array<int>"
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class LexicalSearch:
    """Finds each item's ``top`` documents. The other two settings only affect memory use.

    Items are broadcast in blocks of about ``block_bytes`` of text, and each block takes one pass
    over the documents. A trie holds about ``trie_postings`` (document, term) pairs.
    """

    top: int = 20
    block_bytes: int = 4 << 20
    trie_postings: int = 1 << 19

    def __post_init__(self) -> None:
        if self.top < 1:
            raise ValueError("top must be at least 1")

    def rank(
        self,
        docs: DataFrame,
        items: DataFrame,
        *,
        id_column: str = "doc_id",
        item_column: str = "item_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each item's top documents with a positive score: item_id, rank, doc_id and score.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
        Texts are not truncated; a null or empty text has no terms and never matches. Given N
        documents with L terms in total, a term with document frequency df, and a document of n
        terms with term frequency tf, each occurrence of the term in the item adds::

            floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))

        with m = 75 + 25 * n * N // L. Ties go to the lower id. Every row is a document, so
        duplicate rows are counted and returned separately, and rows with a null id count towards
        the statistics but are not returned. The distinct texts of an item id, including a null id,
        form one query. Other columns are ignored, and empty input gives empty output.
        """
        texts = select_id_and_bytes(docs, id_column, text_column)
        blocks = self._item_blocks(select_id_and_bytes(items, item_column, text_column))
        empty_df = create_small_df(
            docs.sparkSession, [], "item_id long, rank int, doc_id long, score long"
        )
        return reduce(
            DataFrame.union,
            (
                checkpoint_and_release_shuffle(self._rank(texts, block))
                for block in blocks
            ),
            empty_df,
        )

    def _item_blocks(self, items: DataFrame) -> Iterator[list[Row]]:
        block, n_bytes = [], 0
        for item in (
            items.distinct().orderBy("id").toLocalIterator(prefetchPartitions=True)
        ):
            if (
                block
                and n_bytes + len(item.text) > self.block_bytes
                and item.id != block[-1].id
            ):
                yield block
                block, n_bytes = [], 0
            block.append(item)
            n_bytes += len(item.text) + 8
        if block:
            yield block

    def _rank(self, texts: DataFrame, items: Sequence[Row]) -> DataFrame:
        term_rows, terms = _tokenize(
            pa.array([item.text for item in items], pa.binary())
        )
        encoded_terms = pc.dictionary_encode(terms)
        vocabulary = texts.sparkSession.sparkContext.broadcast(encoded_terms.dictionary)
        vectors, corpus_stats = checkpoint_with_metrics(
            texts.mapInArrow(
                lambda batches: _build_term_vectors(batches, vocabulary.value),
                _VECTORS_SCHEMA,
            ),
            n_docs=count("*"),
            n_terms=F.sum("n_terms"),
        )
        frequencies = _count_document_frequencies(
            vectors, len(encoded_terms.dictionary)
        )
        weights = np.array(
            [
                _idf_weight(doc_freq, corpus_stats.n_docs)
                for doc_freq in frequencies.tolist()
            ],
            np.int64,
        )
        ranks = np.argsort(np.argsort(-frequencies, kind="stable"))

        terms_by_item: dict[int | None, list[int]] = {}
        for row, term in zip(term_rows.tolist(), encoded_terms.indices.to_pylist()):
            if frequencies[term] and weights[term]:
                terms_by_item.setdefault(items[row].id, []).append(term)
        queries = {
            item: _build_query(item_terms, ranks, weights)
            for item, item_terms in terms_by_item.items()
        }

        rank_window = Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
        return (
            vectors.where("id IS NOT NULL AND size(terms) > 0")
            .mapInArrow(
                _Searcher(self, queries, ranks, *corpus_stats).hits, _HITS_SCHEMA
            )
            .select(
                "item_id",
                row_number().over(rank_window).alias("rank"),
                "doc_id",
                "score",
            )
            .where(col("rank") <= self.top)
        )


@dataclass(frozen=True)
class _Searcher:
    """Searches one partition's vectors. ``ranks`` orders terms by descending document frequency."""

    settings: LexicalSearch
    queries: dict[int | None, Query]
    ranks: np.ndarray
    n_docs: int
    n_terms: int

    def hits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partition's top documents per item, using earlier hits to prune later tries."""
        top_k_by_item = {item: TopK(self.settings.top) for item in self.queries}
        for vectors in self._blocks(batches):
            trie = self._trie(vectors)
            for item, query in self.queries.items():
                trie.search(query, top_k_by_item[item])
        if top_k_by_item:
            item_ids = [
                item for item, top_k in top_k_by_item.items() for _ in top_k.ids
            ]
            yield pa.record_batch(
                {
                    "item_id": pa.array(item_ids, pa.int64()),
                    "doc_id": np.concatenate(
                        [top_k.ids for top_k in top_k_by_item.values()]
                    ),
                    "score": np.concatenate(
                        [top_k.scores for top_k in top_k_by_item.values()]
                    ),
                }
            )

    def _blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, n_postings = [], 0
        for batch in batches:
            block.append(batch)
            n_postings += len(batch["terms"].flatten())
            if n_postings > self.settings.trie_postings:
                yield pa.concat_batches(block)
                block, n_postings = [], 0
        if n_postings:
            yield pa.concat_batches(block)

    def _trie(self, vectors: pa.RecordBatch) -> DocumentTrie:
        docs, terms = flatten_lists(vectors["terms"])
        postings = Postings(
            docs, self.ranks[terms.to_numpy()], vectors["tfs"].flatten().to_numpy()
        )
        norms = [
            75 + 25 * n * self.n_docs // self.n_terms
            for n in vectors["n_terms"].to_pylist()
        ]
        return DocumentTrie(vectors["id"].to_numpy(), np.array(norms), postings)


def _tokenize(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split the texts into terms, returning each term's row index and the terms in order."""
    texts = Texts.of(column)
    normalized = _TERM_BYTE_TABLE.take(texts.data)
    words = Words.of(Texts(normalized, texts.offsets))
    terms = Texts(
        normalized[normalized != ord(" ")],
        np.append(0, np.cumsum(words.ends - words.starts)),
    )
    return np.repeat(np.arange(len(column)), np.diff(words.firsts)), terms.to_arrow()


def _build_term_vectors(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield the length and in-vocabulary term frequencies of each document that has any terms."""
    vocab_size = max(len(vocabulary), 1)
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES)
    ):
        rows, terms = _tokenize(docs["text"])
        term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
        pairs, tfs = np.unique(
            (rows * vocab_size + term_ids)[term_ids >= 0], return_counts=True
        )
        offsets = np.searchsorted(pairs, np.arange(len(docs) + 1) * vocab_size)
        n_terms = np.bincount(rows, minlength=len(docs))
        columns = {
            "id": docs["id"],
            "n_terms": n_terms,
            "terms": pa.ListArray.from_arrays(
                offsets, (pairs % vocab_size).astype(np.int32)
            ),
            "tfs": pa.ListArray.from_arrays(offsets, tfs.astype(np.int32)),
        }
        yield pa.record_batch(columns).filter(n_terms > 0)


def _count_document_frequencies(vectors: DataFrame, vocab_size: int) -> np.ndarray:
    counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[counts["term"].to_numpy()] = counts["count"].to_numpy()
    return frequencies


def _idf_weight(doc_freq: int, n_docs: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))


def _build_query(terms: Sequence[int], ranks: np.ndarray, weights: np.ndarray) -> Query:
    unique_terms, counts = np.unique(terms, return_counts=True)
    rank_order = np.argsort(ranks[unique_terms])
    return Query(
        ranks[unique_terms][rank_order], (weights[unique_terms] * counts)[rank_order]
    )
