"""Extend seed matches into maximal exact repeats by comparing the words of both texts.

To avoid shuffling a full source text to every text that repeats it, each requested passage is
extracted once, with a margin, and compared with the words of the repeating text. The few repeats
that reach the end of their margin are extended again with a wider one. Redundant repeats are not
extended, so the work is proportional to a text's length even if it is periodic and matches a source
at every multiple of the period.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice
from operator import eq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, explode, floor, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsync.llm.frames import filter_by_keys, checkpoint_and_release_shuffle
from dealsync.llm.key_matching import join_shared_keys
from dealsync.operators.skew import skew_join

# Initial number of words compared on each side of a match, and its growth factor per iteration.
_FIRST_MARGIN, _MARGIN_GROWTH = 16, 8

# Maximum number of passages requested from a source text in one row.
_PASSAGES_PER_ROW = 4096

# Approximate number of words covered by each output batch.
_BATCH_WORDS = 1 << 18

_PASSAGE_KEY = ["source_id", "first", "last"]
_PASSAGES_SCHEMA = "source_id long, first long, last long, words binary"
_REPEATS_SCHEMA = (
    "id long, source_id long, shift long, first long, last long, is_open boolean"
)


class _Passage(NamedTuple):
    source_id: int
    first: int
    last: int
    words: bytes


class _Repeat(NamedTuple):
    """A repeated span. If ``is_open``, it reaches the compared range's boundary and may extend further."""

    id: int
    source_id: int
    shift: int
    first: int
    last: int
    is_open: bool


def find_maximal_repeats(
    texts: DataFrame, matches: DataFrame, least_words: int
) -> DataFrame:
    """Return maximal repeats that cover all the matches, each of which is ``least_words`` words long.

    In both the input and the output, a row means that words ``first`` to ``last`` of text ``id``
    also occur in text ``source_id``, offset by ``shift`` positions. Matches that fail word-level
    verification are dropped, and no returned repeat is contained in another.
    """
    closed_dfs = []
    open_matches = checkpoint_and_release_shuffle(_merge_adjacent_matches(matches))
    margin = _FIRST_MARGIN
    while not closed_dfs or not open_matches.isEmpty():
        ids = open_matches.select(explode(array("id", "source_id"))).distinct()
        texts = checkpoint_and_release_shuffle(
            filter_by_keys(texts, col("id"), ids, keep=True)
        )
        extended = checkpoint_and_release_shuffle(
            _extend_matches(texts, open_matches, least_words, margin)
        )
        closed_dfs.append(extended.where("NOT is_open"))
        open_matches = extended.where("is_open")
        margin = margin * _MARGIN_GROWTH

    span_window = Window.partitionBy("id").orderBy(
        "first", desc("last"), "source_id", "shift"
    )
    max_previous_end = F.max("last").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    repeats = reduce(DataFrame.union, closed_dfs).withColumn(
        "covered", max_previous_end
    )
    return repeats.where("covered IS NULL OR covered < last").drop("is_open", "covered")


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge nearby matches on the same diagonal (the same pair of texts and shift)."""
    diagonal_key = ["id", "source_id", "shift"]
    span_bounds = [F.min("first"), F.max("last")]
    buckets = matches.groupBy(
        *diagonal_key, floor(col("first") / (4 * _FIRST_MARGIN))
    ).agg(*span_bounds)
    chain_id = col("zone") - F.row_number().over(
        Window.partitionBy(diagonal_key).orderBy("zone")
    )
    chains = buckets.toDF(*diagonal_key, "zone", "first", "last").withColumn(
        "chain", chain_id
    )
    return (
        chains.groupBy(*diagonal_key, "chain")
        .agg(*span_bounds)
        .toDF(*diagonal_key, "chain", "first", "last")
    )


def _extend_matches(
    texts: DataFrame, matches: DataFrame, least_words: int, margin: int
) -> DataFrame:
    """Extend matches over identical words, by up to ``margin`` words on each side."""
    padded_matches = matches.selectExpr(
        "id",
        "source_id",
        "shift",
        "first AS first_matched",
        "last AS last_matched",
        f"bigint(greatest(first + shift - {margin}L, shift, 0)) AS first",
        f"last + shift + {margin}L AS last",
    )
    row_number = F.row_number().over(
        Window.partitionBy("source_id").orderBy("first", "last")
    )
    passage_requests = (
        padded_matches.select(_PASSAGE_KEY)
        .distinct()
        .withColumn("part", floor(row_number / _PASSAGES_PER_ROW))
        .groupBy(col("source_id").alias("id"), "part")
        .agg(collect_list(struct("first", "last")).alias("asked"))
    )
    passages = checkpoint_and_release_shuffle(
        _map_tokenized_texts(
            join_shared_keys(texts, passage_requests), _cut, _PASSAGES_SCHEMA
        )
    )
    match_columns = "shift", "first_matched", "last_matched"
    passages_by_text = (
        skew_join(padded_matches, passages, _PASSAGE_KEY)
        .groupBy("id")
        .agg(
            collect_list(struct(*_PASSAGE_KEY, "words", *match_columns)).alias("asked")
        )
    )
    return _map_tokenized_texts(
        join_shared_keys(texts, passages_by_text),
        partial(_select_minimal_cover, least_words),
        _REPEATS_SCHEMA,
    )


def _map_tokenized_texts(
    df: DataFrame, func: Callable[..., Iterable[_Passage | _Repeat]], schema: str
) -> DataFrame:
    """Tokenize each text once and call ``func`` with its id, words and ``asked`` requests."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batch(batch: pa.RecordBatch) -> Iterator[_Passage | _Repeat]:
        requests = _as_tuples(batch["asked"].flatten().flatten())
        texts = _as_tuples([batch["id"], batch["text"], batch["asked"].value_lengths()])
        for text_id, text, n_requests in texts:
            yield from func(text_id, text.split(), islice(requests, n_requests))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_words = [], 0
        for record in chain.from_iterable(map(process_batch, batches)):
            buffer.append(record)
            if (n_words := n_words + record.last - record.first + 1) > _BATCH_WORDS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))
                buffer, n_words = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))

    return df.mapInArrow(process_partition, schema)


def _as_tuples(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in columns))


def _cut(
    source_id: int, words: list[bytes], wanted: Iterable[tuple]
) -> Iterator[_Passage]:
    for first, last in wanted:
        yield _Passage(source_id, first, last, b" ".join(words[first : last + 1]))


def _select_minimal_cover(
    least_words: int, text_id: int, words: list[bytes], delivered: Iterable[tuple]
) -> list[_Repeat]:
    """Return the fewest matching spans that cover every matched run of ``least_words`` words."""
    run_pattern = re.compile(b"\x01{%d,}" % least_words)
    candidates = []
    for (
        source_id,
        source_start,
        source_end,
        passage,
        shift,
        first_matched,
        last_matched,
    ) in delivered:
        text_start = source_start - shift
        text_end = source_end - shift
        for run in run_pattern.finditer(
            bytes(map(eq, words[text_start : text_end + 1], passage.split()))
        ):
            first = text_start + run.start()
            last = text_start + run.end() - 1
            if first <= last_matched and last >= first_matched:
                is_open = last == text_end or (
                    first == text_start and min(text_start, source_start) > 0
                )
                candidates.append(
                    _Repeat(text_id, source_id, shift, first, last, is_open)
                )

    selected: list[_Repeat] = []
    for repeat in sorted(candidates, key=lambda r: (r.first, -r.last, r)):
        if not selected or repeat.last > selected[-1].last:
            if (
                len(selected) > 1
                and repeat.first <= selected[-2].last - least_words + 2
            ):
                selected.pop()
            selected.append(repeat)
    return selected
