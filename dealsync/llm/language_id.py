"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases found in each language's reference text. A phrase
costs the bits needed to encode a position in the reference, so the phrases per byte estimate the
cross entropy (Ziv and Merhav, 1993). The language with the lowest cost is predicted.
"""

from collections.abc import Mapping
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from dealsync.llm.buffers import Texts, chunk_by_bytes
from dealsync.llm.frames import prepare_lookup, set_default_arrow_batch_size
from dealsync.llm.suffix_automaton import Lanes, SuffixAutomaton

UNDETERMINED = "und"

LanguageModel = Mapping[str, SuffixAutomaton]

# A reference is built round-robin from excerpts of this size, so no outlier text dominates it.
_EXCERPT_BYTES = 256

# Provides enough lanes to amortize the call overhead of each vectorized parsing step.
_PARSE_BYTES = 4 << 20

# Scores use the average cost of this many bytes, to avoid overconfidence on long mixed texts.
_EVIDENCE_BYTES = 8

_LETTER_PATTERN = r"\p{L}"
_SPACE_BYTE = ord(" ")


def train_language_model(
    labelled: DataFrame,
    *,
    sample_docs: int = 256,
    reference_bytes: int = 1 << 16,
    total_bytes: int | None = 4 << 20,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Build one automaton per language from a bounded sample of labelled rows containing a letter.

    Up to ``sample_docs`` distinct texts per language are sampled by hash, and their excerpts form a
    reference of at most ``reference_bytes``. Unless it is None, ``total_bytes`` caps the combined
    size of the references; the model, which is broadcast, is at most 27 times as large. The result
    does not depend on row order or ids. The model is empty if no rows qualify.
    """
    examples = labelled.select(
        col(label_column).cast("string").alias("lang"),
        make_valid_utf8(text_column).alias("text"),
    ).where(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    examples = examples.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53
    )
    text_counts = prepare_lookup(
        examples.groupBy("lang").agg(approx_count_distinct("draw").alias("n_texts"))
    )
    max_bytes = reference_bytes
    if total_bytes is not None:
        max_bytes = min(max_bytes, total_bytes // max(text_counts.count(), 1))

    def build_reference(texts: pa.Table) -> pa.Table:
        normalized = (
            _normalize_texts(texts.sort_by("draw")["text"]).to_arrow().to_pylist()
        )
        text = b"".join(
            chain.from_iterable(
                zip_longest(*map(_split_excerpts, normalized), fillvalue=b"")
            )
        )
        return pa.table({"lang": texts["lang"][:1], "reference": [text[:max_bytes]]})

    references = (
        examples.join(text_counts, "lang")
        .where(col("draw") * col("n_texts") < sample_docs)
        .select("lang", "draw", substring("text", 1, max_bytes).alias("text"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= sample_docs)
        .groupBy("lang")
        .applyInArrow(build_reference, "lang string, reference binary")
    )
    return {
        lang: SuffixAutomaton.of(text) for lang, text in sorted(references.collect())
    }


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and its cost ``bits_per_byte``.

    Predictions depend only on the full text, so duplicate rows get identical results. A text that
    is null or has no letters gets ``und`` with score 0 and a null cost, as does every text if the
    model is empty. Ties go to the language that sorts first. Empty input gives empty output, and
    existing columns with those three names are replaced.
    """
    prediction = _build_prediction_column(docs, model, text_column)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.0,
    max_bits_per_byte: float = 8.0,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text is in one of the model's languages.

    A row is dropped if its text is null or has no letters, scores below ``min_score`` (as
    multilingual text may), or costs more than ``max_bits_per_byte`` even in the best language. The
    default limit is the cost of uncompressed bytes. An empty model drops only texts without letters.
    """
    if not model:
        return docs.where(col(text_column).rlike(_LETTER_PATTERN))
    prediction = _build_prediction_column(docs, model, text_column)
    return docs.where(
        (prediction.score >= min_score)
        & (prediction.bits_per_byte <= max_bits_per_byte)
    )


def _build_prediction_column(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    set_default_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        {lang: vars(automaton) for lang, automaton in sorted(model.items())}
    )

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict_language(texts: pa.Array) -> pa.Array:
        automata = {
            lang: SuffixAutomaton(**fields)
            for lang, fields in broadcast_model.value.items()
        }
        chunks = chunk_by_bytes(texts, _PARSE_BYTES)
        return pa.concat_arrays(
            [_predict_batch(texts[chunk], automata) for chunk in chunks]
        )

    return predict_language(make_valid_utf8(coalesce(text_column, lit(""))))


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    normalized = _normalize_texts(texts)
    lanes = Lanes.of(normalized)
    bits = np.zeros((max(len(model), 1), len(texts)))
    for row, automaton in zip(bits, model.values()):
        # A phrase encodes either a position in the reference or one of 256 literal bytes.
        row[:] = automaton.count_phrases(lanes) * np.log2(automaton.n_bytes + 256)
    n_bytes = np.maximum(np.diff(normalized.offsets), 1)
    min_bits = bits.min(axis=0)
    odds = np.exp2((min_bits - bits) * np.minimum(_EVIDENCE_BYTES / n_bytes, 1))
    is_identifiable = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    ) & bool(model)
    lang_indices = np.where(is_identifiable, bits.argmin(axis=0), len(model))
    columns = {
        "lang_pred": pa.array([*model, UNDETERMINED]).take(lang_indices),
        "score": pa.array(is_identifiable / odds.sum(axis=0)),
        "bits_per_byte": pa.array(min_bits / n_bytes, mask=~is_identifiable),
    }
    return pa.StructArray.from_arrays(columns.values(), names=list(columns))


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> Texts:
    """Lowercase the texts and collapse each run of non-letter ASCII characters into one space."""
    lower = Texts.of(pc.utf8_lower(texts))
    is_separator = (lower.data < ord("a")) | (
        (lower.data > ord("z")) & (lower.data < 0x80)
    )
    follows_separator = np.concatenate([[True], is_separator])
    follows_separator[lower.offsets] = True
    spaced = Texts(
        np.where(is_separator, np.uint8(_SPACE_BYTE), lower.data), lower.offsets
    )
    return spaced.where(~(is_separator & follows_separator[:-1]))


def _split_excerpts(text: bytes) -> list[bytes]:
    """Split a text into excerpts, starting from the middle since its ends are often boilerplate."""
    excerpts = [
        text[start : start + _EXCERPT_BYTES]
        for start in range(0, len(text), _EXCERPT_BYTES)
    ]
    middle = (len(excerpts) - 1) // 2
    return excerpts[middle:] + excerpts[:middle]
