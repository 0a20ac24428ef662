"""Mix sources to target weights by Pareto order sampling, using only DataFrame functions.

A source's target is met in two parts. First, the whole source is repeated as many times as fits in
the target. The remainder is an unequal-probability sample (Rosén, "On sampling with
probability proportional to size", 1997): documents are ranked by random odds divided by their
inclusion odds, and the lowest ranks are selected. The sample size is fixed in words, so a source
misses its target by at most half a document.

A plan has one row per source. It is applied as a lookup join, so no text is sorted or grouped.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dealsync.functions.expressions import collection_literal
from dealsync.llm.frames import (
    prepare_lookup,
    checkpoint_and_release_shuffle,
    total,
    unused_name,
)
from dealsync.operators.numbering import number_rows

# Priorities are quantized to this many levels per doubling to keep their cardinality low.
_LEVELS_PER_DOUBLING = 8

# Log odds used for inclusion probability 1. Random log odds lie within 37 of zero, so such a
# document ranks first.
_CERTAIN_INCLUSION_LEVEL = 200.0


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in sort order, nulls last."""
    sources = checkpoint_and_release_shuffle(
        docs.select(col(source_column).alias("source")).distinct()
    )
    numbered = number_rows(sources, [asc_nulls_last("source")], "place", start=0)
    weights = collection_literal([float(weight) for weight in cycle], "array<double>")
    weight_index = (col("place") % len(cycle)).cast("int")
    return numbered.select("source", get(weights, weight_index).alias("weight"))


@dataclass(frozen=True)
class SourceMixer:
    """Samples a mix of ``volume`` times the corpus size, with up to ``max_copies`` per document.

    Within a source, the probability of an extra copy is proportional to ``priority_column``, capped
    at 1. The priority defaults to the size; a quality score also works.

    Null is treated as a regular source, and sources without a weight are excluded. A null size
    counts as 0, and a document without a positive priority is never sampled for an extra copy. A
    document's random value depends only on the seed, its id and its size, so reruns are
    deterministic. Duplicate rows all count towards their source; they share a rank, so they are
    selected or dropped together, whichever is closer to the target. Documents are never truncated,
    so a very long one can make its source miss the target by half the document's size. Empty input
    gives an empty mix.
    """

    volume: float = 1.0
    max_copies: int = 1
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    size_column: str = "size"
    priority_column: str | None = None

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "volume must not be negative and max_copies must be at least 1"
            )

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each source's size, target, full copy count and extra-copy sampling parameters.

        ``weights`` has the columns ``source`` and ``weight``.
        """
        doc_stats = checkpoint_and_release_shuffle(
            docs.select(
                col(self.source_column).alias("source"),
                self._size().alias("size"),
                self._priority().alias("priority"),
                self._random_log_odds().alias("luck"),
            )
        )
        size = col("source_size")
        target = col("target")
        full_copies = floor(zeroifnull(try_divide(target, size)))
        sources = self._targets(doc_stats, weights).withColumns(
            {"whole": full_copies, "rest": target - full_copies * size}
        )
        sources = checkpoint_and_release_shuffle(
            _join_on_source(sources, _compute_scale_factors(doc_stats, sources))
        )
        return _join_on_source(
            sources, _compute_rank_cutoffs(doc_stats, sources)
        ).select("source", "source_size", "target", "whole", "scale", "last_rank")

    def count_copies(self, docs: DataFrame, plan: DataFrame) -> DataFrame:
        """Add or replace ``source_size``, ``target``, ``expected_copies`` and ``copies``."""
        temp_names = {name: unused_name(name) for name in plan.columns}
        plan_cols = {name: col(temp_name) for name, temp_name in temp_names.items()}
        inclusion_prob = _inclusion_probability(plan_cols["scale"], self._priority())
        is_sampled = (
            _rank(self._random_log_odds(), inclusion_prob) <= plan_cols["last_rank"]
        )
        new_columns = {
            "source_size": plan_cols["source_size"],
            "target": plan_cols["target"],
            "expected_copies": zeroifnull(plan_cols["whole"]) + inclusion_prob,
            "copies": zeroifnull(plan_cols["whole"]) + when(is_sampled, 1).otherwise(0),
        }
        join_condition = col(self.source_column).eqNullSafe(plan_cols["source"])
        joined = docs.join(
            prepare_lookup(plan.withColumnsRenamed(temp_names)), join_condition, "left"
        )
        return joined.withColumns(new_columns).drop(*temp_names.values())

    def mix(self, docs: DataFrame, size: Column, weights: DataFrame) -> DataFrame:
        """Return the mix with one row per selected copy, using ``size`` as each document's size.

        All columns are preserved, and ``copy_no``, the 1-based copy number, is added or replaced.
        """
        row_column, copy_no_column, size_column = map(
            unused_name, ("row", "copy_no", "size")
        )
        sized = docs.withColumns({row_column: struct("*"), size_column: size})
        mixer = replace(self, size_column=size_column)
        counted = mixer.count_copies(sized, mixer.plan(sized, weights))
        copy_numbers = F.slice(sequence(lit(1), lit(self.max_copies)), 1, col("copies"))
        copies = counted.select(
            f"{row_column}.*", explode(copy_numbers).alias(copy_no_column)
        )
        return copies.drop("copy_no").withColumnRenamed(copy_no_column, "copy_no")

    def _targets(self, doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
        """Allocate the volume by weight, redistributing the excess from sources at their limit."""
        source_sizes = doc_stats.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_docs")
        )
        source_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = checkpoint_and_release_shuffle(
            _join_on_source(source_sizes, source_weights)
        )
        weight = greatest("weight", lit(0.0))
        limit = col("source_size") * self.max_copies
        budget = self.volume * total(sources, col("source_size"))

        size_per_weight = 0.0
        while True:
            is_capped = weight * size_per_weight >= limit
            capped_size, uncapped_weight = sources.agg(
                F.sum(when(is_capped, limit)), F.sum(when(~is_capped, weight))
            ).first()
            next_size_per_weight = (
                (budget - (capped_size or 0)) / uncapped_weight
                if uncapped_weight
                else size_per_weight
            )
            if next_size_per_weight <= size_per_weight:
                return sources.withColumn(
                    "target", least(weight * size_per_weight, limit)
                )
            size_per_weight = next_size_per_weight

    def _size(self) -> Column:
        return greatest(col(self.size_column).cast("long"), lit(0))

    def _priority(self) -> Column:
        levels = F.round(
            log2(self.priority_column or self.size_column) * _LEVELS_PER_DOUBLING
        )
        return zeroifnull(F.pow(2.0, levels / _LEVELS_PER_DOUBLING))

    def _random_log_odds(self) -> Column:
        bits = shiftrightunsigned(
            xxhash64(lit(self.seed), self.id_column, self._size()), 12
        )
        uniform = (bits + 0.5) / 2**52
        return log(uniform / (1 - uniform))


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = prepare_lookup(per_source.withColumnRenamed("source", "known_source"))
    join_condition = col("source").eqNullSafe(col("known_source"))
    return df.join(lookup, join_condition, "left").drop("known_source")


def _inclusion_probability(scale: Column, priority: Column) -> Column:
    return least(zeroifnull(scale) * priority, lit(1.0))


def _rank(random_log_odds: Column, inclusion_prob: Column) -> Column:
    """Return log(random odds / inclusion odds), or null if the inclusion probability is 0."""
    log_odds = when(
        inclusion_prob < 1, log(inclusion_prob / (1 - inclusion_prob))
    ).otherwise(_CERTAIN_INCLUSION_LEVEL)
    return random_log_odds - log_odds


def _compute_scale_factors(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's priority-to-probability factor so the expected words equal ``rest``.

    Each priority level is tried as the highest one with a probability below 1. A wrong choice
    overestimates the word count and so underestimates the factor, making the maximum correct.
    """
    eligible = doc_stats.where("priority > 0")
    levels = eligible.groupBy("source", "priority").agg(F.sum("size").alias("size"))
    priority_window = Window.partitionBy("source").orderBy("priority")
    capped_size = F.sum("size").over(Window.partitionBy("source")) - F.sum("size").over(
        priority_window
    )
    uncapped_weighted_size = F.sum(col("size") * col("priority")).over(priority_window)
    return (
        _join_on_source(levels, sources.select("source", "rest"))
        .withColumn(
            "scale", try_divide(col("rest") - capped_size, uncapped_weighted_size)
        )
        .groupBy("source")
        .agg(F.max("scale").alias("scale"))
    )


def _compute_rank_cutoffs(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's rank cutoff, where the cumulative word count is closest to ``rest``.

    To avoid sorting a whole source, ranks are bucketed into bands of about sqrt(n_docs) documents.
    The band totals identify the band containing the cutoff, and only that band is sorted.
    """
    rank = _rank(col("luck"), _inclusion_probability(col("scale"), col("priority")))
    ranked = (
        _join_on_source(doc_stats, sources.select("source", "scale", "n_docs", "rest"))
        .withColumn("rank", rank)
        .where(col("rank").isNotNull())
        .withColumn("band", floor(col("rank") * sqrt("n_docs") / 16))
    )

    def sum_preceding_sizes(order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        ) - col("size")

    bands = checkpoint_and_release_shuffle(
        ranked.groupBy("source", "rest", "band")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
        .withColumn("wanted", col("rest") - sum_preceding_sizes("band"))
        .where("wanted > 0")
    )
    cutoff_band = bands.where("size > wanted").select(
        "source", col("band").alias("last"), "wanted"
    )
    selected_in_cutoff_band = (
        _join_on_source(ranked, cutoff_band)
        .where("band = last")
        .groupBy("source", "wanted", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", sum_preceding_sizes("rank"))
        .where("before + size / 2 <= wanted")
    )
    selected = bands.where("size <= wanted").select("source", "rank")
    selected = selected.union(selected_in_cutoff_band.select("source", "rank"))
    return selected.groupBy("source").agg(F.max("rank").alias("last_rank"))
