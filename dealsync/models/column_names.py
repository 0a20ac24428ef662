"""Infer an export's column names from their values when the header is uninformative.

A single aggregation over all cells reduces each column to a few features: MinHash signatures of its
values and their formats, its fill rate and its mean value length. These feed a naive Bayes
classifier. Training only counts and prediction only sums integers, so the results do not depend on
how the data is partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    zip_with,
)

from dealsync.functions.expressions import collection_literal, texts
from dealsync.models.splits import TRAIN, assign_split
from dealsync.plans.export_layout import explode_source_columns
from dealsync.plans.export_rows import ExportPipeline
from dealsync.session import checkpoint

HOLDOUT_INTERVAL = 4

# Features are hashed into this many buckets, which caps the model size at 27 integers per bucket.
NUM_BUCKETS = 1 << 16

_COLUMN_KEY = ["file_name", "column_no"]
_NUM_MINHASHES = 3
_NUM_FEATURES = 2 * _NUM_MINHASHES + 2
_SMOOTHING = 0.02
_UNITS_PER_NAT = 1000
_TEMPERATURE = _NUM_MINHASHES * _UNITS_PER_NAT


def predict_column_names(exports: ExportPipeline) -> DataFrame:
    """Return the header ``label``, ``split`` and predicted name of each non-empty column.

    Whole files are held out for testing. ``confidence`` is the temperature-scaled posterior
    probability, since the features of a column are strongly correlated.
    """
    labels = explode_source_columns(exports.headers).withColumnRenamed(
        "named_column", "label"
    )
    labels = labels.select(
        *_COLUMN_KEY, "label", assign_split("n_rows", HOLDOUT_INTERVAL).alias("split")
    )
    samples = checkpoint(labels.join(_extract_features(exports.body()), _COLUMN_KEY))
    is_training = col("split") == TRAIN
    label_counts = dict(
        sorted(samples.where(is_training).groupBy("label").count().collect())
    )
    if not label_counts:
        null_prediction = "string(NULL) AS predicted_column", "0D AS confidence"
        return samples.selectExpr(*labels.columns, *null_prediction)

    features = samples.withColumn("bucket", explode("traits"))
    model = _log_likelihoods(features.where(is_training), label_counts)
    scores = array(
        *(F.expr(f"coalesce(sum(weights[{i}]), 0)") for i in range(len(label_counts)))
    )
    max_score = array_max("scores")
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, x: acc + exp((x - max_score) / _TEMPERATURE)
    )
    prediction = try_element_at(
        texts(label_counts), array_position("scores", max_score).cast("int")
    )
    return (
        features.join(broadcast(model), "bucket", "left")
        .groupBy(*labels.columns)
        .agg(scores.alias("scores"))
        .select(
            *labels.columns,
            prediction.alias("predicted_column"),
            (1 / normalizer).alias("confidence"),
        )
    )


def _extract_features(body: DataFrame) -> DataFrame:
    """Compute the hashed features (``traits``) of each non-empty column.

    Headers repeated in the body are masked to prevent label leakage.
    """
    punctuation = "regexp_replace(value, '[A-Za-z0-9]+', '')"
    numeric_length = "IF(value < 'A', length(value), 0)"
    feature_exprs = [
        *(
            f"min(IF(value != '', hash({i}, value), NULL))"
            for i in range(_NUM_MINHASHES)
        ),
        *(
            f"min(IF(value != '', hash({i}, shape), NULL))"
            for i in range(_NUM_MINHASHES)
        ),
        "8 * count_if(value != '') DIV count(*)",
        "sum(octet_length(value)) DIV greatest(count_if(value != ''), 1)",
    ]
    buckets = ", ".join(
        f"pmod(hash({i}, {expr}), {NUM_BUCKETS})"
        for i, expr in enumerate(feature_exprs)
    )
    return (
        body.select(
            "file_name", "tokens", posexplode("cells").alias("column_no", "cell")
        )
        .withColumn("value", F.expr("IF(tokens[column_no] IS NULL, cell, '')"))
        .withColumn("shape", F.expr(f"hash({punctuation}, {numeric_length})"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.expr(f"array({buckets}) AS traits"),
            F.expr("any(cell != '') AS is_filled"),
        )
        .where("is_filled")
    )


def _log_likelihoods(train_df: DataFrame, label_counts: dict[str, int]) -> DataFrame:
    """Compute the per-label log-likelihoods of each bucket seen in training."""

    def compute_weight(label: Column, label_count: Column) -> Column:
        bucket_count = coalesce(try_element_at("seen", label), lit(0))
        likelihood = (bucket_count + _SMOOTHING) / (
            label_count * _NUM_FEATURES + _SMOOTHING * NUM_BUCKETS
        )
        return (log(likelihood) * _UNITS_PER_NAT).cast("int")

    weights = zip_with(
        texts(label_counts),
        collection_literal(list(label_counts.values()), "array<bigint>"),
        compute_weight,
    )
    return (
        train_df.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(map_from_entries(collect_list(struct("label", "count"))).alias("seen"))
        .select("bucket", weights.alias("weights"))
    )
