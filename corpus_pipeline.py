"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed to shared storage and read
back as the next stage's input, so losing an executor recomputes at most part of one stage. Stages
pass unused columns through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dealsync.llm.decontamination import ContainmentSearch
from dealsync.llm.language_id import filter_by_language, train_language_model
from dealsync.llm.mixing import assign_round_robin_weights
from dealsync.llm.near_dedup import NearDeduplicator
from dealsync.llm.queries import SOURCE_WEIGHTS, TRAINING_MIX, read_documents
from dealsync.llm.secret_scan import get_frequent_words, mask_secrets
from dealsync.llm.shingles import word_count
from dealsync.session import new_work_dir
from dealsync.sources.tables import read_raw_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the labelled languages.

    Each text is classified independently and without truncation, so duplicate rows get the same
    result. Documents that tie between known languages are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster connected by a similarity of 0.8 or more.

    Texts are compared without truncation. If duplicate rows tie for the lowest id, one is kept.
    Rows with no id, or with null or blank text, are never treated as duplicates.
    """
    return NearDeduplicator().drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table.

    The match can occur anywhere in a text of any length, and the threshold is inclusive. Null and
    empty texts are kept, and duplicate rows get the same result.
    """
    return ContainmentSearch().drop_contaminated(
        docs, read_raw_table(spark, sf_dir, "benchmark")
    )


def mask_all_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and recompute ``n_chars``. No documents are dropped.

    Texts and secrets can be any length, and overlapping or tied matches share one mask. Null and
    empty texts are unchanged, and duplicate rows are masked identically.
    """
    masked_df = mask_secrets(docs, get_frequent_words(docs))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights, numbering copies in ``copy_no``.

    A null source is treated as its own source. Texts are never truncated, and null or empty texts
    get only the copies that every document in their source gets. Duplicate rows tie during
    sampling, so they are selected or skipped together.
    """
    return TRAINING_MIX.mix(
        docs, word_count("text"), assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_all_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix."""
    docs = read_documents(spark, sf_dir)
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs
