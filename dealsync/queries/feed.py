"""Staging feed queries: deal versions, change detection and replay sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealsync.jobs.change_log import write_change_log
from dealsync.operators.latest import keep_latest
from dealsync.plans import feed, replay
from dealsync.queries import inputs
from dealsync.schema import SYNC_COLUMNS
from dealsync.session import new_work_dir
from dealsync.sources import staging

REPLAY_DEALS = 20
REPLAY_REPEATS = 10
REPLAY_SEED = 2026


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column's completeness and report the sync column it maps to."""
    return staging.profile_columns(inputs.staging(spark, data_dir))


def incremental_extract(
    spark: SparkSession, data_dir: str, mark: int | None = None
) -> DataFrame:
    """Extract rows above the high-water mark (default: the id midpoint) in the sync schema."""
    staging_df = inputs.staging(spark, data_dir)
    midpoint, max_id = staging.get_midpoint_and_max_id(staging_df)
    extracted_df = staging.to_sync_rows(
        staging_df, above=midpoint if mark is None else mark
    )
    return extracted_df.select(
        "id", lit(max_id).cast("bigint").alias("new_mark"), *SYNC_COLUMNS
    )


def latest_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staging table, keeping the latest version of each deal."""
    versions_df = inputs.staging(spark, data_dir).where("prereserva IS NOT NULL")
    return keep_latest(versions_df, ["prereserva"], "id", count_as="n_versions")


def expected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change log, classifying each version as new, changed or unchanged."""
    return write_change_log(
        inputs.staging(spark, data_dir), new_work_dir(spark, "change-log")
    )


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's updates with one row per changed field, grouped by deal."""
    return feed.build_change_report(inputs.staging(spark, data_dir))


def insert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer and vehicle of each new deal in the feed."""
    return feed.build_insert_report(inputs.staging(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged versions per stage."""
    return feed.stage_counts(inputs.staging(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deal stage transitions and their durations."""
    return feed.summarize_stage_transitions(inputs.staging(spark, data_dir))


def expected_vs_synced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the sheet, reporting each deal's synced version and its lag."""
    return feed.reconcile(
        inputs.staging(spark, data_dir), inputs.sheet(spark, data_dir)
    )


def first_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the feed's deals in order of first appearance."""
    return replay.number_deals_by_first_seen(inputs.staging(spark, data_dir))


def capped_repeats(
    spark: SparkSession, data_dir: str, repeats: int = REPLAY_REPEATS
) -> DataFrame:
    """Downsample the feed for replay, keeping all first versions and up to ``repeats`` later ones."""
    return replay.cap_repeats(inputs.staging(spark, data_dir), repeats)


def sample_keys(
    spark: SparkSession,
    data_dir: str,
    deals: int = REPLAY_DEALS,
    seed: int = REPLAY_SEED,
) -> DataFrame:
    """Return the full version history for a reproducible random sample of deals."""
    sample_df = replay.sample_deals(inputs.staging(spark, data_dir), deals, seed)
    return sample_df.select("id", "prereserva", "estadoavance", "is_repeat")


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    deals: int = REPLAY_DEALS,
    repeats: int = REPLAY_REPEATS,
    seed: int = REPLAY_SEED,
) -> DataFrame:
    """Build a sync test feed of full rows with the given number of sampled deals and repeats."""
    return replay.build_replay_feed(
        inputs.staging(spark, data_dir), deals, repeats, seed
    )
