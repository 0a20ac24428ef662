"""Sample the staging feed for replay against a test sheet.

Versions without a deal number are ignored throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, xxhash64

from dealsync.operators.broadcasting import KEY_BYTES, fits_broadcast
from dealsync.operators.numbering import number_rows
from dealsync.operators.skew import skew_join
from dealsync.session import checkpoint


def number_deals_by_first_seen(staging: DataFrame) -> DataFrame:
    """Number the deals in order of first appearance."""
    numbered = number_rows(_compute_deal_id_ranges(staging), ["first_id"], "key_no")
    return numbered.select("prereserva", "key_no", "first_id", "last_id", "n_repeats")


def cap_repeats(staging: DataFrame, max_repeats: int) -> DataFrame:
    """Keep all first versions and the earliest ``max_repeats`` repeats, numbered by ``seq``."""
    if max_repeats < 0:
        raise ValueError(f"the number of repeats can't be {max_repeats}")
    versions = staging.select("id", "prereserva").where("prereserva IS NOT NULL")
    first_versions = _compute_deal_id_ranges(versions).selectExpr(
        "first_id AS id", "prereserva"
    )
    later_versions = (
        versions.join(first_versions, "id", "left_anti")
        .orderBy("id")
        .limit(max_repeats)
    )
    selected = first_versions.withColumn("is_repeat", lit(False)).unionByName(
        later_versions.withColumn("is_repeat", lit(True))
    )
    return number_rows(selected, ["id"], "seq").select(
        "id", "seq", "prereserva", "is_repeat"
    )


def sample_deals(staging: DataFrame, n_deals: int, seed: int) -> DataFrame:
    """Return all versions of ``n_deals`` randomly sampled deals, with an ``is_repeat`` flag.

    Sampling uses a seeded hash of the deal number, so it is independent of row order and of how
    many versions a deal has.
    """
    sample_hash = xxhash64(lit(seed), "prereserva")
    first_ids = _compute_deal_id_ranges(staging).select("prereserva", "first_id")
    sampled_deals = checkpoint(
        first_ids.orderBy(sample_hash, "prereserva").limit(n_deals)
    )
    if (n_sampled := sampled_deals.count()) < n_deals:
        raise ValueError(f"can't draw {n_deals} deals from a feed that has {n_sampled}")
    if fits_broadcast(staging.sparkSession, n_deals * 2 * KEY_BYTES):
        versions = staging.join(broadcast(sampled_deals), "prereserva")
    else:
        versions = skew_join(staging, sampled_deals, ["prereserva"])
    return versions.select(*staging.columns, expr("id > first_id AS is_repeat"))


def build_replay_feed(
    staging: DataFrame, n_deals: int, max_repeats: int, seed: int
) -> DataFrame:
    """Build a small feed of full staging rows from sampled deals and their earliest repeats."""
    sample = checkpoint(sample_deals(staging, n_deals, seed))
    selected_ids = cap_repeats(sample, max_repeats).select("id", "seq")
    return sample.join(selected_ids, "id").select("seq", "is_repeat", *staging.columns)


def _compute_deal_id_ranges(staging: DataFrame) -> DataFrame:
    return (
        staging.where("prereserva IS NOT NULL")
        .groupBy("prereserva")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            (count("*") - 1).alias("n_repeats"),
        )
    )
