"""Approximate statistics to check before a large run. Sketches need one scan and little shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    nullif,
    regexp_extract,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from dealsync.functions.amounts import whole_amount
from dealsync.functions.cells import build_cleaning_exprs, has_complete_key
from dealsync.functions.text import clean
from dealsync.plans.sync import (
    INSERT,
    NOOP,
    UPDATE,
    branch_recency,
    latest_per_deal,
    plan_sync,
)

# A theta sketch with 2^15 entries is exact up to that many values, with about 0.6% error beyond.
_THETA_BITS = 15

# A KLL sketch of this size has a rank error below 0.1%.
_KLL_K = 4096
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# A frequent-items sketch of this size has an error below 0.05% of the row count.
_MAX_TRACKED_VALUES = 10_000
HEAVY_HITTER_SHARE = 0.0075
IDENTIFYING_COLUMNS = ("prereserva", "cuitcuil", "email", "telefono")


def estimate_monthly_counts(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct deals and customers per database and deal month.

    A theta sketch depends only on the set of values, so duplicate rows don't affect the estimates.
    """

    def approx_distinct(name: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(_clean_or_null(name), _THETA_BITS)
        )

    month = regexp_extract(clean("fechaprereserva"), r"\A([0-9]{6})[0-9]{2}\z", 1)
    return df.groupBy("source_db", month.alias("deal_month")).agg(
        count("*").alias("n_rows"),
        approx_distinct("prereserva").alias("approx_deals"),
        approx_distinct("cuitcuil").alias("approx_customers"),
    )


def estimate_price_quantiles(df: DataFrame) -> DataFrame:
    """Estimate p01, p50 and p99 prices per database and model line, without interpolation."""
    positive_price = regexp_extract(
        whole_amount(clean("precioventa")), r"\A[1-9][0-9]{0,17}\z", 0
    )
    return (
        df.withColumns(
            {"marca": clean("marca"), "price": positive_price.try_cast("bigint")}
        )
        .groupBy("source_db", "marca")
        .agg(
            count("price").alias("n_prices"),
            kll_sketch_agg_bigint("price", _KLL_K).alias("sketch"),
        )
        .where("n_prices > 0")
        .withColumns(
            {
                n: kll_sketch_get_quantile_bigint("sketch", lit(q))
                for n, q in _QUANTILES.items()
            }
        )
        .drop("sketch")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = IDENTIFYING_COLUMNS
) -> DataFrame:
    """Return values found in at least ``HEAVY_HITTER_SHARE`` of rows, by approximate row count."""
    k = int(1 / HEAVY_HITTER_SHARE) + 10
    top_k_sql = ", ".join(
        f"'{c}', approx_top_k({c}, {k}, {_MAX_TRACKED_VALUES})" for c in columns
    )
    return (
        df.withColumns(build_cleaning_exprs(columns))
        .selectExpr("count(*) AS n_rows", f"map({top_k_sql}) AS tops")
        .selectExpr("n_rows", "explode(tops) AS (column_name, top)")
        .selectExpr("n_rows", "column_name", "inline(top) AS (cell_value, approx_rows)")
        .where(f"cell_value != '' AND approx_rows >= {HEAVY_HITTER_SHARE} * n_rows")
        .drop("n_rows")
    )


def estimate_action_shares(df: DataFrame, sheet: DataFrame) -> DataFrame:
    """Estimate the share of an extract's deals that a sync would insert, update or not change."""
    plan = plan_sync(latest_per_deal(df, branch_recency()), sheet).where(
        has_complete_key()
    )
    shares = plan.selectExpr(
        *(
            f"coalesce(avg(int(sync_action = '{a}')), 0) AS `{a}`"
            for a in (INSERT, UPDATE, NOOP)
        )
    )
    return shares.unpivot([], None, "sync_action", "approx_share")


def _clean_or_null(name: str) -> Column:
    return nullif(clean(name), lit(""))
