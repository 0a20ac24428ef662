"""Completeness checks for rows that the date-range sync skips.

Like the branch databases, the sync compares deal dates as raw strings. A row whose date is in
another format, unparseable or missing matches no range, so no run ever reports it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, max_by, struct, when

from dealsync.functions.cells import deal_id
from dealsync.functions.dates import canonical_date, is_compact_date
from dealsync.functions.expressions import let
from dealsync.functions.text import clean
from dealsync.plans.sheet import filter_complete_keys
from dealsync.plans.sync import INSERT, UPDATE, plan_sync
from dealsync.schema import DEAL_KEY_COLUMNS, SYNC_COLUMNS
from dealsync.sources.branches import DateRange


def exclusion_reason(date_range: DateRange) -> Column:
    """Return why a row that may belong to ``date_range`` isn't extracted; null for other rows."""

    def classify_date(deal_date: Column) -> Column:
        return (
            when(deal_date == "", "NO_DATE")
            .when(~is_compact_date(deal_date), "UNREADABLE")
            .when(deal_date.between(date_range.start, date_range.end), "OTHER_SPELLING")
        )

    reason = let(canonical_date(clean("fechaprereserva")), classify_date)
    return when(date_range.covers(), None).otherwise(reason)


def missed_deals(
    history: DataFrame, sheet: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return one row per deal with a missed row in ``history``, the extract of all dates.

    Reports the missed row that arrived last, whether the sync extracts other rows of the deal
    (``in_extract``), and whether the sheet lacks the deal, differs from that row or matches it.
    The history is scanned once, and only one missed row per deal and task is shuffled.
    """
    is_missed = isnotnull("reason")
    missed_row = when(is_missed, struct("arrival_no", "reason", *SYNC_COLUMNS))
    deals = (
        filter_complete_keys(history)
        .withColumns({"deal": deal_id(), "reason": exclusion_reason(date_range)})
        .groupBy("deal")
        .agg(
            max_by(missed_row, when(is_missed, col("arrival_no"))).alias("last"),
            count("reason").alias("n_missed"),
            (count_if(date_range.covers()) > 0).alias("in_extract"),
        )
        .where("n_missed > 0")
        .select("deal", "n_missed", "in_extract", "last.*")
    )
    action = col("sync_action")
    target_state = (
        when(action == INSERT, "MISSING")
        .when(action == UPDATE, "DIFFERS")
        .otherwise("SAME")
    )
    return plan_sync(deals, sheet).select(
        *DEAL_KEY_COLUMNS,
        "n_missed",
        "arrival_no",
        "fechaprereserva",
        "reason",
        "in_extract",
        "sheet_row",
        target_state.alias("target_state"),
    )
