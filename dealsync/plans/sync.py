"""Sync planning: deduplicate the source to one row per deal and compare it with the sheet."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    size,
    struct,
    when,
)

from dealsync.functions.cells import (
    DISPLAY_RULES,
    build_cleaning_exprs,
    deal_id,
    diff_cells,
    has_complete_key,
    is_in_sync,
    filter_significant_changes,
    sync_changes,
)
from dealsync.functions.dates import is_impossible_date
from dealsync.functions.expressions import ColumnOrName, texts
from dealsync.functions.text import clean
from dealsync.operators.latest import keep_latest
from dealsync.plans.sheet import has_notes, get_latest_rows, filter_complete_keys
from dealsync.schema import (
    DATE_COLUMNS,
    DEAL_KEY_COLUMNS,
    SYNC_COLUMNS,
    USER_COLUMNS,
    WRITE_NO_COLUMN,
    require_columns,
)
from dealsync.sources.branches import BranchSource, DateRange

INSERT, UPDATE, NOOP = "INSERT", "UPDATE", "NOOP"

# The action for source rows with an incomplete deal key.
SKIP = "SKIP"

ACTIONS = (INSERT, UPDATE, NOOP, SKIP)

# Sort order for appending, delivering and auditing branch deals. The date sorts as a raw string.
SYNC_ORDER = ("fechaprereserva", *DEAL_KEY_COLUMNS)

DATE_WARNING_SCHEMA = "column_name string, bad_value string, n_deals bigint"


def branch_recency() -> Column:
    """Return the sort key for a branch deal's versions: raw date (nulls last), then arrival order."""
    return struct(
        isnull("fechaprereserva").alias("undated"), "fechaprereserva", "arrival_no"
    )


def latest_per_deal(
    df: DataFrame, order_by: ColumnOrName, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per cleaned key, complete or not, with its ``deal`` id and ``n_versions``.

    Keys are cleaned first, so a padded deal number is not treated as a separate deal. Grouping by
    a single id keeps the result co-partitioned with ``get_stored_rows``, even when the branch is a
    constant. Rows that differ in the ``within`` columns belong to separate syncs.
    """
    require_columns(df, DEAL_KEY_COLUMNS, "the extract")
    keyed_df = df.withColumns(build_cleaning_exprs(DEAL_KEY_COLUMNS)).withColumn(
        "deal", deal_id()
    )
    return keep_latest(keyed_df, [*within, "deal"], order_by, "n_versions")


def sync_cells() -> Column:
    """Return the sync columns as an array."""
    return expr(f"array({', '.join(SYNC_COLUMNS)})")


def filter_to_source_branches(
    sheet: DataFrame, sources: Sequence[BranchSource]
) -> DataFrame:
    """Filter the sheet to the branches in ``sources``, since no other rows can match their deals."""
    branches = [clean(lit(source.sucursal_origen)) for source in sources]
    return sheet.where(clean("sucursal_origen").isin(branches))


def get_stored_rows(sheet: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest sheet row per ``deal``, with its sync columns in the array ``stored``.

    A ``sheet_row`` always holds the same deal, so this grouping also selects the row's latest version.
    """
    order_by = (
        struct("sheet_row", WRITE_NO_COLUMN)
        if WRITE_NO_COLUMN in sheet.columns
        else "sheet_row"
    )
    latest_df = latest_per_deal(sheet, order_by, within).where(has_complete_key())
    stored_df = latest_df.withColumn("stored", sync_cells()).drop(
        "n_versions", WRITE_NO_COLUMN, *SYNC_COLUMNS
    )
    # The rows are already sorted by deal, so a sort-merge join is cheaper than a broadcast join.
    return stored_df.hint("merge")


def plan_sync(
    winners: DataFrame, sheet: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``sync_action``, ``changes`` and any matching ``sheet_row`` and user columns to ``winners``.

    ``winners`` holds the latest source row per deal. Both sides are already partitioned by deal, so
    the join adds no shuffle. Deals found only in the sheet are omitted because the sync never deletes.
    """
    action = (
        when(~has_complete_key(), SKIP)
        .when(isnull("sheet_row"), INSERT)
        .when(size("changes") > 0, UPDATE)
        .otherwise(NOOP)
    )
    changes = (
        when(isnull("stored"), None)
        .when(is_in_sync("stored"), None)
        .otherwise(sync_changes("stored", sync_cells()))
    )
    return (
        winners.join(get_stored_rows(sheet, within), [*within, "deal"], "left")
        .withColumn("changes", coalesce(changes, array()))
        .withColumn("sync_action", action)
        .drop("deal", "stored")
    )


def rebase_updates(updates_df: DataFrame, sheet: DataFrame) -> DataFrame:
    """Rebase planned full-row updates onto the current sheet so that they are safe to write.

    Each row takes the current user columns at its ``sheet_row``. If it would no longer produce its
    planned ``changes``, a later sync has written the deal, so the current sync columns are kept too.
    """
    current_df = sheet.select("sheet_row", sync_cells().alias("stored"), *USER_COLUMNS)
    is_stale = expr("due.field != changes.field OR due.old_value != changes.old_value")
    return (
        updates_df.drop(*USER_COLUMNS)
        .join(current_df, "sheet_row", "left")
        .withColumn("due", sync_changes("stored", sync_cells()))
        .withColumn("kept", when(is_stale, col("stored")).otherwise(sync_cells()))
        .withColumns({name: get("kept", i) for i, name in enumerate(SYNC_COLUMNS)})
        .withColumns(build_cleaning_exprs(USER_COLUMNS))
        .select(updates_df.columns)
    )


def format_for_display(df: DataFrame) -> DataFrame:
    """Format the sync columns for the sheet: cleaned, with integer prices and day-first dates."""
    return df.withColumns(build_cleaning_exprs(SYNC_COLUMNS, DISPLAY_RULES))


def invalid_dates() -> Column:
    """Return an array of (``column_name``, ``bad_value``) for a deal's well-formed but invalid dates."""
    date_exprs = build_cleaning_exprs(DATE_COLUMNS)
    date_cells = (
        struct(lit(name).alias("column_name"), value.alias("bad_value"))
        for name, value in date_exprs.items()
    )
    invalid_cells = F.filter(
        array(*date_cells), lambda cell: is_impossible_date(cell.bad_value)
    )
    # Higher-order functions are interpreted, so a codegen predicate selects the few rows that need one.
    has_invalid_date = (
        reduce(or_, map(is_impossible_date, date_exprs.values())) & has_complete_key()
    )
    return when(has_invalid_date, invalid_cells).otherwise(array())


def date_warnings(plan_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one warning per column and value in the plan's ``bad_dates`` column, with a deal count."""
    invalid_dates_df = plan_df.select(*within, inline("bad_dates"))
    return invalid_dates_df.groupBy(invalid_dates_df.columns).agg(
        count("*").alias("n_deals")
    )


def explode_field_changes(plan_df: DataFrame) -> DataFrame:
    """Explode the plan's ``changes`` into one row per changed cell."""
    # inline_outer stops Spark from inferring a filter that would repeat the comparison of all cells.
    changes_df = plan_df.select(*DEAL_KEY_COLUMNS, "sheet_row", inline_outer("changes"))
    return changes_df.where("field IS NOT NULL").select(
        *DEAL_KEY_COLUMNS,
        "sheet_row",
        array_position(texts(SYNC_COLUMNS), col("field"))
        .cast("int")
        .alias("column_no"),
        col("field").alias("column_name"),
        "old_value",
        "new_value",
    )


def count_differences(winners: DataFrame, sheet: DataFrame) -> DataFrame:
    """Count matched deals with equal, reformatted or changed values per branch and column."""
    is_different = array_contains("differing", col("column_name"))
    is_changed = array_contains("changed", col("column_name"))

    def count_deals(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        winners.join(get_stored_rows(sheet), "deal")
        .withColumn("pairs", diff_cells("stored", sync_cells(), SYNC_COLUMNS, clean))
        .groupBy(
            "sucursal_origen",
            col("pairs.field").alias("differing"),
            filter_significant_changes("pairs")["field"].alias("changed"),
        )
        .count()
        .withColumn("column_name", explode(texts(SYNC_COLUMNS)))
        .groupBy("sucursal_origen", "column_name")
        .agg(
            count_deals(~is_different).alias("n_same"),
            count_deals(is_different & ~is_changed).alias("n_format_only"),
            count_deals(is_changed).alias("n_changed"),
        )
    )


def find_unrefreshed_deals(
    history_df: DataFrame,
    sheet: DataFrame,
    sources: Sequence[BranchSource],
    date_range: DateRange,
) -> DataFrame:
    """Return the sheet's deals that a sync of ``date_range`` would not refresh, with the ``reason``.

    ``history_df`` is the full extract, without a date filter.
    """
    source_deals_df = (
        filter_complete_keys(history_df)
        .groupBy(*DEAL_KEY_COLUMNS)
        .agg(count_if(date_range.covers()).alias("rows_in_range"))
    )
    branches = array(*(clean(lit(source.sucursal_origen)) for source in sources))
    reason = (
        when(~array_contains(branches, col("sucursal_origen")), "UNKNOWN_BRANCH")
        .when(isnull("rows_in_range"), "GONE")
        .otherwise("OUT_OF_RANGE")
    )
    return (
        get_latest_rows(sheet.select("sheet_row", *DEAL_KEY_COLUMNS, *USER_COLUMNS))
        .join(source_deals_df, list(DEAL_KEY_COLUMNS), "left")
        .where("coalesce(rows_in_range, 0) = 0")
        .select(
            *DEAL_KEY_COLUMNS,
            "sheet_row",
            reason.alias("reason"),
            has_notes().alias("has_notes"),
        )
    )
