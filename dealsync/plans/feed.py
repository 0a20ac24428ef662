"""Derive a change feed from a sequence of deal versions."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    format_string,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    trim,
    try_element_at,
    when,
)

from dealsync.functions.cells import diff_cells, filter_significant_changes
from dealsync.functions.dates import parse_day_first_date
from dealsync.functions.expressions import collection_literal
from dealsync.functions.text import clean, legacy_clean
from dealsync.operators.latest import keep_latest
from dealsync.operators.numbering import number_rows
from dealsync.operators.sequences import sum_since_reset, with_lag
from dealsync.operators.skew import HotKeys, find_hot_keys
from dealsync.plans.sheet import filter_complete_keys
from dealsync.plans.sync import sync_cells
from dealsync.schema import LEGACY_COLUMNS, SYNC_COLUMNS
from dealsync.session import checkpoint
from dealsync.sources.staging import STAGING_BRANCH, build_sync_expressions

APPEND, UPDATE, NOOP = "append", "update", "noop"

# The stages that a deal normally goes through.
STAGES = ("Asignado", "Autorizado", "Facturada", "Turno Entrega", "Entregada")


def cast_key_to_string(versions: DataFrame) -> DataFrame:
    """Cast ``prereserva`` to string. Versions with no key are treated as one deal, keyed by ''."""
    return versions.withColumn("prereserva", legacy_clean(expr("string(prereserva)")))


def find_hot_deals(versions: DataFrame) -> HotKeys:
    """Find deals with too many versions for a single task, such as fleet orders."""
    return find_hot_keys(versions, ["prereserva"], order="id")


def with_cells(versions: DataFrame) -> DataFrame:
    """Add ``cells``, the legacy columns as an array of strings."""
    values = ", ".join(f"string({name})" for name in LEGACY_COLUMNS)
    return versions.withColumn("cells", expr(f"array({values})"))


def with_changes(versions: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Compare each version's ``cells`` with the deal's previous version, ordered by ``id``.

    Adds ``changes`` and ``expected_action``. ``prereserva`` must not be null.
    """
    hot_keys = find_hot_deals(versions) if hot_keys is None else hot_keys
    action = when(isnull("previous"), APPEND).when(size("changes") > 0, UPDATE)
    differences = diff_cells("previous", "cells", LEGACY_COLUMNS, legacy_clean)
    return (
        with_lag(versions, hot_keys, "cells", "previous")
        .withColumn("changes", coalesce(differences, array()))
        .withColumn("expected_action", action.otherwise(NOOP))
        .drop("previous")
    )


def compute_staging_changes(staging: DataFrame) -> DataFrame:
    """Apply ``with_changes`` to the staging table."""
    return with_changes(with_cells(cast_key_to_string(staging)))


def count_changes_by_file(history: DataFrame) -> DataFrame:
    """Count appends, updates, no-ops and changed fields per export in a consolidated history."""
    versions = with_cells(history.withColumnRenamed("seq", "id"))
    return (
        with_changes(versions)
        .groupBy("file_name")
        .agg(
            *(
                count_action(action).alias(f"{action}s")
                for action in (APPEND, UPDATE, NOOP)
            ),
            F.sum(size("changes")).alias("changed_fields"),
        )
    )


def count_action(action: str) -> Column:
    """Return an aggregate that counts the versions with the given expected action."""
    return count_if(col("expected_action") == action)


def build_change_report(staging: DataFrame) -> DataFrame:
    """Return one numbered line per changed field, grouped by deal in chronological order."""
    updates = checkpoint(
        compute_staging_changes(staging).select(
            "prereserva", "id", "cliente", "changes"
        )
    ).where("size(changes) > 0")
    first_updates = updates.groupBy("prereserva").agg(
        F.min("id").alias("id"), lit(True).alias("opens")
    )
    lines = (
        updates.join(first_updates, ["prereserva", "id"], "left")
        .withColumn("cliente", legacy_clean("cliente"))
        .select("*", posexplode("changes"))
        .withColumn("starts_group", expr("opens IS TRUE AND pos = 0"))
        .select("prereserva", "id", "cliente", "col.*", "starts_group", "pos")
    )
    return number_rows(lines, ["prereserva", "id", "pos"], "line_no").drop("pos")


def build_insert_report(staging: DataFrame) -> DataFrame:
    """Return each deal's first version with its customer and a ``MAKE MODEL (2026)`` label."""
    detail_columns = ("cliente", "marca", "marcamodelo", "anio")
    first_versions = (
        cast_key_to_string(staging)
        .groupBy("prereserva")
        .agg(
            F.min("id").alias("id"),
            min_by(struct(*detail_columns), "id").alias("first"),
        )
    )
    customer, make, model, year = (
        legacy_clean(expr(f"string(first.{n})")) for n in detail_columns
    )
    make_model = trim(concat_ws(" ", make, model))
    label = when(
        (make_model != "") & (year != ""), format_string("%s (%s)", make_model, year)
    )
    return first_versions.select(
        "prereserva",
        "id",
        customer.alias("cliente"),
        label.otherwise(concat(make_model, year)).alias("unit_label"),
    )


def stage_counts(staging: DataFrame) -> DataFrame:
    """Count versions per stage, split into new deals and repeats (updates and no-ops)."""
    return (
        compute_staging_changes(staging)
        .groupBy(legacy_clean("estadoavance").alias("estadoavance"))
        .agg(
            count("*").alias("n_total"),
            count_action(APPEND).alias("n_new"),
            (count("*") - count_action(APPEND)).alias("n_repeat"),
            count_action(UPDATE).alias("n_update"),
            count_action(NOOP).alias("n_noop"),
        )
    )


def summarize_stage_transitions(
    staging: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Count the transitions between each pair of stages and their mean duration in days."""
    step = struct(
        legacy_clean("estadoavance").alias("stage"),
        parse_day_first_date(legacy_clean("fechaproceso")).alias("day"),
    )
    steps = staging.where("prereserva IS NOT NULL").select(
        "prereserva", "id", step.alias("now")
    )
    next_stages = collection_literal(dict(pairwise(stages)), "map<string,string>")
    is_next_step = equal_null(try_element_at(next_stages, "from_stage"), "to_stage")
    return (
        with_lag(steps, find_hot_deals(steps), "now", "before")
        .where("before.stage != now.stage")
        .selectExpr(
            "prereserva",
            "before.stage AS from_stage",
            "now.stage AS to_stage",
            "datediff(now.day, before.day) AS days",
        )
        .groupBy("from_stage", "to_stage")
        .agg(
            count("*").alias("n_moves"),
            count_distinct("prereserva").alias("n_deals"),
            is_next_step.alias("is_next_step"),
            avg("days").alias("mean_days"),
        )
    )


def reconcile(staging: DataFrame, sheet: DataFrame) -> DataFrame:
    """Find each staged deal's latest version that matches the sheet and count pending updates."""
    versions = cast_key_to_string(staging.where("prereserva IS NOT NULL"))
    hot_keys = find_hot_deals(versions)
    sheet_rows = filter_complete_keys(sheet).where(
        col("sucursal_origen") == STAGING_BRANCH
    )
    stored = keep_latest(sheet_rows, ["prereserva"], "sheet_row")
    stored = stored.select("prereserva", sync_cells().alias("stored"))

    expected_cells = expr(
        f"array({', '.join(build_sync_expressions(versions).values())})"
    )
    differences = filter_significant_changes(
        diff_cells("stored", expected_cells, SYNC_COLUMNS, clean)
    )
    compared = hot_keys.join(
        with_changes(with_cells(versions), hot_keys), stored, "left"
    ).select(
        "prereserva",
        "id",
        isnull("stored").alias("is_missing"),
        (array_size(differences) == 0).alias("is_shown"),
        (col("expected_action") == UPDATE).alias("is_update"),
    )
    sync_state = (
        when(col("is_missing"), "MISSING")
        .when(isnull("reset_at"), "DIVERGED")
        .when(expr("reset_at = last_at"), "CURRENT")
        .otherwise("BEHIND")
    )
    pending = expr("int(is_update AND is_shown IS NOT TRUE)")
    totals = sum_since_reset(
        compared, hot_keys, col("is_shown"), pending, ["is_missing"]
    )
    return totals.select(
        col("prereserva").cast("bigint"),
        col("n_rows").alias("n_versions"),
        col("reset_at").alias("synced_id"),
        sync_state.alias("sync_state"),
        col("total").alias("pending_updates"),
    )
