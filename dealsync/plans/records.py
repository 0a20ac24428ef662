"""Upsert generic records with varying fields into a state table with one payload per entity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    size,
    sort_array,
    upper,
    when,
)

from dealsync.functions.cells import format_changes
from dealsync.functions.payloads import (
    deduplicate_payload,
    merge_payloads,
    diff_payloads,
    strip_payload_values,
)
from dealsync.functions.text import strip
from dealsync.operators.latest import keep_latest
from dealsync.operators.skew import skew_join
from dealsync.plans.sync import INSERT, NOOP, UPDATE

# The action for a stored entity with no incoming record.
KEPT = "KEPT"


def tidy_records(records: DataFrame) -> DataFrame:
    """Trim ids, branches and values, uppercase branches and deduplicate payload fields."""
    return records.withColumns(
        {
            "entity_id": strip("entity_id"),
            "sucursal_origen": upper(strip("sucursal_origen")),
            "payload": strip_payload_values(deduplicate_payload("payload")),
        }
    )


def plan_records(records: DataFrame, state: DataFrame) -> DataFrame:
    """Compare every record with the stored state, never with other records.

    Returns ``record_no``, ``entity_id``, ``sync_action`` and the ``changes`` as strings.
    ``payload`` is the entity's payload after applying the record, or null for a no-op.
    """
    stored = state.select("entity_id", deduplicate_payload("payload").alias("stored"))
    changes = when(isnull("stored"), array()).otherwise(
        format_changes(diff_payloads("stored", "payload"))
    )

    def choose_by_action(on_insert: object, on_update: object) -> Column:
        return when(isnull("stored"), on_insert).when(size("changes") > 0, on_update)

    payload = col("payload")
    return (
        skew_join(records, stored, ["entity_id"], "left")
        .withColumn("changes", changes)
        .select(
            "record_no",
            "entity_id",
            choose_by_action(INSERT, UPDATE).otherwise(NOOP).alias("sync_action"),
            "changes",
            choose_by_action(payload, merge_payloads(col("stored"), payload)).alias(
                "payload"
            ),
        )
    )


def get_latest_planned_records(plan: DataFrame) -> DataFrame:
    """Return the latest planned record for each entity, which is the only one applied."""
    return keep_latest(plan, ["entity_id"], "record_no")


def with_sync_actions(state: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each entity's ``sync_action`` to the synced state and sort its payload fields."""
    actions = get_latest_planned_records(
        plan.select("entity_id", "record_no", "sync_action")
    )
    return state.join(actions, "entity_id", "left").select(
        "entity_id",
        coalesce("sync_action", lit(KEPT)).alias("sync_action"),
        sort_array(deduplicate_payload("payload")).alias("payload"),
    )
