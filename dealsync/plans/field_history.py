"""Parse the audit log's change messages into a field-level history for each entity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from dealsync.operators.sequences import with_lag, with_preceding_sum
from dealsync.operators.skew import find_hot_keys
from dealsync.plans.audit_log import normalize_calls
from dealsync.session import checkpoint

# Matches field: 'old' -> 'new'. Atomic groups commit to the first occurrence of each separator and
# prevent backtracking, so a long message that doesn't match fails fast.
_CHANGE_PATTERN = r"(?s)\A(?>(.*?): ')(?>(.*?)' -> ')(.*)'\z"
_CHANGE_FIELDS = ("field", "old_value", "new_value")

# A call's first entry is the update header, so its changes start at item 2.
_FIRST_CHANGE_ITEM = 2


def build_field_history(calls: DataFrame) -> DataFrame:
    """Return one row per logged change, with its ``change_no`` and ``link`` to the previous one.

    ``link`` is FIRST for the first change to an entity's field, CONTINUED if the old value equals
    the previous new value, REPEATED if the previous update wasn't persisted, or BROKEN if an
    unlogged change happened in between. Messages that don't match the pattern are UNPARSED.
    """
    is_parsable = col("text").rlike(_CHANGE_PATTERN)
    changes = checkpoint(
        normalize_calls(calls.where("kind = 'update'"))
        .select(
            "call_id", "run_id", "body", posexplode("elements").alias("place", "text")
        )
        .where("body != ''")
        .select(
            "call_id",
            (col("place") + _FIRST_CHANGE_ITEM).alias("item_no"),
            "run_id",
            col("body").alias("entity_id"),
            *(
                when(is_parsable, regexp_extract("text", _CHANGE_PATTERN, group)).alias(
                    name
                )
                for group, name in enumerate(_CHANGE_FIELDS, 1)
            ),
        )
    )
    parsed = changes.where("field IS NOT NULL").withColumn(
        "step", struct(*_CHANGE_FIELDS[1:])
    )
    hot_keys = find_hot_keys(parsed, ["entity_id", "field"], order="call_id")
    lagged = with_lag(parsed, hot_keys, "step", "before", then_by=["item_no"])
    numbered = with_preceding_sum(
        hot_keys.sliced(lagged), hot_keys, ["call_id", "item_no"], lit(1), "n_before"
    )
    link = (
        when(isnull("before"), "FIRST")
        .when(col("old_value") == col("before.new_value"), "CONTINUED")
        .when(col("step") == col("before"), "REPEATED")
        .otherwise("BROKEN")
    )
    linked = numbered.select(
        *changes.columns, (col("n_before") + 1).alias("change_no"), link.alias("link")
    )
    unparsed = changes.where("field IS NULL").withColumn("link", lit("UNPARSED"))
    return linked.unionByName(unparsed, allowMissingColumns=True)
