"""Expressions for schemaless payloads: ordered maps stored as arrays of (field, val) structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    element_at,
    map_from_entries,
    size,
    transform,
    try_element_at,
    when,
)

from dealsync.functions.cells import build_change_struct
from dealsync.functions.expressions import ColumnOrName, collection_literal, let
from dealsync.functions.text import strip
from dealsync.schema import PAYLOAD_TYPE


def deduplicate_payload(payload: ColumnOrName) -> Column:
    """Deduplicate entries by field, keeping the first position and last value; drop null field names."""

    def deduplicate(entries: Column) -> Column:
        fields = array_distinct(entries["field"])
        last_entries = transform(
            fields,
            lambda name: element_at(
                F.filter(entries, lambda e: e["field"] == name), -1
            ),
        )
        return when(size(fields) == size(entries), entries).otherwise(last_entries)

    named_entries = F.filter(payload, lambda entry: entry["field"].isNotNull())
    return let(
        coalesce(named_entries, collection_literal([], PAYLOAD_TYPE)), deduplicate
    )


def strip_payload_values(payload: ColumnOrName) -> Column:
    """Trim whitespace from each value and replace null values with empty strings."""
    return transform(payload, lambda entry: entry.withField("val", strip(entry["val"])))


def diff_payloads(stored: ColumnOrName, incoming: ColumnOrName) -> Column:
    """Return the changes ``incoming`` makes to ``stored``, ignoring fields absent from ``incoming``."""

    def build_changes(stored_map: Column) -> Column:
        return transform(
            incoming,
            lambda e: build_change_struct(
                e["field"], strip(try_element_at(stored_map, e["field"])), e["val"]
            ),
        )

    return F.filter(
        let(map_from_entries(stored), build_changes),
        lambda change: change["old_value"] != change["new_value"],
    )


def merge_payloads(stored: Column, incoming: Column) -> Column:
    """Merge two payloads, with ``incoming`` taking precedence for fields present in both."""
    stored_only = F.filter(
        stored, lambda entry: ~array_contains(incoming["field"], entry["field"])
    )
    return concat(stored_only, incoming)
