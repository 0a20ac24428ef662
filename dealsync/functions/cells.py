"""Display formatting and change detection for sheet cells."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    isnotnull,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from dealsync.functions.amounts import is_plainly_same_amount, whole_amount
from dealsync.functions.dates import canonical_date, display_date
from dealsync.functions.expressions import ColumnOrName, collection_literal, let, texts
from dealsync.functions.text import clean, is_padded_form, without_leading_zeros
from dealsync.schema import DATE_COLUMNS, DEAL_KEY_COLUMNS, SYNC_COLUMNS

CellRule = Callable[[Column], Column]

DISPLAY_RULES: Mapping[str, CellRule] = {
    "precioventa": whole_amount,
    **dict.fromkeys(DATE_COLUMNS, display_date),
}

# Spreadsheets reformat amounts, dates and codes, which must not be detected as a change.
COMPARISON_RULES: Mapping[str, CellRule] = {
    **dict.fromkeys(("precioventa", "anio"), whole_amount),
    **dict.fromkeys(DATE_COLUMNS, canonical_date),
    **dict.fromkeys(
        ("codigounidad", "nrosucursal", "marcamodelo"), without_leading_zeros
    ),
}

# Fast path for each comparison rule: takes a raw sheet cell and a raw source cell, and is true only
# if the rule considers them equal. The sheet reformats nearly every date, price and code this way.
_FAST_EQUALITY_CHECKS: Mapping[CellRule, Callable[[Column, Column], Column]] = {
    whole_amount: is_plainly_same_amount,
    canonical_date: lambda sheet_value, source_value: sheet_value
    == display_date(source_value),
    without_leading_zeros: is_padded_form,
}


def build_cleaning_exprs(
    columns: Iterable[str], rules: Mapping[str, CellRule] | None = None
) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that cleans each column and then applies its rule, if any."""
    rules = rules or {}
    return {
        name: rules[name](clean(name)) if name in rules else clean(name)
        for name in columns
    }


def has_complete_key() -> Column:
    """Check that both columns of an already cleaned deal key are non-empty."""
    return expr(" AND ".join(f"{name} != ''" for name in DEAL_KEY_COLUMNS))


def entity_key() -> Column:
    """Concatenate an already cleaned deal key into one string for audit logs and reports."""
    return concat_ws("|", *DEAL_KEY_COLUMNS)


def deal_id(key_columns: Sequence[ColumnOrName] = DEAL_KEY_COLUMNS) -> Column:
    """Encode an already cleaned deal key as a string that is unique even if the key contains ``|``."""
    return concat_ws("|", *key_columns, octet_length(key_columns[0]).cast("string"))


def raw_deal_id() -> Column:
    """Compute ``deal_id`` from raw key columns, leaving the columns themselves uncleaned."""
    return deal_id([clean(name) for name in DEAL_KEY_COLUMNS])


def diff_cells(
    old: str, new: ColumnOrName, field_names: Sequence[str], clean_fn: CellRule
) -> Column:
    """Diff two arrays of raw cells, returning (field, old_value, new_value) where cleaned values differ.

    Most cells are identical between versions and skip cleaning. Returns null if ``old`` is null.
    """

    def compare(new_cells: Column) -> Column:
        def differs(index: Column) -> Column:
            before, after = (
                coalesce(get(cells, index), lit("")) for cells in (old, new_cells)
            )
            return before != after

        def build_change(index: Column) -> Column:
            field, before, after = (
                get(cells, index) for cells in (texts(field_names), old, new_cells)
            )
            return build_change_struct(field, clean_fn(before), clean_fn(after))

        candidate_indices = F.filter(
            collection_literal(list(range(len(field_names))), "array<int>"), differs
        )
        changes = transform(candidate_indices, build_change)
        return F.filter(
            changes, lambda change: change["old_value"] != change["new_value"]
        )

    return when(isnotnull(old), let(new, compare))


def filter_significant_changes(changes: ColumnOrName) -> Column:
    """Drop formatting-only changes from the ``diff_cells`` output for the sync columns."""

    def is_significant(change: Column) -> Column:
        normalized_values = transform(
            array(change["old_value"], change["new_value"]),
            lambda value: _apply_field_rule(COMPARISON_RULES, change["field"], value),
        )
        return size(array_distinct(normalized_values)) > 1

    return F.filter(changes, is_significant)


def is_in_sync(stored_column: str) -> Column:
    """Check that a row's sync columns produce no ``sync_changes`` against the array ``stored_column``.

    Spark can use codegen for this predicate, whereas the lambdas that list changes are interpreted.
    """

    def is_unchanged(index: int, name: str) -> Column:
        old = expr(f"coalesce(get({stored_column}, {index}), '')")
        new = expr(f"coalesce({name}, '')")
        if rule := COMPARISON_RULES.get(name):
            is_fast_match = (old == new) | _FAST_EQUALITY_CHECKS[rule](old, new)
            return is_fast_match | (rule(clean(old)) == rule(clean(new)))
        return (old == new) | (clean(old) == clean(new))

    columns_by_cost = sorted(
        enumerate(SYNC_COLUMNS), key=lambda item: item[1] in COMPARISON_RULES
    )
    return reduce(and_, (is_unchanged(*item) for item in columns_by_cost))


def sync_changes(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the changes a source row makes to a sheet row, with new values in display format."""
    return transform(
        filter_significant_changes(diff_cells(old, new, SYNC_COLUMNS, clean)),
        lambda change: change.withField(
            "new_value",
            _apply_field_rule(DISPLAY_RULES, change["field"], change["new_value"]),
        ),
    )


def build_change_struct(field: Column, old: Column, new: Column) -> Column:
    """Build the (field, old_value, new_value) struct for one changed field."""
    return struct(field.alias("field"), old.alias("old_value"), new.alias("new_value"))


def format_changes(changes: ColumnOrName) -> Column:
    """Format each change as ``field: 'old' -> 'new'``."""
    return transform(
        changes,
        lambda c: concat(
            c["field"],
            lit(": '"),
            c["old_value"],
            lit("' -> '"),
            c["new_value"],
            lit("'"),
        ),
    )


def _apply_field_rule(
    rules: Mapping[str, CellRule], field: Column, value: Column
) -> Column:
    result = value
    for rule in dict.fromkeys(rules.values()):
        fields = [name for name in rules if rules[name] is rule]
        result = when(field.isin(fields), rule(value)).otherwise(result)
    return result
