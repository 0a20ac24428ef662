"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    lit,
    regexp_like,
    size,
    transform,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def texts(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return collection_literal(list(values), "array<string>")


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it across branches."""
    return get(transform(array(value), body), 0)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan, doubling the stride each step."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))
        return when(stride < size(sums), next_sums).otherwise(sums)

    strides = collection_literal([1 << bit for bit in range(31)], "array<int>")
    return aggregate(strides, numbers.cast("array<bigint>"), scan_step)
