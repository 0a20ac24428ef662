"""Test helpers for building inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsync.schema import INPUT_SCHEMAS


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Missing columns are filled with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


@cache
def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def read_json_lines(directory):
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates.

    Each input may be a DataFrame or a list of tuples or dicts.
    """
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(map(repr, rows))[:2]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not (extra or missing), f"surplus {extra!s:.1500}\nmissing {missing!s:.1500}"


def assert_matches_sql(result, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result, rows)
