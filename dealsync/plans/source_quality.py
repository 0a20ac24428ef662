"""Exact reports on what the branches deliver."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from dealsync.functions.cells import build_cleaning_exprs, has_complete_key
from dealsync.functions.dates import is_impossible_date
from dealsync.functions.patterns import PATTERNS
from dealsync.functions.text import clean
from dealsync.schema import DATE_COLUMNS, DEAL_KEY_COLUMNS
from dealsync.session import create_small_df
from dealsync.sources.branches import BranchSource

# The pattern that each checked column's values should have.
EXPECTED_PATTERNS = {
    "prereserva": "prereserva",
    "rubro": "short",
    "precioventa": "money",
    "cuitcuil": "cuit",
    "email": "email",
    "telefono": "phone",
    "codigounidad": "code",
    "anio": "code",
    "vin": "vin",
    "patente": "plate",
}


def count_rows_by_source(rows: DataFrame, sources: Sequence[BranchSource]) -> DataFrame:
    """Per source and its server: the extract's rows, split into keyless, deals and duplicates."""
    catalog = create_small_df(
        rows.sparkSession,
        map(asdict, sources),
        "source_db string, sucursal_origen string, host_group int",
    )
    counts = (
        rows.withColumns(build_cleaning_exprs(DEAL_KEY_COLUMNS))
        .groupBy("source_db", *DEAL_KEY_COLUMNS)
        .count()
        .groupBy("source_db")
        .agg(
            F.sum("count").alias("extracted"),
            F.sum(when(~has_complete_key(), col("count"))).alias("keyless"),
            count_if(has_complete_key()).alias("deals"),
        )
    )
    host = Window.partitionBy("host_group")
    branches = sort_array(collect_list("sucursal_origen").over(host))
    return (
        catalog.join(counts, "source_db", "left")
        .fillna(0)
        .withColumns(
            {
                "duplicates": expr("extracted - keyless - deals"),
                "host_branches": array_join(branches, ","),
                "host_extracted": F.sum("extracted").over(host),
            }
        )
    )


def find_invalid_dates(rows: DataFrame) -> DataFrame:
    """Each eight-digit value that is no date, once per column, with how often it occurs."""
    # Dates repeat heavily, so the rows are counted first and only the distinct values examined.
    bad_value = when(is_impossible_date(clean("raw")), clean("raw"))
    return (
        rows.unpivot("arrival_no", list(DATE_COLUMNS), "column_name", "raw")
        .groupBy("column_name", "raw")
        .agg(count("*").alias("n_rows"), F.min("arrival_no").alias("first_arrival_no"))
        # Written as a filter, the examination would be pushed back below the count.
        .withColumn("bad_value", explode(array_compact(array(bad_value))))
        .groupBy("column_name", "bad_value")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_arrival_no").alias("first_arrival_no"),
        )
    )


def count_pattern_matches(rows: DataFrame) -> DataFrame:
    """Per database and checked column: the cells that are empty, as expected, or something else."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            expr(f"count_if({name} = '') AS n_empty"),
            count_if(PATTERNS[pattern](col(name))).alias("n_match"),
        )
        for name, pattern in EXPECTED_PATTERNS.items()
    ]
    return (
        rows.withColumns(build_cleaning_exprs(EXPECTED_PATTERNS))
        .groupBy("source_db")
        .agg(count("*").alias("n_rows"), array(*counts).alias("counts"))
        .selectExpr("source_db", "n_rows", "inline(counts)")
        .withColumn("n_other", expr("n_rows - n_empty - n_match"))
        .withColumn(
            "match_share", expr("coalesce(try_divide(n_match, n_rows - n_empty), 0)")
        )
        .drop("n_rows")
    )
