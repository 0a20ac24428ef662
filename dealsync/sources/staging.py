"""Helpers for the staging table, an append-only log of deal versions ordered by ascending id."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, nullif, posexplode, when

from dealsync.functions.text import clean, extract_digits
from dealsync.operators.spreading import repartition_if_few_files
from dealsync.schema import (
    LEGACY_COLUMNS,
    STAGING_NUMERIC_TYPES,
    SYNC_COLUMNS,
    SchemaError,
)
from dealsync.session import create_small_df

# Candidate watermark columns, in order of preference.
WATERMARK_COLUMNS = ("id_interno", "id")

# Alternative names for sync columns in the staging table, matched case-insensitively.
COLUMN_ALIASES = {"nrosucursal": ("sucursal",)}

# Default branch for staged deals when the table has no branch column.
STAGING_BRANCH = "TEST"


def find_watermark_column(staging_df: DataFrame) -> str:
    """Return the name of the watermark column, which orders the table's rows."""
    column = _find_first_column(WATERMARK_COLUMNS, staging_df.columns)
    if column is None:
        raise SchemaError(
            f"the staging table has neither {' nor '.join(WATERMARK_COLUMNS)}"
        )
    return column


def resolve_source_columns(staging_df: DataFrame) -> dict[str, str]:
    """Map each sync column to its source column in the staging table, omitting unmatched ones."""
    column_mapping = {
        name: _find_first_column(
            (name, *COLUMN_ALIASES.get(name, ())), staging_df.columns
        )
        for name in SYNC_COLUMNS
    }
    return {name: source for name, source in column_mapping.items() if source}


def build_sync_expressions(staging_df: DataFrame) -> dict[str, str]:
    """Build SQL expressions that cast each sync column to string; null if it has no source."""
    exprs = {
        name: f"`{source}`"
        for name, source in resolve_source_columns(staging_df).items()
    }
    if "prereserva" not in exprs:
        raise SchemaError("the staging table lacks the column prereserva")
    exprs.setdefault("sucursal_origen", f"'{STAGING_BRANCH}'")
    return {name: f"string({exprs.get(name, 'NULL')})" for name in SYNC_COLUMNS}


def to_sync_rows(staging_df: DataFrame, above: int | None = None) -> DataFrame:
    """Select ``id`` and the sync columns as strings, optionally only for ids above a watermark."""
    df = staging_df.selectExpr(
        f"bigint(`{find_watermark_column(staging_df)}`) AS id",
        *(
            f"{expr} AS {name}"
            for name, expr in build_sync_expressions(staging_df).items()
        ),
    )
    return df if above is None else df.where(col("id") > above)


def get_midpoint_and_max_id(staging_df: DataFrame) -> tuple[int, int]:
    """Return the midpoint of the id range and the maximum id, or zeros for an empty table."""
    id_col = find_watermark_column(staging_df)
    min_id, max_id = staging_df.agg(F.min(id_col), F.max(id_col)).first()
    return (0, 0) if min_id is None else ((min_id + max_id) // 2, max_id)


def cast_to_staging_types(df: DataFrame) -> DataFrame:
    """Cast cleaned legacy string columns to the staging table's types.

    Numeric columns keep only their digits. Empty values and values that overflow become null.
    """
    return df.withColumns(
        {
            name: (
                extract_digits(name).try_cast(STAGING_NUMERIC_TYPES[name])
                if name in STAGING_NUMERIC_TYPES
                else nullif(name, lit(""))
            )
            for name in LEGACY_COLUMNS
        }
    )


def profile_columns(staging_df: DataFrame) -> DataFrame:
    """Profile each column's completeness, cardinality and role in the sync."""
    source_to_sync = {
        source: name for name, source in resolve_source_columns(staging_df).items()
    }
    metadata_df = create_small_df(
        staging_df.sparkSession,
        (
            {"column_name": name, "pos": pos, "sync_column": source_to_sync.get(name)}
            for pos, name in enumerate(staging_df.columns)
        ),
        "column_name string, pos int, sync_column string",
    ).withColumn("is_mark", col("column_name") == find_watermark_column(staging_df))
    values = array(
        *(F.expr(f"CAST(`{name}` AS string)") for name in staging_df.columns)
    )
    counts_df = (
        repartition_if_few_files(staging_df, find_watermark_column(staging_df))
        .select(posexplode(values))
        .groupBy("pos", clean("col").alias("value"))
        .count()
        .groupBy("pos")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("value") != "", col("count"))).alias("n_filled"),
            count_if(col("value") != "").alias("n_distinct"),
        )
    )
    return (
        metadata_df.join(counts_df, "pos", "left")
        .fillna(0)
        .withColumn("column_no", col("pos") + 1)
        .select(
            "column_name",
            "column_no",
            "n_rows",
            "n_filled",
            "n_distinct",
            "sync_column",
            "is_mark",
        )
    )


def _find_first_column(candidates: Iterable[str], columns: Sequence[str]) -> str | None:
    return next(
        (c for candidate in candidates for c in columns if c.lower() == candidate), None
    )
