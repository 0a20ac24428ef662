"""Map export rows to the legacy schema and report rejected rows and unmapped columns."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from dealsync.functions.expressions import texts
from dealsync.plans import export_layout as layout
from dealsync.schema import LEGACY_COLUMNS
from dealsync.session import checkpoint

ACCEPTED = "accepted"
REPEATED_HEADER = "encabezado_repetido_en_filas"
NO_DEAL_NUMBER = "sin_prereserva_o_fila_vacia"

# Detects a header repeated on a later page by counting column names in their expected positions or,
# for shifted headers, in any position. Each case has a minimum count and share of non-empty cells.
_IS_HEADER_CONDITION = (
    "n_aligned >= 6 AND 100 * n_aligned >= 45 * n_filled "
    "OR n_names >= 8 AND 100 * n_names >= 55 * n_filled"
)

_WARNING_FIELDS = {
    "target_column": "string",
    "ignored_column": "string",
    "used_column": "string",
    "n_rows": "bigint",
}


class ExportPipeline:
    """Convert raw grids to legacy rows, checkpointing the results shared by several steps."""

    def __init__(self, grid: DataFrame) -> None:
        self.rows = checkpoint(layout.prepare_grid(grid))
        self.headers = checkpoint(layout.promote_headers(self.rows))
        self.join_by_file = layout.choose_file_join(self.headers)

    def body(self) -> DataFrame:
        """Return the non-empty rows below each header."""
        file_metadata = self.headers.select("file_name", "header_row_no")
        return layout.select_body_rows(self.rows, file_metadata, self.join_by_file)

    def profiles(self) -> DataFrame:
        """Return the pattern match rates of each source column."""
        return layout.profile_columns(self.rows, self.headers, self.join_by_file)

    @cached_property
    def layouts(self) -> DataFrame:
        """Each file's header and the source position of each legacy column."""
        return checkpoint(
            layout.match_columns(self.headers, layout.score_columns(self.profiles()))
        )

    def triage(self) -> DataFrame:
        """Classify each body row, returning its 27 ``values``, ``verdict`` and cell counts."""
        file_metadata = self.layouts.select("file_name", "header_row_no", "positions")
        values = transform("positions", lambda p: coalesce(get("cells", p), lit("")))
        tokens = transform("positions", lambda p: get("tokens", p))
        header_tokens = F.filter("tokens", lambda token: token.isin(*LEGACY_COLUMNS))
        aligned_tokens = F.filter(
            "tokens", lambda token, i: token == get(texts(LEGACY_COLUMNS), i)
        )
        verdict = (
            when(expr(_IS_HEADER_CONDITION), REPEATED_HEADER)
            .when(
                get("values", LEGACY_COLUMNS.index("prereserva")) == "", NO_DEAL_NUMBER
            )
            .otherwise(ACCEPTED)
        )
        return (
            layout.select_body_rows(self.rows, file_metadata, self.join_by_file)
            .select(
                "file_name", "row_no", values.alias("values"), tokens.alias("tokens")
            )
            .select(
                "file_name",
                "row_no",
                "values",
                size(array_remove("values", "")).alias("n_filled"),
                size(header_tokens).alias("n_names"),
                size(aligned_tokens).alias("n_aligned"),
            )
            .withColumn("verdict", verdict)
        )


def legacy_select_exprs() -> list[str]:
    """Return select expressions that expand the ``values`` array into the legacy columns."""
    return [f"`values`[{i}] AS {name}" for i, name in enumerate(LEGACY_COLUMNS)]


def select_accepted_rows(classified: DataFrame, *leading_columns: str) -> DataFrame:
    """Return the accepted rows in the legacy schema, with any ``leading_columns`` first."""
    return classified.where(col("verdict") == ACCEPTED).selectExpr(
        *leading_columns, "file_name", "row_no", *legacy_select_exprs()
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Return the rejected rows in the legacy schema, with their source file and reject reason."""
    return classified.where(col("verdict") != ACCEPTED).selectExpr(
        "file_name AS source_file",
        "row_no",
        "verdict AS reject_reason",
        *legacy_select_exprs(),
    )


def with_row_counts(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Add each file's body row counts, in total and by verdict."""
    count_columns = {
        "rows_out": ACCEPTED,
        "rows_no_key": NO_DEAL_NUMBER,
        "rows_repeated_header": REPEATED_HEADER,
    }
    counts = classified.groupBy("file_name").agg(
        count("*").alias("rows_in"),
        *(
            count_if(col("verdict") == v).alias(name)
            for name, v in count_columns.items()
        ),
    )
    return files.join(counts, "file_name", "left").fillna(
        0, ["rows_in", *count_columns]
    )


def build_file_reports(
    files: DataFrame, layouts: DataFrame, classified: DataFrame
) -> DataFrame:
    """Report each file's row counts, ``source_columns``, ``column_mapping`` and ``warnings``."""
    all_unmatched = array_repeat(lit(layout.UNMATCHED), len(LEGACY_COLUMNS))
    file_counts = with_row_counts(files, classified)
    mapping = transform(
        "positions", lambda p: coalesce(get("source_columns", p), lit(""))
    )
    return (
        file_counts.join(layouts, "file_name", "left")
        .withColumns(
            {
                "source_columns": coalesce("source_columns", texts([])),
                "named_columns": coalesce("named_columns", texts([])),
                "positions": coalesce("positions", all_unmatched),
            }
        )
        .select(
            *file_counts.columns,
            "source_columns",
            mapping.alias("column_mapping"),
            _build_warnings().alias("warnings"),
        )
    )


def explode_warnings(reports: DataFrame) -> DataFrame:
    """Explode the warnings of ``build_file_reports``, with a 1-based ``warning_no`` per file."""
    warnings = reports.select("file_name", posexplode_outer("warnings")).where(
        "pos IS NOT NULL"
    )
    return warnings.selectExpr("file_name", "pos + 1 AS warning_no", "col.*")


def _build_warnings() -> Column:
    """Build warnings for unmatched columns, ignored duplicate columns and repeated header rows."""
    targets = texts(LEGACY_COLUMNS)

    def check_unmatched(target: Column, position: Column) -> Column:
        return when(
            position == layout.UNMATCHED,
            _warning_struct("UNMATCHED", target_column=target),
        )

    def check_duplicate(target: Column, position: Column) -> Column:
        used_position = try_element_at(
            "positions", array_position(targets, target).cast("int")
        )
        warning = _warning_struct(
            "DUPLICATE",
            target_column=target,
            ignored_column=get("source_columns", position),
            used_column=get("source_columns", used_position),
        )
        return when(
            (used_position != layout.UNMATCHED) & (used_position != position), warning
        )

    n_repeats = col("rows_repeated_header")
    return array_compact(
        concat(
            zip_with(targets, "positions", check_unmatched),
            transform("named_columns", check_duplicate),
            array(
                when(
                    n_repeats > 0, _warning_struct("REPEATED_HEADER", n_rows=n_repeats)
                )
            ),
        )
    )


def _warning_struct(kind: str, **fields: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        *(
            fields.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in _WARNING_FIELDS.items()
        ),
    )
