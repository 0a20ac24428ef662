"""Detect the header row and infer the column mapping of each legacy export.

An export is a grid: rows with ``file_name``, ``row_no`` and ``cells``. All files are processed in
the same query plans. Only each file's first rows and each column's first values are used, and they
are selected before the shuffle, so very large files don't cause task skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    max_by,
    nullif,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dealsync.functions.expressions import collection_literal, texts
from dealsync.functions.headers import (
    TOKEN_TO_COLUMN,
    normalize_header,
    match_header_token,
    resolve_column_name,
)
from dealsync.functions.patterns import PATTERNS
from dealsync.functions.text import legacy_clean
from dealsync.operators.broadcasting import fits_broadcast
from dealsync.operators.latest import keep_first_n
from dealsync.operators.skew import find_hot_keys
from dealsync.schema import LEGACY_COLUMNS

HEADER_SEARCH_ROWS = 60
PROFILE_SAMPLE_SIZE = 120

# Content scoring rule per legacy column: a pattern, the weight applied to its match rate, and the
# base score for a non-empty column.
CONTENT_RULES = {
    **dict.fromkeys(LEGACY_COLUMNS, ("text", 0.8, 0.4)),
    **dict.fromkeys(("codigounidad", "anio", "sucursal", "origen"), ("code", 1.0, 0.2)),
    **{name: ("date", 1.1, 0.1) for name in LEGACY_COLUMNS if name.startswith("fecha")},
    "prereserva": ("prereserva", 1.1, 0.2),
    "rubro": ("short", 1.1, 0.2),
    "precioventa": ("money", 1.0, 0.2),
    "cuitcliente": ("cuit", 1.1, 0.1),
    "email": ("email", 1.2, 0.1),
    "telefono": ("phone", 1.0, 0.1),
    "vin": ("vin", 1.2, 0.1),
    "patente": ("plate", 1.2, 0.1),
    "estado": ("label", 0.8, 0.2),
    "estadoavance": ("status", 1.3, 0.2),
}

# A recognized header adds the bonus to the legacy column it names and penalizes all the others.
HEADER_BONUS = 1.8
HEADER_PENALTY = 0.4
MIN_SCORE = 0.65

# Sentinel position for a legacy column with no matching source column.
UNMATCHED = -1

# Upper bound on the size of the file metadata joined to each row: two counts and 27 positions.
_FILE_METADATA_BYTES = 200

FileJoin = Callable[[DataFrame, DataFrame], DataFrame]


def prepare_grid(grid: DataFrame) -> DataFrame:
    """Clean the ``cells``; add ``is_filled``, and ``tokens`` for the cells that name a column."""
    cells = transform("cells", lambda cell: legacy_clean(cell))
    return grid.select("file_name", "row_no", cells.alias("cells")).withColumns(
        {
            "is_filled": exists("cells", lambda cell: cell != ""),
            "tokens": transform(
                "cells", lambda cell: match_header_token(cell, TOKEN_TO_COLUMN)
            ),
        }
    )


def tokenize_cells(grid: DataFrame) -> DataFrame:
    """Return each distinct cleaned ``cell`` with its token, resolved column name and count."""
    return (
        grid.select(
            explode(transform("cells", lambda cell: legacy_clean(cell))).alias("cell")
        )
        .where("cell != ''")
        .groupBy("cell")
        .agg(count("*").alias("n_cells"))
        .withColumn("token", normalize_header("cell"))
        .select(
            "cell",
            "token",
            resolve_column_name("token").alias("named_column"),
            "n_cells",
        )
    )


def detect_headers(rows: DataFrame) -> DataFrame:
    """Find each file's best header among its first rows: ``header_row_no``, ``score``, cells."""
    matched_tokens = array_compact("tokens")
    has_key = array_contains(matched_tokens, "prereserva").cast("int")
    scored = rows.select(
        "file_name",
        "row_no",
        "cells",
        (
            4 * size(array_distinct(matched_tokens))
            + size(matched_tokens)
            + 5 * has_key
        ).alias("score"),
        "is_filled",
    )
    rank_key = expr("struct(score, is_filled, ~row_no)")
    return (
        keep_first_n(scored, ["file_name"], "row_no", HEADER_SEARCH_ROWS)
        .groupBy("file_name")
        .agg(
            max_by("row_no", rank_key).alias("header_row_no"),
            F.max("score").alias("score"),
            max_by("cells", rank_key).alias("header"),
        )
    )


def promote_headers(rows: DataFrame) -> DataFrame:
    """Return each file's ``header_row_no``, ``n_rows`` and column names, sized to its widest row.

    ``source_columns`` holds the names, with placeholders for blanks and suffixes on duplicates.
    ``named_columns`` holds the legacy column that each name resolves to, if any.
    """
    sizes = rows.groupBy("file_name").agg(
        count("*").alias("n_rows"), F.max(size("cells")).alias("width")
    )

    def get_base_name(prefix: Column, position: Column) -> Column:
        cell = get("header", position)
        return when(cell != "", cell).otherwise(concat(prefix, position.cast("string")))

    def deduplicate_name(base: Column, position: Column) -> Column:
        n_duplicates = position - size(
            array_remove(F.slice("bases", lit(1), position), base)
        )
        return concat_ws(".", base, when(n_duplicates > 0, n_duplicates.cast("string")))

    base_names = transform(
        array_repeat(lit("__empty_col_"), col("width")), get_base_name
    )
    resolved_names = transform(
        "source_columns",
        lambda n: resolve_column_name(match_header_token(n, TOKEN_TO_COLUMN)),
    )
    return (
        detect_headers(rows)
        .join(sizes, "file_name")
        .withColumn("bases", base_names)
        .withColumn("source_columns", transform("bases", deduplicate_name))
        .withColumn("named_columns", resolved_names)
        .select(
            "file_name", "header_row_no", "n_rows", "source_columns", "named_columns"
        )
    )


def choose_file_join(headers: DataFrame) -> FileJoin:
    """Choose the strategy for joining per-file metadata to the rows of these files.

    Broadcast the metadata if it is small enough. Otherwise salt the join key for large files.
    """
    (n_bytes,) = headers.agg(
        F.sum(octet_length("file_name") + _FILE_METADATA_BYTES)
    ).first()
    if fits_broadcast(headers.sparkSession, n_bytes or 0):
        return lambda rows, file_metadata: rows.join(
            broadcast(file_metadata), "file_name"
        )
    return find_hot_keys(headers, ["file_name"], weight="n_rows").join


def select_body_rows(
    rows: DataFrame, file_metadata: DataFrame, join: FileJoin
) -> DataFrame:
    """Return the non-empty rows below each file's header, joined with ``file_metadata``."""
    return join(rows.where("is_filled"), file_metadata).where("row_no > header_row_no")


def explode_source_columns(headers: DataFrame) -> DataFrame:
    """Return one row per file and ``column_no``, with ``source_column`` and ``named_column``."""
    return headers.select(
        "*", posexplode("source_columns").alias("column_no", "source_column")
    ).withColumn("named_column", get("named_columns", "column_no"))


def profile_columns(rows: DataFrame, headers: DataFrame, join: FileJoin) -> DataFrame:
    """Compute each pattern's match rate, ``p_<pattern>``, on each source column's first values."""
    column_keys = ["file_name", "column_no"]
    file_metadata = headers.select("file_name", "header_row_no", "n_rows")

    def explode_values(files: DataFrame) -> DataFrame:
        cells = posexplode("cells").alias("column_no", "cell")
        body = select_body_rows(rows, files, join)
        return body.select("file_name", "row_no", cells).where("cell != ''")

    # Most files fit entirely within the sample size, so they can skip the sort.
    is_short = col("n_rows") <= PROFILE_SAMPLE_SIZE
    sample = explode_values(file_metadata.where(is_short)).unionByName(
        keep_first_n(
            explode_values(file_metadata.where(~is_short)),
            column_keys,
            "row_no",
            PROFILE_SAMPLE_SIZE,
        )
    )
    cell = col("cell")
    match_exprs = {f"p_{name}": predicate(cell) for name, predicate in PATTERNS.items()}
    match_rates = (
        sample.withColumns(match_exprs)
        .groupBy(*column_keys)
        .agg(
            count("*").cast("int").alias("n_sampled"),
            *(expr(f"count_if({name}) / count(*) AS {name}") for name in match_exprs),
        )
    )
    columns = explode_source_columns(headers).select(*column_keys, "named_column")
    return columns.join(match_rates, column_keys, "left").fillna(0)


def score_columns(profiles: DataFrame) -> DataFrame:
    """Compute each source column's ``content_scores`` and ``scores`` for the 27 legacy columns.

    Scores are rounded to nine decimals so that floating-point error can't break ties.
    """
    content_exprs = {
        target: f"IF(n_sampled > 0, {weight}D * p_{pattern} + {base}D, 0D)"
        for target, (pattern, weight, base) in CONTENT_RULES.items()
    }
    adjusted_exprs = [
        f"{score} + CASE WHEN named_column = '{target}' THEN {HEADER_BONUS}D "
        f"WHEN named_column IS NOT NULL THEN -{HEADER_PENALTY}D ELSE 0D END"
        for target, score in content_exprs.items()
    ]
    score_arrays = {"content_scores": content_exprs.values(), "scores": adjusted_exprs}
    return profiles.selectExpr(
        "file_name",
        "column_no",
        *(
            f"array({', '.join(f'rint(({score}) * 1e9) / 1e9' for score in scores)}) AS {name}"
            for name, scores in score_arrays.items()
        ),
    )


def explode_scores(scored: DataFrame) -> DataFrame:
    """Explode the result of ``score_columns`` into one row per source column and legacy column."""
    zipped_scores = arrays_zip(texts(LEGACY_COLUMNS), "content_scores", "scores")
    return scored.select(
        "file_name",
        "column_no",
        inline(zipped_scores).alias("target_column", "content_score", "score"),
    )


def match_columns(headers: DataFrame, scored: DataFrame) -> DataFrame:
    """Add the ``positions`` and ``match_scores`` of the 27 legacy columns to each file.

    Matching is greedy: in schema order, each legacy column gets the best unassigned source column
    that scores at least ``MIN_SCORE``. The fold runs over one small row per file.
    """

    def assign_best_match(assigned: Column, target: Column) -> Column:
        def build_candidate(column: Column) -> Column:
            score = get(column["scores"], target)
            position = column["column_no"]
            is_eligible = (score >= MIN_SCORE) & ~array_contains(assigned, position)
            return when(is_eligible, struct(-score, position.alias("position")))

        best_position = array_min(transform("columns", build_candidate))["position"]
        return array_append(assigned, coalesce(best_position, lit(UNMATCHED)))

    columns = scored.groupBy("file_name").agg(
        sort_array(collect_list(struct("column_no", "scores"))).alias("columns")
    )
    targets = collection_literal(list(range(len(LEGACY_COLUMNS))), "array<int>")
    scores = transform("positions", lambda p, t: get(get("columns", p)["scores"], t))
    return (
        headers.join(columns, "file_name", "left")
        .withColumn(
            "positions",
            aggregate(targets, collection_literal([], "array<int>"), assign_best_match),
        )
        .withColumn("match_scores", scores)
        .drop("columns")
    )


def explode_matches(layouts: DataFrame) -> DataFrame:
    """Explode the result of ``match_columns`` into one row per file and legacy column."""
    position = get("positions", "pos")
    return layouts.select("*", posexplode(texts(LEGACY_COLUMNS))).select(
        "file_name",
        col("col").alias("target_column"),
        nullif(position, lit(UNMATCHED)).alias("column_no"),
        get("source_columns", position).alias("source_column"),
        get("match_scores", "pos").alias("score"),
    )
