"""Render each run's audit log as tagged text lines and pack them into blocks for storage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    try_element_at,
    when,
)

from dealsync.functions.dates import BUSINESS_TIMEZONE, format_business_time
from dealsync.functions.expressions import texts
from dealsync.operators.packing import pack_lines
from dealsync.operators.sequences import with_preceding_sum
from dealsync.operators.skew import HotKeys
from dealsync.plans import audit_log
from dealsync.session import checkpoint

# Sections in output order. All entries of a tagged section share one line; each entry of an
# untagged section gets its own line.
SECTIONS = (
    "INICIO",
    "RESUMEN",
    "INFO",
    "INSERT",
    "UPDATE",
    "CHANGE",
    "DELETE",
    "WARNING",
    "ERROR",
    "CUSTOM",
    "FIN",
)
UNTAGGED_SECTIONS = ("CHANGE", "CUSTOM")

BLOCK_CHARS = 10_000
MIN_BLOCK_CHARS = 500

_SEPARATOR = ", "

# Composite key of a line within a run; the last two columns are always 0 in tagged sections.
_LINE_KEY = ("section_no", "own_call", "own_item")


def validate_block_limit(limit: int) -> None:
    if limit < MIN_BLOCK_CHARS:
        raise ValueError(
            f"a block must hold at least {MIN_BLOCK_CHARS} characters, not {limit}"
        )


def build_run_entries(
    run_summaries: DataFrame,
    calls: DataFrame,
    hot_keys: HotKeys,
    timezone: str = BUSINESS_TIMEZONE,
) -> DataFrame:
    """Build the entries, including run boundaries, for only the runs in ``run_summaries``."""
    matching_calls = hot_keys.join(calls, run_summaries.select("run_id"), "left_semi")
    return add_run_boundary_entries(
        audit_log.entries(matching_calls), run_summaries, timezone
    )


def add_run_boundary_entries(
    entries: DataFrame, run_summaries: DataFrame, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Append a start, summary and end entry for each run in ``run_summaries``."""
    end_time = coalesce(format_business_time("ended_at", timezone), lit("N/D"))
    boundary_entries = run_summaries.select(
        "run_id",
        format_business_time("started_at", timezone).alias("INICIO"),
        col("resumen").alias("RESUMEN"),
        concat_ws(" | ", "estado", end_time).alias("FIN"),
    ).unpivot("run_id", None, "section", "entry")
    return entries.unionByName(
        boundary_entries.selectExpr("*", "0L AS call_id", "1 AS item_no")
    )


def numbered(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``entry_no``, a 1-based row number within each run and section."""
    order = ["call_id", "item_no"]
    indexed_df = with_preceding_sum(
        hot_keys.sliced(entries), hot_keys, order, lit(1), "before", ["section"]
    )
    return indexed_df.selectExpr(*entries.columns, "before + 1 AS entry_no")


def lines(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Render the output of ``add_run_boundary_entries`` as lines with a ``line_no`` per run.

    A tagged line is built as a single value regardless of its length; ``blocks`` avoids this.
    """

    def concat_entries(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        order_clause = "WITHIN GROUP (ORDER BY call_id, item_no)"
        return df.groupBy(*group_cols, *_LINE_KEY).agg(
            expr(f"listagg(nullif(entry, ''), '{_SEPARATOR}') {order_clause} AS entry"),
            F.min("call_id").alias("call_id"),
            F.min("item_no").alias("item_no"),
        )

    partial_lines = concat_entries(
        hot_keys.sliced(_assign_lines(entries, hot_keys)), hot_keys.groups
    )
    full_lines = (
        checkpoint(concat_entries(partial_lines, hot_keys.keys))
        if hot_keys
        else partial_lines
    )
    order = ["section_no", "call_id", "own_item"]
    indexed_df = with_preceding_sum(
        hot_keys.sliced(full_lines, "section_no"), hot_keys, order, lit(1), "before"
    )
    line = concat_ws("", _section_tag(), "entry")
    return indexed_df.select(
        "run_id", expr("before + 1 AS line_no"), line.alias("line")
    )


def blocks(
    entries: DataFrame, hot_keys: HotKeys, limit: int = BLOCK_CHARS
) -> DataFrame:
    """Pack the output of ``add_run_boundary_entries`` into ``detalle`` blocks.

    Blocks are numbered by ``orden_bloque``. Lines that fit in a block are kept intact; longer lines
    are split across dedicated blocks.
    """
    validate_block_limit(limit)
    keyed_entries = _assign_lines(entries, hot_keys)
    if hot_keys:
        # Splitting a hot run's lines costs two extra shuffles, which most lines can skip.
        keyed_entries = checkpoint(keyed_entries)
        is_short_untagged = (_section_tag() == "") & (length("entry") <= limit)
        unsplit_lines = keyed_entries.where(is_short_untagged).selectExpr(
            "run_id",
            *_LINE_KEY,
            "0L AS piece_no",
            "call_id",
            "entry AS line",
            "false AS alone",
        )
        chunks = _split_lines_into_chunks(
            keyed_entries.where(~is_short_untagged), hot_keys, limit
        ).unionByName(unsplit_lines)
    else:
        chunks = _split_lines_into_chunks(keyed_entries, hot_keys, limit)
    order = ["section_no", "call_id", "own_item", "piece_no"]
    packed_df = pack_lines(
        hot_keys.sliced(chunks, "section_no"), hot_keys, order, limit
    )
    return packed_df.selectExpr(
        "run_id", "CAST(block_no AS int) AS orden_bloque", "block AS detalle"
    )


def _split_lines_into_chunks(
    keyed_entries: DataFrame, hot_keys: HotKeys, limit: int
) -> DataFrame:
    """Split lines into chunks of at most ``limit`` characters without materializing full lines.

    A running sum gives each entry's offset within its line, which determines the chunks it spans.
    """
    is_non_empty = col("entry") != ""
    width = when(
        is_non_empty & (_section_tag() != ""), length("entry") + len(_SEPARATOR)
    ).otherwise(0)
    sliced_df = hot_keys.sliced(keyed_entries).withColumn("width", width)
    offsets_df = with_preceding_sum(
        sliced_df,
        hot_keys,
        ["call_id", "item_no"],
        col("width"),
        "before",
        ["section_no"],
    )

    needs_separator = is_non_empty & (col("before") > 0)
    text = when(needs_separator, concat(lit(_SEPARATOR), "entry")).otherwise(
        col("entry")
    )
    offset = length(_section_tag()) + when(
        needs_separator, col("before") - len(_SEPARATOR)
    ).otherwise(0)
    chunk_range_sql = (
        f"sequence(offset DIV {limit}, (offset + length(text) - 1) DIV {limit})"
    )
    chunk_start_sql = f"int(piece_no * {limit} - offset)"
    fragment_sql = f"substr(text, greatest({chunk_start_sql}, 0) + 1, {limit} + least({chunk_start_sql}, 0))"
    chunk_text = expr("listagg(nullif(fragment, '')) WITHIN GROUP (ORDER BY offset)")
    return (
        offsets_df.withColumns({"text": text, "offset": offset})
        .withColumn("piece_no", explode(expr(chunk_range_sql)))
        .withColumn("fragment", expr(fragment_sql))
        .groupBy("run_id", *_LINE_KEY, "piece_no")
        .agg(
            F.min("call_id").alias("call_id"),
            concat_ws("", when(col("piece_no") == 0, _section_tag()), chunk_text).alias(
                "line"
            ),
        )
        # The first chunk of a split line already fills a block, so it doesn't need the flag.
        .withColumn("alone", col("piece_no") > 0)
    )


def _assign_lines(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the ``_LINE_KEY`` columns that identify each entry's output line."""
    keyed_entries = entries.select(
        "run_id",
        "call_id",
        "item_no",
        "entry",
        array_position(texts(SECTIONS), col("section")).cast("int").alias("section_no"),
        expr(f"IF(section IN {UNTAGGED_SECTIONS}, call_id, 0) AS own_call"),
        expr(f"IF(section IN {UNTAGGED_SECTIONS}, item_no, 0) AS own_item"),
    )
    # Without hot runs, every downstream step reuses this partitioning and needs no further shuffle.
    return keyed_entries if hot_keys else keyed_entries.repartition("run_id")


def _section_tag() -> Column:
    tags = texts(
        "" if section in UNTAGGED_SECTIONS else f"[{section}] " for section in SECTIONS
    )
    return try_element_at(tags, "section_no")
