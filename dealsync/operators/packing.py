"""Greedy packing of ordered lines into blocks of bounded length.

A block boundary depends on every preceding line, so the slices of a hot key can't be packed
independently. However, the only state a slice inherits is the remaining capacity of the open block.
Each slice therefore uses line lengths alone to precompute its end state for every possible starting
capacity. Chaining these small transition tables gives each slice its actual start state, after
which all slices are packed in parallel.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, length, lit, row_number, when

from dealsync.operators.skew import SLICE_COLUMN, HotKeys
from dealsync.session import checkpoint

_BLOCKS_PER_BATCH = 1_000


def pack_lines(
    sliced_df: DataFrame, hot_keys: HotKeys, order: Sequence[str], limit: int
) -> DataFrame:
    """Concatenate each key's lines into newline-delimited blocks of at most ``limit`` characters.

    ``sliced_df`` must come from ``hot_keys.sliced`` and have a single bigint key, a non-empty
    ``line`` of at most ``limit`` characters, and an ``alone`` flag for lines that need their own
    block. Returns the key, a 1-based ``block_no``, and ``block``.
    """
    (key,) = hot_keys.keys
    # Every line's size includes a newline, even the first in a block, so capacity is limit + 1.
    capacity = limit + 1
    sized_df = sliced_df.withColumn(
        "size", when(col("alone"), capacity).otherwise(length("line") + 1)
    )
    if hot_keys:
        sized_df = checkpoint(sized_df)
        initialized_df = sized_df.join(
            _compute_slice_start_states(sized_df, hot_keys, order, capacity),
            list(hot_keys.groups),
            "left",
        )
        initialized_df = initialized_df.fillna(0, ["blocks", "room"])
    else:
        initialized_df = sized_df.withColumns(
            dict.fromkeys((SLICE_COLUMN, "blocks", "room"), lit(0))
        )

    # A window enforces the partitioning; Spark may optimize away a plain repartition after a join.
    line_no = row_number().over(Window.partitionBy(*hot_keys.groups).orderBy(*order))
    partial_blocks = (
        initialized_df.select(
            key,
            SLICE_COLUMN,
            line_no.alias("line_no"),
            "blocks",
            "room",
            "size",
            "line",
        )
        .mapInArrow(
            lambda batches: _pack_batches(batches, capacity),
            "key bigint, slice bigint, block_no bigint, block string",
        )
        .withColumnRenamed("key", key)
    )
    if not hot_keys:
        return partial_blocks.drop("slice")
    return partial_blocks.groupBy(key, "block_no").agg(
        expr(r"listagg(block, '\n') WITHIN GROUP (ORDER BY slice)").alias("block")
    )


def _compute_slice_start_states(
    sized_df: DataFrame, hot_keys: HotKeys, order: Sequence[str], capacity: int
) -> DataFrame:
    """Return the block count and the open block's remaining capacity as each hot slice starts."""
    (key,) = hot_keys.keys
    sort_keys = [(name, "ascending") for name in order]

    def build_transitions(lines: pa.Table) -> pa.Table:
        end_states = _compute_slice_end_states(
            lines.sort_by(sort_keys)["size"].to_numpy(), capacity
        )
        columns = {name: [values] for name, values in end_states.items()}
        return pa.table(
            {key: lines[key][:1], SLICE_COLUMN: lines[SLICE_COLUMN][:1], **columns}
        )

    def chain_transitions(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by(SLICE_COLUMN)
        block_counts, remaining = [0], [0]
        for required, blocks_opened, end_remaining in zip(
            slices["needs"], slices["opened"], slices["left"]
        ):
            state_idx = (
                np.searchsorted(required.values, remaining[-1], side="right") - 1
            )
            new_blocks = blocks_opened[state_idx].as_py()
            block_counts.append(block_counts[-1] + new_blocks)
            remaining.append(
                end_remaining[state_idx].as_py()
                if new_blocks
                else remaining[-1] - required[state_idx].as_py()
            )
        start_states = {"blocks": block_counts[:-1], "room": remaining[:-1]}
        return pa.table(
            {key: slices[key], SLICE_COLUMN: slices[SLICE_COLUMN], **start_states}
        )

    key_schema = f"{key} bigint, {SLICE_COLUMN} int"
    return (
        sized_df.where(hot_keys.is_hot)
        .select(*hot_keys.groups, *order, "size")
        .groupBy(*hot_keys.groups)
        .applyInArrow(
            build_transitions,
            f"{key_schema}, needs array<bigint>, opened array<bigint>, left array<bigint>",
        )
        .groupBy(key)
        .applyInArrow(chain_transitions, f"{key_schema}, blocks bigint, room bigint")
    )


def _compute_slice_end_states(
    sizes: np.ndarray, capacity: int
) -> dict[str, np.ndarray]:
    """Compute a slice's end state for each number of leading lines that could fit the open block.

    ``needs`` is the capacity those lines require, ``opened`` is the number of new blocks the other
    lines open, and ``left`` is the remaining capacity of the last new block.
    """
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    next_block_start = np.searchsorted(offsets, offsets + capacity, side="right") - 1
    block_start = np.arange(next_block_start[0] + 1)
    required = offsets[block_start]
    blocks_opened = np.zeros_like(block_start)
    remaining = np.zeros_like(block_start)
    while (unfinished := block_start < len(sizes)).any():
        blocks_opened += unfinished
        remaining = np.where(
            unfinished, capacity - (offsets[-1] - offsets[block_start]), remaining
        )
        block_start = next_block_start[block_start]
    return {"needs": required, "opened": blocks_opened, "left": remaining}


def _pack_batches(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines and yield batches with one partial block per key, slice and block."""

    def assign_blocks() -> Iterator[tuple[tuple[int, int, int], str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (
            key,
            slice_no,
            line_no,
            initial_block_no,
            initial_remaining,
            size,
            line,
        ) in rows:
            if line_no == 1:
                block_no = initial_block_no
                remaining = initial_remaining
            if size > remaining:
                block_no, remaining = block_no + 1, capacity
            remaining -= size
            yield (key, slice_no, block_no), line

    partial_blocks = (
        (*block_key, "\n".join(line for _, line in lines))
        for block_key, lines in groupby(assign_blocks(), lambda item: item[0])
    )
    for output_rows in batched(partial_blocks, _BLOCKS_PER_BATCH):
        columns = [pa.array(values) for values in zip(*output_rows)]
        yield pa.record_batch(columns, names=["key", "slice", "block_no", "block"])
