"""Connect the members of each group by a pairwise predicate, without materializing the pairs.

A task receives a tile of members, compares only those not yet connected, and returns one edge per
member. A group that fits in a tile takes a single pass. A larger group is hash-partitioned into
blocks, with the same few hub members replicated to each; in a group of near-duplicates, almost all
members connect through the hubs. Only members outside this main component are then compared with
every block. The work is therefore linear for a group of duplicates, and for any group the connected
components are the same as those of an all-pairs comparison.

If the members outside the main component fill several blocks, as pages sharing a template do, the
work would be quadratic. Such a group can be regrouped instead, by a function that never separates a
matching pair.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dealsync.llm.buffers import flag_run_starts
from dealsync.llm.frames import prepare_lookup, checkpoint_and_release_shuffle

# Takes a tile's payloads and returns a function that flags which candidates match a given member.
PairPredicate = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Maps ids and payloads to (``group``, ``id``) rows such that every matching pair shares a group.
RegroupFn = Callable[[DataFrame], DataFrame]

_BLOCK_BYTES = 1 << 20
_NUM_HUBS = 8


def find_candidate_edges(
    members: DataFrame, test: PairPredicate, block_members: int
) -> DataFrame:
    """Return candidate edges that connect at least the ids that ``find_spanning_edges`` does.

    This is a single-pass prefilter for a stricter predicate. A multi-block group is connected
    without any comparisons, because the stricter predicate would have to split it again anyway.
    """
    members = checkpoint_and_release_shuffle(members.select("group", "id", "payload"))
    large_groups = _find_large_groups(members, _load(block_members))
    tiles = members.join(large_groups, "group", "anti").withColumns(
        {"known": col("id"), "side": lit(0), "hub": lit(False), "tile": lit(0)}
    )
    star_edges = (
        members.join(large_groups, "group").where("id != least").select("id", "least")
    )
    return (
        _label_tiles(tiles, test)
        .select("id", "label")
        .union(star_edges)
        .toDF("a", "b")
        .distinct()
    )


def find_spanning_edges(
    members: DataFrame,
    test: PairPredicate,
    block_members: int,
    regroup: RegroupFn | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all matching pairs within groups.

    ``members`` has integer columns ``group`` and ``id`` and a binary column ``payload``. A block
    holds about ``block_members`` members, or fewer if their payloads are large. A member whose
    ``id`` equals its ``group`` is one of that group's hubs.
    """
    members = checkpoint_and_release_shuffle(members.select("group", "id", "payload"))
    member_bytes = _load(block_members)
    large_groups = _find_large_groups(members, member_bytes)

    is_sampled = pmod(xxhash64("id", "group"), "n_members") < _NUM_HUBS
    is_hub = isnotnull("n_blocks") & (is_sampled | (col("id") == col("group")))
    block_id = zeroifnull(pmod(xxhash64("id"), "n_blocks"))
    all_block_ids = sequence(lit(0), col("n_blocks") - 1)
    tile_ids = when(is_hub, all_block_ids).otherwise(array(block_id))
    flagged_members = members.join(large_groups, "group", "left").withColumns(
        {"known": col("id"), "side": lit(0), "hub": is_hub}
    )
    labels = checkpoint_and_release_shuffle(
        _label_tiles(flagged_members.withColumn("tile", explode(tile_ids)), test)
    )
    edges = labels.select("id", "label")
    if not large_groups.isEmpty():
        large_group_members = members.join(large_groups, "group", "semi").withColumn(
            "load", member_bytes
        )
        large_group_members = _label_main_component(
            large_group_members, labels.join(large_groups, "group", "semi")
        )
        if (
            regroup
            and not (
                members_to_regroup := large_group_members.where("n_loose > 1")
            ).isEmpty()
        ):
            payloads = checkpoint_and_release_shuffle(
                members_to_regroup.groupBy("id").agg(
                    any_value("payload").alias("payload")
                )
            )
            regrouped = regroup(payloads).join(payloads, "id")
            edges = edges.union(find_spanning_edges(regrouped, test, block_members))
            large_group_members = large_group_members.where("n_loose = 1")
        edges = edges.union(
            _label_tiles(_build_cross_block_tiles(large_group_members), test).select(
                "id", "label"
            )
        )
    return edges.toDF("a", "b").distinct()


def _load(block_members: int) -> Column:
    """Return the number of bytes a member counts for when sizing blocks."""
    return greatest(length("payload"), lit(_BLOCK_BYTES // block_members))


def _find_large_groups(members: DataFrame, member_bytes: Column) -> DataFrame:
    """Return multi-block groups with their ``n_members``, ``n_blocks`` and min id (``least``)."""
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n_members"),
        _count_blocks(member_bytes).alias("n_blocks"),
        F.min("id").alias("least"),
    )
    return prepare_lookup(group_sizes.where("n_blocks > 1"))


def _count_blocks(member_bytes: Column) -> Column:
    """Count the blocks for members with a non-null size, keeping a few per block even if huge."""
    blocks_by_size = ceil(F.sum(member_bytes) / _BLOCK_BYTES)
    return least(blocks_by_size, ceil(count(member_bytes) / _NUM_HUBS))


def _label_main_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``label`` on members of each group's main component, and drop fully connected groups.

    ``n_bulk`` and ``n_loose`` count the group's blocks inside and outside the main component.
    """
    label_counts = labels.groupBy("group", "label").count()
    main_labels = label_counts.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    main_component = (
        labels.join(prepare_lookup(main_labels), ["group", "label"])
        .select("group", explode(array("id", "label")).alias("id"), "label")
        .distinct()
    )
    members = checkpoint_and_release_shuffle(
        members.join(main_component, ["group", "id"], "left")
    )
    in_main = col("label").isNotNull()
    block_counts = members.groupBy("group").agg(
        _count_blocks(when(~in_main, col("load"))).alias("n_loose"),
        _count_blocks(when(in_main, col("load"))).alias("n_bulk"),
    )
    return members.join(prepare_lookup(block_counts.where("n_loose > 0")), "group")


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside the main component with the rest of its group."""
    in_main = col("label").isNotNull()
    n_loose, n_bulk, side, other = map(col, ("n_loose", "n_bulk", "side", "other"))
    id_hash = xxhash64("id")
    block_id = when(in_main, n_loose + pmod(id_hash, n_bulk)).otherwise(
        pmod(id_hash, n_loose)
    )
    n_paired_blocks = when(in_main, n_loose).otherwise(n_loose + n_bulk)
    return (
        members.withColumns({"known": coalesce("label", "id"), "hub": lit(False)})
        .withColumn("side", block_id)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn(
            "tile", least(side, other) * (n_loose + n_bulk) + greatest(side, other)
        )
    )


def _label_tiles(dealt: DataFrame, test: PairPredicate) -> DataFrame:
    """Label each member connected to an earlier one in its tile with its component's first member.

    Members are identified by ``known``, the id they are already known to be connected to.
    """
    return (
        dealt.select("group", "tile", "side", "hub", "id", "known", "payload")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "side", desc("hub"), "id")
        .mapInArrow(partial(_label_components, test), "group long, id long, label long")
    )


def _label_components(
    test: PairPredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in _iter_complete_tiles(batches):
        group, side, known = (
            batch[name].to_numpy() for name in ("group", "side", "known")
        )
        label = known.copy()
        for tile in starmap(slice, pairwise(bounds)):
            roots = _find_connected_components(
                known[tile], side[tile], test(batch["payload"][tile])
            )
            label[tile] = known[tile][roots]
        is_new_edge = (label != known) & flag_run_starts(group, known, label)
        yield pa.record_batch({"group": group, "id": known, "label": label}).filter(
            is_new_edge
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches with their complete tiles' bounds, carrying the last tile to the next batch."""
    pending = None
    for batch in batches:
        batch = pa.concat_batches([pending, batch]) if pending else batch
        keys = batch["group"].to_numpy(), batch["tile"].to_numpy()
        bounds = np.flatnonzero(flag_run_starts(*keys)).tolist()
        if len(bounds) > 1:
            yield batch, bounds
        pending = batch[bounds[-1] :] if bounds else None
    if pending:
        yield pending, [0, len(pending)]


def _find_connected_components(
    known: np.ndarray,
    side: np.ndarray,
    is_match: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the index of the first member of each member's connected component.

    If the tile has two sides, only pairs from opposite sides are compared.
    """
    _, first_indices, inverse = np.unique(known, return_index=True, return_inverse=True)
    roots = first_indices[inverse]
    n_left = int(np.searchsorted(side, side[0], side="right"))
    for member in range(n_left):
        start = n_left if n_left < len(roots) else member + 1
        candidates = start + np.flatnonzero(roots[start:] != roots[member])
        if len(candidates) and len(
            matched_roots := roots[candidates[is_match(member, candidates)]]
        ):
            merged = np.zeros(len(roots), bool)
            merged[matched_roots] = merged[roots[member]] = True
            roots[merged[roots]] = merged.argmax()
            if not roots.any():
                break
    return roots
