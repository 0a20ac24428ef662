"""Connected components by iterative graph contraction.

Each iteration finds the local components of bounded chunks of edges. These clusters become the
nodes of the next iteration, linked where they share a node. Each cluster is labelled by its node
with the lowest hash, reseeded in every iteration, so even a sorted chain shrinks geometrically.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    xxhash64,
)

from dealsync.operators.skew import skew_join
from dealsync.session import checkpoint


def connected_components(edges: DataFrame, edges_per_chunk: int = 500_000) -> DataFrame:
    """Label each ``node`` in columns ``a`` and ``b`` with a representative of its ``component``.

    A task buffers about ``edges_per_chunk`` edges at a time, regardless of partition size.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    label_history: list[DataFrame] = []
    while (n_edges := (edges := checkpoint(edges)).count()) or not label_history:
        seed = lit(len(label_history))
        # A node belongs to at most one cluster per chunk, regardless of its degree.
        clusters = checkpoint(
            edges.coalesce(n_edges // edges_per_chunk + 1)
            .select("a", "b", xxhash64(seed, "a"), xxhash64(seed, "b"))
            .mapInArrow(
                partial(_cluster_edge_chunks, edges_per_chunk),
                f"node {node_type}, cluster {node_type}",
            )
            .groupBy("node")
            .agg(collect_set(struct(xxhash64(seed, "cluster"), "cluster")).alias("all"))
            .select(
                "node",
                array_min("all")["cluster"].alias("component"),
                col("all.cluster").alias("clusters"),
            )
        )
        label_history.append(clusters.select("node", "component"))
        cluster_edges = clusters.select(
            col("component").alias("a"), explode("clusters").alias("b")
        )
        edges = cluster_edges.where("a != b").distinct()

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        component_mapping = labels.toDF("component", "merged_into")
        labels = checkpoint(
            skew_join(previous_labels, component_mapping, ["component"], "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _cluster_edge_chunks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield _find_local_components(buffer)
            buffer = []
    if buffer:
        yield _find_local_components(buffer)


def _find_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Assign a cluster label to every node in a chunk of edges using union-find."""
    a, b, a_hash, b_hash = pa.Table.from_batches(batches).columns
    endpoints = pa.chunked_array(a.chunks + b.chunks)
    nodes = pc.unique(
        endpoints.take(pc.sort_indices(pa.chunked_array(a_hash.chunks + b_hash.chunks)))
    )
    left, right = (pc.index_in(column, nodes).to_numpy() for column in (a, b))

    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return pa.record_batch([nodes, nodes.take(root)], names=["node", "cluster"])
