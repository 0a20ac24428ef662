"""Prefix filtering to separate texts that only share a template, without losing similar pairs.

With shingles sorted by ascending document frequency, the overlap of two texts is bounded by the
suffix starting at their first common shingle. For a similar pair, that suffix must be a large
fraction of both set sizes (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Template shingles are the most frequent and sort last, so they fall outside the
prefix of any page with enough unique content and generate no candidates for it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
)

from dealsync.llm.buffers import chunk_by_bytes
from dealsync.llm.frames import prepare_lookup, checkpoint_and_release_shuffle
from dealsync.llm.signatures import SignatureScheme
from dealsync.operators.skew import find_hot_keys

# Prevents floating-point rounding from dropping a pair that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-6


def rare_shingle_groups(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return ``group`` and ``id`` rows such that any two similar texts share a group.

    ``texts`` must have one row per ``id`` and a binary ``text`` column. Each group is keyed by the
    id of its smallest text, which is the most likely to be similar to the other members.
    """

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_by_bytes(batch["text"])
        ):
            row_indices, hashes = scheme.shingle_sets(rows["text"])
            offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))
            shingle_lists = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield pa.record_batch(
                {"id": rows["id"], "size": np.diff(offsets), "shingles": shingle_lists}
            )

    shingle_sets = checkpoint_and_release_shuffle(
        texts.mapInArrow(
            compute_shingle_sets, "id long, size long, shingles array<long>"
        )
    )
    postings = shingle_sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_shingles = checkpoint_and_release_shuffle(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_texts"), F.min("size").alias("least_size"))
        .where("n_texts > 1")
    )
    # A text's remaining shingles are unique to it, so they would sort before the shared ones.
    sorted_by_frequency = sort_array(
        collect_list(struct("n_texts", "shingle", "least_size"))
    )
    size = col("size")
    max_overlap = expr(f"n_shared - pos + {_FLOAT_TOLERANCE}")
    min_overlap_ratio = scheme.threshold / (1 + scheme.threshold)
    prefix_shingles = checkpoint_and_release_shuffle(
        find_hot_keys(shared_shingles, ["shingle"], weight="n_texts")
        .join(postings, shared_shingles)
        .groupBy("id", "size")
        .agg(sorted_by_frequency.alias("shared"))
        .select("id", "size", F.size("shared").alias("n_shared"), posexplode("shared"))
        .where(max_overlap >= scheme.threshold * size)
        .where(max_overlap >= min_overlap_ratio * (size + col("col.least_size")))
        .select("id", "size", "col.shingle")
    )
    groups = prepare_lookup(
        prefix_shingles.groupBy("shingle")
        .agg(
            F.min(struct("size", "id"))["id"].alias("group"),
            count("*").alias("n_texts"),
        )
        .where("n_texts > 1")
    )
    return prefix_shingles.join(groups, "shingle").select("group", "id").distinct()
