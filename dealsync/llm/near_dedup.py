"""Near-duplicate clustering using a multi-index Hamming join of MinHash signatures.

Exact duplicates are removed first. Signatures that share an index key and are within the Hamming
radius form candidate clusters, as do all signatures that share a hot key. Within each cluster,
``find_spanning_edges`` verifies edges against the actual words, which splits large clusters without
materializing all pairs. A group dominated by texts from one template is first subdivided by
``prefix_filter``, which introduces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    count,
    row_number,
    sha2,
    unhex,
    when,
)

from dealsync.llm.buffers import Texts, chunk_by_bytes
from dealsync.llm.frames import (
    filter_by_keys,
    select_id_and_bytes,
    prepare_lookup,
    checkpoint_and_release_shuffle,
    unused_name,
)
from dealsync.llm.key_matching import Entries, find_shared_keys
from dealsync.llm.linking import find_candidate_edges, find_spanning_edges
from dealsync.llm.prefix_filter import rare_shingle_groups
from dealsync.llm.signatures import SignatureScheme
from dealsync.operators.components import connected_components


@dataclass(frozen=True)
class NearDeduplicator:
    """Clusters texts whose shingle-set similarity meets the signature scheme's threshold.

    Texts are tokenized on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
    shingle width yields a single shingle. Null or blank texts have no shingles and never match;
    rows with a null integer id never match either. Each id identifies one text, so duplicate rows
    count as one document. Empty input gives an empty result, and other columns are never modified.
    Memory use per task is about 50 times the byte size of the longest text.
    """

    signatures: SignatureScheme = SignatureScheme()
    block_signatures: int = 512
    block_texts: int = 256
    id_column: str = "doc_id"
    text_column: str = "text"

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

        ``component_id`` is the minimum id in the component; ``kept`` marks rows with that id.
        """
        signatures_df = checkpoint_and_release_shuffle(self._signed(docs))
        is_matchable = (col("n_shingles") > 0) & col("id").isNotNull()
        unique_signatures = checkpoint_and_release_shuffle(
            signatures_df.where(is_matchable)
            .groupBy("digest")
            .agg(F.min("id").alias("id"), any_value("signature").alias("signature"))
        )
        texts = select_id_and_bytes(docs, self.id_column, self.text_column)

        def split_large_groups(members_df: DataFrame) -> DataFrame:
            return rare_shingle_groups(
                members_df.withColumnRenamed("payload", "text"), self.signatures
            )

        candidate_clusters = connected_components(
            self._near_signatures(unique_signatures)
        )
        members = (
            texts.withColumnRenamed("text", "payload")
            .join(prepare_lookup(candidate_clusters.toDF("id", "group")), "id")
            .dropDuplicates(["id"])
        )
        edges = find_spanning_edges(
            members, self.signatures.similar, self.block_texts, split_large_groups
        )
        clusters = connected_components(edges)

        min_ids = clusters.groupBy("component").agg(F.min("node").alias("least"))
        canonical_ids = clusters.join(prepare_lookup(min_ids), "component").select(
            col("node").alias("id"), "least"
        )
        component_by_digest = unique_signatures.join(
            canonical_ids, "id", "left"
        ).select("digest", coalesce("least", "id").alias("least"))
        component_id = when(is_matchable, col("least")).otherwise(col("id"))
        return signatures_df.join(
            checkpoint_and_release_shuffle(component_by_digest), "digest", "left"
        ).select(
            col("id").alias(self.id_column),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the lowest-id row of each cluster unchanged, keeping one row per duplicated id."""
        doc_id = col(self.id_column)
        duplicate_summary = checkpoint_and_release_shuffle(
            self.components(docs)
            .where(doc_id.isNotNull())
            .groupBy(doc_id)
            .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
            .where("not kept or n_rows > 1")
        )
        unique_docs = filter_by_keys(
            docs, doc_id, duplicate_summary.select(doc_id), keep=False
        )
        duplicated_ids = duplicate_summary.where("kept").select(doc_id)
        if duplicated_ids.isEmpty():
            return unique_docs
        row_number_column = unused_name("place")
        id_window = Window.partitionBy(doc_id).orderBy(self.text_column)
        ranked_docs = filter_by_keys(
            docs, doc_id, duplicated_ids, keep=True
        ).withColumn(row_number_column, row_number().over(id_window))
        return unique_docs.union(
            ranked_docs.where(col(row_number_column) == 1).drop(row_number_column)
        )

    def _signed(self, docs: DataFrame) -> DataFrame:
        scheme = self.signatures

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in chunk_by_bytes(batch["text"])
            ):
                n_shingles, matrix = scheme.sign(rows["text"])
                offsets = np.arange(len(rows) + 1) * matrix.strides[0]
                packed = Texts(matrix.view(np.uint8).ravel(), offsets)
                columns = [rows["id"], rows["digest"], n_shingles, packed.to_arrow()]
                yield pa.record_batch(
                    columns, names=["id", "digest", "n_shingles", "signature"]
                )

        texts = select_id_and_bytes(docs, self.id_column, self.text_column).withColumn(
            "digest", unhex(sha2("text", 256))
        )
        return texts.mapInArrow(
            compute_signatures,
            "id long, digest binary, n_shingles long, signature binary",
        )

    def _near_signatures(self, unique_signatures: DataFrame) -> DataFrame:
        """Return candidate edges connecting at least all signatures within the Hamming radius."""
        scheme = self.signatures

        def build_index_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
            for chunk in chunk_by_bytes(batch["payload"]):
                keys = scheme.keys(scheme.matrix(batch["payload"][chunk]))
                ids = np.repeat(batch["id"][chunk].to_numpy(), keys.shape[1])
                yield {
                    "key": keys.ravel(),
                    "id": ids,
                    "indexed": np.ones(len(ids), bool),
                }

        signatures = unique_signatures.select("id", col("signature").alias("payload"))
        n_entries = unique_signatures.count() * len(scheme.key_places)
        entries = checkpoint_and_release_shuffle(
            find_shared_keys(signatures, build_index_entries, n_entries)
        )
        # Near duplicates share most of their keys. Compare keys with the same minimum id as one
        # group, so each signature is shuffled a few times instead of once per key.
        groups = checkpoint_and_release_shuffle(
            entries.groupBy("key").agg(F.min("id").alias("group"))
        )
        members = (
            entries.join(groups.hint("merge"), "key").select("group", "id").distinct()
        )
        members = members.join(signatures, "id")
        return find_candidate_edges(
            members, scheme.within_radius, self.block_signatures
        )
