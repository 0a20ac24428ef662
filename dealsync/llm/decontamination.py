"""Detect benchmark contamination in documents using only DataFrame functions.

An item has leaked into a document if its containment, the fraction of its word shingles found in
the document, reaches a threshold. The search uses a MinHash index partitioned by set size, with
parameters tuned per partition, as in Zhu et al., "LSH Ensemble" (2016).

1. Items are partitioned by shingle count. Each partition gets the shortest bottom-k MinHash sketch,
   and a required number of matching hashes, that detect a contained item with high probability.
2. A document's sketch consists of all its hashes up to the largest hash in the index. It grows with
   the document, so recall does not depend on document length. A fixed-length sketch would miss
   items in long documents, since their Jaccard similarity tends to zero.
3. Every candidate is verified against the actual shingles.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dealsync.functions.expressions import let
from dealsync.llm.frames import (
    filter_by_keys,
    prepare_lookup,
    checkpoint_and_release_shuffle,
    text_digest,
)
from dealsync.llm.shingles import (
    ALPHANUMERIC_WORD_PATTERN,
    tokenize_lowercase,
    shingle_hashes,
    shingle_texts,
)
from dealsync.session import create_small_df

# Matching hashes required for a candidate, provided the item is large enough to guarantee them.
_MIN_SHARED_KEYS = 3

# A hash that occurs in more than this many items is treated as benchmark template text.
_TEMPLATE_ITEMS = 16


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds the items whose shingle containment in a text is at least ``threshold``.

    Words are lowercased alphanumeric tokens. An item shorter than one shingle must match in full.
    Items that are null or shorter than ``min_item_words`` are too weak a signal and are ignored. A
    pair exactly at the threshold is missed with probability at most ``miss_rate``; an item quoted
    in full is never missed.

    Matching depends only on the full document text, so ids may be null or duplicated, and
    identical texts are verified once. Null and empty texts are clean, as are all texts if there are
    no items. Items are rows of ``item_id`` and ``text``, and are deduplicated. Other columns are
    left untouched.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    min_item_words: int = 3
    miss_rate: float = 1e-6
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.min_item_words > 0
        ):
            raise ValueError(
                "threshold and miss_rate are shares above 0; items need a word"
            )

    def find_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the id, ``item_id`` and ``containment`` for each document row and leaked item."""
        pairs = self._digests(docs).join(self._leaks(docs, items), "digest")
        return pairs.select(col("id").alias(self.id_column), "item_id", "containment")

    def flag_documents(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the id, ``contaminated``, ``n_items`` and top match for each document row.

        The top match is the ``item_id`` with the highest ``containment``, with ties broken by the
        smallest id. Clean documents have a null ``item_id`` and a ``containment`` of 0.
        """
        leak_stats = (
            self._leaks(docs, items)
            .groupBy("digest")
            .agg(
                count("*").alias("n_items"),
                F.min(struct(-col("containment"), "item_id"))["item_id"].alias(
                    "item_id"
                ),
                F.max("containment").alias("containment"),
            )
        )
        return (
            self._digests(docs)
            .join(prepare_lookup(leak_stats), "digest", "left")
            .select(
                col("id").alias(self.id_column),
                col("n_items").isNotNull().alias("contaminated"),
                zeroifnull("n_items").alias("n_items"),
                "item_id",
                zeroifnull("containment").alias("containment"),
            )
        )

    def drop_contaminated(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the uncontaminated rows unchanged."""
        contaminated_digests = self._leaks(docs, items).select("digest").distinct()
        return filter_by_keys(
            docs, text_digest(self.text_column), contaminated_digests, keep=False
        )

    def tune(self, min_size: int, max_size: int) -> tuple[int, int]:
        """Return the sketch length and required matches for items in a range of shingle counts."""
        min_matches = min(_MIN_SHARED_KEYS, self._shared(min_size))
        # The miss probability grows with size, apart from rounding effects. Checking the largest
        # sizes covers every rounding remainder.
        sizes = range(max(min_size, max_size - 100), max_size + 1)
        length = min_matches
        while any(
            self._miss_chance(size, length, min_matches) > self.miss_rate
            for size in sizes
        ):
            length += 1
        return length, min_matches

    def _shared(self, size: int) -> int:
        return max(math.ceil(self.threshold * size - 1e-9), 1)

    def _miss_chance(self, size: int, length: int, min_matches: int) -> float:
        """Return the false negative probability for an item exactly at the threshold."""
        n_shared, length = self._shared(size), min(length, size)
        ways = (
            math.comb(n_shared, n) * math.comb(size - n_shared, length - n)
            for n in range(min_matches)
        )
        return sum(ways) / math.comb(size, length)

    def _digests(self, docs: DataFrame) -> DataFrame:
        digest = text_digest(self.text_column)
        return docs.select(col(self.id_column).alias("id"), digest.alias("digest"))

    def _leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the text ``digest``, ``item_id`` and ``containment`` of each leak."""
        tokenized_items = checkpoint_and_release_shuffle(
            items.select(
                "item_id",
                tokenize_lowercase("text", ALPHANUMERIC_WORD_PATTERN).alias("words"),
            )
            .where(F.size("words") >= self.min_item_words)
            .withColumn("item", text_digest(array_join("words", " ")))
            .dropDuplicates(["item", "item_id"])
        )
        shingles = array_distinct(shingle_texts("words", self.shingle_words))
        shingle_sets = checkpoint_and_release_shuffle(
            tokenized_items.dropDuplicates(["item"])
            .select("item", "words", shingles.alias("shingles"))
            .withColumn("size", F.size("shingles"))
            .withColumn("width", least(F.size("words"), lit(self.shingle_words)))
            .withColumn("part", F.length(F.bin("size")))
        )
        index = checkpoint_and_release_shuffle(self._index(shingle_sets))
        width_stats = (
            index.groupBy("width").agg(F.max("hash"), F.min("least_shared")).collect()
        )
        if not width_stats:
            output_columns = (
                col("item").alias("digest"),
                "item_id",
                lit(0.0).alias("containment"),
            )
            return tokenized_items.select(*output_columns)

        texts = docs.select(col(self.text_column).alias("text"))
        candidates = checkpoint_and_release_shuffle(
            self._candidates(texts, index, width_stats)
        )
        verified = self._verified(
            texts, candidates, shingle_sets, [row.width for row in width_stats]
        )
        return checkpoint_and_release_shuffle(
            verified.join(tokenized_items.select("item", "item_id"), "item").drop(
                "item"
            )
        )

    def _index(self, shingle_sets: DataFrame) -> DataFrame:
        """Build the inverted index: one row per item and sketch ``hash``, with match thresholds."""
        size_bounds = (
            shingle_sets.groupBy("part").agg(F.min("size"), F.max("size")).collect()
        )
        fields = "part", "least_shared", "length", "needed"
        partition_params = create_small_df(
            shingle_sets.sparkSession,
            [
                dict(
                    zip(
                        fields,
                        (part, self._shared(min_size), *self.tune(min_size, max_size)),
                    )
                )
                for part, min_size, max_size in size_bounds
            ],
            ",".join(f"{field}:int" for field in fields),
        )
        hashes = sort_array(array_distinct(shingle_hashes("words", self.shingle_words)))
        entries = shingle_sets.join(broadcast(partition_params), "part").select(
            "item",
            "width",
            "size",
            *fields[1:],
            posexplode(hashes).alias("pos", "hash"),
        )
        # Template hashes are hot keys: each would join every text containing it to all its items.
        # Counting them as matches without a lookup avoids this and loses no candidates. If they
        # alone would produce a candidate, use all of the item's hashes as its sketch and require
        # the full threshold fraction to match.
        hash_counts = entries.groupBy("hash").agg(count("*").alias("n_items"))
        item_window = Window.partitionBy("item")
        in_sketch = col("pos") < col("length")
        in_template = col("n_items") > _TEMPLATE_ITEMS
        n_template_hashes = count_if(in_sketch & in_template).over(item_window)
        min_overlap = greatest(ceil(self.threshold * col("size") - 1e-9), lit(1))
        frequency_rank = row_number().over(item_window.orderBy(desc("n_items"), "hash"))
        return (
            entries.join(prepare_lookup(hash_counts), "hash")
            .withColumn("whole", n_template_hashes >= col("needed"))
            .where(in_sketch | col("whole"))
            .withColumn(
                "needed", when(col("whole"), min_overlap).otherwise(col("needed"))
            )
            .withColumn("granted", in_template & (frequency_rank < col("needed")))
            .withColumn("needed", col("needed") - count_if("granted").over(item_window))
            .where("not granted")
            .select("hash", "item", "width", "least_shared", "needed")
        )

    def _candidates(
        self, texts: DataFrame, index: DataFrame, width_stats: list[Row]
    ) -> DataFrame:
        """Return the ``text_hash`` and ``item`` pairs whose sketches share enough hashes."""
        words = col("words")

        def build_sketch(width: int, max_hash: int, min_shared: int) -> Column:
            hashes = F.filter(
                shingle_hashes(words, width), lambda value: value <= max_hash
            )
            return when(F.size(words) - width + 1 >= min_shared, hashes).otherwise(
                array()
            )

        probes = texts.select(
            xxhash64("text").alias("text_hash"),
            tokenize_lowercase("text", ALPHANUMERIC_WORD_PATTERN).alias("words"),
        ).select(
            "text_hash",
            explode(concat(*(build_sketch(*row) for row in width_stats))).alias("hash"),
        )
        return (
            probes.join(prepare_lookup(index.select("hash", "item", "needed")), "hash")
            .groupBy("text_hash", "item", "needed")
            .agg(count_distinct("hash").alias("n_agreeing"))
            .where("n_agreeing >= needed")
            .select("text_hash", "item")
        )

    def _verified(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        shingle_sets: DataFrame,
        widths: list[int],
    ) -> DataFrame:
        """Return the candidates whose exact ``containment`` meets the threshold."""

        def build_shingles(words: Column) -> Column:
            shingles_per_width = (shingle_texts(words, width) for width in widths)
            return array_distinct(reduce(concat, shingles_per_width))

        candidate_hashes = candidates.select("text_hash").distinct()
        doc_shingles = (
            filter_by_keys(texts, xxhash64("text"), candidate_hashes, keep=True)
            .distinct()
            .withColumns({"text_hash": xxhash64("text"), "digest": text_digest("text")})
            .withColumn(
                "shingle",
                explode(
                    let(
                        tokenize_lowercase("text", ALPHANUMERIC_WORD_PATTERN),
                        build_shingles,
                    )
                ),
            )
        )
        item_shingles = candidates.join(shingle_sets, "item").withColumn(
            "shingle", explode("shingles")
        )
        return (
            item_shingles.join(doc_shingles.hint("merge"), ["text_hash", "shingle"])
            .groupBy("digest", "item", "size")
            .agg((count("*") / col("size")).alias("containment"))
            .where(col("containment") >= self.threshold)
            .drop("size")
        )
