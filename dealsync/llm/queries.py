"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from dealsync.functions.expressions import collection_literal, texts
from dealsync.llm.decontamination import ContainmentSearch
from dealsync.llm.edit_sensitivity import compare_with_edits
from dealsync.llm.frames import checkpoint_and_release_shuffle
from dealsync.llm.html_extraction import extract_main_text
from dealsync.llm.language_id import identify_languages, train_language_model
from dealsync.llm.lexical_search import LexicalSearch
from dealsync.llm.mixing import SourceMixer, assign_round_robin_weights
from dealsync.llm.near_dedup import NearDeduplicator
from dealsync.llm.secret_scan import (
    CREDENTIAL,
    FIXED_PATTERN_KINDS,
    find_secrets,
    get_frequent_words,
)
from dealsync.llm.shingles import WORD_PATTERN, word_count
from dealsync.llm.signatures import SignatureScheme
from dealsync.llm.substring_dedup import SubstringDedup
from dealsync.llm.suffix_dedup import SuffixDedup
from dealsync.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_has_word,
    classify_urls,
    train_url_model,
)
from dealsync.llm.warc import WarcArchive
from dealsync.llm.whitening import fit_whitening, compute_moments
from dealsync.operators.spreading import repartition_if_few_files
from dealsync.session import new_work_dir
from dealsync.sources.tables import read_raw_table

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Words that mark a host as adult, gambling, pharmacy spam, advertising or piracy.
ABUSE_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "poker",
    "pills",
    "viagra",
    "ads",
    "spam",
    "torrent",
    "warez",
)

# The training mix is 1.5x the corpus size, with at most two copies of each document.
TRAINING_MIX = SourceMixer(volume=1.5, max_copies=2)
SOURCE_WEIGHTS = (3, 1, 2)

# Fixed-point quantization of embeddings: a step size of 1/64 and a zero point of one million.
STEPS_PER_UNIT, ZERO_POINT = 64, 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return repartition_if_few_files(
        read_raw_table(spark, data_dir, "documents"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table."""
    return repartition_if_few_files(read_raw_table(spark, data_dir, "pages"), "page_id")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, secret spans and maximum guess cost.

    ``base_sha256`` hashes only the fixed-pattern spans; ``spans`` also includes credentials.
    A pattern's span covers the full match, so an assignment's span starts at the key name.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")

    def to_match_span(secret: Column) -> Column:
        return struct(
            secret["match_start"].alias("start"),
            array_position(
                texts([*FIXED_PATTERN_KINDS, CREDENTIAL]), secret["kind"]
            ).alias("kind_no"),
            secret["kind"].alias("kind"),
            secret["end"].alias("end"),
        )

    def format_spans(secrets: Column | str) -> Column:
        sorted_spans = sort_array(transform(secrets, to_match_span))
        spans = transform(
            sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed_pattern_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != CREDENTIAL
    )
    return find_secrets(docs, get_frequent_words(docs)).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in FIXED_PATTERN_KINDS),
        sha2(format_spans(fixed_pattern_secrets), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(CREDENTIAL).alias("n_credential"),
        array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word repeats; return each document's removed word count and a hash of the rest."""
    deduplicated = SubstringDedup(window=20).remove_repeats(
        read_documents(spark, data_dir)
    )
    remaining_text = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    items = read_raw_table(spark, data_dir, "benchmark")
    return ContainmentSearch().flag_documents(read_documents(spark, data_dir), items)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model that detects abusive URLs.

    The tables have no URL labels, so training examples are labelled by keywords in the host. The
    rules would make poor labels: they select languages, and a model trained on them blocks most
    harmless pages.
    """
    pages = read_pages(spark, data_dir).select("page_id", "url")
    labelled = pages.withColumn("blocked", host_has_word("url", ABUSE_WORDS))
    classified = classify_urls(pages, URL_RULES, train_url_model(labelled))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source target and words sampled into the training mix."""
    docs = read_documents(spark, data_dir)
    doc_sizes = checkpoint_and_release_shuffle(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = TRAINING_MIX.plan(
        doc_sizes, assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return TRAINING_MIX.count_copies(doc_sizes, plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "copies",
        "expected_copies",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte repeats; return each document's removed byte count and a hash of the rest."""
    deduplicated = SuffixDedup(length=50).remove_repeats(
        read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = identify_languages(
        docs, train_language_model(docs.where("not held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a similarity threshold of 0.85."""
    return NearDeduplicator(SignatureScheme(threshold=0.85)).components(
        read_documents(spark, data_dir)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = extract_main_text(
        read_pages(spark, data_dir).select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and compare it with an edited copy and with the next document."""
    return compare_with_edits(read_raw_table(spark, data_dir, "documents")).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the contents for each page."""
    archive = WarcArchive(spark, new_work_dir(spark, "warc"))
    archive.write(read_pages(spark, data_dir))
    return archive.contents()


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring documents for each benchmark item's terms."""
    items = read_raw_table(spark, data_dir, "benchmark")
    return LexicalSearch(top=20).rank(read_documents(spark, data_dir), items)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to fixed point and return its whitened value on 32 components.

    ``deviation`` is the squared distance from the mean, scaled by n squared. It is exact, or null
    on 64-bit overflow. ``identity_error`` is computed over all whitened values. An embedding is
    dropped if it is null or has an element that is null, non-finite or too large to quantize exactly.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = STEPS_PER_UNIT * value.cast("double")
        return when(F.abs(scaled) < 2**52, floor(scaled) + ZERO_POINT)

    embeddings = read_raw_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("x")
    )
    model = fit_whitening(vectors, 32, column="x")
    whitened_df = checkpoint_and_release_shuffle(
        model.apply(vectors, column="x")
    ).where("whitened IS NOT NULL")
    explained_variance = collection_literal(model.explained.tolist(), "array<double>")
    return (
        whitened_df.withColumn(
            "deviation", _scaled_deviation(whitened_df, model.moments.n)
        )
        .select("vec_id", "deviation", posexplode("whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            lit(model.moments.n).cast("long").alias("n"),
            "deviation",
            col("col").alias("whitened"),
            get(explained_variance, "pos").alias("explained"),
            lit(compute_moments(whitened_df, column="whitened").identity_error()).alias(
                "identity_error"
            ),
        )
    )


def _scaled_deviation(df: DataFrame, n: int) -> Column:
    """Return the squared norm of (n * x - S), where S is the sum of the ``n`` integer vectors ``x``."""
    sums = df.select(posexplode("x")).groupBy("pos").agg(try_sum("col")).collect()
    totals = collection_literal([total for _, total in sorted(sums)], "array<bigint>")
    diffs = zip_with("x", totals, lambda x, s: try_subtract(try_multiply(x, lit(n)), s))
    zero = lit(0).cast("long")
    return aggregate(
        diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
