"""Allow or block URLs by rule, falling back to boosted trees on lexical URL features.

Everything here is a column expression or an aggregation. Classifying URLs requires no shuffle.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from dealsync.functions.expressions import ColumnOrName, collection_literal, let, texts
from dealsync.llm.boosting import BoostedTrees, fit_trees
from dealsync.llm.frames import checkpoint_and_release_shuffle
from dealsync.operators.broadcasting import collect_settings
from dealsync.schema import build_ddl

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_EXAMPLES = 20


class UrlRule(NamedTuple):
    """Matches URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class SuffixStatistics:
    """Relative frequency and block rate of each top-level domain or file extension."""

    block_share: float
    known: Mapping[str, tuple[float, float]]

    def of(self, suffix: Column) -> Column:
        """Look up the frequency and block rate; an unknown suffix gets the overall block rate."""
        stats = try_element_at(
            collection_literal(self.known, "map<string,array<double>>"), suffix
        )
        return coalesce(stats, array(lit(0.0), lit(self.block_share)))


@dataclass(frozen=True)
class UrlModel:
    """A classifier trained on labelled URLs."""

    suffixes: SuffixStatistics
    trees: BoostedTrees

    def block_score(self, url: ColumnOrName) -> Column:
        """Return the probability that a URL should be blocked."""
        return self.trees.probability(_build_features(url, self.suffixes))


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def longest_matching_rule(url: ColumnOrName, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a struct, or null. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    )
    rule_array = collection_literal(
        [rule._asdict() for rule in sorted_rules],
        f"array<struct<{build_ddl(UrlRule._fields)}>>",
    )

    def find_first_match(url_parts: Column) -> Column:
        def is_match(rule: Column) -> Column:
            host_matches = url_parts["host"].endswith(concat(lit("."), rule["host"]))
            return host_matches & url_parts["path"].startswith(rule["path"])

        return get(F.filter(rule_array, is_match), 0)

    dotted_host = concat(lit("."), url_host(url))
    return let(
        struct(dotted_host.alias("host"), url_path(url).alias("path")), find_first_match
    )


def host_has_word(url: ColumnOrName, words: Sequence[str]) -> Column:
    """Check whether any of the lowercase ``words`` is a complete alphabetic token in the host."""
    return arrays_overlap(split(url_host(url), "[^a-z]+"), texts(words))


def lexical_features(url: ColumnOrName) -> dict[str, Column]:
    """Return the numeric lexical features of a URL. A null URL is treated as empty."""
    full_url, host, path, query = coalesce(url, lit("")), *(
        _extract_url_part(url, i) for i in (1, 2, 3)
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(full_url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(full_url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": let(full_url, _entropy),
        "host_entropy": let(host, _entropy),
        "n_parameters": count_matches(query, "[^&;]+"),
        "n_escapes": count_matches(full_url, "%[0-9A-Fa-f]{2}"),
    }


def train_url_model(
    labelled: DataFrame,
    *,
    max_examples: int = 1_000_000,
    max_suffixes: int | None = 512,
    url_column: str = "url",
    label_column: str = "blocked",
    **tree_options: float,
) -> UrlModel:
    """Train a model on URLs with a boolean label, ignoring rows with a null label.

    Examples are deduplicated, then downsampled by hash to about ``max_examples`` if there are more.
    Statistics are kept for the ``max_suffixes`` most frequent suffixes; with None, all are kept and
    must be small enough to broadcast. ``tree_options`` are passed to ``fit_trees``. With no
    examples, every URL scores 0.5.
    """
    examples = checkpoint_and_release_shuffle(
        labelled.select(col(url_column).alias("url"), col(label_column).alias("label"))
        .where(col("label").isNotNull())
        .distinct()
    )
    n_examples, n_blocked = examples.agg(F.count("*"), count_if("label")).first()
    base_rate = (n_blocked + 1) / (n_examples + 2)
    suffix_counts = (
        examples.select(explode(_extract_suffixes("url")).alias("suffix"), "label")
        .groupBy("suffix")
        .agg(F.count("*").alias("n"), count_if("label"))
    )
    if max_suffixes is not None:
        suffix_counts = suffix_counts.orderBy(desc("n"), "suffix").limit(max_suffixes)
    stats_by_suffix = {
        suffix: (
            count / n_examples,
            (blocked_count + _PRIOR_EXAMPLES * base_rate) / (count + _PRIOR_EXAMPLES),
        )
        for suffix, count, blocked_count in collect_settings(
            suffix_counts, "the list of suffixes"
        )
    }
    suffix_stats = SuffixStatistics(base_rate, stats_by_suffix)
    sample = examples.where(pmod(xxhash64("url"), max(n_examples, 1)) < max_examples)
    features = sample.select(
        _build_features("url", suffix_stats).alias("features"), "label"
    )
    return UrlModel(suffix_stats, fit_trees(features, **tree_options))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    *,
    max_score: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns.

    The matching rule determines the verdict; if none matches, a score above ``max_score`` blocks
    the URL. A URL that is null or lacks ``://`` has an empty host and path and is classified by the
    model. Results depend only on the URL, whatever its length, so duplicate rows get identical
    results. Empty input produces empty output, and existing columns with those five names are
    overwritten.
    """
    scored = pages.withColumns(
        {
            "host": url_host(url_column),
            "path": url_path(url_column),
            "rule": longest_matching_rule(url_column, rules),
            "block_score": model.block_score(url_column),
        }
    )
    rule = col("rule")
    model_verdict = when(col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "rule": concat(rule.host, rule.path),
            "verdict": coalesce(rule.verdict, model_verdict),
        }
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _extract_suffixes(url: ColumnOrName) -> Column:
    tld = regexp_extract(url_host(url), r"\.([^.:]*)(:[0-9]*)?\z", 1)
    extension = lower(regexp_extract(url_path(url), r"\.(\w{1,8})\z", 1))
    return array(concat(lit("host."), tld), concat(lit("path."), extension))


def _build_features(url: ColumnOrName, suffix_stats: SuffixStatistics) -> Column:
    lexical = array(
        *(feature.cast("double") for feature in lexical_features(url).values())
    )
    return concat(lexical, flatten(transform(_extract_suffixes(url), suffix_stats.of)))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - length(replace(text, character)) / length(text)
        return acc - let(frequency, lambda p: p * log2(p))

    characters = array_distinct(split(text, ""))
    return when(text == "", 0.0).otherwise(
        aggregate(characters, lit(0.0), add_entropy_term)
    )
