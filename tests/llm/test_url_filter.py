"""Test URL rules against hand-computed cases and evaluate boosted trees on held-out URLs."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dealsync.llm.boosting import fit_trees
from dealsync.llm.queries import URL_RULES
from dealsync.llm.url_filter import (
    UrlRule,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tests.llm.support import make_docs_df
from tests.support import assert_same_rows, frame, table_rows

LABELLED_SCHEMA = "url string, blocked boolean"

# Expected (url, host, path, rule, verdict) rows for a model that allows every URL.
VERDICT_CASES = [
    ("http://a.com/x?y#z", "a.com", "/x", "com/", "allow"),
    ("http://Example.COM/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://net/fr/\n://b/", "net", "/fr/\n://b/", "net/fr/", "block"),
    ("http://Ñ.net:80/es/", "Ñ.net:80", "/es/", None, "allow"),
    (
        "http://a.net/es/" + "9" * 200_000,
        "a.net",
        "/es/" + "9" * 200_000,
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_url(rng):
    """Return a random URL, labelled blocked for many parameters or a deep path on `.invalid`."""
    suffix, depth, n_parameters = rng.choice(
        ["test", "example", "invalid"]
    ), *rng.choices(range(6), k=2)
    path = "".join(f"/{rng.randrange(10 ** rng.randint(1, 6))}" for _ in range(depth))
    query = "&".join(f"{name}=1" for name in "abcdef"[:n_parameters])
    blocked = n_parameters > 3 or (suffix == "invalid" and depth > 2)
    return f"https://site{rng.randrange(999)}.{suffix}{path}?{query}", blocked


def reference_classify_url(url, model):
    """Compute the expected (host, path, rule, score, verdict) for a URL in plain Python."""
    url = url or ""
    host, path, query = re.match(
        r"([^/?#]*)([^?#]*)\??([^#]*)", url.partition("://")[2]
    ).groups()

    def digit_ratio(text):
        return len(re.findall("[0-9]", text)) / max(len(text), 1)

    def entropy(text):
        return sum(
            n / len(text) * math.log2(len(text) / n) for n in Counter(text).values()
        )

    features = [*map(len, (url, host, path, query))]
    features += map(len, map(re.findall, ["[^.]+", "[^/]+", "-"], [host, path, host]))
    features += [
        metric(text) for metric in (digit_ratio, entropy) for text in (url, host)
    ]
    features += [
        len(re.findall("[^&;]+", query)),
        len(re.findall("(?i)%[0-9a-f]{2}", url)),
    ]
    host = host.encode().lower().decode()
    tld = "".join(re.findall(r"\.([^.:]*)(?::[0-9]*)?\Z", host))
    extension = "".join(re.findall(r"(?a)\.(\w{1,8})\Z", path)).lower()
    for suffix in (f"host.{tld}", f"path.{extension}"):
        features += model.suffixes.known.get(suffix, (0, model.suffixes.block_share))

    log_odds = model.trees.bias
    for tree in model.trees.trees:
        node = 0
        while node < len(tree.cuts):
            bin_index = math.floor(32 * math.asinh(features[tree.features[node]]))
            node = 2 * node + 1 + (bin_index > tree.cuts[node])
        log_odds += tree.values[node]
    matching_rules = [
        r
        for r in URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    verdict = rule.verdict if rule else "block" if log_odds > 0 else "allow"
    return (
        host,
        path,
        rule and rule.host + rule.path,
        1 / (1 + math.exp(-log_odds)),
        verdict,
    )


def test_classification_matches_reference_implementation(spark, sample_dir):
    rng = random.Random(5)
    examples = [make_labelled_url(rng) for _ in range(400)]
    model = train_url_model(
        frame(spark, examples, LABELLED_SCHEMA), max_suffixes=None, n_trees=3
    )
    assert len(model.suffixes.known) == 4
    urls = [row[0] for row in examples + VERDICT_CASES]
    urls += [page["url"] for page in table_rows(sample_dir, "pages")]
    classified_df = classify_urls(
        frame(spark, zip(urls), "url string"), URL_RULES, model
    )
    assert_same_rows(
        classified_df, [(url, *reference_classify_url(url, model)) for url in urls]
    )


def test_longest_matching_rule_takes_precedence(spark):
    untrained_model = train_url_model(make_docs_df(spark, [], LABELLED_SCHEMA))
    pages_df = make_docs_df(
        spark, [(row[0], "old") for row in VERDICT_CASES * 2], "url string, rule string"
    )
    classified_df = classify_urls(
        pages_df, [*URL_RULES, UrlRule("allow", "net", "/fr/")], untrained_model
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        VERDICT_CASES * 2,
    )
    assert classify_urls(pages_df.limit(0), [], untrained_model).collect() == []


def test_lexical_features(spark):
    features = lexical_features(lit("ab://a-1.b2/c//d%20?x=1&y#z"))
    row = (
        spark.range(1)
        .select(*(column.alias(name) for name, column in features.items()))
        .first()
    )
    assert row[:7] == (27, 6, 8, 5, 2, 2, 1)
    assert (row.digit_ratio, row.host_digit_ratio) == pytest.approx((5 / 27, 2 / 6))
    assert (2**row.host_entropy, row.n_parameters, row.n_escapes) == pytest.approx(
        (6, 2, 1)
    )


def test_model_generalises_to_held_out_urls(spark):
    rng = random.Random(3)
    rows = [make_labelled_url(rng) for _ in range(2_000)]
    train_df = make_docs_df(
        spark, [*rows[:1_500], (None, True), ("x", None)], LABELLED_SCHEMA
    )
    model = train_url_model(train_df, max_examples=1_000, n_trees=4)
    predictions = classify_urls(
        frame(spark, rows[1_500:], LABELLED_SCHEMA), [], model
    ).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in predictions
    ) >= 0.98 * len(predictions)


def test_leaf_value_is_one_newton_step(spark):
    rows = [([0.0, 5.0], False)] * 6 + [([None, 9.0], True)] * 6
    model = fit_trees(
        frame(spark, rows, "features array<double>, label boolean"), n_trees=1, depth=1
    )
    (tree,) = model.trees
    assert (model.bias, tree.features) == (0.0, (1,))
    assert tree.values[1:] == pytest.approx([-0.5 * 3 / 2.5, 0.5 * 3 / 2.5])
