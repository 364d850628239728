"""Tests for URL rules and classification. All URLs are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm.jobs import URL_RULES
from fitloom.llm.urls import (
    BoostingSetting,
    Rule,
    apply_rules,
    fit_url_model,
    judge_urls,
    label_by_lists,
)
from fitloom.llm.urls.boosting import Split, fit_ensemble
from fitloom.llm.urls.model import lexical_features
from fitloom.llm.urls.rules import extract_host, extract_path
from fitloom.operators import joins
from fitloom.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted,
    with_conflicting_columns,
)

URL_RULE_CASES = {
    None: ("", "", None, None),
    "": ("", "", None, None),
    "example.net/en/": ("", "", None, None),
    "http://a.net": ("a.net", "", None, None),
    "http://a.net?q=/": ("a.net", "", None, None),
    "http://A.NET/X?u=http://b.org/fr/": ("a.net", "/X", "net/", "block"),
    "http://planet/": ("planet", "/", None, None),
    "http://É.Example.net/en/1#top": (
        "É.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "://example.com/de/\n": ("example.com", "/de/\n", "example.com/de/", "block"),
    "ftp://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, None),
}


def pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def generate_labelled_urls(spark, seed, count):
    """Generate URLs, labelled as blocked for a random hex host, many parameters or a .bad TLD."""
    rng, rows = np.random.default_rng(seed), []
    for url_type in rng.integers(6, size=count):
        name = (
            rng.bytes(7).hex()
            if url_type == 0
            else "".join(rng.choice(["news", "town", "shop"], 3))
        )
        query = "&".join(
            f"p{n}=1" for n in range(rng.integers(3) + 5 * (url_type == 1))
        )
        suffix = "bad" if url_type == 2 else rng.choice(["com", "org"])
        rows.append(
            (
                f"https://{name}.{suffix}/{rng.integers(10**6)}?{query}",
                bool(url_type < 3),
            )
        )
    return create_local_df(spark, rows, "url string, blocked boolean")


def test_apply_rules_uses_longest_match_on_host_or_parent_domain(spark):
    rows = collect_sorted(
        apply_rules(pages(spark, URL_RULE_CASES), URL_RULES), "page_id"
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        URL_RULE_CASES.values()
    )
    tied_rules = [Rule("allow", "net", "/"), Rule("block", "net", "/")]
    assert (
        apply_rules(pages(spark, ["x://a.net/"]), tied_rules).first().verdict == "block"
    )


def test_lexical_features_match_their_definitions(spark):
    text = "http://a-1.example.com/x/y2/?p=1&q=2#a&b"
    url = F.lit(text)
    features = lexical_features(url, extract_host(url), extract_path(url))
    row = (
        spark.range(1)
        .select(*(value.alias(name) for name, value in features.items()))
        .first()
    )
    char_probs = [text.count(character) / len(text) for character in set(text)]
    assert row.entropy == pytest.approx(
        -sum(prob * math.log2(prob) for prob in char_probs)
    )
    assert (row.length, row.digit_ratio) == (len(text), 4 / len(text))
    assert (row.host_depth, row.path_depth, row.parameters, row.suffix_length) == (
        3,
        2,
        2,
        3,
    )


def test_decision_stump_takes_newton_step_at_best_threshold():
    setting = BoostingSetting(trees=1, depth=1, rate=1, l2=1)
    features = np.array([[5.0, 1], [6, 3], [5, 7], [6, 9]])
    ensemble = fit_ensemble(features, np.full(4, 10), np.array([0, 0, 10, 10]), setting)
    assert (ensemble.base, *ensemble.trees) == (0, Split(1, 5.0, -10 / 6, 10 / 6))


def test_model_classifies_held_out_urls_from_lexical_features(spark):
    model = fit_url_model(generate_labelled_urls(spark, 0, 1500), max_examples=600)
    results = judge_urls(generate_labelled_urls(spark, 1, 500), model).collect()
    assert np.mean([(row.verdict == "block") == row.blocked for row in results]) > 0.98


def test_edge_case_urls_are_classified_and_rules_override_model(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    long_url = "http://roads.example.com/" + "é1/" * 100_000
    urls = [*URL_RULE_CASES, "http://best-casino.example.com/", long_url]
    df = with_conflicting_columns(
        pages(spark, urls), "verdict", "host", "_url", "_features"
    )
    labels_df = label_by_lists(df, URL_RULES)
    assert [row.blocked for row in labels_df.collect()][-2:] == [True, False]
    results = collect_sorted(
        judge_urls(df.union(df), fit_url_model(labels_df), URL_RULES), "page_id"
    )
    assert results[::2] == results[1::2] and len(results) == 2 * len(urls)
    for row, (*_, rule_verdict) in zip(results[::2], URL_RULE_CASES.values()):
        assert row.verdict == (
            rule_verdict or ("block" if row.block_score > 0.5 else "allow")
        )
    assert_conflicting_columns_preserved(results)
