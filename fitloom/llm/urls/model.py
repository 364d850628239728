"""Lexical URL classification. Features, suffix statistics and scoring use only Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import bounded_sample, column, stored, text_or_empty
from fitloom.llm.urls.boosting import BoostingSetting, Ensemble, fit_ensemble
from fitloom.llm.urls.rules import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    extract_host,
    extract_path,
)
from fitloom.operators.joins import Lookup, unique_column_name

# Hostname keywords that indicate gambling, pharmacy spam, adult and tracking sites.
SPAM_WORDS = (
    "ads",
    "bets",
    "casino",
    "lottery",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

# Pseudocount used to smooth each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class SuffixStatistics:
    """The ``share`` of URLs and smoothed block ``rate`` per suffix (the last hostname label)."""

    table: DataFrame
    overall_rate: float


@dataclass(frozen=True)
class UrlModel:
    """A boosted tree ensemble and the suffix statistics that supply two of its features."""

    ensemble: Ensemble
    suffixes: SuffixStatistics


def label_by_lists(
    pages: DataFrame,
    rules: Sequence[Rule],
    spam_words: Sequence[str] = SPAM_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl, returning ``url`` and ``blocked`` columns.

    A matching rule takes precedence. Otherwise, a URL is blocked if its host contains a spam word.
    Neither list is a model feature, so the model generalizes these labels to similar-looking URLs.
    """
    verdicts_df = apply_rules(pages.select(column(url_col).alias("url")), rules)
    spam_pattern = "|".join(map(re.escape, spam_words)) or "(?!)"
    is_spam = F.col("host").rlike(f"(?<![a-z])(?:{spam_pattern})(?![a-z])")
    return verdicts_df.select(
        "url", F.coalesce(F.col("verdict") == BLOCK, is_spam).alias("blocked")
    )


def fit_url_model(
    labelled_df: DataFrame,
    setting: BoostingSetting = BoostingSetting(),
    max_examples: int = 100_000,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Fit a URL classifier, where a label of true or 1 means the URL should be blocked.

    Rows with a null URL or label are dropped and the rest are deduplicated. Suffix statistics use
    all remaining rows, while the trees are fitted on at most ``max_examples`` of them. With no
    training examples, every URL scores 0.5.
    """
    examples = stored(
        labelled_df.filter(column(url_col).isNotNull() & column(label_col).isNotNull())
        .select(
            text_or_empty(url_col).alias("url"),
            column(label_col).cast("int").alias("label"),
        )
        .distinct()
    )
    suffix_stats = _compute_suffix_statistics(examples)
    sample_df = bounded_sample(examples, max_examples, ["url", "label"]).repartition(
        "url"
    )
    grouped_rows = (
        _with_features(sample_df, "url", suffix_stats, "features")
        .groupBy("features")
        .agg(F.count("*"), F.sum("label"))
        .collect()
    )
    grouped_rows.sort()
    features, counts, positives = (
        np.array([row[i] for row in grouped_rows]) for i in range(3)
    )
    return UrlModel(fit_ensemble(features, counts, positives, setting), suffix_stats)


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Classify URLs, adding ``block_score``, ``host``, ``path``, ``rule`` and ``verdict`` columns.

    A matching rule determines the verdict. Otherwise, a URL is blocked if its score exceeds
    ``threshold``. Null URLs are treated as empty. Existing columns with these names are replaced.
    """
    features_col = unique_column_name(pages, "features")
    score = 1 / (1 + F.exp(-F.expr(model.ensemble.log_odds_sql(features_col))))
    features_df = _with_features(pages, url_col, model.suffixes, features_col)
    verdicts_df = apply_rules(
        features_df.withColumn("block_score", score).drop(features_col), rules, url_col
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return verdicts_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return feature expressions derived from the URL alone, keyed by name."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": _count(host, r"[^.]+"),
        "path_depth": _count(path, r"[^/]+"),
        "host_hyphens": _count(host, "-"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count(query, "[^&;]+"),
        "query_length": F.length(query),
        "suffix_length": F.length(_suffix(host)),
    }


def _with_features(
    df: DataFrame, url_col: str, suffix_stats: SuffixStatistics, output_col: str
) -> DataFrame:
    url, host, path, suffix, share, rate = temp_cols = [
        unique_column_name(df, name)
        for name in ("url", "host", "path", "suffix", "share", "rate")
    ]
    parsed_df = (
        df.withColumn(url, text_or_empty(url_col))
        .withColumns({host: extract_host(F.col(url)), path: extract_path(F.col(url))})
        .withColumn(suffix, _suffix(F.col(host)))
    )
    features = F.array(
        *lexical_features(F.col(url), F.col(host), F.col(path)).values(),
        F.coalesce(share, F.lit(0.0)),
        F.coalesce(rate, F.lit(suffix_stats.overall_rate)),
    )
    lookup = Lookup(suffix_stats.table.toDF(suffix, share, rate), [suffix])
    return (
        lookup.join(parsed_df, id_col=url)
        .withColumn(output_col, features)
        .drop(*temp_cols)
    )


def _compute_suffix_statistics(examples: DataFrame) -> SuffixStatistics:
    total, prior_rate = examples.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.5))
    ).first()
    stats_df = examples.groupBy(
        _suffix(extract_host(F.col("url"))).alias("suffix")
    ).agg(
        (F.count("*") / max(total, 1)).alias("share"),
        (
            (F.sum("label") + _PRIOR_URLS * prior_rate) / (F.count("*") + _PRIOR_URLS)
        ).alias("rate"),
    )
    return SuffixStatistics(stored(stats_df), prior_rate)


def _suffix(host: Column) -> Column:
    return F.substring_index(F.substring_index(host, ".", -1), ":", 1)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, rounded so character order has no effect."""
    length = F.length(text)
    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    probs = F.transform(
        characters, lambda char: 1 - F.length(F.replace(text, char)) / length
    )
    return F.round(
        F.aggregate(probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)), 6
    )
