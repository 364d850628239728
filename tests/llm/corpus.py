"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fitloom.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! ... ???",
    "12345 678",
    "x",
    "Ünïcödé İstanbul ΟΔΟΣ 漢字 🙂🙂 e\u0301 \x00 \u00a0\u2028",
    "the same row twice",
    "the same row twice",
    "a" * 50_000,
    "lorem ipsum dolor " * 70_000,
]
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "words",
    "digest",
    "class",
    "label",
    "score",
    "_fields",
    "_key",
    "_salt",
    "a.b",
)


def documents(spark, texts, first_id=0):
    return create_local_df(
        spark, enumerate(texts, first_id), "doc_id long, text string"
    )


def with_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


class RandomTextGenerator:
    """Generates random word lists and applies random edits to them."""

    def __init__(self, seed=0, vocabulary=50_000):
        self.rng = np.random.default_rng(seed)
        self.vocabulary = vocabulary

    def words(self, count):
        return [
            f"w{word_id}" for word_id in self.rng.integers(self.vocabulary, size=count)
        ]

    def edited(self, words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            position = self.rng.integers(len(words))
            n_deleted, n_inserted = [(1, 1), (1, 0), (0, 1)][self.rng.integers(3)]
            words[position : position + n_deleted] = self.words(n_inserted)
        return words
