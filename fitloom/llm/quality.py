"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The updates follow McMahan et al. (KDD 2013): each weight has its own learning rate, and the L1
penalty keeps most at exactly zero. Runs of punctuation count as tokens and case is preserved, since
both help separate low-quality text from prose. For the same reason, a token that repeats one of the
previous two is replaced with a repeat marker, so repetition yields the same features for any word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.arrow_text import (
    WORD_BYTES,
    split_into_chunks,
    hash_ngrams,
    hash_tokens,
    with_kernel_columns,
)
from fitloom.llm.frames import bounded_sample, column, text_or_empty
from fitloom.operators.joins import Lookup

# Byte classes: 0 for spaces (skipped), 1 for word bytes, 2 for punctuation and line breaks.
_BYTE_KINDS = np.where(
    np.isin(np.arange(256), list(b" \t\r")), 0, 2 - WORD_BYTES
).astype(np.uint8)


@dataclass(frozen=True)
class QualitySetting:
    """Feature hashing options, FTRL hyperparameters and training sample limits.

    Training uses at most ``max_examples`` documents, partitioned into shards of about
    ``shard_examples``. Each shard is trained in a separate task, and the weights are averaged.
    """

    bits: int = 20
    max_ngram: int = 2
    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.2
    l2: float = 1.0
    epochs: int = 3
    max_examples: int = 32_768
    shard_examples: int = 4_096
    seed: int = 0

    @property
    def n_features(self) -> int:
        """The number of hash buckets, plus one for the intercept at the last index."""
        return 2**self.bits + 1


@dataclass(frozen=True)
class QualityModel:
    """A trained model, stored as non-zero ``weights`` and their feature indices."""

    setting: QualitySetting
    features: np.ndarray
    weights: np.ndarray


class SparseRows(NamedTuple):
    """A CSR sparse matrix whose row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector. Assumes no row is empty."""
        return np.add.reduceat(weights[self.features] * self.values, self.offsets[:-1])

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the feature indices and values of each row."""
        return zip(
            *(
                np.split(array, self.offsets[1:-1])
                for array in (self.features, self.values)
            )
        )


class Ftrl:
    """Follow-the-regularized-leader optimizer; weights are derived from its state in closed form."""

    def __init__(self, setting: QualitySetting):
        self.setting = setting
        self.linear = np.zeros(setting.n_features)
        self.squares = np.zeros(setting.n_features)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus regularization."""
        setting = self.setting
        linear = self.linear[features]
        curvature = (
            setting.beta + np.sqrt(self.squares[features])
        ) / setting.alpha + setting.l2
        return (np.clip(linear, -setting.l1, setting.l1) - linear) / curvature

    def update(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        """Update the state with one training example, whose feature indices must be distinct."""
        weights = self.weights(features)
        old_squares = self.squares[features]
        gradient = (_sigmoid(weights @ values) - label) * values
        new_squares = old_squares + gradient**2
        sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.setting.alpha
        self.linear[features] += gradient - sigma * weights
        self.squares[features] = new_squares


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    setting: QualitySetting = QualitySetting(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on the texts in ``docs`` with 0/1 ``labels``; the id is used only as the join key.

    Null labels and ids are dropped, and multiple labels for one id are averaged. If there are no
    labelled texts, the model scores every text 0.5.
    """
    doc_labels = labels.select(column(id_col), column(label_col).cast("double")).toDF(
        "id", "label"
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.avg("label").alias("label"))
    sample = Lookup(
        bounded_sample(doc_labels, setting.max_examples, ["id"], setting.seed), ["id"]
    )
    n_shards = max(1, math.ceil(sample.n_rows / setting.shard_examples))

    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    shuffle_key = F.xxhash64("id", F.lit(setting.seed))
    examples = sample.join(texts, "inner").withColumns(
        {"shard": F.pmod(shuffle_key, F.lit(n_shards)).cast("int"), "turn": shuffle_key}
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_examples = _train_shard(batches, setting)
        features = np.flatnonzero(weights)
        yield pa.record_batch(
            {"n": [n_examples], "features": [features], "w": [weights[features]]}
        )

    shards = (
        examples.repartitionById(n_shards, "shard")
        .sortWithinPartitions("turn", "text")
        .mapInArrow(train_partition, "n long, features array<long>, w array<double>")
        .collect()
    )
    weighted_sum = np.zeros(setting.n_features)
    for shard in shards:
        weighted_sum[shard.features] += shard.n * np.array(shard.w)
    features = np.flatnonzero(weighted_sum)
    return QualityModel(
        setting, features, weighted_sum[features] / max(sum(s.n for s in shards), 1)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``quality_score`` column, the predicted probability of label 1.

    Every row is kept, and equal texts get equal scores. Null and empty texts are scored by the
    intercept alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    setting = model.setting

    def kernel(chunks: Iterator[pa.Array]):
        weights = np.zeros(setting.n_features)
        weights[broadcast_model.value[0]] = broadcast_model.value[1]
        for texts in chunks:
            yield [_sigmoid(hashed_ngrams(texts, setting).dot(weights))]

    return with_kernel_columns(docs, text_col, kernel, "quality_score double")


def hashed_ngrams(texts: pa.Array, setting: QualitySetting) -> SparseRows:
    """Return each text's square-root relative n-gram frequencies (a unit vector) and intercept."""
    tokens, offsets = hash_tokens(texts, _BYTE_KINDS)
    width = setting.n_features
    intercept = setting.n_features - 1
    # Use flat indices (row * width + feature) so that one sort both counts and orders the entries.
    row_starts = np.arange(len(texts)) * width
    token_row_starts = np.repeat(row_starts, np.diff(offsets))
    is_repeat = np.zeros(len(tokens), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (tokens[lag:] == tokens[:-lag]) & (
            token_row_starts[lag:] == token_row_starts[:-lag]
        )
    tokens[is_repeat] = 0

    flat_indices = [row_starts + intercept]
    for n in range(1, setting.max_ngram + 1):
        buckets = (hash_ngrams(tokens, n) >> (64 - setting.bits)).astype(np.int64)
        ngram_row_starts = token_row_starts[: len(buckets)]
        flat_indices.append(
            (ngram_row_starts + buckets)[ngram_row_starts == token_row_starts[n - 1 :]]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)

    rows = flat_indices // width
    row_offsets = np.append(
        np.searchsorted(flat_indices, row_starts), len(flat_indices)
    )
    ngram_totals = np.add.reduceat(counts, row_offsets[:-1]) - 1
    values = np.sqrt(counts / np.maximum(ngram_totals, 1)[rows], dtype=np.float32)
    values[row_offsets[1:] - 1] = 1
    return SparseRows(
        (flat_indices - rows * width).astype(np.int32), values, row_offsets
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch], setting: QualitySetting
) -> tuple[np.ndarray, int]:
    examples, labels = [], []
    for batch in batches:
        labels += batch["label"].to_pylist()
        for texts in split_into_chunks(batch["text"]):
            examples += hashed_ngrams(texts, setting).rows()
    optimizer = Ftrl(setting)
    for _ in range(setting.epochs):
        for (features, values), label in zip(examples, labels):
            optimizer.update(features, values, label)
    return optimizer.weights(), len(examples)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
