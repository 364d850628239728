"""Train the byte-level network on labeled documents and pool its predictions per document.

Texts are split into consecutive fixed-length windows, so that they can be batched and a very long
text needs no more memory than many short ones. The network classifies every byte, and a document's
probabilities are the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.arrow_text import utf8_bytes, with_kernel_columns
from fitloom.llm.frames import column, text_or_empty, ticket, sample_key_bound
from fitloom.llm.language.network import Adam, ByteGru
from fitloom.operators.joins import unique_column_name
from fitloom.session import collect_bounded

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PADDING = ord(" ")
# Sized so that the gate activations of one time step fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageSetting:
    """Network and training hyperparameters, and limits on the training sample.

    Training samples ``windows_per_text`` windows from anywhere in each of at most
    ``texts_per_language`` texts. Having more than ``max_languages`` distinct labels is an error.
    """

    units: int = 8
    window_bytes: int = 64
    steps: int = 240
    batch_windows: int = 64
    rate: float = 0.04
    texts_per_language: int = 1_000
    windows_per_text: int = 8
    max_languages: int = 256
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network whose classes are the sorted ``languages``."""

    languages: tuple[str, ...]
    network: ByteGru
    window_bytes: int

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, windows, mask in _iter_window_batches(
            texts, self.window_bytes
        ):
            probs = self.network.probabilities(windows) * mask.T[:, None]
            np.add.at(sums, text_indices, probs.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        probs = self.pooled(texts)
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        )


def fit_language_model(
    docs: DataFrame,
    config: LanguageSetting = LanguageSetting(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the labeled rows whose text contains a letter, counting duplicates once."""
    labeled_docs = docs.select(
        column(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    sample = _sample_windows(
        labeled_docs.dropna().filter(F.col("text").rlike(_LETTER)), config
    )
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = ByteGru.random(config.units, len(languages), rng)
    if len(languages) > 1:
        batches = _iter_window_batches(
            sample["window"].combine_chunks(), config.window_bytes
        )
        _, windows, mask = map(np.concatenate, zip(*batches))
        _train(network, windows, mask.sum(axis=1), labels, config, rng)
    return LanguageModel(tuple(languages.tolist()), network, config.window_bytes)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    language_col: str = "lang_pred",
    score_col: str = "lang_score",
) -> DataFrame:
    """Add each text's predicted language and probability, replacing columns of the same name.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model had no training data. Ties go to the first language in sorted order. All rows are kept.
    """
    schema = f"`{language_col}` string, `{score_col}` double"
    return with_kernel_columns(
        docs, text_col, lambda chunks: map(model.predict, chunks), schema
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows in one of ``languages`` (default: all trained languages), without changes.

    Drops texts that contain no letters or whose predicted language scores below ``min_score``.
    """
    language_col = unique_column_name(docs, "language")
    score_col = unique_column_name(docs, "score")
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    predictions = identify_language(docs, model, text_col, language_col, score_col)
    should_keep = F.col(language_col).isin(sorted(allowed)) & (
        F.col(score_col) >= min_score
    )
    return predictions.filter(should_keep).drop(language_col, score_col)


def _train(
    network: ByteGru,
    windows: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    config: LanguageSetting,
    rng: np.random.Generator,
) -> None:
    """Train with class-balanced sampling, randomly truncating windows to simulate short texts."""
    sampling_weights = 1 / np.bincount(labels)[labels]
    shape = (config.steps, config.batch_windows)
    width = config.window_bytes
    optimizer = Adam(network)
    for step, indices in enumerate(
        rng.choice(len(labels), shape, p=sampling_weights / sampling_weights.sum())
    ):
        seq_lengths = np.minimum(
            lengths[indices], rng.integers(2, 3 * width, len(indices))
        )
        mask = np.arange(width) < seq_lengths[:, None]
        loss_weights = (mask.T / (seq_lengths * len(indices))).astype(np.float32)
        batch = np.where(mask, windows[indices], _PADDING)
        _, gradients = network.gradients(batch, labels[indices], loss_weights)
        optimizer.step(gradients, config.rate * min(1, 2 - 2 * step / config.steps))


def _sample_windows(labeled_docs: DataFrame, config: LanguageSetting) -> pa.Table:
    """Sample labeled training windows, in an order independent of input order and partitioning."""
    keyed_docs = labeled_docs.withColumn("ticket", ticket(config.seed, "text"))
    label_counts = keyed_docs.groupBy("label").agg(F.count_distinct("ticket"))
    bounds = {
        label: sample_key_bound(config.texts_per_language, n_texts)
        for label, n_texts in collect_bounded(
            label_counts, config.max_languages, "languages"
        )
    }
    if not bounds:
        return pa.table({"label": [], "window": []})
    bound = F.map_from_arrays(F.lit(list(bounds)), F.lit(list(bounds.values())))[
        F.col("label")
    ]

    width = config.window_bytes
    text_bytes = F.col("text").cast("binary")
    n_windows = F.ceil(F.length(text_bytes) / width)
    windows = F.transform(
        F.sequence(F.lit(1), F.lit(config.windows_per_text)),
        lambda i: F.substring(
            text_bytes,
            (F.pmod(F.xxhash64("ticket", i), n_windows) * width + 1).cast("int"),
            width,
        ),
    )
    sample = (
        keyed_docs.filter(F.col("ticket") < bound)
        .select("label", "ticket", windows.alias("windows"))
        .distinct()
        .withColumn(
            "turn", F.rank().over(Window.partitionBy("label").orderBy("ticket"))
        )
        .filter(F.col("turn") <= config.texts_per_language)
        .select("label", F.explode("windows").alias("window"))
    )
    return sample.toArrow().sort_by([("label", "ascending"), ("window", "ascending")])


def _iter_window_batches(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (source text indices, padded byte windows, non-padding mask)."""
    data, offsets = utf8_bytes(texts)
    counts = -(-np.diff(offsets) // width)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - (counts.cumsum() - counts)[text_indices])
        * width
    )
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        positions = starts[batch, None] + np.arange(width)
        mask = positions < offsets[text_indices[batch] + 1, None]
        yield text_indices[batch], np.where(
            mask, data.take(positions, mode="clip"), _PADDING
        ), mask
