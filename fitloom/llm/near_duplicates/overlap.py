"""Linear-time filter that prunes texts sharing only a passage with other texts.

A text can match another class only if enough of its shingles occur outside its own class. Each
task first counts cross-class shingles within a local batch, which handles common passages before
any shuffle. The rest are shuffled once per batch, packed by hash partition (``slice``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.arrow_text import split_into_chunks
from fitloom.llm.frames import stored
from fitloom.llm.near_duplicates.sketch import OrderMinHash, label_occurrences
from fitloom.session import task_slots

_SLICE_SHINGLES = 2**21
_BATCH_BYTES = 4 * 2**20

# Each row summarizes either a text or one hash slice of a batch. For a text, ``lacks`` is the
# number of shared shingles it still needs. For a slice, ``common`` holds the shingles seen in
# several classes in the batch, ``single`` those seen in only one, and ``holders`` their classes.
_ARRAY_COLUMNS = ("common", "single", "holders")
_SUMMARY_SCHEMA = "id long, class long, lacks long, slice long, " + ", ".join(
    f"{name} array<long>" for name in _ARRAY_COLUMNS
)


def find_overlap_candidates(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the ids that might match another class, given ``id``, ``class`` and ``words``.

    A text qualifies if either its full or its deduplicated shingle sequence does. A shared shingle
    may be counted twice but is never missed, so there are no false negatives.
    """
    n_words = (texts.agg(F.sum(F.length("words"))).first()[0] or 0) // 4
    n_slices = max(task_slots(texts.sparkSession), n_words // _SLICE_SHINGLES)
    summaries = stored(
        texts.mapInArrow(partial(_summarize, method, n_slices), _SUMMARY_SCHEMA)
    )
    slices = summaries.filter("slice IS NOT NULL").groupBy("slice")
    counts = slices.applyInArrow(_count_shared, "class long, n long")
    cross_batch_counts = stored(counts.groupBy("class").agg(F.sum("n").alias("n")))
    text_summaries = summaries.filter("slice IS NULL").join(
        cross_batch_counts, "class", "left"
    )
    return text_summaries.filter("lacks <= coalesce(n, 0)").select("id")


def _summarize(
    method: OrderMinHash, n_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_into_chunks(batch["words"], _BATCH_BYTES):
            chunk = batch[: len(words)]
            batch = batch[len(words) :]
            tables = _summarize_batch(chunk, method, n_slices)
            yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _summarize_batch(
    batch: pa.RecordBatch, method: OrderMinHash, n_slices: int
) -> list[pa.Table]:
    texts = [
        method.shingles(np.frombuffer(words, "<u4"))
        for words in batch["words"].to_pylist()
    ]
    lengths = np.array([len(shingles) for shingles in texts])
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    classes = batch["class"].to_numpy()[text_indices]
    labelled = np.concatenate([label_occurrences(shingles) for shingles in texts]).view(
        np.int64
    )
    distinct, first_indices, codes = np.unique(
        labelled, return_index=True, return_inverse=True
    )
    is_common = np.zeros(len(distinct), bool)
    is_common[codes[classes != classes[first_indices][codes]]] = True
    slice_ids = np.unique(distinct % n_slices)

    def group_by_slice(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        slices = distinct[mask] % n_slices
        order = np.argsort(slices, kind="stable")
        offsets = np.searchsorted(slices[order], np.append(slice_ids, n_slices))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values[mask][order])

    def count_missing_matches(mask: np.ndarray) -> np.ndarray:
        n_shingles = np.bincount(text_indices[mask], minlength=len(texts))
        n_common = np.bincount(
            text_indices[mask & is_common[codes]], minlength=len(texts)
        )
        return method.matches_needed(n_shingles) - n_common

    is_first = labelled == np.concatenate(texts).view(np.int64)
    n_missing = np.minimum(
        count_missing_matches(np.ones_like(is_first)), count_missing_matches(is_first)
    )
    slices = {
        "slice": slice_ids,
        "common": group_by_slice(distinct, is_common),
        "single": group_by_slice(distinct, ~is_common),
        "holders": group_by_slice(classes[first_indices], ~is_common),
    }
    return [
        pa.table({"id": batch["id"], "class": batch["class"], "lacks": n_missing}),
        pa.table(slices),
    ]


def _count_shared(slices: pa.Table) -> pa.Table:
    """Count, per class, the ``single`` shingles that occur in another class in another batch."""
    common, single, class_ids = (
        slices[name].combine_chunks().flatten().to_numpy() for name in _ARRAY_COLUMNS
    )
    pairs = pa.table({"shingle": single, "class": class_ids})
    pairs = pairs.group_by(pairs.column_names).aggregate([])
    shingles = pairs["shingle"].to_numpy()
    _, codes, n_classes = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = (n_classes[codes] > 1) | np.isin(shingles, common)
    classes, counts = np.unique(
        pairs["class"].to_numpy()[is_shared], return_counts=True
    )
    return pa.table({"class": classes, "n": counts})
