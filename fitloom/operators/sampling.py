"""Reproducible samples, splits and folds of exact size.

All of them order rows by ``row_digest``, so the result depends only on the ids and the seed.
Samples and splits find the cutoff digest that fills their quota and compare each row against it,
so the rows themselves are neither sorted nor shuffled.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.hashing import (
    digest_to_fraction,
    max_digest_for_fraction,
    name_digest,
    row_digest,
)
from fitloom.functions.sql_text import double
from fitloom.operators.ordering import with_rank
from fitloom.session import collect_bounded, get_shuffle_partitions

logger = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

# The digest histogram has at most about 27,000 bins per class, regardless of row count.
_BINS_PER_DOUBLING = 256
_MAX_HISTOGRAM_ROWS = 1_000_000

Counts = Mapping[object, int]


class _HistogramBin(NamedTuple):
    number: int
    size: int
    top_fraction: float


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == TRAIN)


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == TEST)


def train_test_split(
    df: DataFrame,
    id_col: str,
    test_size: float,
    seed: int,
    stratify: str | None = None,
    exact: bool = True,
) -> DataFrame:
    """Add ``split``: ``test`` for a ``test_size`` fraction of the rows, rounded up, else ``train``.

    ``stratify`` names a class column whose proportions are preserved in both splits, using the
    largest remainder method for rounding. ``exact=False`` skips the counting passes, so the split
    sizes hold only in expectation.
    """
    if not 0 <= test_size <= 1:
        raise ValueError("test_size must lie between 0 and 1")

    def compute_quotas(counts: Counts) -> Counts:
        return _allocate_quotas(
            math.ceil(Fraction(str(test_size)) * sum(counts.values())), counts
        )

    digest = row_digest(id_col, seed)
    if exact:
        is_test = _is_within_quota(df, digest, stratify, test_size, compute_quotas)
    else:
        is_test = digest_to_fraction(digest) < test_size
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def sample_rows(
    df: DataFrame, n: int, id_col: str, seed: int, allow_fewer: bool = False
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, numbered from 1 in ``draw_no``.

    Any prefix of the sample is also a valid sample. An input with fewer than ``n`` rows raises an
    error unless ``allow_fewer`` is set, which logs a warning and returns all rows.
    """
    n_rows = df.count()
    if n_rows < n:
        message = f"asked for {n} rows, but there are only {n_rows}"
        if not allow_fewer:
            raise ValueError(message)
        logger.warning(message)
    fraction = n / n_rows if 0 < n < n_rows else 1.0
    if n < n_rows:
        digest = row_digest(id_col, seed)
        df = df.filter(
            _is_within_quota(
                df, digest, None, fraction, lambda counts: dict.fromkeys(counts, n)
            )
        )
    return _with_hash_rank(df, "draw_no", id_col, seed, by=(), share=fraction)


def sample_columns(names: Sequence[str], n: int, seed: int) -> list[str]:
    """Sample ``n`` column names without replacement."""
    if n > len(names):
        raise ValueError(f"asked for {n} columns, but there are only {len(names)}")
    return sorted(names, key=lambda name: name_digest(name, seed))[:n]


def assign_folds(
    df: DataFrame,
    folds: Mapping[str, int],
    id_col: str,
    seed: int,
    stratify: str | None = None,
) -> DataFrame:
    """Assign rows to folds that differ in size by at most one, within each class if stratified.

    ``folds`` maps each output column to its number of folds; all columns share the same ranking.
    """
    ranked_df = _with_hash_rank(
        df, "_turn", id_col, seed, by=[stratify] if stratify else []
    )
    fold_cols = {
        name: ((F.col("_turn") - 1) % count).cast("int")
        for name, count in folds.items()
    }
    return ranked_df.withColumns(fold_cols).drop("_turn")


def _with_hash_rank(
    df: DataFrame,
    name: str,
    id_col: str,
    seed: int,
    by: Sequence[str],
    share: float = 1.0,
) -> DataFrame:
    """Rank by digest. Digests are uniform over ``[0, share)``, so bucketing needs no sampling."""
    n_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    bucket_id = F.floor(digest_to_fraction("_digest") * (n_buckets / share))
    hashed_df = df.withColumn("_digest", row_digest(id_col, seed))
    return with_rank(hashed_df, name, ["_digest"], by, bucket_id).drop("_digest")


def _allocate_quotas(n_samples: int, class_counts: Counts) -> Counts:
    """Allocate ``n_samples`` proportionally by largest remainder; ties go to the lowest class."""
    total = sum(class_counts.values())
    quotas = {
        label: divmod(n_samples * count, total) for label, count in class_counts.items()
    }
    n_remaining = n_samples - sum(base_quota for base_quota, _ in quotas.values())
    order = sorted(quotas, key=lambda label: (-quotas[label][1], label is None, label))
    return {
        label: quotas[label][0] + (rank < n_remaining)
        for rank, label in enumerate(order)
    }


def _is_within_quota(
    df: DataFrame,
    digest: Column,
    class_col: str | None,
    share: float,
    compute_quotas: Callable[[Counts], Counts],
) -> Column:
    """Build a predicate that selects the rows with the lowest digests, up to each class's quota.

    For n rows, the cutoff digest lies within about 1/sqrt(n) of ``share``. A histogram with finer
    bins near ``share`` therefore narrows it down to a bin of roughly sqrt(n)/1000 rows. Only that
    bin is sorted, and the sort is skipped if the quota ends on the bin boundary.
    """
    label = F.col(class_col) if class_col else F.lit(0)
    offset = f"(fraction - {double(share)})"
    bin_sql = f"floor({_BINS_PER_DOUBLING} * sign({offset}) * log2(1 + abs({offset}) * {2**52}))"
    binned_df = (
        df.select(label.alias("label"), digest.alias("digest"))
        .withColumn("fraction", digest_to_fraction("digest"))
        .withColumn("bin", F.expr(bin_sql))
    )
    histograms = defaultdict(list)
    counts_df = binned_df.groupBy("label", "bin").agg(F.count("*"), F.max("fraction"))
    for value, *fields in collect_bounded(
        counts_df, _MAX_HISTOGRAM_ROWS, "bins of classes"
    ):
        histograms[value].append(_HistogramBin(*fields))

    class_counts = {
        value: sum(b.size for b in bins) for value, bins in histograms.items()
    }
    cutoffs, partial_bins, cutoff_ranks = {}, {}, {}
    for value, quota in compute_quotas(class_counts).items():
        cutoff_bin, rank_in_bin = _find_bin(histograms[value], quota)
        if rank_in_bin == cutoff_bin.size:
            cutoffs[value] = max_digest_for_fraction(cutoff_bin.top_fraction)
        elif rank_in_bin:
            partial_bins[value], cutoff_ranks[value] = cutoff_bin.number, rank_in_bin
    if partial_bins:
        rank_in_bin = F.row_number().over(
            Window.partitionBy("label", "bin").orderBy("digest")
        )
        cutoffs_df = (
            binned_df.filter(
                F.col("bin") == _lookup_by_class(F.col("label"), partial_bins)
            )
            .withColumn("place", rank_in_bin)
            .filter(F.col("place") == _lookup_by_class(F.col("label"), cutoff_ranks))
        )
        cutoffs.update(cutoffs_df.select("label", "digest").collect())
    return digest <= _lookup_by_class(label, cutoffs)


def _find_bin(
    histogram: Sequence[_HistogramBin], position: int
) -> tuple[_HistogramBin, int]:
    """Return the bin containing the row at 1-based ``position`` and the row's rank within it."""
    for hist_bin in sorted(histogram):
        if position <= hist_bin.size:
            return hist_bin, position
        position -= hist_bin.size
    raise ValueError("the input changed while it was being sampled")


def _lookup_by_class(label: Column, values: Mapping) -> Column:
    result = F.when(F.lit(False), None)
    for class_label, value in values.items():
        result = result.when(label.eqNullSafe(class_label), value)
    return result
