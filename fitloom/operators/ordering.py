"""Sorting, ranking and running totals that never move a whole table or group into one task.

A window function processes all rows of a group in one task. To avoid that, rows are first
range-partitioned into evenly sized buckets. Each bucket is aggregated independently, and only the
per-bucket totals are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.values import ColumnLike
from fitloom.operators.cleaning import missing_value_predicates
from fitloom.session import materialize

RANGE = "_range"
GROUP = "_group"


def sort_rows(
    df: DataFrame, by: str, tiebreaker: str, ascending: bool = True
) -> DataFrame:
    """Sort by one column with missing values last, breaking ties by ``tiebreaker``."""
    key = F.when(~F.expr(missing_value_predicates(df)[by]), F.col(by))
    return df.orderBy(
        key.asc_nulls_last() if ascending else key.desc_nulls_last(), tiebreaker
    )


def top_k(
    df: DataFrame, by: str, k: int, tiebreaker: str, ascending: bool = False
) -> DataFrame:
    """Return the first ``k`` rows in ``sort_rows`` order without a full sort."""
    return sort_rows(df, by, tiebreaker, ascending).limit(k)


def with_range_buckets(
    df: DataFrame, order_by: Sequence[ColumnLike], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``GROUP``, a composite key of ``by``, and ``RANGE``, a bucket id in ``order_by`` order.

    Range boundaries are resampled on every action, so materialize the result before reusing it.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by)
    return partitioned_df.withColumns(
        {RANGE: F.spark_partition_id(), GROUP: _group(by)}
    )


def sum_within_range(value: ColumnLike, order_by: Sequence[ColumnLike]) -> Column:
    """Return the running total within each range bucket and group, including the current row."""
    window = Window.partitionBy(RANGE, GROUP).orderBy(*order_by)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sum_preceding_ranges(total_col: str) -> Column:
    """Sum ``total_col`` over the group's preceding buckets, given one row per bucket and group."""
    window = Window.partitionBy(GROUP).orderBy(RANGE)
    return F.sum(total_col).over(window) - F.col(total_col)


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    bucket_id: Column | None = None,
) -> DataFrame:
    """Add ``running_<column>``, the sum through the current row, and ``total_<column>``.

    ``order_by`` must have no ties within each ``by`` group. If evenly sized range buckets for that
    ordering are known, pass them as ``bucket_id`` to avoid a shuffle; ``df`` is then read twice.
    """
    if bucket_id is None:
        bucketed_df = materialize(with_range_buckets(df, order_by, by))
    else:
        bucketed_df = df.withColumns({RANGE: bucket_id, GROUP: _group(by)})
    sums_df = bucketed_df.groupBy(RANGE, GROUP).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets_df = materialize(sums_df).select(
        RANGE,
        GROUP,
        *(sum_preceding_ranges(name).alias(f"running_{name}") for name in columns),
        *(
            F.sum(name).over(Window.partitionBy(GROUP)).alias(f"total_{name}")
            for name in columns
        ),
    )
    running_cols = {
        f"running_{name}": F.col(f"running_{name}") + sum_within_range(name, order_by)
        for name in columns
    }
    return (
        bucketed_df.join(offsets_df, [RANGE, GROUP])
        .withColumns(running_cols)
        .drop(RANGE, GROUP)
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    bucket_id: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based rank within its group. ``order_by`` must have no ties."""
    ranked_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), ["_one"], order_by, by, bucket_id
    )
    return ranked_df.withColumnRenamed("running__one", rank_col).drop(
        "_one", "total__one"
    )


def _group(by: Sequence[str]) -> Column:
    """Build a null-safe join key from ``by``; structs compare equal even with null fields."""
    return F.struct(*by) if by else F.lit(0)
