"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql_text import quoted
from fitloom.session import materialize

BROADCAST_BYTES = 32 * 2**20

# Keys with more rows than this are salted to spread them across tasks.
_ROWS_PER_SALT = 1_000_000
# Cap on the number of salted keys. Any key beyond it holds less than 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000


class Lookup:
    """A materialized lookup table with one row per key, for joining onto large inputs.

    If its estimated size is within ``broadcast_bytes``, it is broadcast to avoid shuffling the
    large side. Otherwise both sides are shuffled, and the large side's hot keys are salted.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], broadcast_bytes: int | None = None
    ):
        self.table = materialize(table)
        self.on = list(on)
        self.n_rows, size_bytes = self.table.agg(
            F.count("*"), F.sum(_estimate_row_bytes(table))
        ).first()
        broadcast_threshold = (
            BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        )
        self.is_small = (size_bytes or 0) <= broadcast_threshold

    def join(
        self, rows: DataFrame, how: str = "left", id_col: str | None = None
    ) -> DataFrame:
        """Join the lookup table onto ``rows``; ``how`` is left, inner, left_semi or left_anti.

        Hot keys are salted by a hash of ``id_col``. Omit it when the keys are not skewed, to skip
        the pass that counts rows per key.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.on, how)
        if id_col is None:
            return rows.join(self.table, self.on, how)
        return self._salted_join(rows, how, id_col)

    def _salted_join(self, rows: DataFrame, how: str, id_col: str) -> DataFrame:
        key_col, n_salts_col, salt_col = (
            unique_column_name(rows, c) for c in ("key", "salts", "salt")
        )
        # Fixed-width hashes bound the size of the hot key table regardless of key type.
        key_hash = F.xxhash64(
            *(F.col(quoted(c)).cast(self.table.schema[c].dataType) for c in self.on)
        )
        hot_keys_df = materialize(
            rows.groupBy(key_hash.alias(key_col))
            .agg(F.ceil(F.count("*") / _ROWS_PER_SALT).alias(n_salts_col))
            .filter(F.col(n_salts_col) > 1)
            .orderBy(F.desc(n_salts_col), key_col)
            .limit(_MAX_SALTED_KEYS)
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.withColumn(key_col, key_hash).join(
                F.broadcast(hot_keys_df), key_col, "left"
            )
            return joined_df.withColumn(salt_col, salt).drop(key_col, n_salts_col)

        n_salts = F.coalesce(n_salts_col, F.lit(1))
        row_salt = F.pmod(F.xxhash64(quoted(id_col)), n_salts)
        exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        left = add_salt(rows, row_salt)
        right = add_salt(self.table, exploded_salts)
        return left.join(right, [*self.on, salt_col], how).drop(salt_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_cols:
        name += "_"
    return name


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Tied rows must be exact duplicates.

    Unlike a window function, this aggregation reduces hot keys on the map side.
    """
    sort_key = (
        quoted(order[0])
        if len(order) == 1
        else f"struct({', '.join(map(quoted, order))})"
    )
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.expr(f"max_by({c}, {sort_key}) AS {c}") for c in value_cols)
    )


def align_columns(
    dfs: Sequence[DataFrame], on: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join DataFrames that each have one row per key; ``how="left"`` keeps the first one's keys."""
    return reduce(lambda left, right: left.join(right, list(on), how), dfs)


def union_runs(runs: Mapping[object, DataFrame], run_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending ``run_col`` to identify each row's run."""
    tagged_dfs = (df.select(F.lit(run).alias(run_col), "*") for run, df in runs.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def pivot_runs(
    df: DataFrame, index: str, run_col: str, value: str, runs: Sequence[str]
) -> DataFrame:
    """Pivot ``value`` into one column per run, grouped by ``index``. Missing values are null."""
    pivot_exprs = (
        F.max(F.when(F.col(run_col) == run, F.col(value))).alias(run) for run in runs
    )
    return df.groupBy(index).agg(*pivot_exprs)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a broadcast hash table."""
    size_exprs = [f"{32 + 8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json({quoted(name)})), 0)"
            )
    return F.expr(" + ".join(size_exprs))
