"""Ordinal and one-hot encoding of categorical columns, with levels sorted by value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.sql_text import quoted
from fitloom.functions.values import flag, flag_equals
from fitloom.operators.joins import Lookup
from fitloom.operators.ordering import with_rank
from fitloom.session import (
    RowLimitExceededError,
    collect_bounded,
    materialize,
    create_local_df,
)

# Up to this many levels, searching an array literal is faster than joining a lookup table.
MAX_INLINE_LEVELS = 500


@dataclass(frozen=True)
class Vocabulary:
    """Sorted levels of low-cardinality columns, inlined as literals so they also work on streams."""

    levels: Mapping[str, Sequence]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_INLINE_LEVELS
    ) -> Vocabulary:
        """Collect the non-null levels in one pass. For more than ``max_levels``, use ``Levels``."""
        rows = collect_bounded(_distinct_values(df, columns), max_levels, "levels")
        return cls(
            {
                name: sorted(row[name] for row in rows if row[name] is not None)
                for name in columns
            }
        )

    @classmethod
    def from_frame(cls, vocabulary_df: DataFrame) -> Vocabulary:
        """Load a vocabulary from a DataFrame created by ``to_frame``."""
        return cls(vocabulary_df.first().asDict())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with an array of levels for each column."""
        return spark.range(1).select(
            *(self._literal(name).alias(name) for name in self.levels)
        )

    @property
    def feature_names(self) -> list[str]:
        """Indicator column names in order, formatted as ``<column>_<level>``."""
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def code(self, name: str) -> Column:
        """Return the value's zero-based index among the column's levels, or -1 if null or unseen."""
        if not self.levels[name]:
            return F.lit(-1)
        position = F.array_position(self._literal(name), F.col(quoted(name)))
        return (F.coalesce(position, F.lit(0)) - 1).cast("int")

    def indicator_columns(self) -> dict[str, Column]:
        """Return a 0/1 column per level, keyed by feature name. Null or unseen values give zeros."""
        indicators = (
            flag_equals(quoted(name), level)
            for name, levels in self.levels.items()
            for level in levels
        )
        return dict(zip(self.feature_names, indicators))

    def _literal(self, name: str) -> Column:
        levels = list(self.levels[name])
        return F.lit(levels) if levels else F.array().cast("array<string>")


class Levels:
    """Sorted, non-null levels of categorical columns of any cardinality.

    Small vocabularies are inlined in the query plan as array literals. Larger ones stay distributed
    and are ranked and joined as lookup tables. Both strategies produce the same codes.

    Attributes:
        table: One row per level, with nulls in all other columns. Refitting on it reproduces the
            same levels, so save this table to persist the encoding.
        sizes: The number of levels in each column.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._listed: Vocabulary | None = None
        self._ranks: dict[str, Lookup] = {}
        try:
            self._listed = Vocabulary.fit(df, columns)
        except RowLimitExceededError:
            self.table = materialize(_distinct_values(df, columns))
            for name in columns:
                ranked_df = with_rank(self.table.select(name).dropna(), "_rank", [name])
                self._ranks[name] = Lookup(ranked_df, [name])
            self.sizes = {name: lookup.n_rows for name, lookup in self._ranks.items()}
        else:
            levels = self._listed.levels
            records = ({name: level} for name in columns for level in levels[name])
            rows = [[record.get(name) for name in columns] for record in records]
            schema = df.select(*map(quoted, columns)).schema.toNullable()
            self.table = create_local_df(df.sparkSession, rows, schema)
            self.sizes = {name: len(levels[name]) for name in columns}

    def with_codes(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add ``<column>_code``: the value's zero-based level index, or -1 if null or unseen."""
        if self._listed:
            return df.withColumns(
                {f"{name}_code": self._listed.code(name) for name in self.sizes}
            )
        code = (F.coalesce("_rank", F.lit(0)) - 1).cast("int")
        for name, lookup in self._ranks.items():
            df = (
                lookup.join(df, id_col=id_col)
                .withColumn(f"{name}_code", code)
                .drop("_rank")
            )
        return df

    def indicators(self) -> Column:
        """One-hot encode the code columns into a single array. Null or unseen values give zeros."""
        return F.concat(
            *(one_hot(F.col(f"{name}_code"), n) for name, n in self.sizes.items())
        )

    def count_unseen(self) -> Column:
        """Count each row's non-null values not seen during fitting, using the code columns."""
        unseen_predicates = (
            F.isnotnull(name) & (F.col(f"{name}_code") < 0) for name in self.sizes
        )
        return sum(map(flag, unseen_predicates), F.lit(0))

    def feature_names(
        self, leading: Sequence[str] = (), trailing: Sequence[str] = ()
    ) -> DataFrame:
        """Return each ``feature`` name with its one-based ``position``.

        The indicator names are placed between the ``leading`` and ``trailing`` names.
        """
        spark = self.table.sparkSession
        schema = "position int, feature string"
        if self._listed:
            names = [*leading, *self._listed.feature_names, *trailing]
            return create_local_df(spark, enumerate(names, 1), schema)
        *offsets, end = accumulate(self.sizes.values(), initial=len(leading))
        indicator_dfs = (
            lookup.table.select(
                (F.col("_rank") + offset).cast("int"),
                F.concat(F.lit(f"{name}_"), F.col(name)),
            )
            for (name, lookup), offset in zip(self._ranks.items(), offsets)
        )
        extra_names_df = create_local_df(
            spark, [*enumerate(leading, 1), *enumerate(trailing, end + 1)], schema
        )
        return reduce(DataFrame.union, indicator_dfs, extra_names_df)


def one_hot(code: Column, width: int) -> Column:
    """Return a one-hot vector with a 1 at index ``code``, or all zeros if ``code`` is -1."""
    # Pad a single 1 with zeros on both sides, then slice so that it ends up at index ``code``.
    zeros = F.array_repeat(F.lit(0), width)
    return F.slice(F.concat(zeros, F.lit([1]), zeros), width + 1 - code, width)


def ordinal_encode(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code``: the value's zero-based index in sorted order, or -1 if null."""
    return Levels(df, columns).with_codes(df, id_col)


def _distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    quoted_cols = [quoted(name) for name in columns]
    distinct_df = df.groupingSets([[name] for name in quoted_cols], *quoted_cols).agg(
        F.grouping_id()
    )
    return distinct_df.select(*quoted_cols).dropna("all")
