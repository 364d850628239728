"""Feature standardisation that is fitted once on training data and applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import is_finite
from fitloom.functions.sql_text import double, quoted
from fitloom.functions.vectors import assemble_vector, vector_from_terms
from fitloom.session import create_local_df


@dataclass(frozen=True)
class Standardizer:
    """Per-column mean and population standard deviation, which is 0 for constant columns."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        """Compute statistics for all columns in one pass, ignoring non-finite values."""
        # Detect constant columns by min and max, as rounding can give them a tiny nonzero stddev.
        stddev = F.expr("if(min(x) < max(x), stddev_pop(x), 0D)")
        values_df = df.select(
            F.posexplode(assemble_vector(columns)).alias("position", "x")
        )
        stats_df = (
            values_df.filter(is_finite("x")).groupBy("position").agg(F.avg("x"), stddev)
        )
        means = [0.0] * len(columns)
        stddevs = [0.0] * len(columns)
        for position, *stats in stats_df.collect():
            means[position], stddevs[position] = stats
        return cls(list(columns), means, stddevs)

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> Standardizer:
        """Load a fitted instance from the output of ``to_frame``."""
        rows = sorted(
            stats_df.select("position", "feature", "mean", "deviation").collect()
        )
        _, columns, means, stddevs = map(list, zip(*rows))
        return cls(columns, means, stddevs)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its mean and standard deviation."""
        rows = zip(range(len(self.columns)), self.columns, self.means, self.deviations)
        schema = "position int, feature string, mean double, deviation double"
        return create_local_df(spark, rows, schema)

    def terms(self) -> list[str]:
        """Return a SQL expression to standardise each column; constant columns map to 0."""
        column_stats = zip(map(quoted, self.columns), self.means, self.deviations)
        return [
            (
                f"({name} - {double(mean)}) / {double(stddev)}"
                if stddev
                else f"abs({name} * 0D)"
            )
            for name, mean, stddev in column_stats
        ]

    def vector(self) -> Column:
        """Assemble the standardised values into a vector column."""
        return vector_from_terms(self.terms())

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with its standardised value."""
        return df.withColumns(dict(zip(self.columns, map(F.expr, self.terms()))))
