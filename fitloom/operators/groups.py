"""Group-level statistics joined back onto each row.

These use an aggregation and a join instead of a window, so no task has to hold an entire group.
Rows with a null key belong to no group and get nulls. When the statistics are too large to
broadcast, hot keys are salted by ``id_col`` to spread their rows across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.numeric import safe_divide
from fitloom.operators.joins import Lookup

_UNDATED_WEEK_KEY = 0


def with_group_statistics(
    df: DataFrame, id_col: str, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, such as a count, distinct count or mean."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    stats_lookup = Lookup(
        df.dropna(subset=list(keys)).groupBy(*keys).agg(*agg_exprs), keys
    )
    return stats_lookup.join(df, id_col=id_col)


def with_relative_levels(
    df: DataFrame, id_col: str, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_level``: the value divided by its group mean, or null if that mean is 0."""
    mean_exprs = {f"_mean_{name}": F.avg(name) for name in columns}
    return _divide_by_means(
        with_group_statistics(df, id_col, keys, **mean_exprs), columns
    )


def weekly_averages(df: DataFrame, category: str, time: str) -> DataFrame:
    """Compute ``n_rows``, ``active_weeks`` and ``weekly_average`` (rows per active week) by category."""
    weekly_counts_df = (
        df.dropna(subset=[category, time]).groupBy(category, _week_key(time)).count()
    )
    return weekly_counts_df.groupBy(category).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("active_weeks"),
        F.avg("count").alias("weekly_average"),
    )


def competition_quotient(category: str, launches_col: str = "week_launches") -> Column:
    """Return the ratio of a week's launches to the category's weekly average.

    Expects one row per category and week, so each window partition is bounded by the number of
    active weeks.
    """
    window = Window.partitionBy(category)
    return safe_divide(
        F.col(launches_col) * F.count(launches_col).over(window),
        F.sum(launches_col).over(window),
    )


def with_competition(
    df: DataFrame, id_col: str, category: str, time: str, levels_of: Sequence[str] = ()
) -> DataFrame:
    """Add ``week_launches`` and ``competition_quotient`` for each row's category and week.

    Weeks are keyed by calendar year and ISO week number. The same pass also computes the ratio of
    each ``levels_of`` column to its category mean, as in ``with_relative_levels``.
    """
    stats_lookup = Lookup(
        weekly_statistics(df, category, time, levels_of), [category, "_week"]
    )
    joined_df = stats_lookup.join(
        df.withColumn("_week", _week_key(time)), id_col=id_col
    )
    return _divide_by_means(joined_df.drop("_week"), levels_of)


def with_fitted_competition(
    stats_df: DataFrame,
    df: DataFrame,
    id_col: str,
    category: str,
    time: str,
    levels_of: Sequence[str] = (),
) -> DataFrame:
    """Add the competition quotient and relative levels from precomputed ``weekly_statistics``.

    Unseen weeks default to a quotient of 1.0, and unseen categories get null levels.
    """
    quotients_df = stats_df.select(category, "_week", "competition_quotient")
    means_df = stats_df.select(
        category, *(f"_mean_{name}" for name in levels_of)
    ).distinct()
    keyed_df = df.withColumn("_week", _week_key(time))
    with_quotient_df = (
        Lookup(quotients_df, [category, "_week"])
        .join(keyed_df, id_col=id_col)
        .drop("_week")
    )
    joined_df = Lookup(means_df, [category]).join(with_quotient_df, id_col=id_col)
    return _divide_by_means(joined_df.fillna({"competition_quotient": 1.0}), levels_of)


def weekly_statistics(
    df: DataFrame, category: str, time: str, levels_of: Sequence[str] = ()
) -> DataFrame:
    """Compute launch counts and competition quotients by category and week, plus category means."""
    weekly_df = (
        df.withColumn("_week", _week_key(time))
        .dropna(subset=[category])
        .groupBy(category, "_week")
        .agg(
            F.nullifzero(F.count(time)).alias("week_launches"),
            *(F.sum(name).alias(f"_sum_{name}") for name in levels_of),
            *(F.count(name).alias(f"_count_{name}") for name in levels_of),
        )
    )

    def sum_over_category(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(category))

    return weekly_df.select(
        category,
        "_week",
        "week_launches",
        competition_quotient(category).alias("competition_quotient"),
        *(
            safe_divide(
                sum_over_category(f"_sum_{c}"), sum_over_category(f"_count_{c}")
            ).alias(f"_mean_{c}")
            for c in levels_of
        ),
    )


def _week_key(time: str) -> Column:
    """Build a year-week key. Undated rows get a sentinel so they still count in their category."""
    return F.coalesce(F.year(time) * 100 + F.weekofyear(time), F.lit(_UNDATED_WEEK_KEY))


def _divide_by_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    ratio_exprs = {
        f"{name}_level": safe_divide(name, f"_mean_{name}") for name in columns
    }
    return df.withColumns(ratio_exprs).drop(*(f"_mean_{name}" for name in columns))
