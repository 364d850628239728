"""Campaign cleaning and feature engineering: text, calendar and category-relative features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.dates import calendar_parts, duration_days, weekend_flag
from fitloom.functions.numeric import cut, is_above, safe_divide
from fitloom.functions.text import composite_key, syllable_count, word_count
from fitloom.functions.values import fill_missing, flag_equals, map_values, recode
from fitloom.jobs import job
from fitloom.operators.cleaning import nullify_non_finite
from fitloom.operators.groups import (
    weekly_averages,
    weekly_statistics,
    with_competition,
    with_fitted_competition,
    with_relative_levels,
)
from fitloom.operators.joins import union_runs
from fitloom.operators.profiling import missing_values
from fitloom.sources.folders import Output, open_output
from fitloom.sources.schemas import CAMPAIGN_SCHEMA
from fitloom.sources.tables import read_table

CAMPAIGN_ID = "campaign_id"
SUCCESSFUL = "successful"
UNSUCCESSFUL = "unsuccessful"
UNSUCCESSFUL_STATES = ("failed", "canceled", "suspended")
MIN_GOAL_THRESHOLD = 100
PLEDGE_COLUMNS = ("pledged", "usd_pledged", "usd_pledged_real")

# Bucket edges for each ratio column.
BUCKET_EDGES = {
    "competition_quotient": (0, 0.25, 1, 1.5, 2.5, 10),
    "duration_level": (0, 0.25, 1, 2, 4),
    "goal_level": (0, 0.5, 1.5, 5, 200),
}

FEATURE_COLUMNS = (
    *(name for name in CAMPAIGN_SCHEMA if name != "usd_pledged_real"),
    "syllable_count",
    "launched_month",
    "launched_day",
    "launched_year",
    "launched_quarter",
    "is_weekend",
    "num_words",
    "duration",
    "competition_quotient",
    "goal_level",
    "duration_level",
    "competition_quotient_bucket",
    "duration_level_bucket",
    "goal_level_bucket",
    "average_amount_per_backer",
    "currency_usd_flag",
)

_CATEGORY_STATS_ARGS = {
    "category": "main_category",
    "time": "launched",
    "levels_of": ("goal", "duration"),
}

# Placeholder for null names in word and syllable counts.
_MISSING_NAME = "nan"


def load_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Load the raw campaign export."""
    return read_table(spark, source, "campaigns").select(*CAMPAIGN_SCHEMA)


def is_finished_campaign() -> Column:
    """Match ended campaigns with a goal above ``MIN_GOAL_THRESHOLD``, regardless of currency."""
    return F.col("state").isin(SUCCESSFUL, *UNSUCCESSFUL_STATES) & is_above(
        "goal", MIN_GOAL_THRESHOLD
    )


def outcome_label() -> Column:
    """Return the target label: 1 for an unsuccessful campaign, 0 for a successful one."""
    return map_values("state", {SUCCESSFUL: 0, UNSUCCESSFUL: 1})


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Filter to finished campaigns, binarise their state and fill missing USD pledges."""
    return fill_missing_pledges(_filter_finished(campaigns))


def fill_missing_pledges(campaigns: DataFrame) -> DataFrame:
    """Fill missing ``usd_pledged`` values from ``usd_pledged_real``."""
    return campaigns.withColumn(
        "usd_pledged", fill_missing("usd_pledged", "usd_pledged_real")
    )


def category_statistics(cleaned: DataFrame) -> DataFrame:
    """Compute weekly competition quotients and the mean goal and duration per category."""
    return weekly_statistics(_with_duration(cleaned), **_CATEGORY_STATS_ARGS)


def with_campaign_features(
    cleaned: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for cleaned campaigns, keeping rows with null features.

    Category-relative features use saved ``category_statistics`` if provided; otherwise the
    statistics are computed from the input.
    """
    duration_df = _with_duration(cleaned)
    if statistics is None:
        enriched = with_competition(duration_df, CAMPAIGN_ID, **_CATEGORY_STATS_ARGS)
    else:
        enriched = with_fitted_competition(
            statistics, duration_df, CAMPAIGN_ID, **_CATEGORY_STATS_ARGS
        )
    date_parts = calendar_parts("launched")
    derived_cols = {
        "syllable_count": syllable_count(_name_or_default()),
        "num_words": word_count(_name_or_default()),
        "launched_year": date_parts["year"],
        "launched_quarter": date_parts["quarter"],
        "launched_month": date_parts["month"],
        "launched_day": date_parts["weekday"],
        "is_weekend": weekend_flag("launched"),
        "average_amount_per_backer": safe_divide("usd_pledged", "backers"),
        "currency_usd_flag": flag_equals("currency", "USD"),
    }
    return enriched.withColumns(derived_cols | _bucketize_ratios(*BUCKET_EDGES)).select(
        *FEATURE_COLUMNS
    )


@job
def campaign_clean(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Write the cleaned campaigns, state counts and a missing-value report."""
    campaigns = load_campaigns(spark, source)
    folder = open_output(spark, output)
    cleaned = folder.write("cleaned_campaigns", clean_campaigns(campaigns))
    stages = union_runs({"raw": campaigns, "cleaned": cleaned}, "stage")
    state_counts = stages.groupBy("stage", "state").agg(F.count("*").alias("n_rows"))
    folder.write("state_counts", state_counts)
    folder.write_report(
        "missing_before_fill", missing_values(_filter_finished(campaigns))
    )
    return cleaned


@job
def campaign_features(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Write the 29-column table of text, calendar, competition and category-relative features."""
    features = with_campaign_features(clean_campaigns(load_campaigns(spark, source)))
    return open_output(spark, output).write("campaign_features", features)


@job
def campaign_name_features(spark: SparkSession, source: str) -> DataFrame:
    """Count the words and estimate the syllables of every campaign name."""
    return load_campaigns(spark, source).select(
        CAMPAIGN_ID,
        word_count(_name_or_default()).alias("num_words"),
        syllable_count(_name_or_default()).alias("syllable_count"),
        syllable_count(_name_or_default(), mode="corrected").alias(
            "syllables_corrected"
        ),
    )


@job
def campaign_competition(spark: SparkSession, source: str) -> DataFrame:
    """Compare the launch count in each campaign's week with its category's weekly average."""
    cleaned = clean_campaigns(load_campaigns(spark, source))
    projected = cleaned.select(CAMPAIGN_ID, "main_category", "launched")
    year_week = composite_key([F.year("launched"), F.weekofyear("launched")])
    return (
        with_competition(projected, CAMPAIGN_ID, "main_category", "launched")
        .select(
            CAMPAIGN_ID,
            year_week.alias("year_week"),
            "week_launches",
            "competition_quotient",
        )
        .withColumns(_bucketize_ratios("competition_quotient"))
    )


@job
def campaign_relative_levels(spark: SparkSession, source: str) -> DataFrame:
    """Divide each campaign's goal and duration by the category means and bucket the ratios."""
    duration = duration_days("launched", "deadline").alias("duration")
    cleaned = clean_campaigns(load_campaigns(spark, source))
    projected = cleaned.select(CAMPAIGN_ID, "main_category", "goal", duration)
    return (
        with_relative_levels(
            projected, CAMPAIGN_ID, ["main_category"], ["goal", "duration"]
        )
        .select(CAMPAIGN_ID, "duration", "goal_level", "duration_level")
        .withColumns(_bucketize_ratios("goal_level", "duration_level"))
    )


@job
def category_weekly_average(spark: SparkSession, source: str) -> DataFrame:
    """Compute the average number of launches per active week in each main category."""
    cleaned = clean_campaigns(load_campaigns(spark, source))
    averages = weekly_averages(cleaned, "main_category", "launched")
    return averages.withColumnRenamed("n_rows", "n_campaigns")


@job
def crowded_week_success(spark: SparkSession, source: str) -> DataFrame:
    """Compute the success rate by main category and launch-week competition bucket."""
    success_count = F.count_if(F.col("state") == SUCCESSFUL)
    return (
        with_campaign_features(clean_campaigns(load_campaigns(spark, source)))
        .dropna(subset=["competition_quotient_bucket"])
        .groupBy("main_category", "competition_quotient_bucket")
        .agg(
            F.count("*").alias("n_campaigns"),
            success_count.alias("n_successful"),
            (success_count / F.count("*")).alias("success_rate"),
            F.avg("goal_level").alias("mean_goal_level"),
            F.coalesce(F.sum("usd_pledged"), F.lit(0.0)).alias("total_usd_pledged"),
        )
    )


def _filter_finished(campaigns: DataFrame) -> DataFrame:
    outcome = recode("state", dict.fromkeys(UNSUCCESSFUL_STATES, UNSUCCESSFUL))
    finished = campaigns.filter(is_finished_campaign()).withColumn("state", outcome)
    return nullify_non_finite(finished, PLEDGE_COLUMNS)


def _with_duration(campaigns: DataFrame) -> DataFrame:
    return campaigns.withColumn("duration", duration_days("launched", "deadline"))


def _name_or_default() -> Column:
    return F.coalesce("name", F.lit(_MISSING_NAME))


def _bucketize_ratios(*ratio_cols: str) -> dict[str, Column]:
    return {f"{name}_bucket": cut(name, BUCKET_EDGES[name]) for name in ratio_cols}
