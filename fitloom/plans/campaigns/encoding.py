"""Jobs that encode campaign features and apply a saved encoding to new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.jobs import job
from fitloom.operators.cleaning import nullify_non_finite
from fitloom.operators.encoding import Levels, ordinal_encode
from fitloom.operators.scaling import Standardizer
from fitloom.plans.campaigns.features import CAMPAIGN_ID, load_campaigns
from fitloom.sources.folders import Output, OutputFolder, open_output
from fitloom.sources.tables import read_table

_CATEGORICAL_COLUMNS = ("main_category", "currency")
_NUMERIC_COLUMNS = ("goal", "backers")


def save_encoding(campaigns: DataFrame, folder: OutputFolder) -> None:
    """Fit categorical levels and scaling statistics on existing campaigns and save both."""
    folder.write("levels", Levels(campaigns, _CATEGORICAL_COLUMNS).table)
    folder.write_report(
        "scaling", Standardizer.fit(campaigns, _NUMERIC_COLUMNS).to_frame(folder.spark)
    )


def encode_updates(updates: DataFrame, folder: OutputFolder) -> DataFrame:
    """Deduplicate the updates and apply the saved encoding.

    Unseen categories are encoded as zeros and counted in ``n_unseen``.
    """
    levels = Levels(folder.read("levels"), _CATEGORICAL_COLUMNS)
    scaler = Standardizer.from_frame(folder.read("scaling"))
    distinct_df = updates.select(
        "update_id", *_CATEGORICAL_COLUMNS, *_NUMERIC_COLUMNS
    ).distinct()
    encoded_df = levels.with_codes(
        nullify_non_finite(distinct_df, ["goal"]), "update_id"
    )
    return scaler.transform(encoded_df).select(
        "update_id",
        levels.indicators().alias("indicators"),
        levels.count_unseen().alias("n_unseen"),
        *(F.col(name).alias(f"{name}_scaled") for name in _NUMERIC_COLUMNS),
    )


@job
def campaign_ordinal_codes(spark: SparkSession, source: str) -> DataFrame:
    """Ordinal-encode the categorical columns and the launch year in sorted value order."""
    categorical_cols = ["main_category", "category", "currency", "country"]
    year = F.year("launched").alias("year")
    campaigns = load_campaigns(spark, source).select(
        CAMPAIGN_ID, *categorical_cols, year
    )
    encoded_df = ordinal_encode(campaigns, CAMPAIGN_ID, [*categorical_cols, "year"])
    return encoded_df.select(
        CAMPAIGN_ID, *(f"{name}_code" for name in [*categorical_cols, "year"])
    )


@job
def campaign_encode_new_rows(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Fit and save an encoding on existing campaigns, then apply it to campaign updates."""
    folder = open_output(spark, output)
    save_encoding(load_campaigns(spark, source), folder)
    return encode_updates(read_table(spark, source, "campaign_updates"), folder)
