"""Incrementally maintain the weekly competition table from the stream of campaign updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.jobs import job
from fitloom.operators.groups import competition_quotient
from fitloom.plans.campaigns.features import is_finished_campaign, load_campaigns
from fitloom.plans.campaigns.ingest import open_campaign_table, get_latest_updates
from fitloom.session import materialize
from fitloom.sources.folders import Output, open_output
from fitloom.sources.keyed_table import KeyedTable
from fitloom.sources.tables import stream_table
from fitloom.streaming.runner import for_each_batch

_WEEKLY_INPUT_COLUMNS = ("state", "goal", "main_category", "launched")
_WEEK_KEY_SCHEMA = {
    "main_category": "string",
    "launched_year": "int",
    "launched_week": "int",
}
_WEEKLY_STATS_SCHEMA = {
    **_WEEK_KEY_SCHEMA,
    "week_launches": "bigint",
    "competition_quotient": "double",
}


@job
def stream_weekly_competition(
    spark: SparkSession, source: str, output: Output = None, interval: str | None = None
) -> DataFrame:
    """Update weekly launch counts and competition quotients as campaign updates arrive.

    Each update decrements the count for the campaign's previous week and increments the count for
    its new week, avoiding a full recount. The weekly table is written before the campaign table
    so that a replayed batch reads the same previous rows.
    """
    folder = open_output(spark, output)
    initial_snapshot = load_campaigns(spark, source)
    campaign_table = open_campaign_table(
        folder.subfolder("current_campaigns"), initial_snapshot
    )
    weekly_table = KeyedTable(
        folder.subfolder("weekly_competition"),
        _WEEKLY_STATS_SCHEMA,
        list(_WEEK_KEY_SCHEMA),
    )
    if not weekly_table.exists():
        weekly_table.upsert(
            _aggregate_weekly_quotients(_get_launch_deltas(campaign_table.read(), 1))
        )

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            get_latest_updates(campaign_table, batch_df, recall=_WEEKLY_INPUT_COLUMNS)
        )
        deltas = _get_launch_deltas(updates, 1).unionByName(
            _get_launch_deltas(updates.select("previous.*"), -1)
        )
        existing_counts = weekly_table.read_matching(
            deltas.select("main_category")
        ).drop("competition_quotient")
        updated_stats = _aggregate_weekly_quotients(existing_counts.unionByName(deltas))
        weekly_table.upsert(
            updated_stats, batch_id + 1, withdraw=F.isnull("week_launches")
        )
        campaign_table.upsert(updates, batch_id + 1)

    for_each_batch(
        stream_table(spark, source, "campaign_updates"), folder, apply_updates, interval
    )
    return weekly_table.read()


def _get_launch_deltas(campaigns: DataFrame, delta: int) -> DataFrame:
    """Return each eligible campaign's category and launch week, with ``delta`` as its count."""
    eligible = campaigns.filter(is_finished_campaign()).dropna(
        subset=["main_category", "launched"]
    )
    return eligible.select(
        "main_category",
        F.year("launched").alias("launched_year"),
        F.weekofyear("launched").alias("launched_week"),
        F.lit(delta).alias("week_launches"),
    )


def _aggregate_weekly_quotients(launches: DataFrame) -> DataFrame:
    """Sum launches by category and week, and compute the competition quotients.

    The input must include every week of each category. Weeks whose count drops to zero get nulls
    and are not counted as active.
    """
    total = F.nullifzero(F.sum("week_launches"))
    weekly_counts = launches.groupBy(*_WEEK_KEY_SCHEMA).agg(
        total.alias("week_launches")
    )
    return weekly_counts.withColumn(
        "competition_quotient", competition_quotient("main_category")
    )
