"""Calendar features of energy readings, and the feature sets that the models use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.dates import (
    SUNDAY,
    TIMES_OF_DAY,
    calendar_parts,
    time_of_day,
    weekend_flag,
)
from fitloom.jobs import job
from fitloom.operators.cleaning import nullify_non_finite
from fitloom.operators.encoding import Vocabulary
from fitloom.operators.sampling import sample_columns
from fitloom.sources.folders import Output, open_output
from fitloom.sources.schemas import MEASUREMENTS, PREDICTORS, TARGET
from fitloom.sources.tables import read_table, get_table_filename

READINGS_TABLE = "energy_readings"
READING_ID = "reading_id"

DERIVED_COLUMNS = (
    "month",
    "week_num",
    "weekday",
    "is_weekend",
    "hour_of_day",
    "time_of_day",
    "time_of_day_encoded",
)
TIME_OF_DAY_VOCABULARY = Vocabulary({"time_of_day": TIMES_OF_DAY})

CALENDAR_FEATURES = ("month", "is_weekend", "time_of_day_encoded")
CANDIDATE_FEATURES = (*PREDICTORS, *CALENDAR_FEATURES)
ONE_HOT_FEATURES = (
    *PREDICTORS,
    "month",
    "is_weekend",
    *TIME_OF_DAY_VOCABULARY.feature_names,
)

# The 21 candidates left after dropping weak predictors and highly correlated features.
SCREENED_FEATURES = (
    "lights",
    "rh_1",
    "t2",
    "rh_2",
    "t3",
    "t4",
    "rh_6",
    "t7",
    "rh_7",
    "t8",
    "rh_8",
    "rh_9",
    "t_out",
    "press_mm_hg",
    "rh_out",
    "windspeed",
    "tdewpoint",
    "rv2",
    *CALENDAR_FEATURES,
)
# Ten features selected manually for their correlation with the target, and ten sampled at random.
SELECTED_FEATURES = (
    "lights",
    "t2",
    "t6",
    "t_out",
    "rh_8",
    "rh_out",
    "windspeed",
    "time_of_day_sleep_time",
    "time_of_day_work_hours",
    "time_of_day_night_time",
)
RANDOM_FEATURES = tuple(sample_columns(SCREENED_FEATURES, 10, seed=108))


def with_calendar_features(
    readings: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Add the ``DERIVED_COLUMNS``. Only Sunday counts as the weekend here.

    Time of day is label-encoded with ``vocabulary``, which is fitted on the input if omitted.
    """
    date_parts = calendar_parts("date_time")
    enriched = readings.withColumns(
        {
            "month": date_parts["month"],
            "week_num": date_parts["week"],
            "weekday": date_parts["weekday"],
            "is_weekend": weekend_flag("date_time", first_day=SUNDAY),
            "hour_of_day": date_parts["hour"],
            "time_of_day": time_of_day(date_parts["hour"]),
        }
    )
    vocabulary = vocabulary or Vocabulary.fit(enriched, ["time_of_day"])
    return enriched.withColumn("time_of_day_encoded", vocabulary.code("time_of_day"))


def with_one_hot_features(readings: DataFrame) -> DataFrame:
    """Add the derived ``ONE_HOT_FEATURES``. Nothing is fitted, so streaming input is supported."""
    if not _has_calendar_features(readings):
        readings = with_calendar_features(readings, TIME_OF_DAY_VOCABULARY)
    return readings.withColumns(TIME_OF_DAY_VOCABULARY.indicator_columns())


def load_readings(spark: SparkSession, source: str) -> DataFrame:
    """Load the energy readings as stored."""
    return read_table(spark, source, READINGS_TABLE)


def load_features(spark: SparkSession, source: str) -> DataFrame:
    """Load readings with all features, reusing any precomputed by ``energy_features``."""
    readings = load_readings(spark, source)
    if not _has_calendar_features(readings):
        readings = with_calendar_features(readings)
    return with_one_hot_features(readings)


@job
def energy_features(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Derive calendar and time-of-day features, and write them with all reading columns.

    The output folder can be used as the ``source`` of any job that consumes readings.
    """
    features = with_calendar_features(load_readings(spark, source))
    stored = open_output(spark, output).write(
        get_table_filename(READINGS_TABLE), features
    )
    return stored.select(READING_ID, "home_id", "date_time", *DERIVED_COLUMNS)


@job
def energy_one_hot_table(spark: SparkSession, source: str) -> DataFrame:
    """Return 33 features per reading, with time of day one-hot encoded into four columns."""
    readings = nullify_non_finite(load_readings(spark, source), MEASUREMENTS)
    return with_one_hot_features(readings).select(READING_ID, TARGET, *ONE_HOT_FEATURES)


def _has_calendar_features(readings: DataFrame) -> bool:
    return set(DERIVED_COLUMNS) <= set(readings.columns)
