"""Calendar features for wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.values import ColumnLike, as_column, flag

SATURDAY, SUNDAY = 5, 6

# Time-of-day buckets as (label, exclusive end hour); the remaining hours are night time.
_DAY_PARTS = (("sleep_time", 6), ("morning_time", 9), ("work_hours", 18))
_LAST_DAY_PART = "night_time"

TIMES_OF_DAY = tuple(sorted([name for name, _ in _DAY_PARTS] + [_LAST_DAY_PART]))


def parse_timestamp(text: ColumnLike, pattern: str | None = None) -> Column:
    """Parse a string as a timestamp without a time zone. Malformed input fails the job."""
    return F.to_timestamp_ntz(text, F.lit(pattern) if pattern else None)


def calendar_parts(timestamp: ColumnLike) -> dict[str, Column]:
    """Return year, quarter, month, ISO week, weekday (Monday is 0) and hour, keyed by name."""
    return {
        "year": F.year(timestamp),
        "quarter": F.quarter(timestamp),
        "month": F.month(timestamp),
        "week": F.weekofyear(timestamp),
        "weekday": F.weekday(timestamp),
        "hour": F.hour(timestamp),
    }


def weekend_flag(timestamp: ColumnLike, first_day: int = SATURDAY) -> Column:
    """Return 1 if the weekday is ``first_day`` or later, otherwise 0 (including for null)."""
    return flag(F.weekday(timestamp) >= first_day)


def time_of_day(hour: ColumnLike) -> Column:
    """Map an hour to its time-of-day bucket. A null hour maps to night time."""
    hour = as_column(hour)
    result = F.when(hour.isNull(), _LAST_DAY_PART)
    for name, end_hour in _DAY_PARTS:
        result = result.when(hour < end_hour, name)
    return result.otherwise(_LAST_DAY_PART)


def duration_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounded down, so -12 hours gives -1."""
    start, end = as_column(start), as_column(end)
    is_last_day_partial = end - _truncate_to_day(end) < start - _truncate_to_day(start)
    return F.datediff(end, start) - is_last_day_partial.cast("int")


def period_start(timestamp: ColumnLike, minutes: int) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` since midnight."""
    timestamp = as_column(timestamp)
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    return _truncate_to_day(timestamp) + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def _truncate_to_day(timestamp: Column) -> Column:
    # date_trunc would convert via the session time zone and shift timestamps in a DST gap.
    return timestamp.cast("date").cast("timestamp_ntz")
