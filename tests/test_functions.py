from datetime import datetime
from math import inf, nan

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from fitloom.functions import dates, hashing, numeric, text, values, vectors
from fitloom.session import create_local_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expression, data_type, inputs):
        df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return [value for (value,) in df.select(expression).collect()]

    return evaluate


def test_syllable_count(apply):
    names = [
        "",
        "a",
        "b",
        "cat",
        "street",
        "red widget",
        "GAME",
        "the",
        "blue plate",
        "İ",
        None,
    ]
    expected_default = [1, 1, 0, 1, 2, 3, 1, -1, -6, 1, None]
    assert apply(text.syllable_count("x"), "string", names) == expected_default
    expected_corrected = [1, 1, 1, 1, 1, 3, 1, 1, 2, 1, None]
    assert (
        apply(text.syllable_count("x", "corrected"), "string", names)
        == expected_corrected
    )


def test_word_count_splits_on_unicode_whitespace(apply):
    inputs = ["", " a  b ", "a\u00a0b\u3000c", None]
    assert apply(text.word_count("x"), "string", inputs) == [0, 2, 3, None]


def test_composite_key_is_null_if_any_part_is_null(apply):
    assert apply(text.composite_key([F.lit(2016), "x"]), "int", [53, None]) == [
        "2016_53",
        None,
    ]


def test_time_of_day_buckets_hours(apply):
    actual = apply(dates.time_of_day("x"), "int", [5, 6, 8, 9, 17, 18, None])
    expected = ["sleep", "morning", "morning", "work", "work", "night", "night"]
    assert [name.split("_")[0] for name in actual] == expected


def test_calendar_parts_uses_calendar_year_with_iso_week(apply):
    parts = F.array(*dates.calendar_parts("x").values())
    assert apply(parts, "timestamp_ntz", [datetime(2016, 1, 3, 23)]) == [
        [2016, 1, 1, 53, 6, 23]
    ]


def test_weekend_flag_start_day_is_configurable(apply):
    flags = F.array(dates.weekend_flag("x"), dates.weekend_flag("x", dates.SUNDAY))
    assert apply(flags, "timestamp_ntz", [datetime(2016, 1, 2), None]) == [
        [1, 0],
        [0, 0],
    ]


def test_durations_round_down(apply):
    start = dates.parse_timestamp(F.lit("11.08.2015 12:00"), "dd.MM.yyyy HH:mm")
    ends = [
        datetime(2015, 10, 9),
        datetime(2015, 8, 11),
        datetime(2015, 8, 12, 12),
        None,
    ]
    assert apply(dates.duration_days(start, "x"), "timestamp_ntz", ends) == [
        58,
        -1,
        1,
        None,
    ]


def test_parse_timestamp_raises_on_invalid_input(apply):
    with pytest.raises(DateTimeException):
        apply(dates.parse_timestamp("x"), "string", ["soon"])


def test_periods_ignore_daylight_saving(apply):
    actual = apply(
        dates.period_start("x", 10), "timestamp_ntz", [datetime(2021, 3, 14, 2, 39, 59)]
    )
    assert actual == [datetime(2021, 3, 14, 2, 30)]


def test_cut_bins_are_left_open_and_right_closed(apply):
    actual = apply(
        numeric.cut("x", [0, 0.25, 1, 2, 4]), "double", [0, 0.25, 1, 4, 4.1, nan, None]
    )
    assert actual == [None, 0, 1, 3, None, None, None]


def test_threshold_label_is_null_unless_finite_and_positive(apply):
    actual = apply(numeric.threshold_label("x", 120), "double", [0, 120, 121, inf, nan])
    assert actual == [None, 0, 1, None, None]


def test_is_above_returns_false_for_nan(apply):
    actual = apply(numeric.is_above("x", 100), "double", [100, 100.01, nan, None])
    assert actual == [False, True, False, None]


def test_safe_divide_and_round_half_even(apply):
    assert apply(numeric.safe_divide(F.lit(5), "x"), "int", [2, 0]) == [2.5, None]
    actual = apply(numeric.round_half_even("x"), "double", [0.125, 2.675, 1.015])
    assert actual == [0.12, 2.68, 1.01]


def test_unmapped_values_are_preserved_by_recode_and_nulled_by_map_values(apply):
    inputs = ["a", "b", None]
    assert apply(values.recode("x", {"a": "z"}), "string", inputs) == ["z", "b", None]
    assert apply(values.map_values("x", {"a": 1}), "string", inputs) == [1, None, None]
    assert apply(values.flag_equals("x", "a"), "string", inputs) == [1, 0, 0]
    assert apply(values.fill_missing("x", F.lit(9.0)), "double", [1.0, nan, None]) == [
        1,
        9,
        9,
    ]


def test_row_digest_matches_name_digest(apply):
    assert apply(hashing.row_digest("x", 108), "long", [7]) == [
        hashing.name_digest("7", 108)
    ]
    assert int(hashing.name_digest("7", 108)[:15], 16) == 550024966959997572


def test_assemble_vector_and_one_hot_label(apply):
    assert apply(vectors.assemble_vector(["x"], intercept=True), "int", [3]) == [
        [1.0, 3.0]
    ]
    assert apply(vectors.one_hot_label("x", 3), "int", [1]) == [[0, 1, 0]]
