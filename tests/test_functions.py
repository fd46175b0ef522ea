from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from spotwatt.functions import times
from spotwatt.functions.numbers import rounded_percent
from spotwatt.operators.frames import create_local_dataframe
from tests.awkward_tables import INVALID_TIMESTAMPS


def apply(spark, function, data_type, inputs):
    df = create_local_dataframe(
        spark, [{"x": value} for value in inputs], f"x {data_type}"
    )
    return df.select(function(col("x"))).toArrow()[0].to_pylist()


def test_parse_instant_resolves_ambiguous_dst_time_by_offset(spark):
    inputs = [
        "2022-10-30T02:30:00+02:00",
        "2022-10-30T02:30:00+01:00",
        "2022-10-29T22:00:00-03:30",
    ]
    expected = [datetime(2022, 10, 30, hour, 30, tzinfo=UTC) for hour in (0, 1, 1)]
    assert apply(spark, times.parse_instant, "string", inputs) == expected


def test_parse_instant_returns_null_for_invalid_timestamp_or_offset(spark):
    # Synthetic malformed timestamps.
    suffixes = (
        "60Z",
        "00z",
        "00+25:00",
        "00+01:60",
        "00+01",
        "00+1:00",
        "00+01:0 ",
        "00 01:00",
        "0.Z",
        "0ZZ",
    )
    inputs = [
        *INVALID_TIMESTAMPS,
        *(f"2023-01-25T00:00:{suffix}" for suffix in suffixes),
        "２０２３-01-25T00:00:00Z",
    ]
    inputs += [
        "2023-1-25T00:00:00Z",
        "+023-01-25T00:00:00Z",
        "2023-13-01T00:00:00Z",
        "2023-01-25t00:00:00Z",
    ]
    assert apply(spark, times.parse_instant, "string", inputs) == [None] * len(inputs)


def test_utc_strings_round_trip_across_session_timezone_dst_gap(spark):
    inputs = [
        "2023-03-12T02:30:00.000001",
        "1969-12-31T23:59:59.999999",
        "2023-11-05T01:30:00.500000",
    ]
    assert (
        apply(
            spark,
            lambda column: times.format_utc(times.parse_utc(column)),
            "string",
            inputs,
        )
        == inputs
    )


def test_next_matching_hour_is_strictly_after_input(spark):
    monday_noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
    timestamps = [monday_noon.replace(hour=11, minute=59), monday_noon]

    def next_monday_noon(after):
        return times.from_epoch_hour(times.next_epoch_hour_at(after, lit(0), lit(12)))

    assert apply(spark, next_monday_noon, "timestamp", timestamps) == [
        monday_noon,
        monday_noon.replace(day=8),
    ]


def test_rounded_percent_rounds_half_up(spark):
    assert apply(
        spark, lambda total: rounded_percent(lit(1), total), "long", [800, 3, 0]
    ) == [0.13, 33.33, None]
