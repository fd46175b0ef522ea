"""Block-partitioned operators must exactly match a single window partitioned by key."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, last, row_number

from spotwatt.operators import ordering
from spotwatt.operators.frames import create_local_dataframe
from tests.builders import timestamp_at, settings
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def series(spark):
    """Build time series with dense ranges, long gaps and long null runs, so some blocks are tiny, missing or all null."""
    rng = Random(3)
    hours_by_key = {
        "dense": range(-40, 200),
        "sparse": rng.sample(range(3000), 60),
        "single": [5],
    }
    rows = [
        {
            "key": key,
            "period_start": timestamp_at(hour),
            "x": float(hour) if rng.random() < 0.08 else None,
        }
        for key in hours_by_key
        for hour in hours_by_key[key]
    ]
    return create_local_dataframe(
        spark, rows, "key string, period_start timestamp, x double"
    )


def per_key_window():
    return Window.partitionBy("key").orderBy("period_start")


def add_reference_row_numbers(df):
    key_row_count = count("*").over(Window.partitionBy("key"))
    return df.withColumns(
        {
            "row_no": row_number().over(per_key_window()).cast("long"),
            "key_rows": key_row_count,
        }
    )


@pytest.mark.parametrize("hours", [1, 7, 5000])
def test_row_numbers_and_forward_fill_match_per_key_window(series, hours):
    expected_df = add_reference_row_numbers(series).withColumn(
        "x", last("x", ignorenulls=True).over(per_key_window())
    )
    actual_df = ordering.add_row_numbers_and_forward_fill(
        ordering.add_time_blocks(series, hours), ["key"], "period_start", ["x"]
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("chunk_rows", [1, 4, 10, 11, 64])
def test_lookback_windows_match_per_key_window_across_chunks(series, chunk_rows):
    def build_window_columns(window):
        return {
            "lagged": lag("period_start", 10).over(window),
            "sum": F.sum("x").over(window.rowsBetween(-10, 0)),
        }

    numbered_df = add_reference_row_numbers(series)
    actual_df = ordering.apply_lookback_windows(
        numbered_df, ["key"], 10, build_window_columns, chunk_rows=chunk_rows
    )
    assert_same_rows(
        actual_df, numbered_df.withColumns(build_window_columns(per_key_window()))
    )


@pytest.mark.parametrize("hours", [1, 7, 5000])
def test_previous_value_matches_lag_across_blocks(series, hours):
    actual_df = ordering.add_previous_value(
        ordering.add_time_blocks(series, hours),
        ["key"],
        ["period_start"],
        "period_start",
    )
    assert_same_rows(
        actual_df,
        series.withColumn("previous", lag("period_start").over(per_key_window())),
    )


def test_range_blocks_split_skewed_key_and_preserve_order(spark, series):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df = ordering.range_blocks(series, ["key"], ["period_start"])
    assert (
        partitioned_df.filter("key = 'dense'").select(ordering.BLOCK).distinct().count()
        >= 6
    )
    expected_df = add_reference_row_numbers(series)
    assert_same_rows(
        ordering.add_row_numbers(partitioned_df, ["key"], ["period_start"]).select(
            *expected_df.columns
        ),
        expected_df,
    )
