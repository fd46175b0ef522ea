import hypothesis
import pyarrow.parquet as pq
import pytest
from spotwatt.operators.series import aggregate_hourly_market
from spotwatt.schemas import FEATURE_MATRIX, STORED_PRICES, STORED_TABLES
from tests.builders import (
    timestamp_at,
    generation_row,
    load_row,
    price_row,
    create_readings_df,
    values,
)


def create_linear_readings(spark, hours):
    """Create readings where price and load both equal the hour offset."""
    return create_readings_df(
        spark,
        [price_row(hour, hour) for hour in hours],
        [load_row(hour, hour) for hour in hours],
    )


def test_aggregates_only_readings_matching_a_price_timestamp(spark):
    quarter_hours = [0, 0.25, 0.5, 0.75]
    loads = [
        load_row(hour, 100 + 400 * hour, zone)
        for hour in quarter_hours
        for zone in "AB"
    ]
    prices = [
        price_row(0, 1, "A"),
        *(price_row(hour, 1, "B") for hour in quarter_hours),
    ]
    assert values(
        aggregate_hourly_market(create_readings_df(spark, prices, loads)), "load_mw"
    ) == [100, 250]


def test_missing_fuel_is_zero_if_generation_rows_exist_and_null_otherwise(spark):
    generation_rows = [
        generation_row(0, "Wind", 5),
        generation_row(1, "wind", 9),
        generation_row(2, "Wind", None),
    ]
    hourly_df = aggregate_hourly_market(
        create_readings_df(
            spark, [price_row(hour, 1) for hour in range(4)], [], generation_rows
        )
    )
    assert values(hourly_df, "wind") == [5, 0, 0, None]
