"""Reshaping, alignment and resampling of the stored price, load and generation series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, when
from pyspark.sql.types import ByteType, DoubleType, StringType, TimestampType

from spotwatt.functions.numbers import deterministic_mean
from spotwatt.functions.times import epoch_hour, from_epoch_hour, truncate_to_hour
from spotwatt.operators.frames import union_all
from spotwatt.operators.ordering import add_time_blocks, add_previous_value
from spotwatt.schemas import (
    FUEL,
    FUEL_COLUMNS,
    FUEL_LABELS,
    GENERATION,
    LOAD,
    PRICE,
    SERIES_KEY,
    TIME,
    ZONE,
    build_schema,
)

MARKET_COLUMNS = (PRICE, LOAD, *FUEL_COLUMNS)
READINGS_SCHEMA = build_schema(
    country_code=StringType(),
    period_start=TimestampType(),
    signal=ByteType(),
    reading=DoubleType(),
)

# A reading's signal is its index in MARKET_COLUMNS. Fuel types outside the nine classes come last.
_SIGNAL_INDEX = {name: i for i, name in enumerate(MARKET_COLUMNS)}
_FIRST_FUEL_INDEX = _SIGNAL_INDEX[FUEL_COLUMNS[0]]
_UNKNOWN_FUEL_INDEX = len(MARKET_COLUMNS)


def pivot_generation(generation_df: DataFrame) -> DataFrame:
    """Pivot to one row per zone and timestamp with a column per fuel class, filling missing or null fuels with 0."""
    zero = lit(0).cast(generation_df.schema[GENERATION].dataType)
    fuel_cols = [
        coalesce(F.max(when(col(FUEL) == fuel, col(GENERATION))), zero).alias(
            fuel.lower()
        )
        for fuel in FUEL_LABELS
    ]
    return generation_df.groupBy(*SERIES_KEY).agg(*fuel_cols)


def union_readings(
    prices_df: DataFrame, load_df: DataFrame, generation_df: DataFrame | None = None
) -> DataFrame:
    """Union the stored tables into long format (:data:`READINGS_SCHEMA`), for batch or streaming input.

    Grouping the result replaces a pivot and two joins with a single shuffle.
    """
    sources = [
        (prices_df, lit(_SIGNAL_INDEX[PRICE]), PRICE),
        (load_df, lit(_SIGNAL_INDEX[LOAD]), LOAD),
    ]
    if generation_df is not None:
        fuel_signals = [
            when(col(FUEL) == fuel, _SIGNAL_INDEX[fuel.lower()]) for fuel in FUEL_LABELS
        ]
        sources.append(
            (
                generation_df,
                coalesce(*fuel_signals, lit(_UNKNOWN_FUEL_INDEX)),
                GENERATION,
            )
        )
    return union_all(
        df.select(
            *SERIES_KEY,
            signal.cast("tinyint").alias("signal"),
            col(value_col).cast("double").alias("reading"),
        )
        for df, signal, value_col in sources
    )


def align_on_prices(readings_df: DataFrame) -> DataFrame:
    """Return one row per price record, with the load and fuel values at exactly the same timestamp.

    A missing fuel is 0 if the timestamp has any generation row, and null otherwise.
    """
    signal = col("signal")
    value_cols = [
        F.max(when(signal == i, col("reading"))).alias(name)
        for name, i in _SIGNAL_INDEX.items()
    ]
    fuel_default = when(col("last_signal") >= _FIRST_FUEL_INDEX, 0.0)
    fuel_cols = [coalesce(fuel, fuel_default).alias(fuel) for fuel in FUEL_COLUMNS]
    return (
        readings_df.groupBy(*SERIES_KEY)
        .agg(
            F.min(signal).alias("first_signal"),
            F.max(signal).alias("last_signal"),
            *value_cols,
        )
        .filter(col("first_signal") == _SIGNAL_INDEX[PRICE])
        .select(*SERIES_KEY, PRICE, LOAD, *fuel_cols)
    )


def aggregate_hourly_market(readings_df: DataFrame) -> DataFrame:
    """Compute the means of the aligned series for each zone and hour that has a price row.

    The series are aligned first, so readings between two price timestamps are ignored.
    """
    means = [deterministic_mean(col(name)).alias(name) for name in MARKET_COLUMNS]
    return (
        align_on_prices(readings_df)
        .groupBy(ZONE, truncate_to_hour(col(TIME)).alias(TIME))
        .agg(*means)
    )


def aggregate_hourly_prices(prices_df: DataFrame) -> DataFrame:
    """Compute the mean price for each zone and hour that has a price row."""
    return resample_hourly(prices_df, [ZONE], PRICE).select(
        *SERIES_KEY, col("mean_value").alias(PRICE)
    )


def union_named_series(
    prices_df: DataFrame,
    load_df: DataFrame,
    generation_df: DataFrame,
    by_fuel: bool = True,
) -> DataFrame:
    """Union all stored values into a ``reading`` column, labelled as series ``price``, ``load`` or ``generation``.

    Args:
        by_fuel: Treat each fuel type as a separate series named ``generation:<fuel type>``.
    """
    sources = [
        (prices_df, lit("price"), PRICE),
        (load_df, lit("load"), LOAD),
        (
            generation_df,
            concat(lit("generation:"), FUEL) if by_fuel else lit("generation"),
            GENERATION,
        ),
    ]
    return union_all(
        df.select(
            name.alias("series"),
            *SERIES_KEY,
            col(value_col).cast("double").alias("reading"),
        )
        for df, name, value_col in sources
    )


def resample_hourly(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count and average a two-decimal value per key and UTC hour. Missing hours are not filled in."""
    return df.groupBy(*keys, truncate_to_hour(col(TIME)).alias(TIME)).agg(
        count(value_col).alias("readings"),
        deterministic_mean(col(value_col)).alias("mean_value"),
    )


def find_hourly_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each gap of consecutive missing hours between two observed hours, per key."""
    hours_df = df.select(*keys, truncate_to_hour(col(TIME)).alias(TIME)).distinct()
    first_missing_hour = epoch_hour(col("previous")) + 1
    return (
        add_previous_value(add_time_blocks(hours_df), keys, [TIME], TIME)
        .select(
            *keys,
            from_epoch_hour(first_missing_hour).alias("gap_start"),
            col(TIME).alias("gap_end"),
            (epoch_hour(col(TIME)) - first_missing_hour).alias("missing_hours"),
        )
        .filter(col("missing_hours") > 0)
    )


def summarize_zone_coverage(readings_df: DataFrame) -> DataFrame:
    """Summarize each zone's row count per table, time range, and prices with matching load or generation."""
    signal = col("signal")
    counts_df = readings_df.groupBy(*SERIES_KEY).agg(
        count_if(signal == _SIGNAL_INDEX[PRICE]).alias("prices"),
        count_if(signal == _SIGNAL_INDEX[LOAD]).alias("loads"),
        count(when(signal == _SIGNAL_INDEX[LOAD], col("reading"))).alias("known_loads"),
        count_if(signal >= _FIRST_FUEL_INDEX).alias("fuels"),
    )
    has_price = col("prices") > 0
    return counts_df.groupBy(ZONE).agg(
        F.sum("prices").alias("price_rows"),
        F.sum("loads").alias("load_rows"),
        F.sum("fuels").alias("generation_rows"),
        F.min(TIME).alias("first_period"),
        F.max(TIME).alias("last_period"),
        count_if(has_price & (col("known_loads") > 0)).alias("prices_with_load"),
        count_if(has_price & (col("fuels") > 0)).alias("prices_with_generation"),
    )
