"""Queries for the feature matrix and its intermediate steps, and dry runs of the jobs that write it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spotwatt.functions.calendar import calendar_columns
from spotwatt.operators import features, next_hour, series
from spotwatt.operators.split_checks import filter_datasets
from spotwatt.operators.splits import DEFAULT_RATIOS, SPLIT, SplitRatios, assign_splits
from spotwatt.plans import transform
from spotwatt.queries.trial import copy_store
from spotwatt.schemas import (
    DATASET,
    FEATURE_MATRIX,
    LOAD,
    SERIES_KEY,
    SPLITS,
    STORED_GENERATION,
    STORED_LOAD,
    STORED_PRICES,
    TIME,
    ZONE,
)
from spotwatt.scratch import new_scratch_path
from spotwatt.session import run_concurrently
from spotwatt.sources.feature_sets import read_feature_sets
from spotwatt.sources.tables import read_table_from_folder, read_store_tables


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly feature matrix: price, load, generation by fuel, calendar fields, lags and rolling means."""
    return transform.read_matrix(spark, *transform.store_paths(data_dir))


def split_and_save(
    spark: SparkSession, data_dir: str, ratios: SplitRatios = DEFAULT_RATIOS
) -> DataFrame:
    """Write the full, train, val and test sets, and return a summary per set and zone."""
    features_dir = new_scratch_path(spark, "features")
    return transform.save_training_sets(
        spark, *transform.store_paths(data_dir), features_dir, ratios
    )


def refresh_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds and return the feature matrix with each row's split."""
    store_dir = copy_store(spark, data_dir)
    features_dir = new_scratch_path(spark, "features")
    transform.refresh_training_sets(spark, data_dir, store_dir, features_dir)
    splits_df = filter_datasets(read_feature_sets(spark, features_dir), *SPLITS)
    return splits_df.select(*FEATURE_MATRIX.columns, col(DATASET).alias(SPLIT))


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the store's feature matrix, ingest the feeds, and return the matrix rows inserted, updated or deleted."""
    matrix_path = new_scratch_path(spark, "matrix")
    store_dir, _ = run_concurrently(
        spark,
        lambda: copy_store(spark, data_dir),
        lambda: transform.save_matrix(spark, data_dir, matrix_path),
    )
    return transform.ingest_and_update_matrix(spark, data_dir, store_dir, matrix_path)


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices with matching load and generation readings for each zone in the store."""
    return series.summarize_zone_coverage(
        series.union_readings(*read_store_tables(spark, data_dir))
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing hours in each stored table. Row-based lags look too far back after these gaps."""
    readings_df = series.union_named_series(
        *read_store_tables(spark, data_dir), by_fuel=False
    )
    return series.find_hourly_gaps(readings_df, ["series", ZONE])


def pivot_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot stored generation to one column per fuel class."""
    return series.pivot_generation(
        read_table_from_folder(spark, data_dir, STORED_GENERATION)
    )


def join_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored price to the load and generation at the same timestamp."""
    return series.align_on_prices(
        series.union_readings(*read_store_tables(spark, data_dir))
    )


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stored series to hourly means, using all of its readings."""
    return series.resample_hourly(
        series.union_named_series(*read_store_tables(spark, data_dir)),
        ["series", ZONE],
        "reading",
    )


def forward_fill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill load for every hour with a price, and include each value's source hour."""
    return features.fill_load(_read_hourly_load(spark, data_dir)).select(
        *SERIES_KEY, LOAD, "source_hour"
    )


def price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly price with its 24-row and 168-row lags and their actual ages."""
    return features.price_lags(
        series.aggregate_hourly_prices(
            read_table_from_folder(spark, data_dir, STORED_PRICES)
        )
    )


def rolling_price_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-row price mean, both including and excluding the current price."""
    return features.rolling_price_means(
        series.aggregate_hourly_prices(
            read_table_from_folder(spark, data_dir, STORED_PRICES)
        )
    )


def rolling_load_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 168-row load mean and the number of imputed rows in each window."""
    return features.rolling_load_mean(_read_hourly_load(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC calendar fields and price cap flag for each stored price."""
    keys_df = read_table_from_folder(spark, data_dir, STORED_PRICES).select(*SERIES_KEY)
    return keys_df.withColumns(calendar_columns(col(ZONE), col(TIME)))


def chronological_split(
    spark: SparkSession, data_dir: str, ratios: SplitRatios = DEFAULT_RATIOS
) -> DataFrame:
    """Return each stored price's chronological position within its zone and the resulting split."""
    return assign_splits(
        read_table_from_folder(spark, data_dir, STORED_PRICES).select(*SERIES_KEY),
        ratios,
    )


def next_hour_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lags and trailing mean required in a scoring request for each zone's next hour."""
    recent_df = next_hour.recent_hours(
        next_hour.hour_totals(read_table_from_folder(spark, data_dir, STORED_PRICES))
    )
    return next_hour.request_inputs(recent_df).drop(next_hour.LAST_ARRIVAL)


def _read_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    prices_df, load_df = (
        read_table_from_folder(spark, data_dir, table)
        for table in (STORED_PRICES, STORED_LOAD)
    )
    return series.aggregate_hourly_market(
        series.union_readings(prices_df, load_df)
    ).select(*SERIES_KEY, LOAD)
