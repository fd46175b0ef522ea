"""Profiling and sampling queries for the feeds, stored tables and feature files."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt import feeds
from spotwatt.operators import profiling
from spotwatt.operators.frames import union_labelled
from spotwatt.operators.profiling import COLUMN, TABLE
from spotwatt.operators.quantiles import approximate_quartiles
from spotwatt.operators.sampling import DEFAULT_SEED, POPULATION, sample_fixed_size
from spotwatt.operators.series import union_named_series
from spotwatt.operators.split_checks import filter_datasets
from spotwatt.plans.auditing import profile_files
from spotwatt.schemas import (
    DATASET,
    FEATURE_FILES,
    LOAD_FEED,
    NUMERIC_FEATURES,
    POSITION,
    PREDICTION_LOG,
    PRICE,
    SCORE_REQUESTS,
    SERIES_KEY,
    SPLITS,
    STORED_GENERATION,
    STORED_TABLES,
    TIME,
)
from spotwatt.scratch import new_scratch_path
from spotwatt.sources.tables import (
    read_with_inferred_schema,
    read_table_from_folder,
    read_store_tables,
)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three stored tables: shape, missing values, statistics, most frequent values and duplicates."""
    paths = {table.name: table.path_in(data_dir) for table in STORED_TABLES}
    return profile_files(spark, paths, new_scratch_path(spark, "profile"))["statistics"]


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per numeric column and feature dataset."""
    return profiling.describe(
        _unpivot_numeric_columns(
            read_table_from_folder(spark, data_dir, FEATURE_FILES)
        ),
        [DATASET, COLUMN],
    )


def null_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and standard deviation for the top five numeric columns by missing count in train and test."""
    train_test_df = filter_datasets(
        read_table_from_folder(spark, data_dir, FEATURE_FILES), "train", "test"
    )
    return profiling.top_missing_columns(
        _unpivot_numeric_columns(train_test_df), [DATASET]
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent zones and timestamp strings in each feed, with distinct counts."""
    values_by_table = {
        feed.landed.name: profiling.unpivot_columns(
            read_table_from_folder(spark, data_dir, feed.landed), SERIES_KEY, "string"
        )
        for feed in feeds.ALL
    }
    return profiling.most_frequent_values(
        union_labelled(values_by_table, TABLE), [TABLE, COLUMN]
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the feeds, scoring requests and prediction log."""
    tables = [*(feed.landed for feed in feeds.ALL), SCORE_REQUESTS, PREDICTION_LOG]
    counts = {
        table.name: profiling.count_duplicates(
            read_table_from_folder(spark, data_dir, table)
        )
        for table in tables
    }
    return union_labelled(counts, TABLE)


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 100_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible uniform sample of the stored generation table."""
    stored_df = read_table_from_folder(spark, data_dir, STORED_GENERATION)
    return sample_fixed_size(stored_df, size, STORED_GENERATION.key, seed=seed).drop(
        POPULATION
    )


def sample_per_split(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample of timestamps and prices from each split, small enough to plot."""
    splits_df = filter_datasets(
        read_table_from_folder(spark, data_dir, FEATURE_FILES), *SPLITS
    )
    prices_df = splits_df.select(POSITION, DATASET, TIME, PRICE)
    return sample_fixed_size(prices_df, size, [POSITION], [DATASET], seed).drop(
        POPULATION
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each stored series in one pass, with a relative rank error of at most 0.001."""
    return approximate_quartiles(
        union_named_series(*read_store_tables(spark, data_dir)), ["series"], "reading"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the load feed and the stored tables."""
    estimates = {
        table.name: profiling.estimate_distinct(
            read_table_from_folder(spark, data_dir, table)
        )
        for table in (LOAD_FEED, *STORED_TABLES)
    }
    return union_labelled(estimates, TABLE)


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values make up at least 1% of a price or load column, such as a hot zone or stuck reading."""
    frequent_values = {}
    for feed in feeds.SINGLE_VALUED:
        landed_df = read_table_from_folder(spark, data_dir, feed.landed)
        frequent_values[feed.landed.name] = profiling.estimate_frequent_values(
            landed_df, [*SERIES_KEY, feed.value]
        )
    return union_labelled(frequent_values, TABLE)


def preview_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five random rows from each stored table as JSON."""
    return profiling.preview_rows(
        {
            table.name: read_with_inferred_schema(spark, data_dir, table)
            for table in STORED_TABLES
        }
    )


def _unpivot_numeric_columns(features_df: DataFrame) -> DataFrame:
    return profiling.unpivot_columns(
        features_df, [PRICE, *NUMERIC_FEATURES], "double", [DATASET]
    )
