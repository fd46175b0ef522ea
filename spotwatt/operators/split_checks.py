"""Data quality checks for feature splits: boundaries, ordering, overlap, completeness and target distribution.

Every check takes the datasets as a single DataFrame with a ``dataset`` column.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from spotwatt.functions.numbers import finite_or_null, nan_to_null
from spotwatt.operators.frames import explode_records, union_labelled
from spotwatt.operators.ordering import BLOCK, add_previous_value
from spotwatt.operators.quantiles import QUARTILES, exact_quartiles
from spotwatt.schemas import (
    DATASET,
    DATASETS,
    POSITION,
    PRICE,
    SERIES_KEY,
    SPLITS,
    TIME,
    ZONE,
)
from spotwatt.scratch import materialize

# Prices outside these bounds are possible but rare enough to warrant checking the source data.
EXPECTED_PRICE_RANGE = (-500, 2000)
ALL_ZONES = "*"
SPLIT_PAIRS = tuple(combinations(SPLITS, 2))

# Positions are unique, so this is also the maximum number of rows per block.
POSITIONS_PER_BLOCK = 65_536


def filter_datasets(df: DataFrame, *names: str) -> DataFrame:
    return df.filter(col(DATASET).isin(*names))


def when_in_dataset(dataset: str, value: Column) -> Column:
    """Return ``value`` for rows in ``dataset``, and null otherwise."""
    return when(col(DATASET) == dataset, value)


def has_extreme_price() -> Column:
    """Return an aggregate that is true if any non-NaN price is outside :data:`EXPECTED_PRICE_RANGE`."""
    return count_if(~nan_to_null(col(PRICE)).between(*EXPECTED_PRICE_RANGE)) > 0


def summarize_zones(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute split boundaries, a ``leak`` flag and any extra aggregates per zone, including the null zone."""
    time = col(TIME)
    is_separated = (col("train_end") < col("val_start")) & (
        col("val_end") < col("test_start")
    )
    return (
        filter_datasets(df, *SPLITS)
        .groupBy(ZONE)
        .agg(
            F.max(when_in_dataset("train", time)).alias("train_end"),
            F.min(when_in_dataset("val", time)).alias("val_start"),
            F.max(when_in_dataset("val", time)).alias("val_end"),
            F.min(when_in_dataset("test", time)).alias("test_start"),
            *extra_aggs,
        )
        .withColumn("leak", ~coalesce(is_separated, lit(False)))
    )


def get_split_boundaries(df: DataFrame) -> DataFrame:
    """Return split boundaries per zone. ``leak`` is true unless each split ends strictly before the next starts."""
    return summarize_zones(df).filter(isnotnull(ZONE))


def check_split_leakage(df: DataFrame) -> DataFrame:
    """Extend :func:`get_split_boundaries` with the number of rows at or before the end of an earlier split."""
    boundaries_df = materialize(get_split_boundaries(df))
    leakage_cutoff = greatest("train_end", when_in_dataset("test", col("val_end")))
    # Grouping directly by the join key would reuse the join's partitioning and prevent splitting a skewed zone.
    leak_counts_df = (
        filter_datasets(df, "val", "test")
        .join(boundaries_df.filter("leak"), ZONE)
        .filter(col(TIME) <= leakage_cutoff)
        .groupBy(struct(ZONE).alias("zone"))
        .count()
        .select("zone.*", col("count").alias("leaking_rows"))
    )
    return boundaries_df.join(leak_counts_df, ZONE, "left").fillna(0, ["leaking_rows"])


def check_chronological_order(
    df: DataFrame, positions_per_block: int = POSITIONS_PER_BLOCK
) -> DataFrame:
    """Count how often the timestamp decreases per zone when train, val and test are read in stored order."""
    split_no = array_position(lit(list(SPLITS)), col(DATASET))
    block_no = call_function("div", col(POSITION), lit(positions_per_block))
    blocked_df = (
        filter_datasets(df, *SPLITS)
        .dropna(subset=list(SERIES_KEY))
        .select(
            *SERIES_KEY,
            POSITION,
            split_no.alias("split_no"),
            struct(split_no, block_no).alias(BLOCK),
        )
    )
    is_out_of_order = col(TIME) < col("previous")
    first_bad_positions = [
        F.min(when(is_out_of_order & (col("split_no") == i), col(POSITION)))
        for i, _ in enumerate(SPLITS, 1)
    ]
    return (
        add_previous_value(blocked_df, [ZONE], [POSITION], TIME)
        .groupBy(ZONE)
        .agg(
            count("*").alias("row_count"),
            count_if(is_out_of_order).alias("steps_back"),
            coalesce(*first_bad_positions).alias("first_bad_pos"),
        )
        .withColumn("is_sorted", col("steps_back") == 0)
    )


def count_rows_per_key(df: DataFrame, *datasets: str) -> DataFrame:
    """Count rows per zone and timestamp in each of the given datasets, including null keys."""
    counts = [count_if(col(DATASET) == name).alias(name) for name in datasets]
    return filter_datasets(df, *datasets).groupBy(*SERIES_KEY).agg(*counts)


def check_split_overlap(df: DataFrame) -> DataFrame:
    """Count the distinct keys shared by each pair of splits, also as a percentage of the second split's keys."""
    shared_counts = [
        count_if(least(*pair) > 0).alias("_".join(pair)) for pair in SPLIT_PAIRS
    ]
    key_counts = [count_if(col(name) > 0).alias(name) for name in SPLITS]
    pairs = explode_records(
        {
            "first_split": first,
            "second_split": second,
            "shared_keys": col(f"{first}_{second}"),
            "second_keys": col(second),
        }
        for first, second in SPLIT_PAIRS
    )
    pct = coalesce(try_divide(col("shared_keys") * 100.0, col("second_keys")), lit(0.0))
    return (
        count_rows_per_key(df, *SPLITS)
        .agg(*shared_counts, *key_counts)
        .select(pairs)
        .withColumn("overlap_pct", pct)
    )


def check_row_consistency(df: DataFrame) -> DataFrame:
    """Reconcile split row counts with the full dataset per zone, and count hours missing from every split."""
    split_rows = sum(col(name) for name in SPLITS)
    return (
        count_rows_per_key(df, *DATASETS)
        .groupBy(ZONE)
        .agg(
            F.sum("full").alias("full_rows"),
            F.sum(split_rows).alias("split_rows"),
            F.sum(split_rows - col("full")).alias("difference"),
            (F.sum(split_rows) == F.sum("full")).alias("consistent"),
            count_if(col(TIME).isNotNull() & (split_rows == 0)).alias("lost_hours"),
        )
    )


def summarize_feature_matrix(df: DataFrame) -> DataFrame:
    """Return the train end and test start for each zone in the full dataset, along with that dataset's shape."""
    time = col(TIME)
    null_labels = count_if(nan_to_null(col(PRICE)).isNull())
    shape_df = filter_datasets(df, "full").agg(
        struct(count("*").alias("rows"), null_labels.alias("nulls"))
    )
    return (
        df.dropna(subset=[ZONE])
        .groupBy(ZONE)
        .agg(
            F.max(when_in_dataset("train", time)).alias("train_end"),
            F.min(when_in_dataset("test", time)).alias("test_start"),
            bool_or(col(DATASET) == "full").alias("in_full"),
        )
        .filter("in_full")
        .withColumn("shape", shape_df.scalar())
        .select(
            ZONE,
            "train_end",
            "test_start",
            col("shape.rows").alias("full_rows"),
            lit(len(set(df.columns) - {POSITION, DATASET})).alias("column_count"),
            col("shape.nulls").alias("target_nulls"),
        )
    )


def summarize_target_distribution(df: DataFrame) -> DataFrame:
    """Return one row of target statistics across the three splits. Quartiles are observed prices."""
    labels_df = filter_datasets(df, *SPLITS).withColumn(
        "finite", finite_or_null(col(PRICE))
    )
    quartiles_df = exact_quartiles(labels_df, [], "finite", interpolate=False).select(
        struct(*QUARTILES)
    )
    summary_df = labels_df.agg(
        count("finite").alias("value_count"),
        count_if(nan_to_null(col(PRICE)).isNull()).alias("null_count"),
        avg("finite").alias("mean_price"),
        stddev_samp("finite").alias("std_price"),
        F.min("finite").alias("min_price"),
        F.max("finite").alias("max_price"),
        has_extreme_price().alias("extreme"),
    )
    return summary_df.withColumn("quartiles", quartiles_df.scalar()).select(
        "value_count",
        "null_count",
        "mean_price",
        "std_price",
        "min_price",
        "quartiles.*",
        "max_price",
        "extreme",
    )


def compute_target_drift(df: DataFrame) -> DataFrame:
    """Compute the change in mean price from train to test, per zone and across all zones."""
    splits = ("train", "test")
    price = finite_or_null(col(PRICE))
    sums = [
        F.sum(when_in_dataset(split, price)).alias(f"{split}_sum") for split in splits
    ]
    counts = [
        count(when_in_dataset(split, price)).alias(f"{split}_rows") for split in splits
    ]
    train_test_df = filter_datasets(df, *splits)
    scopes = {
        "zone": train_test_df.dropna(subset=[ZONE]).groupBy(ZONE).agg(*sums, *counts),
        "all": train_test_df.agg(lit(ALL_ZONES).alias(ZONE), *sums, *counts),
    }
    means = [
        try_divide(f"{split}_sum", f"{split}_rows").alias(f"{split}_mean")
        for split in splits
    ]
    return (
        union_labelled(scopes, "scope")
        .select("scope", ZONE, "train_rows", "test_rows", *means)
        .withColumn("drift", col("test_mean") - col("train_mean"))
    )
