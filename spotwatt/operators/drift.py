"""Feature drift between the training data and serving requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from spotwatt.functions.numbers import finite_or_null
from spotwatt.operators.frames import exact_column, explode_records, union_labelled
from spotwatt.operators.ordering import BLOCK, range_blocks
from spotwatt.operators.profiling import COLUMN, VALUE, unpivot_columns
from spotwatt.operators.sizing import (
    PARTITION_BUCKET,
    repartition_by_bucket,
    estimate_num_partitions,
)
from spotwatt.operators.split_checks import ALL_ZONES
from spotwatt.schemas import NUMERIC_FEATURES, ZONE

_SIDES = ("train", "served")
_GROUP = ["scope", ZONE, "feature"]


def feature_drift(
    train_df: DataFrame,
    served_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov ``distance`` of each feature, per zone and overall.

    The result includes each side's finite and missing value counts. The distance is null if either side has no finite
    values. Values are pre-aggregated in bounded buckets and range-partitioned into blocks, so no single task has to
    hold or sort an entire zone or feature.
    """
    sides = zip(_SIDES, (train_df, served_df), strict=True)
    feature_columns = [
        exact_column(name).cast("double").alias(name) for name in features
    ]
    combined_df = union_labelled(
        {side: df.select(ZONE, *feature_columns) for side, df in sides}, "side"
    )
    num_partitions = estimate_num_partitions(
        combined_df.sparkSession, combined_df.count() * len(features)
    )
    partitioned_df = combined_df.repartitionByRange(
        num_partitions, ZONE, xxhash64(*map(exact_column, features))
    )
    unpivoted_df = unpivot_columns(
        repartition_by_bucket(partitioned_df, num_partitions, spark_partition_id()),
        features,
        "double",
        [PARTITION_BUCKET, "side", ZONE],
    )
    scopes = explode_records(
        [{"scope": "zone", ZONE: col(ZONE)}, {"scope": "all", ZONE: ALL_ZONES}]
    )
    value_counts = (
        unpivoted_df.select(
            PARTITION_BUCKET,
            "side",
            col(COLUMN).alias("feature"),
            finite_or_null(col(VALUE)).alias(VALUE),
            scopes,
        )
        .dropna(subset=[ZONE])
        .groupBy(PARTITION_BUCKET, *_GROUP, VALUE)
        .agg(
            *[
                count_if((col("side") == side) & isnotnull(VALUE)).alias(side)
                for side in _SIDES
            ],
            *[
                count_if((col("side") == side) & isnull(VALUE)).alias(f"{side}_missing")
                for side in _SIDES
            ],
        )
    )
    blocked_df = range_blocks(
        value_counts.drop(PARTITION_BUCKET), _GROUP, [VALUE], num_partitions
    )

    group_window = Window.partitionBy(*_GROUP)
    preceding_window = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocked_df.groupBy(*_GROUP, BLOCK)
        .agg(*[F.sum(side).alias(side) for side in _SIDES])
        .select(
            *_GROUP,
            BLOCK,
            *[
                coalesce(F.sum(side).over(preceding_window), lit(0)).alias(
                    f"{side}_before"
                )
                for side in _SIDES
            ],
            *[F.sum(side).over(group_window).alias(f"{side}_count") for side in _SIDES],
        )
    )
    cumulative_window = (
        Window.partitionBy(*_GROUP, BLOCK)
        .orderBy(VALUE)
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    train_cdf, served_cdf = (
        try_divide(
            col(f"{side}_before") + F.sum(side).over(cumulative_window), f"{side}_count"
        )
        for side in _SIDES
    )
    return (
        blocked_df.repartition(num_partitions, *_GROUP, BLOCK)
        .join(offsets, [*_GROUP, BLOCK])
        .withColumn("gap", F.abs(train_cdf - served_cdf))
        .groupBy(*_GROUP)
        .agg(
            *[F.sum(side).alias(f"{side}_count") for side in _SIDES],
            *[F.sum(f"{side}_missing").alias(f"{side}_missing") for side in _SIDES],
            F.max("gap").alias("distance"),
        )
    )
