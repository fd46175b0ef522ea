"""Exact and approximate quartiles, and equal-frequency binning."""

import sys
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    percentile_approx,
    when,
)

from spotwatt.operators.ordering import (
    BLOCK,
    BLOCK_ROWS,
    KEY_ROWS,
    ROWS_BEFORE,
    compute_block_offsets,
    range_blocks,
)
from spotwatt.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DEFAULT_RANK_ERROR = 0.001

# At this log-scale resolution, values in the same bucket are within about 0.2 percent of each other.
_BUCKETS_PER_LOG_UNIT = 512


def exact_quartiles(
    rows: DataFrame, by: Sequence[str], value: str, interpolate: bool = True
) -> DataFrame:
    """Compute exact ``p25``, ``p50`` and ``p75`` for each group that has a non-null value.

    Spark's ``percentile`` collects all of a group's distinct values in one task's memory. This function instead
    counts them, distributes them over range blocks, and sorts only the blocks that contain a target rank.

    Args:
        interpolate: Whether to interpolate linearly when the zero-based rank ``q * (n - 1)`` falls between two
            values. Otherwise the rank is rounded half up, so the result is an observed value.
    """
    counts_df = (
        rows.filter(col(value).isNotNull())
        .groupBy(*by, value)
        .agg(count("*").alias("copies"))
    )
    blocked_df = range_blocks(counts_df, by, [value])
    ranks = {name: (col(KEY_ROWS) - 1) * q for name, q in QUARTILES.items()}
    if not interpolate:
        ranks = {name: floor(rank + 0.5) for name, rank in ranks.items()}

    def contains_rank(rank: Column, start_rank: Column, count_col: str) -> Column:
        return (ceil(rank) >= start_rank) & (floor(rank) < start_rank + col(count_col))

    def compute_quartile(name: str) -> Column:
        lower = col(f"{name}_lower")
        upper = col(f"{name}_upper")
        return (lower + (upper - lower) * (ranks[name] % 1)).alias(name)

    target_blocks_df = compute_block_offsets(blocked_df, by, weight="copies").filter(
        reduce(
            or_,
            [
                contains_rank(rank, col(ROWS_BEFORE), BLOCK_ROWS)
                for rank in ranks.values()
            ],
        )
    )
    cumulative_window = (
        Window.partitionBy(*by, BLOCK)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_rank = (
        col(ROWS_BEFORE) + F.sum("copies").over(cumulative_window) - col("copies")
    )
    bounds = [
        agg_func(
            when(contains_rank(rank, col("first_rank"), "copies"), col(value))
        ).alias(f"{name}_{side}")
        for name, rank in ranks.items()
        for side, agg_func in (("lower", F.min), ("upper", F.max))
    ]
    return (
        blocked_df.join(target_blocks_df, [*by, BLOCK])
        .withColumn("first_rank", first_rank)
        .groupBy(*by, KEY_ROWS)
        .agg(*bounds)
        .select(*by, *map(compute_quartile, QUARTILES))
    )


def equal_frequency_bins(
    rows: DataFrame, by: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Split each group's non-null values into at most ``bins`` bins and return their ``lowest`` and ``highest`` values.

    No sampling is used, so the bins do not depend on partitioning or row order. Equal values are all assigned to
    the bin of their midrank, which gives a frequent value its own bin.
    """
    blocked_df = range_blocks(
        _value_ranges_within_bins(rows, by, value, bins), by, ["lowest"]
    )
    cumulative_window = (
        Window.partitionBy(*by, BLOCK)
        .orderBy("lowest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midrank = (
        col(ROWS_BEFORE) + F.sum("copies").over(cumulative_window) - col("copies") / 2
    )
    return (
        blocked_df.join(
            compute_block_offsets(blocked_df, by, weight="copies"), [*by, BLOCK]
        )
        .withColumn("bin", _bin_index(midrank, bins))
        .groupBy(*by, "bin")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
        .drop("bin")
    )


def _value_ranges_within_bins(
    rows: DataFrame, by: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Pre-aggregate each group into value ranges (``lowest``, ``highest``, ``copies``) that cross no bin boundary.

    Nearby values are counted in one log-scale bucket. Only buckets that contain a bin boundary, at most ``bins`` per
    group, are expanded into individual values, so most distinct values are never shuffled or sorted.
    """
    log_abs = log1p(least(F.abs(col(value).cast("double")), lit(sys.float_info.max)))
    bucket = (
        log_abs
        * when(col(value) < 0, -_BUCKETS_PER_LOG_UNIT).otherwise(_BUCKETS_PER_LOG_UNIT)
    ).cast("int")
    blocked_df = rows.filter(col(value).isNotNull()).withColumn(BLOCK, bucket)
    bounds = [F.min(value).alias("lowest"), F.max(value).alias("highest")]
    buckets_df = materialize(compute_block_offsets(blocked_df, by, extra=bounds))
    start = col(ROWS_BEFORE)
    end = col(ROWS_BEFORE) + col(BLOCK_ROWS)
    crosses_boundary = (_bin_index(start, bins) < _bin_index(end, bins)) & (
        col("lowest") < col("highest")
    )
    return (
        blocked_df.join(
            broadcast(buckets_df.filter(crosses_boundary)), [*by, BLOCK], "left_semi"
        )
        .groupBy(*by, value)
        .agg(count("*").alias("copies"))
        .select(*by, col(value).alias("lowest"), col(value).alias("highest"), "copies")
        .union(
            buckets_df.filter(~crosses_boundary).select(
                *by, "lowest", "highest", BLOCK_ROWS
            )
        )
    )


def _bin_index(rank: Column, bins: int) -> Column:
    return floor(rank * bins / col(KEY_ROWS))


def approximate_quartiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute each group's exact count, min and max, and its quartiles to within ``rank_error``, in a single pass."""
    # Double the nominal accuracy to allow for the error introduced by merging many partial sketches.
    estimates = percentile_approx(
        value, list(QUARTILES.values()), round(2 / rank_error)
    )
    quartiles = [col("estimates")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return (
        rows.filter(col(value).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            estimates.alias("estimates"),
        )
        .select(*by, "value_count", "min_value", *quartiles, "max_value")
    )
