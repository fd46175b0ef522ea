"""Skew-resistant ordered window operations.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which stalls when one zone or experiment
dominates a table. Here each key's rows are first split into consecutive *blocks*. Windows run within each
block, and values that cross block boundaries are derived from a summary with one row per block. The results
are identical to those of a plain window. Keys must not be null; without keys, all rows form one sequence.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    last,
    max_by,
    sequence,
    spark_partition_id,
    when,
)

from spotwatt.functions.times import epoch_hour
from spotwatt.schemas import TIME, ZONE
from spotwatt.scratch import materialize

BLOCK = "block"
ROW_NO = "row_no"
BLOCK_ROWS = "block_rows"
ROWS_BEFORE = "rows_before"
KEY_ROWS = "key_rows"

# Four-week blocks keep each zone's summary at 13 rows per year.
HOURS_PER_BLOCK = 672
# At this chunk size, a one-week lookback duplicates 4 percent of the rows in the shuffle.
ROWS_PER_CHUNK = 4096

Order = Sequence[Column | str]
WindowStep = Callable[[WindowSpec], dict[str, Column]]


def add_time_blocks(rows: DataFrame, block_hours: int = HOURS_PER_BLOCK) -> DataFrame:
    """Assign time series rows to blocks of ``block_hours`` hours, without an extra pass over the data."""
    return rows.withColumn(BLOCK, floor(epoch_hour(col(TIME)) / block_hours))


def range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Order, num_blocks: int | None = None
) -> DataFrame:
    """Range-partition rows into similarly sized blocks for any sort order and value distribution.

    Spark resamples the range boundaries on each evaluation, so the result is materialized to keep blocks stable.

    Args:
        num_blocks: The number of blocks. Defaults to the number of shuffle partitions.
    """
    partitioned_df = (
        rows.repartitionByRange(num_blocks, *keys, *order)
        if num_blocks
        else rows.repartitionByRange(*keys, *order)
    )
    return materialize(partitioned_df.withColumn(BLOCK, spark_partition_id()))


def compute_block_offsets(
    blocked_df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per block with its row count, its row offset within the key and the key's total row count.

    Args:
        weight: A column holding the number of rows that each row represents.
        extra: Additional aggregates to compute for each block.
    """
    block_size = F.sum(weight) if weight else count("*")
    key_window = Window.partitionBy(*keys).orderBy(BLOCK)
    running_total = F.sum(BLOCK_ROWS).over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    key_total = F.sum(BLOCK_ROWS).over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        blocked_df.groupBy(*keys, BLOCK)
        .agg(block_size.alias(BLOCK_ROWS), *extra)
        .withColumns(
            {ROWS_BEFORE: running_total - col(BLOCK_ROWS), KEY_ROWS: key_total}
        )
    )


def add_row_numbers(
    blocked_df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each key, and ``key_rows``, the key's row count."""
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    return _add_offsets(
        blocked_df.withColumn(ROW_NO, F.row_number().over(block_window)),
        compute_block_offsets(blocked_df, keys),
        keys,
    )


def add_row_numbers_by_time(rows: DataFrame) -> DataFrame:
    """Apply :func:`add_row_numbers` per zone, ordered by time."""
    return add_row_numbers(add_time_blocks(rows), [ZONE], [TIME])


def add_row_numbers_and_forward_fill(
    blocked_df: DataFrame, keys: Sequence[str], order: str, fill_columns: Sequence[str]
) -> DataFrame:
    """Number rows as in :func:`add_row_numbers` and forward-fill nulls in ``fill_columns`` within each key."""
    last_values = [
        max_by(name, when(col(name).isNotNull(), col(order))).alias(f"closing_{name}")
        for name in fill_columns
    ]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_values = {
        f"opening_{name}": last(f"closing_{name}", ignorenulls=True).over(
            preceding_window
        )
        for name in fill_columns
    }
    offsets = compute_block_offsets(blocked_df, keys, extra=last_values).withColumns(
        carryover_values
    )

    block_window = Window.partitionBy(*keys, BLOCK).orderBy(order)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_in_block = {
        name: last(name, ignorenulls=True).over(cumulative_window)
        for name in fill_columns
    }
    numbered_df = blocked_df.withColumns(
        {ROW_NO: F.row_number().over(block_window), **filled_in_block}
    )
    return (
        _add_offsets(
            numbered_df,
            offsets.drop(*[f"closing_{name}" for name in fill_columns]),
            keys,
        )
        .withColumns({name: coalesce(name, f"opening_{name}") for name in fill_columns})
        .drop(*carryover_values)
    )


def _add_offsets(
    numbered_in_block: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        numbered_in_block.join(offsets, [*keys, BLOCK])
        .withColumn(ROW_NO, col(ROWS_BEFORE) + col(ROW_NO))
        .drop(BLOCK, BLOCK_ROWS, ROWS_BEFORE)
    )


def apply_lookback_windows(
    numbered_df: DataFrame,
    keys: Sequence[str],
    lookback: int,
    *steps: WindowStep,
    chunk_rows: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add window columns that depend on at most ``lookback`` preceding rows, ordered by ``row_no``.

    Each key is split into chunks of ``chunk_rows``. Each chunk also receives copies of the ``lookback`` rows
    before it, which are dropped after the windows are evaluated.

    Args:
        steps: Functions that build columns from an ordered window without a frame. Each may use columns from
            earlier steps. All steps share one shuffle and one sort.
    """
    row_index = col(ROW_NO) - 1
    primary_chunk = floor(row_index / chunk_rows)
    chunked_df = numbered_df.withColumn(
        "chunk",
        explode(sequence(primary_chunk, floor((row_index + lookback) / chunk_rows))),
    )
    for step in steps:
        chunked_df = chunked_df.withColumns(
            step(Window.partitionBy(*keys, "chunk").orderBy(ROW_NO))
        )
    return chunked_df.filter(col("chunk") == primary_chunk).drop("chunk")


def add_previous_value(
    blocked_df: DataFrame, keys: Sequence[str], order: Order, column: str
) -> DataFrame:
    """Add ``previous``, the lag of ``column`` per key (null in the first row). ``column`` must not contain nulls."""
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = blocked_df.withColumns(
        {
            "previous": lag(column).over(block_window),
            "closing": last(column).over(full_block_window),
        }
    )
    is_first_in_block = col("previous").isNull()
    first_rows = lagged_df.filter(is_first_in_block).withColumn(
        "previous", lag("closing").over(Window.partitionBy(*keys).orderBy(BLOCK))
    )
    return (
        lagged_df.filter(~is_first_in_block)
        .unionByName(first_rows)
        .drop("closing", BLOCK)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each key, numbered from 1 in ``rank_column``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so no blocks are needed.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
