"""Reproducible fixed-size random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from spotwatt.operators.ordering import (
    BLOCK,
    KEY_ROWS,
    ROWS_BEFORE,
    compute_block_offsets,
)
from spotwatt.scratch import materialize

DEFAULT_SEED = 42
POPULATION = "population"

_BLOCKS_PER_DOUBLING = 4


def sample_fixed_size(
    df: DataFrame,
    size: int,
    key_cols: Sequence[str],
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller one, and add the stratum size as ``population``.

    Rows with the lowest seeded hash are selected, so the sample does not depend on physical layout. The first
    pass builds a log-scale histogram of the hashes to locate the cutoff. The second pass then keeps only
    about 20 percent more rows than needed, regardless of table size.

    Args:
        key_cols: Columns that uniquely identify a row.
        strata: Non-null columns whose groups are sampled separately.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 1)
    blocked_df = df.withColumn(
        BLOCK, floor(log2(row_hash.cast("double") + 1) * _BLOCKS_PER_DOUBLING)
    )
    target_blocks_df = materialize(
        compute_block_offsets(blocked_df, strata).filter(col(ROWS_BEFORE) < size)
    )
    block_window = Window.partitionBy(*strata, BLOCK).orderBy(row_hash, *key_cols)
    return (
        blocked_df.join(target_blocks_df, [*strata, BLOCK])
        .withColumn("place", col(ROWS_BEFORE) + row_number().over(block_window))
        .filter(col("place") <= size)
        .select(*df.columns, col(KEY_ROWS).alias(POPULATION))
    )
