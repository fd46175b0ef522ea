"""Partition sizing by row count.

Spark sizes partitions by compressed bytes. Readings compress to only a few bytes each, so a high-cardinality
aggregation would hold many millions of groups in one task.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

PARTITION_BUCKET = "share"
ROWS_PER_TASK = 500_000


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to use every core and bound the rows per task."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK))


def repartition_by_bucket(df: DataFrame, num_partitions: int, key: Column) -> DataFrame:
    """Repartition by an integer ``key`` modulo ``num_partitions``, added as the ``share`` column.

    A subsequent aggregation whose grouping keys include that column needs no further shuffle.
    """
    return df.withColumn(
        PARTITION_BUCKET, pmod(key, lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, PARTITION_BUCKET)
