"""Read and write plain Parquet tables."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from spotwatt.operators.frames import create_local_dataframe
from spotwatt.schemas import STORED_TABLES, Table
from spotwatt.sources import folders

_ROWS_PER_CHUNK = 256


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, whether or not it is partitioned."""
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def read_table_or_empty(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the path does not exist."""
    if folders.exists(spark, path):
        return read_table(spark, path, table)
    return create_local_dataframe(spark, [], table.schema)


def read_table_from_folder(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from its standard path under ``folder``."""
    return read_table(spark, table.path_in(folder), table)


def read_with_inferred_schema(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame:
    """Read a table with the schema inferred from its files, since audits need the actual columns and types."""
    return spark.read.parquet(table.path_in(folder))


def read_store_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the stored price, load and generation tables, in that order."""
    return [read_table_from_folder(spark, folder, table) for table in STORED_TABLES]


def repartition_feed(scan_df: DataFrame) -> DataFrame:
    """Repartition a feed's file scan across all cores if it has too few partitions; otherwise return it unchanged.

    Feeds compress so well that a single file split can hold a million timestamps to parse.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() >= parallelism or not scan_df.inputFiles():
        return scan_df
    return scan_df.repartition(
        parallelism, floor(col("_metadata.row_index") / _ROWS_PER_CHUNK)
    )


def isolated_write_options() -> dict[str, int]:
    """Return write options that prevent an append from also committing a killed job's output.

    Hadoop commits every finished task under ``_temporary/<attempt>``, including those left behind by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)}


def append_rows(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append to a table, creating it if it does not exist."""
    df.write.options(**isolated_write_options()).mode("append").partitionBy(
        *partition_by
    ).parquet(path)


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    folders.validate_overwrite_target(df.sparkSession, path, "parquet", partition_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
