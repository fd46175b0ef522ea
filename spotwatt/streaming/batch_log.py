"""Idempotent Parquet sinks: replaying a micro-batch never duplicates rows."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from spotwatt.sources.partitioned import PartitionKey, PartitionedTable

BATCH_ID_COLUMN = "batch_id"


class ChangeLog:
    """A log of changed rows, partitioned by batch. Batches never read it, so their cost depends only on their changes."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        self.spark, self.path, self.key = spark, path, key

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_ID_COLUMN}={batch_id}")

    def history(self) -> DataFrame:
        """Return every version of every row, with the ``batch_id`` that wrote it."""
        return self.spark.read.parquet(self.path)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        history_df = self.history()
        value_cols = [
            name
            for name in history_df.columns
            if name not in (*self.key, BATCH_ID_COLUMN)
        ]
        return history_df.groupBy(*self.key).agg(
            *[max_by(name, BATCH_ID_COLUMN).alias(name) for name in value_cols]
        )


class Ledger:
    """An append-only table of the rows written by all batches, partitioned so that a batch reads only what it needs.

    Streams use it for state that must be retained indefinitely. Unlike a state store it has no hot keys,
    and old partitions cost nothing until late data arrives for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_exprs: Mapping[str, Column],
    ) -> None:
        self.folder = PartitionedTable(
            spark,
            path,
            StructType([*schema, StructField(BATCH_ID_COLUMN, LongType())]),
            partition_exprs,
        )

    def recovered(self) -> "Ledger":
        """Complete any interrupted write and return ``self``. The owning stream calls this at startup; readers don't."""
        self.folder.recover()
        return self

    def write(
        self, df: DataFrame, batch_id: int, compact: Collection[PartitionKey] = ()
    ) -> None:
        """Append a batch's rows, unless an earlier attempt already committed that batch.

        Args:
            compact: Partitions to compact if they have too many small files. Without compaction, existing files
                never change, so another stream can use the ledger's directory as a file source.
        """
        table, receipt = self.folder, str(batch_id)
        if table.has_receipt(receipt):
            return
        df = df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long"))
        if partitions_to_compact := table.crowded(compact):
            other_partitions_df = df.filter(
                ~table.belongs_in(partitions_to_compact)
            ).select(*table.schema.fieldNames())
            append_df = table.read(partitions_to_compact).unionByName(
                other_partitions_df
            )
            table.swap(
                append_df,
                partitions_to_compact,
                df.filter(table.belongs_in(partitions_to_compact)),
                receipt,
            )
        else:
            table.swap(df, receipt=receipt)

    def read(
        self,
        partitions: Collection[PartitionKey] | None = None,
        before_batch: int | None = None,
    ) -> DataFrame:
        """Read the ledger, optionally limited to the given partitions and to batches earlier than ``before_batch``."""
        df = self.folder.read(partitions)
        return (
            df
            if before_batch is None
            else df.filter(col(BATCH_ID_COLUMN) < before_batch)
        ).drop(BATCH_ID_COLUMN)
