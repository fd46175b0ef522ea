"""Partitioned Parquet tables with crash-safe partition overwrites that avoid encoding the bulk of the data twice."""

from collections.abc import Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, when
from pyspark.sql.types import IntegerType, StructField, StructType

from spotwatt.operators.frames import create_local_dataframe
from spotwatt.session import map_concurrently
from spotwatt.sources import folders
from spotwatt.sources.tables import append_rows

# The partition column values that identify one partition.
PartitionKey = tuple[int, ...]

# A partition needs compaction once it has this many more files than its size requires.
MAX_SMALL_FILES = 8
_TARGET_FILE_BYTES = 4 << 20

_STAGING, _RECEIPTS = "_staging", "_receipts"
_FRESH = "fresh"
_MOVED = "moved"
_EMPTIED = "emptied"
_READY = "_READY"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"


def list_pending_commits(spark: SparkSession, path: str) -> list[str]:
    """List a table's staging directories that are fully written but not yet marked as published."""
    staging_dirs = [
        f"{path}/{_STAGING}/{name}"
        for name in folders.list_child_names(spark, f"{path}/{_STAGING}")
    ]
    markers = {
        folder: folders.list_child_names(spark, folder) for folder in staging_dirs
    }
    return [
        folder
        for folder, names in markers.items()
        if _READY in names and _PUBLISHED not in names
    ]


class PartitionedTable:
    """A Parquet table partitioned by derived integer columns. Supports only one writer at a time.

    The table is created if it does not exist. The writer must call :meth:`recover` before any read or write.

    Args:
        partition_exprs: The expression for each partition column. The partition count must not grow with the row count.
        order: The columns that files are sorted by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_exprs: Mapping[str, Column],
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.filing = partition_exprs
        self.order = order
        names = folders.list_child_names(spark, path)
        top_level_col = next(iter(partition_exprs))
        if any(
            not name.startswith((f"{top_level_col}=", "_", ".")) for name in names
        ) or (
            len(partition_exprs) > 1
            and folders.glob_paths(spark, path, f"{top_level_col}=*/part-*")
        ):
            raise ValueError(
                f"{path} is not partitioned by {' and '.join(partition_exprs)}. Import it into a new folder first."
            )
        if not names:
            folders.create_folder(spark, path)

    def recover(self) -> None:
        """Publish any pending commits left by an interrupted job."""
        for staging_dir in list_pending_commits(self.spark, self.path):
            self._publish(staging_dir)
            folders.write_marker(self.spark, f"{staging_dir}/{_PUBLISHED}")

    def parts(self) -> set[PartitionKey]:
        """Return the keys of all existing partitions."""
        return self._parts_in(self.path)

    def parts_of(self, df: DataFrame) -> set[PartitionKey]:
        """Return the distinct partition keys of the rows in ``df``."""
        return {
            tuple(row) for row in df.select(*self.filing.values()).distinct().collect()
        }

    def crowded(self, partitions: Collection[PartitionKey]) -> set[PartitionKey]:
        """Return the subset of ``partitions`` with enough small files to need compaction."""
        file_stats = {
            key: folders.get_file_count_and_size(self.spark, self.folder_of(key))
            for key in self.parts() & set(partitions)
        }
        return {
            key
            for key, (file_count, size) in file_stats.items()
            if file_count - size // _TARGET_FILE_BYTES >= MAX_SMALL_FILES
        }

    def belongs_in(self, partitions: Collection[PartitionKey]) -> Column:
        return concat_ws("/", *self.filing.values()).isin(
            ["/".join(map(str, key)) for key in partitions]
        )

    def folder_of(self, partition_key: PartitionKey, root: str | None = None) -> str:
        segments = [
            f"{name}={value}"
            for name, value in zip(self.filing, partition_key, strict=True)
        ]
        return "/".join([root or self.path, *segments])

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others."""
        paths = (
            [self.path]
            if partitions is None
            else [self.folder_of(key) for key in sorted(self.parts() & set(partitions))]
        )
        return (
            self._scan(self.path, *paths).drop(*self.filing)
            if paths
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        append_rows(self._arranged(df), self.path, *self.filing)

    def swap(
        self,
        append_df: DataFrame,
        replaced_partitions: Collection[PartitionKey] = (),
        overwrite_df: DataFrame | None = None,
        receipt: str | None = None,
    ) -> None:
        """Overwrite ``replaced_partitions`` with the small ``overwrite_df``, then add the bulk data, ``append_df``.

        Both are fully staged before any existing file is deleted, so after a crash either the table is unchanged or
        :meth:`recover` completes the commit. The files of ``append_df`` are published by rename, each exactly once.

        Args:
            receipt: An idempotency key that :meth:`has_receipt` finds once this change has been committed.
        """
        staging_dir = f"{self.path}/{_STAGING}/{uuid4().hex}"
        writes = (
            {_MOVED: append_df, _FRESH: overwrite_df}
            if replaced_partitions
            else {_MOVED: append_df}
        )
        map_concurrently(
            self.spark,
            lambda name: self._arranged(writes[name])
            .write.partitionBy(*self.filing)
            .parquet(f"{staging_dir}/{name}"),
            writes,
        )
        self._commit(staging_dir, replaced_partitions, receipt)

    def rewrite(
        self,
        df: DataFrame,
        replaced_partitions: Collection[PartitionKey],
        is_overwrite_row: Column,
    ) -> None:
        """Like :meth:`swap`, but stage all rows in one pass, for data that is expensive to compute.

        Args:
            df: The new contents of ``replaced_partitions`` and of any partitions that don't exist yet.
            is_overwrite_row: Selects a few rows for the overwrite step, ideally at least one per replaced partition.
        """
        staging_dir = f"{self.path}/{_STAGING}/{uuid4().hex}"
        labelled_df = self._filed(df).withColumn(
            "kind", when(is_overwrite_row, _FRESH).otherwise(_MOVED)
        )
        partition_cols = ["kind", *self.filing]
        labelled_df.sortWithinPartitions(
            *partition_cols, *self.order
        ).write.partitionBy(*partition_cols).parquet(staging_dir)
        for kind in (_FRESH, _MOVED):
            folders.create_folder(self.spark, f"{staging_dir}/{kind}")
            folders.move_new_files(
                self.spark, f"{staging_dir}/kind={kind}", f"{staging_dir}/{kind}"
            )
        folders.write_marker(self.spark, f"{staging_dir}/{_MOVED}/_SUCCESS")
        self._commit(staging_dir, replaced_partitions)

    def _commit(
        self,
        staging_dir: str,
        replaced_partitions: Collection[PartitionKey],
        receipt: str | None = None,
    ) -> None:
        for key in set(replaced_partitions) - self._parts_in(f"{staging_dir}/{_FRESH}"):
            folders.create_folder(
                self.spark, self.folder_of(key, f"{staging_dir}/{_EMPTIED}")
            )
        if receipt is not None:
            folders.write_marker(
                self.spark, f"{staging_dir}/{_MOVED}/{_RECEIPTS}/{receipt}"
            )
        folders.write_marker(self.spark, f"{staging_dir}/{_READY}")

        self._publish(staging_dir)
        # Delete the marker first, so a partially deleted staging directory is never mistaken for a complete one.
        for path in (f"{staging_dir}/{_READY}", staging_dir):
            fs, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)

    def has_receipt(self, receipt: str) -> bool:
        return folders.exists(self.spark, f"{self.path}/{_RECEIPTS}/{receipt}")

    def _publish(self, staging_dir: str) -> None:
        names = folders.list_child_names(self.spark, staging_dir)
        if _FRESH in names and _CLEARED not in names:
            writer = self._scan(
                f"{staging_dir}/{_FRESH}", f"{staging_dir}/{_FRESH}"
            ).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                *self.filing
            ).parquet(self.path)
            for key in self._parts_in(f"{staging_dir}/{_EMPTIED}"):
                create_local_dataframe(self.spark, [], self.schema).write.mode(
                    "overwrite"
                ).parquet(self.folder_of(key))
            folders.write_marker(self.spark, f"{staging_dir}/{_CLEARED}")
        folders.move_new_files(self.spark, f"{staging_dir}/{_MOVED}", self.path)

    def _parts_in(self, root: str) -> set[PartitionKey]:
        paths = folders.glob_paths(
            self.spark, root, "/".join(f"{name}=*" for name in self.filing)
        )
        return {
            tuple(
                int(name.partition("=")[2])
                for name in path.split("/")[-len(self.filing) :]
            )
            for path in paths
        }

    def _scan(self, root: str, *paths: str) -> DataFrame:
        schema = StructType(
            [*self.schema, *(StructField(name, IntegerType()) for name in self.filing)]
        )
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing. Rebalancing gives a small partition one file and splits a large one."""
        return self._filed(df).sortWithinPartitions(*self.filing, *self.order)

    def _filed(self, df: DataFrame) -> DataFrame:
        keyed_df = df.select(
            *self.schema.fieldNames(),
            *(expr.alias(name) for name, expr in self.filing.items()),
        )
        return keyed_df.hint("rebalance", *self.filing)
