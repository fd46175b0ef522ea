"""Scratch storage in the shared directory set by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. This truncates their lineage, tolerates executor
loss, and gives Spark accurate size statistics: it broadcasts a result only if it is under the broadcast
threshold, and otherwise uses a shuffle join whose skewed partitions adaptive execution can split.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spotwatt.sources.folders import resolve_hadoop_path

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A local session without one gets a new directory in its warehouse, which is deleted on application exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/spotwatt-scratch-{uuid4().hex}"
        sc.setCheckpointDir(root)
        remove_at_exit(spark, root)
    return root.rstrip("/")


def remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory created by this run for deletion on application exit."""
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/spotwatt-{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit. Long-running streams need this cleanup."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to scratch files and read it back. The files last until the scope, or else the application, exits.

    Args:
        partition_by: Columns to partition the files by, so that filters on them can prune partitions.
    """
    spark = df.sparkSession
    scope_dir = _active_scope.get()
    path = (
        f"{scope_dir}/{uuid4().hex}" if scope_dir else new_scratch_path(spark, "rows")
    )
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    if scope_dir is None:
        remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`materialize`, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()
