"""Helpers for reading directories as streams and starting checkpointed queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spotwatt.schemas import Table
from spotwatt.scratch import scratch_scope
from spotwatt.streaming.batch_log import ChangeLog

# Late rows must never be dropped, so there is no watermark to evict state. Use RocksDB to keep it on disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and state partitioning settings for a stream.

    Attributes:
        files_per_batch: Maximum number of new files read from each source per batch. Unlimited by default.
        interval: Trigger interval, such as '1 minute'. If unset, the stream processes the files available
            at startup and then stops.
        state_partitions: Number of state store partitions for an aggregation. Defaults to the number of shuffle
            partitions and cannot be changed after the stream first starts.
        ledger_days: Number of days of readings per ingestion ledger partition. A batch reads each affected partition
            in full. Larger values suit batches spread across the whole history. Also fixed after the first start.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None
    ledger_days: int = 1


DEFAULT_TRIGGER = TriggerConfig()


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, config: TriggerConfig
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if config.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    # By default Spark ignores files over a week older than the newest one, which would drop late-arriving data.
    return reader.option("maxFileAge", "36500d").parquet(path).select(*table.columns)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that resumes from its checkpoint in ``state_dir``.

    On restart, Spark replays the unfinished batch with the same ID and rows, so ``process_batch`` must be
    idempotent.
    """
    spark = stream_df.sparkSession

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_in_scratch_scope)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{state_dir}/checkpoint").start()


def start_aggregation(
    aggregated_df: DataFrame, sink: ChangeLog, state_dir: str, config: TriggerConfig
) -> StreamingQuery:
    """Start a streaming aggregation that writes the groups updated by each batch."""
    spark = aggregated_df.sparkSession
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in _ROCKSDB_STATE_CONFIG.items()
        }
        if config.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
        with _temporary_settings(spark, settings):
            return start_stream(aggregated_df, sink.write, state_dir, config, "update")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def _temporary_settings(
    spark: SparkSession, overrides: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
