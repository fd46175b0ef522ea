"""Streaming jobs that update features incrementally. Each reading must be delivered exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spotwatt.operators import next_hour
from spotwatt.operators.frames import union_all
from spotwatt.operators.series import READINGS_SCHEMA, resample_hourly, union_readings
from spotwatt.plans.transform import renew_matrix
from spotwatt.schemas import (
    FEATURE_MATRIX,
    LOAD,
    SERIES_KEY,
    STORED_LOAD,
    STORED_PRICES,
    STORED_TABLES,
    ZONE,
)
from spotwatt.sources.monthly import MonthlyTable, by_month_and_zone, parts_since
from spotwatt.sources.tables import overwrite_table
from spotwatt.streaming.batch_log import ChangeLog, Ledger
from spotwatt.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_parquet_stream,
    start_aggregation,
    start_stream,
)


def hourly_load_log(spark: SparkSession, state_dir: str) -> ChangeLog:
    """Return the change log written by :func:`start_hourly_load`."""
    return ChangeLog(spark, f"{state_dir}/hourly_load", SERIES_KEY)


def start_hourly_load(
    spark: SparkSession,
    load_path: str,
    state_dir: str,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a stream that averages load per zone and hour, writing the hours that each batch changes."""
    hourly_df = resample_hourly(
        read_parquet_stream(spark, load_path, STORED_LOAD, trigger), [ZONE], LOAD
    )
    change_log = hourly_load_log(spark, state_dir)
    return start_aggregation(
        hourly_df.withColumnRenamed("mean_value", LOAD), change_log, state_dir, trigger
    )


def latest_lags_log(spark: SparkSession, state_dir: str) -> ChangeLog:
    """Return the change log written by :func:`start_latest_lags`."""
    return ChangeLog(spark, f"{state_dir}/latest_lags", [ZONE])


def start_latest_lags(
    spark: SparkSession,
    prices_path: str,
    state_dir: str,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a stream that updates each zone's next-hour lags and trailing mean, writing the zones each batch changes.

    State is bounded at 168 hours per zone, because an hour evicted from the latest 168 can never re-enter.
    Writes alternate between two directories, so a replayed batch still finds the previous batch's state intact.
    """
    change_log = latest_lags_log(spark, state_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_dfs = [next_hour.hour_totals(batch_df, arrival=batch_id)]
        if batch_id > 0:
            hourly_dfs.append(
                spark.read.schema(hourly_dfs[0].schema).parquet(
                    f"{state_dir}/recent-{(batch_id - 1) % 2}"
                )
            )
        recent_df = overwrite_table(
            next_hour.recent_hours(union_all(hourly_dfs)),
            f"{state_dir}/recent-{batch_id % 2}",
        )
        changed_df = next_hour.request_inputs(recent_df).filter(
            col(next_hour.LAST_ARRIVAL) == batch_id
        )
        change_log.write(changed_df.drop(next_hour.LAST_ARRIVAL), batch_id)

    return start_stream(
        read_parquet_stream(spark, prices_path, STORED_PRICES, trigger),
        process_batch,
        state_dir,
        trigger,
    )


def start_feature_matrix(
    spark: SparkSession,
    prices_path: str,
    load_path: str,
    generation_path: str,
    matrix_path: str,
    state_dir: str,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a stream that keeps the feature matrix in sync with all three sources, regardless of arrival order.

    A stream-stream join would need a watermark and so would drop late rows. Instead, every batch is appended
    to a ledger, and only the affected zones are recomputed, starting one week before their earliest change.
    """
    paths = (prices_path, load_path, generation_path)
    source_dfs = [
        read_parquet_stream(spark, path, table, trigger)
        for path, table in zip(paths, STORED_TABLES, strict=True)
    ]
    ledger = Ledger(
        spark, f"{state_dir}/readings", READINGS_SCHEMA, by_month_and_zone()
    ).recovered()
    matrix_table = MonthlyTable(spark, matrix_path, FEATURE_MATRIX)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.write(batch_df, batch_id, compact=ledger.folder.parts_of(batch_df))
        renew_matrix(
            matrix_table,
            batch_df,
            lambda since: ledger.read(parts_since(ledger.folder, since)),
        )

    return start_stream(union_readings(*source_dfs), process_batch, state_dir, trigger)
