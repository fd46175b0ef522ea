"""Score streaming prediction requests, and monitor request quality and predictions.

A redelivered request is an exact duplicate of the original, including ``received_at``. Deduplication therefore
only needs to read the partition for that day, however late the duplicate arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spotwatt.functions.times import epoch_hour, format_utc, utc_date_key
from spotwatt.models.registry import MODEL_NAME, Registry
from spotwatt.operators import monitoring, requests
from spotwatt.operators.frames import union_all
from spotwatt.operators.selection import CHAMPION
from spotwatt.schemas import (
    PREDICTION,
    PREDICTION_LOG,
    SCORE_REQUESTS,
    INTEGER_FEATURES,
    ZONE,
    build_schema,
)
from spotwatt.scratch import materialize
from spotwatt.session import run_concurrently
from spotwatt.sources.partitioned import PartitionKey
from spotwatt.streaming.batch_log import ChangeLog, Ledger
from spotwatt.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_parquet_stream,
    start_aggregation,
    start_stream,
)

_ANSWER_SCHEMA = StructType(
    [SCORE_REQUESTS.schema["request_id"], *PREDICTION_LOG.schema]
)
_REJECT_SCHEMA = StructType(
    [*SCORE_REQUESTS.schema, StructField("errors", StringType())]
)
_PROCESSED_REQUEST_SCHEMA = build_schema(
    request_id=LongType(), received_at=TimestampType()
)
_DELIVERY_COUNT_SCHEMA = build_schema(
    request_id=LongType(),
    received_at=TimestampType(),
    errors=StringType(),
    deliveries=LongType(),
)


def answer_log(spark: SparkSession, state_dir: str) -> Ledger:
    """Return the ledger of scored requests: ID, the 20 fields as sent, unrounded prediction, timestamp and model.

    Its files are immutable once published, so :func:`start_prediction_monitor` can read the directory as a stream.
    """
    return Ledger(
        spark, f"{state_dir}/answers", _ANSWER_SCHEMA, _received_day_partitioning()
    )


def reject_log(spark: SparkSession, state_dir: str) -> Ledger:
    """Return the ledger of rejected requests, with their bodies and validation errors."""
    return Ledger(
        spark, f"{state_dir}/rejects", _REJECT_SCHEMA, _received_day_partitioning()
    )


def start_scoring(
    spark: SparkSession,
    requests_path: str,
    registry_dir: str,
    state_dir: str,
    config: TriggerConfig = DEFAULT_TRIGGER,
    model_name: str = MODEL_NAME,
) -> StreamingQuery:
    """Validate and score each request once. The model is loaded up front, so startup fails if it is missing."""
    model, model_source = Registry(spark, registry_dir).load_model(model_name)
    answer_ledger = answer_log(spark, state_dir).recovered()
    reject_ledger = reject_log(spark, state_dir).recovered()
    processed_ledger = Ledger(
        spark,
        f"{state_dir}/handled",
        _PROCESSED_REQUEST_SCHEMA,
        _received_day_partitioning(),
    ).recovered()
    log_columns = {
        **{name: col(name).cast("long") for name in INTEGER_FEATURES},
        "logged_at": format_utc(current_timestamp()),
        "model_name": lit(model_name),
        "model_alias": lit(CHAMPION if model_source == "registry" else model_source),
    }

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        days, _ = _collect_days_and_hours(batch_df)
        processed_df = processed_ledger.read(days, before_batch=batch_id)
        validated_df = materialize(
            requests.validate(
                batch_df.distinct().join(processed_df, "request_id", "left_anti")
            )
        )
        scored_df = requests.to_request_format(
            model.predict(requests.to_model_input(validated_df.filter("accepted")))
        )
        run_concurrently(
            spark,
            lambda: answer_ledger.write(scored_df.withColumns(log_columns), batch_id),
            lambda: reject_ledger.write(
                validated_df.filter(~col("accepted")), batch_id
            ),
            lambda: processed_ledger.write(validated_df, batch_id, compact=days),
        )

    return start_stream(
        read_parquet_stream(spark, requests_path, SCORE_REQUESTS, config),
        score_batch,
        state_dir,
        config,
    )


def read_responses(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return the responses from :func:`start_scoring`: a status and either a price rounded to cents or the errors."""
    scored_df = (
        answer_log(spark, state_dir)
        .read()
        .withColumns({"status": lit("success"), "errors": lit("")})
    )
    rejected_df = (
        reject_log(spark, state_dir).read().withColumn("status", lit("rejected"))
    )
    rounded_price = bround(PREDICTION, 2).alias(PREDICTION)
    responses_df = union_all([scored_df, rejected_df])
    return responses_df.select(
        "request_id",
        "status",
        "errors",
        ZONE,
        rounded_price,
        *monitoring.MODEL,
        "logged_at",
    )


def request_quality_log(spark: SparkSession, state_dir: str) -> ChangeLog:
    """Return the change log written by :func:`start_request_quality`."""
    return ChangeLog(spark, f"{state_dir}/request_quality", ["hour_start"])


def start_request_quality(
    spark: SparkSession,
    requests_path: str,
    state_dir: str,
    config: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Count deliveries, requests and rejections per hour, writing the hours updated by each batch."""
    delivery_ledger = Ledger(
        spark,
        f"{state_dir}/deliveries",
        _DELIVERY_COUNT_SCHEMA,
        _received_day_partitioning(),
    ).recovered()
    sink = request_quality_log(spark, state_dir)

    def update_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts_df = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("deliveries")
        )
        days, hours = _collect_days_and_hours(batch_df)
        delivery_ledger.write(
            requests.validate(delivery_counts_df), batch_id, compact=days
        )
        affected_hours_df = delivery_ledger.read(days).filter(
            epoch_hour(col("received_at")).isin(*hours)
        )
        sink.write(requests.summarize_hourly_quality(affected_hours_df), batch_id)

    return start_stream(
        read_parquet_stream(spark, requests_path, SCORE_REQUESTS, config),
        update_hourly_counts,
        state_dir,
        config,
    )


def prediction_monitor_log(spark: SparkSession, state_dir: str) -> ChangeLog:
    """Return the change log written by :func:`start_prediction_monitor`."""
    return ChangeLog(
        spark, f"{state_dir}/prediction_monitor", ["hour_start", *monitoring.MODEL]
    )


def start_prediction_monitor(
    spark: SparkSession,
    log_path: str,
    state_dir: str,
    config: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Aggregate hourly metrics for served predictions, writing the groups updated by each batch."""
    hourly_df = monitoring.hourly_predictions(
        read_parquet_stream(spark, log_path, PREDICTION_LOG, config)
    )
    return start_aggregation(
        hourly_df, prediction_monitor_log(spark, state_dir), state_dir, config
    )


def _received_day_partitioning() -> dict[str, Column]:
    return {"day": utc_date_key(col("received_at"))}


def _collect_days_and_hours(batch_df: DataFrame) -> tuple[set[PartitionKey], set[int]]:
    """Collect the distinct ``received_at`` days and hours. Both are bounded by the time range, not the batch size."""
    periods = (
        batch_df.select(
            *_received_day_partitioning().values(), epoch_hour(col("received_at"))
        )
        .distinct()
        .collect()
    )
    return {(day,) for day, _ in periods}, {hour for _, hour in periods}
