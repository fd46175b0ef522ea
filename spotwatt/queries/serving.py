"""Batch scoring, request validation, and reports on served predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spotwatt.models.boosting import DEFAULT_ROUND_LIMIT
from spotwatt.operators import drift, monitoring, requests
from spotwatt.operators.split_checks import filter_datasets
from spotwatt.plans import scoring, transform
from spotwatt.queries.trial import TRIAL_CLOCK, create_registry_with_champion
from spotwatt.schemas import (
    FEATURE_FILES,
    PREDICTION_LOG,
    SCORE_REQUESTS,
    STORED_PRICES,
)
from spotwatt.scratch import new_scratch_path
from spotwatt.sources.tables import read_table_from_folder


def score_batch(
    spark: SparkSession,
    data_dir: str,
    round_limit: int = DEFAULT_ROUND_LIMIT,
    scored_at: datetime = TRIAL_CLOCK,
) -> DataFrame:
    """Train and register a champion model, load it from the registry and score the full dataset."""
    registry = create_registry_with_champion(spark, data_dir, round_limit)
    features_df = filter_datasets(
        read_table_from_folder(spark, data_dir, FEATURE_FILES), "full"
    )
    return scoring.score_rows(
        features_df, registry, new_scratch_path(spark, "predictions"), clock=scored_at
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate requests, returning typed fields if accepted or invalid field names if rejected."""
    validated_df = scoring.validate_and_write_requests(
        spark, SCORE_REQUESTS.path_in(data_dir), new_scratch_path(spark, "requests")
    )
    return validated_df.drop("received_at", "body")


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by invalid field, to show callers what to fix first."""
    return requests.count_rejections_by_field(
        requests.validate(
            read_table_from_folder(spark, data_dir, SCORE_REQUESTS).distinct()
        )
    )


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all served predictions, newest first, for the monitoring dashboard."""
    return monitoring.prediction_history(
        read_table_from_folder(spark, data_dir, PREDICTION_LOG)
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range of the served predictions per model and alias."""
    return monitoring.prediction_summary(
        read_table_from_folder(spark, data_dir, PREDICTION_LOG)
    )


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prediction log as CSV and return the rows read back from the exported files."""
    return scoring.export_prediction_log(
        spark, PREDICTION_LOG.path_in(data_dir), new_scratch_path(spark, "export")
    )


def served_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for served predictions against the actual prices ingested later."""
    served_df, prices_df = (
        read_table_from_folder(spark, data_dir, table)
        for table in (PREDICTION_LOG, STORED_PRICES)
    )
    return monitoring.served_accuracy(served_df, prices_df)


def served_input_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the lag and rolling mean features sent by callers."""
    matrix_df = transform.read_matrix(spark, *transform.store_paths(data_dir))
    return monitoring.input_skew(
        read_table_from_folder(spark, data_dir, PREDICTION_LOG), matrix_df
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each served feature's drift from its training distribution, as a signal to retrain."""
    train_df = filter_datasets(
        read_table_from_folder(spark, data_dir, FEATURE_FILES), "train"
    )
    served_df = read_table_from_folder(spark, data_dir, PREDICTION_LOG).withColumn(
        "dayofweek", col("dayofweek").cast("double")
    )
    return drift.feature_drift(train_df, requests.to_model_input(served_df))
