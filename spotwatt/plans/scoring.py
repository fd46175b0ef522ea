"""Jobs that score feature rows, validate incoming requests and export the prediction log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spotwatt.functions.metrics import prediction_statistics
from spotwatt.models.registry import MODEL_NAME, SCORING_EXPERIMENT, Registry, Run
from spotwatt.operators import requests
from spotwatt.schemas import (
    POSITION,
    PREDICTION,
    PREDICTION_LOG,
    SCORE_REQUESTS,
    SERIES_KEY,
    ZONE,
)
from spotwatt.session import run_concurrently
from spotwatt.sources import text_files
from spotwatt.sources.tables import read_table, overwrite_table

PREVIEW_ROWS = 100
EXPORTED_COLUMNS = (ZONE, "logged_at", PREDICTION, "model_name", "model_alias")


def score_file(
    spark: SparkSession,
    input_path: str,
    registry_dir: str,
    output_path: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Score a Parquet file or directory of feature rows. See :func:`score_rows`."""
    return score_rows(
        spark.read.parquet(input_path),
        Registry(spark, registry_dir),
        output_path,
        model_name,
    )


def score_rows(
    features_df: DataFrame,
    registry: Registry,
    output_path: str | None = None,
    model_name: str = MODEL_NAME,
    clock: datetime | None = None,
) -> DataFrame:
    """Predict a price for every row with the champion model, falling back to the best run, and record a scoring run.

    The result keeps the ``row_pos``, zone and time columns if present in the input. It is saved as a run
    artifact along with a JSON preview of its first rows, and is also written as CSV if ``output_path`` is given.
    """
    clock = (clock or datetime.now(UTC)).astimezone(UTC)
    model, model_source = registry.load_model(model_name)
    run_name = f"predict_{clock:%Y%m%d_%H%M%S}"
    run = Run(
        SCORING_EXPERIMENT,
        model_name,
        run_name,
        {"model_source": model_source},
        start_time=clock,
    )

    key_columns = [
        name for name in (POSITION, *SERIES_KEY) if name in features_df.columns
    ]
    metadata_columns = [
        lit(clock).alias("scored_at"),
        lit(model_source).alias("model_source"),
    ]
    scored_df = model.predict(features_df).select(
        *key_columns, PREDICTION, *metadata_columns
    )
    scored_df = overwrite_table(scored_df, registry.artifact_path(run, "predictions"))

    preview_df = scored_df.orderBy(*key_columns).limit(PREVIEW_ROWS)
    jobs = [
        lambda: scored_df.agg(*prediction_statistics(col(PREDICTION))).first().asDict(),
        lambda: text_files.write_json(
            preview_df, registry.artifact_path(run, "preview")
        ),
    ]
    if output_path is not None:
        jobs.append(lambda: text_files.write_csv(scored_df, output_path))
    run.metrics, *_ = run_concurrently(features_df.sparkSession, *jobs)
    run.params["input_samples"] = str(run.metrics.pop("prediction_count"))
    registry.record([run])
    return scored_df


def validate_and_write_requests(
    spark: SparkSession, requests_path: str, output_path: str
) -> DataFrame:
    """Deduplicate, validate and write requests with their bodies, partitioned by ``outcome`` (accepted or refused)."""
    validated_df = requests.validate(
        read_table(spark, requests_path, SCORE_REQUESTS).distinct()
    )
    outcome = when(col("accepted"), "accepted").otherwise("refused")
    return overwrite_table(
        validated_df.withColumn("outcome", outcome), output_path, "outcome"
    ).drop("outcome")


def export_prediction_log(
    spark: SparkSession, log_path: str, output_path: str
) -> DataFrame:
    """Export the prediction log as CSV, overwriting any previous export, and read the files back."""
    export_df = read_table(spark, log_path, PREDICTION_LOG).select(*EXPORTED_COLUMNS)
    text_files.write_csv(export_df, output_path)
    return text_files.read_csv(spark, output_path, export_df.schema)
