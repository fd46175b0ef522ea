"""End-to-end retraining pipeline, from feed ingestion to champion model promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from spotwatt.functions import metrics
from spotwatt.models.boosting import CANDIDATES, DEFAULT_ROUND_LIMIT
from spotwatt.models.registry import Registry
from spotwatt.operators.split_checks import filter_datasets
from spotwatt.plans.auditing import audit_feature_sets
from spotwatt.plans.ingestion import ALL_RUNS, IngestOptions
from spotwatt.plans.training import train_candidates
from spotwatt.plans.transform import refresh_training_sets
from spotwatt.schemas import PREDICTION, PRICE, SERIES_KEY, ZONE
from spotwatt.session import run_concurrently
from spotwatt.sources.feature_sets import read_feature_sets
from spotwatt.sources.tables import overwrite_table


def retrain(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    features_dir: str,
    registry_dir: str,
    report_dir: str,
    round_limit: int = DEFAULT_ROUND_LIMIT,
    options: IngestOptions = ALL_RUNS,
) -> DataFrame:
    """Ingest, rebuild and audit the feature sets, train, promote, and return the champion's test error per zone.

    Audit reports and test predictions are written to ``report_dir``. Audit failures are non-blocking: a zone
    with too little history to populate all three splits fails the leakage check without harming the model.
    """
    refresh_training_sets(spark, feed_dir, store_dir, features_dir, options=options)
    features_df = read_feature_sets(spark, features_dir)
    registry = Registry(spark, registry_dir)
    candidates = [candidate.limited_to(round_limit) for candidate in CANDIDATES]
    trained, _ = run_concurrently(
        spark,
        lambda: train_candidates(features_df, registry, candidates),
        lambda: audit_feature_sets(spark, features_dir, report_dir),
    )
    champion = registry.promote_best()
    model, _ = registry.load_model()

    scored_df = model.predict(filter_datasets(features_df, "test")).select(
        *SERIES_KEY, PRICE, "lag_24h", PREDICTION
    )
    scored_df = overwrite_table(scored_df, f"{report_dir}/test_predictions")
    errors_df = _compute_zone_errors(
        filter_datasets(features_df, "train"), scored_df, trained[0].fit.train_mean
    )
    return errors_df.withColumn("run_name", lit(champion.run_name).cast("string"))


def _compute_zone_errors(
    train_df: DataFrame, scored_df: DataFrame, train_mean: float
) -> DataFrame:
    actual = col(PRICE)
    test_metrics_df = scored_df.groupBy(ZONE).agg(
        count("*").alias("test_rows"),
        metrics.mae(actual, col("lag_24h")).alias("lag_mae"),
        metrics.mae(actual, lit(train_mean)).alias("baseline_mae"),
        metrics.mae(actual, col(PREDICTION)).alias("model_mae"),
        metrics.rmse(actual, col(PREDICTION)).alias("model_rmse"),
    )
    train_counts_df = train_df.groupBy(ZONE).agg(count("*").alias("train_rows"))
    return train_counts_df.join(test_metrics_df, ZONE, "right").fillna(
        0, ["train_rows"]
    )
