"""Reports on training runs and registered model versions."""

from pyspark.sql import DataFrame, SparkSession
from spotwatt.operators import selection
from spotwatt.schemas import MODEL_RUNS, MODEL_VERSIONS
from spotwatt.scratch import new_scratch_path
from spotwatt.sources.tables import read_table_from_folder


def list_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment's runs with their test RMSE, ranked from newest to oldest."""
    return selection.list_runs(read_table_from_folder(spark, data_dir, MODEL_RUNS))


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the lowest test RMSE in each experiment."""
    return selection.select_best_runs(
        read_table_from_folder(spark, data_dir, MODEL_RUNS), "experiment"
    )


def resolve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model name to a saved model for scoring: the champion, falling back to the best run."""
    runs_df, versions_df = (
        read_table_from_folder(spark, data_dir, table)
        for table in (MODEL_RUNS, MODEL_VERSIONS)
    )
    return selection.resolve_models(runs_df, versions_df)
