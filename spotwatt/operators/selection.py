"""Comparison of logged runs and selection of the champion model version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    unix_micros,
)

from spotwatt.functions.metrics import DEFAULT_PATIENCE, early_stop
from spotwatt.functions.numbers import is_finite, nan_to_null
from spotwatt.operators.frames import union_all
from spotwatt.operators.ordering import ROW_NO, add_row_numbers, range_blocks

CHAMPION = "champion"
SELECTION_METRIC = "test_rmse"


def get_run_metric(name: str = SELECTION_METRIC) -> Column:
    """Return a run's metric, or null if it was not logged or is NaN."""
    return nan_to_null(try_element_at("metrics", lit(name)))


def list_runs(runs_df: DataFrame, metric: str = SELECTION_METRIC) -> DataFrame:
    """List every run with its metric and ``recency`` rank within its experiment, where 1 is the latest."""
    metrics_df = runs_df.select(
        "run_id",
        "experiment",
        "run_name",
        "start_time",
        get_run_metric(metric).alias(metric),
    )
    newest_first = [desc("start_time"), "run_id"]
    ranked_df = add_row_numbers(
        range_blocks(metrics_df, ["experiment"], newest_first),
        ["experiment"],
        newest_first,
    )
    return ranked_df.select(*metrics_df.columns, col(ROW_NO).alias("recency"))


def select_best_runs(
    runs_df: DataFrame, by: str, metric: str = SELECTION_METRIC
) -> DataFrame:
    """Select the run with the lowest finite metric per group, breaking ties by latest start, then smallest id."""
    loss = get_run_metric(metric)
    sort_key = struct(
        loss.alias(metric),
        (-unix_micros("start_time")).alias("age"),
        "run_id",
        "run_name",
        "model_path",
    )
    return (
        runs_df.filter(is_finite(loss))
        .groupBy(by)
        .agg(F.min(sort_key).alias("best"), count("*").alias("measured_runs"))
        .select(
            by,
            "best.run_id",
            "best.run_name",
            f"best.{metric}",
            "best.model_path",
            "measured_runs",
        )
    )


def assign_next_versions(best_runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Assign the next ``version`` and the champion alias to each model's best run."""
    latest_versions_df = versions_df.groupBy("model_name").agg(
        F.max("version").alias("version")
    )
    return best_runs_df.join(latest_versions_df, "model_name", "left").withColumns(
        {"version": coalesce("version", lit(0)) + 1, "model_alias": lit(CHAMPION)}
    )


def get_champions(versions_df: DataFrame) -> DataFrame:
    """Return each model's current champion: the highest version assigned the champion alias."""
    champion_versions_df = versions_df.filter(col("model_alias") == CHAMPION)
    return champion_versions_df.groupBy("model_name").agg(
        F.max("version").alias("version"), max_by("run_id", "version").alias("run_id")
    )


def flag_versions(
    versions_df: DataFrame, flagged_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true for the versions listed in ``flagged_df``."""
    keys = ["model_name", "version"]
    return versions_df.join(
        flagged_df.select(*keys, lit(True).alias(flag_col)), keys, "left"
    ).fillna(False, [flag_col])


def rank_model_candidates(runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Rank each model's scoring candidates by ``preference``: its champion, if saved, then its best run."""
    saved_df = runs_df.select("run_id", "model_path").dropna()
    candidates = {
        "registry": get_champions(versions_df).join(saved_df, "run_id"),
        "run": select_best_runs(runs_df, "model_name"),
    }
    ranked_df = union_all(
        df.withColumns({"preference": lit(preference), "model_source": lit(source)})
        for preference, (source, df) in enumerate(candidates.items())
    )
    return ranked_df.select(
        "model_name", "preference", "model_source", "version", "run_id", "model_path"
    )


def resolve_models(runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return each known model's top candidate from :func:`rank_model_candidates`, or the source 'none'."""
    candidate_cols = ["model_source", "version", "run_id", "model_path"]
    model_name_dfs = [runs_df.select("model_name"), versions_df.select("model_name")]
    return (
        union_all(
            [
                rank_model_candidates(runs_df, versions_df),
                *[df.distinct() for df in model_name_dfs],
            ]
        )
        .groupBy("model_name")
        .agg(min_by(struct(*candidate_cols), "preference").alias("choice"))
        .select("model_name", "choice.*")
        .fillna("none", ["model_source"])
    )


def find_early_stopping_rounds(
    runs_df: DataFrame, patience: int = DEFAULT_PATIENCE
) -> DataFrame:
    """Find the early stopping round and the best round for every run with a validation loss curve."""
    num_rounds = array_size("val_rmse")
    early_stop_cols = inline(array(early_stop(col("val_rmse"), patience)))
    return runs_df.filter(num_rounds > 0).select(
        "run_id", num_rounds.alias("rounds"), early_stop_cols
    )
