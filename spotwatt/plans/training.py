"""Jobs that train candidate models, record their runs and promote a champion."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from spotwatt.models.boosting import (
    CANDIDATES,
    DEFAULT_ROUND_LIMIT,
    Candidate,
    Fit,
    TrainingPoints,
    boost,
)
from spotwatt.models.inputs import INPUT_BINS, all_inputs
from spotwatt.models.registry import MODEL_NAME, TRAINING_EXPERIMENT, Registry, Run
from spotwatt.operators.frames import create_local_dataframe
from spotwatt.operators.split_checks import filter_datasets
from spotwatt.schemas import MODEL_INPUTS
from spotwatt.session import map_concurrently, run_concurrently
from spotwatt.sources import text_files
from spotwatt.sources.feature_sets import read_feature_sets

log = logging.getLogger(__name__)

TEST_METRICS = ("test_rmse", "test_mae", "test_r2", "test_mape")
LISTED_IMPORTANCES = 20

_COMPARISON_SCHEMA = (
    "run_name string, train_rows long, val_rows long, test_rows long, baseline_mae double, "
    "test_rmse double, test_mae double, test_r2 double, test_mape double, "
    "champion_version long, champion_rmse double, is_champion boolean"
)


@dataclass(frozen=True)
class TrainedCandidate:
    """A candidate model that has been fitted, saved and evaluated on the test split."""

    run: Run
    fit: Fit
    scores: Row


def train_candidates(
    features_df: DataFrame,
    registry: Registry,
    candidates: Sequence[Candidate] = CANDIDATES,
    experiment: str = TRAINING_EXPERIMENT,
    model_name: str = MODEL_NAME,
    input_cols: Sequence[str] = MODEL_INPUTS,
) -> list[TrainedCandidate]:
    """Fit the candidates concurrently on the same data, save each with its feature importances, and record the runs.

    A failed candidate is recorded without metrics and does not stop the others. If all candidates fail,
    the first error is raised.
    """
    training_data = TrainingPoints.prepare(
        filter_datasets(features_df, "train"),
        filter_datasets(features_df, "val"),
        input_cols,
    )
    runs = {
        candidate: Run(
            experiment,
            model_name,
            candidate.name,
            {k: str(v) for k, v in asdict(candidate).items()},
        )
        for candidate in candidates
    }

    def try_train(candidate: Candidate) -> TrainedCandidate | Exception:
        try:
            fit = boost(training_data, candidate, len(candidates))
            return _evaluate_and_save(
                fit, filter_datasets(features_df, "test"), registry, runs[candidate]
            )
        except Exception as error:
            log.exception("Training of the %s candidate failed.", candidate.name)
            return error

    results = map_concurrently(features_df.sparkSession, try_train, candidates)
    registry.record(list(runs.values()))
    trained = [result for result in results if isinstance(result, TrainedCandidate)]
    if not trained:
        raise results[0]
    return trained


def _evaluate_and_save(
    fit: Fit, test_df: DataFrame, registry: Registry, run: Run
) -> TrainedCandidate:
    model_path = registry.artifact_path(run, "model")
    importances_df = fit.model.importances().limit(LISTED_IMPORTANCES)
    scores, *_ = run_concurrently(
        test_df.sparkSession,
        lambda: fit.measure(test_df),
        lambda: fit.model.save(model_path),
        lambda: text_files.write_json(
            importances_df, registry.artifact_path(run, "importances")
        ),
    )
    fit_params = {
        "best_round": fit.best_round,
        "input_count": len(fit.model.inputs.names),
        "bins": INPUT_BINS,
    }
    run.params |= {name: str(value) for name, value in fit_params.items()}
    run.metrics = {name: scores[name] for name in TEST_METRICS}
    run.model_path, run.val_rmse = model_path, fit.val_rmse
    log.info(
        "%s: best round %d, test RMSE %s",
        run.run_name,
        fit.best_round,
        scores.test_rmse,
    )
    return TrainedCandidate(run, fit, scores)


def train_and_promote(
    spark: SparkSession,
    features_path: str,
    registry_dir: str,
    experiment: str = TRAINING_EXPERIMENT,
    round_limit: int = DEFAULT_ROUND_LIMIT,
    model_name: str = MODEL_NAME,
    all_columns: bool = False,
) -> DataFrame:
    """Train both candidates, promote the experiment's best run to champion, and compare the candidates with it.

    Previous runs are also eligible, so the champion may not be one of the new candidates.

    Args:
        all_columns: Train on every available feature column instead of only the standard twenty.
    """
    registry = Registry(spark, registry_dir)
    candidates = [candidate.limited_to(round_limit) for candidate in CANDIDATES]
    features_df = read_feature_sets(spark, features_path)
    input_cols = all_inputs(features_df) if all_columns else MODEL_INPUTS
    trained = train_candidates(
        features_df, registry, candidates, experiment, model_name, input_cols
    )
    champion = registry.promote_best(experiment, model_name)
    records = [
        {
            "run_name": result.run.run_name,
            "train_rows": result.fit.train_rows,
            "val_rows": result.fit.val_rows,
            **result.scores.asDict(),
            "champion_version": champion and champion.version,
            "champion_rmse": champion and champion.test_rmse,
            "is_champion": champion is not None
            and champion.run_id == result.run.run_id,
        }
        for result in trained
    ]
    return create_local_dataframe(spark, records, _COMPARISON_SCHEMA)
