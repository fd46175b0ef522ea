"""Shared helpers for trial runs of jobs that write data."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from spotwatt.models.boosting import COMPACT, DEFAULT_ROUND_LIMIT, Candidate
from spotwatt.models.registry import Registry
from spotwatt.plans.ingestion import import_store
from spotwatt.plans.training import TrainedCandidate, train_candidates
from spotwatt.schemas import FEATURE_FILES, STORED_TABLES, Table
from spotwatt.scratch import new_scratch_path
from spotwatt.sources.tables import read_table_from_folder

# A fixed timestamp makes trial runs reproducible. The jobs themselves default to the current time.
TRIAL_CLOCK = datetime(2023, 6, 16, tzinfo=UTC)


def copy_store(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = STORED_TABLES
) -> str:
    """Copy the stored tables in ``data_dir`` to a new scratch store and return its path."""
    store_dir = new_scratch_path(spark, "store")
    import_store(spark, data_dir, store_dir, tables)
    return store_dir


def train_in_new_registry(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> tuple[Registry, TrainedCandidate]:
    """Train one candidate on the feature files in ``data_dir``, saving the model and its run to a new registry."""
    registry = Registry(spark, new_scratch_path(spark, "registry"))
    (trained,) = train_candidates(
        read_table_from_folder(spark, data_dir, FEATURE_FILES), registry, [candidate]
    )
    return registry, trained


def create_registry_with_champion(
    spark: SparkSession, data_dir: str, round_limit: int = DEFAULT_ROUND_LIMIT
) -> Registry:
    """Train a compact model on the feature files in ``data_dir`` and register it as a new registry's champion."""
    registry, _ = train_in_new_registry(
        spark, data_dir, COMPACT.limited_to(round_limit)
    )
    registry.register(registry.runs().select("model_name", "run_id"))
    return registry
