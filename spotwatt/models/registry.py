"""Model registry: tracks training and scoring runs, their artifacts, and registered model versions."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from spotwatt.operators import selection
from spotwatt.operators.frames import create_local_dataframe
from spotwatt.schemas import MODEL_RUNS, MODEL_VERSIONS, Table
from spotwatt.scratch import materialize
from spotwatt.sources import folders
from spotwatt.sources.tables import (
    append_rows,
    read_table_from_folder,
    read_table_or_empty,
)

log = logging.getLogger(__name__)

MODEL_NAME = "price_model"
TRAINING_EXPERIMENT = "price_forecasting"
SCORING_EXPERIMENT = "price_scoring"


class NoModelError(LookupError):
    """Raised when the registry has neither a champion nor an evaluated run with a loadable model."""


@dataclass
class Run:
    """One row of the runs table. A failed run has no metrics and no model."""

    experiment: str
    model_name: str
    run_name: str
    params: dict[str, str]
    run_id: str = field(default_factory=lambda: uuid4().hex)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    metrics: dict[str, float | None] | None = None
    model_path: str | None = None
    val_rmse: list[float] | None = None
