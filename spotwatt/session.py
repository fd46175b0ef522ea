"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings don't affect results; they display timestamps in UTC and reduce the cost of long or large runs.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch compiles more classes than the default cache holds, and the next needs the same classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}


def build_session(app_name: str = "spotwatt") -> SparkSession:
    """Get or create a session with the recommended settings. Master and sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def temporarily_enabled(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a session setting, restoring its original value when the last thread using it exits the block."""
    key = spark, setting
    with _settings_lock:
        if not _setting_ref_counts[key]:
            _original_settings[key] = spark.conf.get(setting)
            spark.conf.set(setting, "true")
        _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[key] -= 1
            if not _setting_ref_counts[key]:
                del _setting_ref_counts[key]
                spark.conf.set(setting, _original_settings.pop(key))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently over a small number of items, so the cluster isn't idle while one job waits.

    All jobs finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
