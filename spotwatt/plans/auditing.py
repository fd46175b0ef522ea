"""Jobs that profile tables and audit feature sets."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import audits, profiling
from spotwatt.operators.frames import create_local_dataframe
from spotwatt.operators.split_checks import filter_datasets
from spotwatt.operators.table_profile import profile_tables
from spotwatt.session import map_concurrently
from spotwatt.sources.feature_sets import read_available_feature_sets
from spotwatt.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def read_for_audit(spark: SparkSession, features_path: str) -> DataFrame:
    """Read the available feature sets as stored, log their row counts and warn about missing or empty sets."""
    features_df = read_available_feature_sets(spark, features_path)
    for dataset, row_count, present in audits.dataset_inventory(features_df).collect():
        if present:
            log.info("The %s set has %d rows.", dataset, row_count)
        else:
            log.warning(
                "The %s set is missing or empty; the audit carries on without it.",
                dataset,
            )
    return features_df


def audit_feature_sets(
    spark: SparkSession, features_path: str, report_dir: str
) -> dict[str, DataFrame]:
    """Write all feature set audit reports and return them by name. Missing sets and columns are reported."""
    features_df = read_for_audit(spark, features_path)
    reports = {
        "inventory": audits.dataset_inventory(features_df),
        "checks": audits.audit_splits(features_df),
        "missing_values": audits.audit_missing_values(
            filter_datasets(features_df, "train", "test")
        ),
        "readiness": audits.audit_readiness(features_df),
    }
    return _save_reports(spark, reports, report_dir)


def profile_files(
    spark: SparkSession, paths: Mapping[str, str], report_dir: str
) -> dict[str, DataFrame]:
    """Profile Parquet tables from a name-to-path mapping, then write and return the reports.

    The ``status`` report marks each table 'ok', 'empty' or 'unreadable'. The ``types``, ``statistics`` and
    ``sample`` reports cover the readable tables. The job fails only if no table is readable.
    """
    tables = {}

    def try_read_table(name: str) -> dict[str, str]:
        try:
            df = spark.read.parquet(paths[name])
            status = "empty" if df.isEmpty() else "ok"
        except (PySparkException, Py4JJavaError) as error:
            log.warning("Table %s can't be read: %s", name, error)
            return {profiling.TABLE: name, "status": "unreadable"}
        tables[name] = df
        return {profiling.TABLE: name, "status": status}

    statuses = map_concurrently(spark, try_read_table, paths)
    if not tables:
        raise FileNotFoundError(
            f"None of these tables can be read: {', '.join(paths.values())}."
        )
    reports = {
        "status": create_local_dataframe(
            spark, statuses, f"{profiling.TABLE} string, status string"
        ),
        "types": profiling.list_column_types(tables),
        "statistics": profile_tables(tables),
        "sample": profiling.preview_rows(tables),
    }
    return _save_reports(spark, reports, report_dir)


def _save_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], report_dir: str
) -> dict[str, DataFrame]:
    saved_dfs = map_concurrently(
        spark,
        lambda name: overwrite_table(reports[name], f"{report_dir}/{name}"),
        reports,
    )
    return dict(zip(reports, saved_dfs, strict=True))
