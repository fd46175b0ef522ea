"""Audits of the feature files before training."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import audits, split_checks
from spotwatt.operators.frames import union_labelled
from spotwatt.operators.profiling import TABLE
from spotwatt.operators.split_checks import filter_datasets
from spotwatt.plans.auditing import read_for_audit
from spotwatt.schemas import FEATURE_FILES, PREDICTION_LOG, STORED_LOAD
from spotwatt.sources.feature_sets import read_available_feature_sets
from spotwatt.sources.tables import read_with_inferred_schema, read_table_from_folder


def audit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the splits for schema, nulls, time order, extreme prices and leakage, with an overall verdict."""
    return audits.audit_splits(
        read_available_feature_sets(spark, FEATURE_FILES.path_in(data_dir))
    )


def audit_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in the train and test sets, marking each set Clean or Review."""
    features_df = read_for_audit(spark, FEATURE_FILES.path_in(data_dir))
    return audits.audit_missing_values(filter_datasets(features_df, "train", "test"))


def sampled_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's missing-value rate in the train and test sets from 100,000 rows per set."""
    return audits.estimate_missing_values(
        filter_datasets(
            read_with_inferred_schema(spark, data_dir, FEATURE_FILES), "train", "test"
        )
    )


def audit_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the four feature sets are ready for training, based on overlap, row counts, label and time order."""
    return audits.audit_readiness(
        read_for_audit(spark, FEATURE_FILES.path_in(data_dir))
    )


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and presence of each of the four feature sets."""
    return audits.dataset_inventory(
        read_with_inferred_schema(spark, data_dir, FEATURE_FILES)
    )


def check_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full set's shape and null label count, and each zone's train end and test start times."""
    return split_checks.summarize_feature_matrix(
        read_with_inferred_schema(spark, data_dir, FEATURE_FILES)
    )


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the feature files, stored load and prediction log have the columns required for training."""
    checks = {
        table.name: audits.check_required_columns(
            read_with_inferred_schema(spark, data_dir, table)
        )
        for table in (FEATURE_FILES, STORED_LOAD, PREDICTION_LOG)
    }
    return union_labelled(checks, TABLE)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's split boundaries and the number of rows that leak across them."""
    return split_checks.check_split_leakage(
        read_table_from_folder(spark, data_dir, FEATURE_FILES)
    )


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (zone, hour) keys shared by each pair of splits."""
    return split_checks.check_split_overlap(
        read_table_from_folder(spark, data_dir, FEATURE_FILES)
    )


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows stored out of time order per zone and report the position of the first."""
    return split_checks.check_chronological_order(
        read_table_from_folder(spark, data_dir, FEATURE_FILES)
    )


def row_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the splits against the full set to detect missing or duplicated rows per zone."""
    return split_checks.check_row_consistency(
        read_table_from_folder(spark, data_dir, FEATURE_FILES)
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the label distribution across the three splits and flag extreme prices."""
    return split_checks.summarize_target_distribution(
        read_table_from_folder(spark, data_dir, FEATURE_FILES)
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean price in the train and test sets, per zone and overall."""
    return split_checks.compute_target_drift(
        read_table_from_folder(spark, data_dir, FEATURE_FILES)
    )
