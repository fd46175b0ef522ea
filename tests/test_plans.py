"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest
from spotwatt.operators import monitoring, requests, split_checks
from spotwatt.operators.frames import conform_to_schema
from spotwatt.queries import audits, features, ingestion, profiling, registry, serving
from spotwatt.schemas import (
    FEATURE_FILES,
    PREDICTION_LOG,
    SCORE_REQUESTS,
    STORED_PRICES,
)
from spotwatt.scratch import materialize
from spotwatt.sources.tables import read_table_from_folder
from tests.builders import settings

# Disable auto-broadcast joins and lower AQE thresholds so Spark plans a few thousand rows as it would terabytes.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_window_partition_keys(df, function_name):
    """Return the partition keys of every window that applies the named function."""
    window_specs = re.findall(
        rf"{function_name}\(.*?windowspecdefinition\((.*?)[^ ]+ (?:ASC|DESC)",
        get_executed_plan(df),
    )
    return {tuple(re.findall(r"(\w+)#", window_spec)) for window_spec in window_specs}


@pytest.mark.parametrize(
    "query",
    [
        features.feature_matrix,
        ingestion.price_changes,
        ingestion.generation_output_only,
        audits.audit_features,
        audits.check_feature_files,
        serving.served_accuracy,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_cross_joins_or_nested_loop_joins(
    spark, small_data, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_executed_plan(query(spark, small_data)),
    )


def test_windows_subpartition_zones_and_experiments(spark, small_data):
    features_df = features.feature_matrix(spark, small_data)
    assert get_window_partition_keys(features_df, "row_number") == {
        ("country_code", "block")
    }
    assert get_window_partition_keys(features_df, "lag") == {("country_code", "chunk")}
    assert get_window_partition_keys(
        features.chronological_split(spark, small_data), "row_number"
    ) == {("country_code", "block")}
    assert get_window_partition_keys(
        registry.list_runs(spark, small_data), "row_number"
    ) == {("experiment", "block")}


def test_market_series_are_pivoted_and_joined_in_one_shuffle(spark, small_data):
    plan = get_executed_plan(features.join_market_series(spark, small_data))
    assert plan.count("Exchange") == 1
    assert "ingestion_timestamp" not in plan


def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, small_data):
    for query in (profiling.top_values, features.next_hour_inputs):
        assert re.search(
            "WindowGroupLimit.*Partial", get_executed_plan(query(spark, small_data))
        )


def test_timestamps_and_json_are_parsed_once(spark, small_data):
    assert (
        get_executed_plan(ingestion.price_changes(spark, small_data)).count("RLIKE")
        == 1
    )
    assert (
        get_executed_plan(
            requests.validate(read_table_from_folder(spark, small_data, SCORE_REQUESTS))
        ).count("from_json")
        == 1
    )


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, small_data):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "'FR' AS country_code",
        "IF(id = 199999, 'train', 'val') AS dataset",
        "timestamp_seconds(id * 3600) AS period_start",
        "'2023-06-01T00:00:00' AS logged_at",
        "3 AS dayofweek",
        "5 AS hour",
        "sqrt(id) AS prediction_eur_mwh",
    )
    prices_df = read_table_from_folder(spark, small_data, STORED_PRICES)
    with settings(spark, LARGE_DATA_CONFIG):
        accuracy_df = monitoring.served_accuracy(
            materialize(conform_to_schema(skewed_df, PREDICTION_LOG.schema)), prices_df
        )
        leakage_df = split_checks.check_split_leakage(
            materialize(conform_to_schema(skewed_df, FEATURE_FILES.schema))
        )
        for report_df in (accuracy_df, leakage_df):
            report_df.collect()
            assert "skew=true" in get_executed_plan(report_df)
