import pytest
from pyspark.sql.functions import col

from spotwatt.operators import audits, split_checks
from spotwatt.operators.frames import create_local_dataframe
from spotwatt.plans.auditing import audit_feature_sets
from spotwatt.schemas import FEATURE_FILES, FEATURE_MATRIX
from spotwatt.sources.feature_sets import dataset_path, read_feature_sets
from tests.builders import NAN, feature_row, with_row_positions, collect_records, values


def create_features_df(spark, *rows):
    return create_local_dataframe(spark, with_row_positions(rows), FEATURE_FILES.schema)


def build_zone_history(zone, **hours):
    return [
        feature_row(hour, dataset, zone) for dataset in hours for hour in hours[dataset]
    ]


def get_failed_checks(checks_df):
    return {
        (row["check_name"], row["subject"])
        for row in collect_records(checks_df)
        if row["passed"] is not True
    }


def test_data_quality_warnings_do_not_fail_the_audit(spark):
    dirty_rows = [
        *build_zone_history("FR", train=[1, 0], val=[2]),
        feature_row(3, "test", price_eur_mwh=2000.01, lag_24h=NAN),
    ]
    expected_warnings = {
        ("order", "FR"),
        ("extremes", "price_eur_mwh"),
        ("nulls", "lag_24h"),
    }
    assert (
        get_failed_checks(audits.audit_splits(create_features_df(spark, *dirty_rows)))
        == expected_warnings
    )


def test_overlapping_or_empty_splits_fail_leakage_check(spark):
    rows = [
        *build_zone_history("touch", train=[0], val=[0], test=[1]),
        *build_zone_history("empty", train=[0], test=[1]),
    ]
    expected = {("leakage", "touch"), ("leakage", "empty"), ("verdict", "all")}
    assert (
        get_failed_checks(audits.audit_splits(create_features_df(spark, *rows)))
        == expected
    )


def test_empty_split_fails_the_audit_even_without_zones(spark):
    for rows in ([], build_zone_history(None, train=[0], val=[1])):
        assert get_failed_checks(
            audits.audit_splits(create_features_df(spark, *rows))
        ) == {("verdict", "all")}


def test_overlap_counts_distinct_keys(spark):
    features_df = create_features_df(
        spark, *build_zone_history("FR", train=[1, 2, 3], val=[3, 3, 4])
    )
    assert values(
        split_checks.check_split_overlap(features_df),
        "overlap_pct",
        "first_split",
        "second_split",
    ) == [0, 50, 0]


def test_readiness_audit_tolerates_one_failed_check(spark):
    features_df = create_features_df(
        spark, *build_zone_history("FR", full=[0, 1, 2], train=[0], val=[0], test=[2])
    )
    results = {
        row["check_name"]: (row["observed"], row["passed"])
        for row in collect_records(audits.audit_readiness(features_df))
    }
    assert results == {
        "overlap": (1, False),
        "row_count": (0, True),
        "target_mean": (0, True),
        "time_order": (7200, True),
        "ready": (3, True),
    }


def test_target_quartiles_are_not_interpolated(spark):
    features_df = create_features_df(
        spark, *[feature_row(0, price_eur_mwh=price) for price in (1, 2, 3, 2000)]
    )
    (summary,) = collect_records(
        split_checks.summarize_target_distribution(features_df)
    )
    assert [summary[name] for name in ("p25", "p50", "p75", "extreme")] == [
        2,
        3,
        3,
        False,
    ]


def test_reports_missing_datasets_and_schema_mismatches(spark, tmp_path):
    for dataset, hours in {"train": [0, 2, 1], "test": [5]}.items():
        features_df = create_local_dataframe(
            spark, build_zone_history("FR", **{dataset: hours}), FEATURE_MATRIX.schema
        )
        invalid_df = features_df.drop("load_mw", "lag_168h").withColumn(
            "hour", col("hour").cast("int")
        )
        invalid_df.write.parquet(dataset_path(f"{tmp_path}/sets", dataset))

    reports = audit_feature_sets(spark, f"{tmp_path}/sets", f"{tmp_path}/reports")
    assert values(reports["inventory"], "row_count", "dataset") == [0, 1, 3, 0]
    assert get_failed_checks(reports["checks"]) == {
        ("schema", "load_mw"),
        ("schema", "hour"),
        ("nulls", "lag_168h"),
        ("order", "FR"),
        ("leakage", "FR"),
        ("verdict", "all"),
    }
    missing_column_rows = collect_records(
        reports["missing_values"].filter("column_name = 'load_mw'")
    )
    assert [(row["missing"], row["status"]) for row in missing_column_rows] == [
        (None, "Review")
    ] * 2


def test_directory_without_datasets_raises_on_read_but_can_be_audited(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train, val, test"):
        read_feature_sets(spark, f"{tmp_path}/nothing")
    reports = audit_feature_sets(spark, f"{tmp_path}/nothing", f"{tmp_path}/reports")
    assert values(reports["inventory"], "present", "dataset") == [False] * 4
    assert not reports["readiness"].filter("check_name = 'ready'").first().passed
