from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from math import isnan, sqrt
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from spotwatt.operators import audits
from spotwatt.operators.frames import create_local_dataframe
from spotwatt.operators.profiling import estimate_frequent_values, estimate_distinct
from spotwatt.operators.quantiles import exact_quartiles
from spotwatt.operators.sampling import sample_fixed_size
from spotwatt.plans.auditing import profile_files
from spotwatt.queries import audits as audit_queries
from spotwatt.queries import audits_sql, features_sql, profiling
from spotwatt.schemas import SPLITS, STORED_GENERATION, STORED_PRICES
from spotwatt.sources.tables import read_table_from_folder
from tests.builders import NAN, write_table_file, collect_records, settings, values
from tests.comparison import assert_matches_sql, run_sql

PARAMETRIZE_DATA_FOLDERS = pytest.mark.parametrize(
    "folder", ["medium_data", "awkward_data"]
)


def read_non_missing_values(data_dir, table, column):
    non_null_values = (
        pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[0]
        .drop_null()
        .to_pylist()
    )
    return [
        value
        for value in non_null_values
        if not (isinstance(value, float) and isnan(value))
    ]


def test_exact_quartiles_match_numpy_across_blocks(spark):
    rng = Random(1)
    groups = {
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(2002)],
        "tied": [rng.choice([0.0, 0.0, 0.0, 1.5, -2.0]) for _ in range(500)],
        **{
            f"size {size}": [float(n) for n in range(1, size + 1)]
            for size in range(1, 6)
        },
    }
    df = create_local_dataframe(
        spark,
        [{"g": g, "x": x} for g in groups for x in [*groups[g], None]],
        "g string, x double",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        quartiles_by_group = {
            row.g: list(row[1:]) for row in exact_quartiles(df, ["g"], "x").collect()
        }
        cross_block_quartiles = exact_quartiles(
            df.where("g = 'size 4'"), [], "x"
        ).first()
    assert quartiles_by_group == {
        name: pytest.approx(np.percentile(numbers, [25, 50, 75]))
        for name, numbers in groups.items()
    }
    assert list(cross_block_quartiles) == [1.75, 2.5, 3.25]


@PARAMETRIZE_DATA_FOLDERS
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings_by_series = dict(
        list(
            run_sql(features_sql.NAMED_SERIES, data_dir)
            .to_pandas()
            .dropna()
            .groupby("series")
            .reading
        )
    )
    estimates = collect_records(profiling.approx_quartiles(spark, data_dir))
    assert sorted(row["series"] for row in estimates) == sorted(readings_by_series)
    for row in estimates:
        readings = readings_by_series[row["series"]]
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(readings),
            min(readings),
            max(readings),
        )
        for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert (readings < row[name]).sum() <= (quantile + 0.001) * len(
                readings
            ) + 1
            assert (readings <= row[name]).sum() >= (quantile - 0.001) * len(
                readings
            ) - 1


@PARAMETRIZE_DATA_FOLDERS
def test_distinct_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = collect_records(profiling.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == 19
    for row in estimates:
        non_missing_values = read_non_missing_values(
            data_dir, row["table_name"], row["column_name"]
        )
        assert row["value_count"] == len(non_missing_values)
        assert row["distinct_estimate"] == pytest.approx(
            len(set(non_missing_values)), rel=0.05, abs=2
        )


@PARAMETRIZE_DATA_FOLDERS
def test_approx_top_values_match_exact_counts_within_tolerance(spark, request, folder):
    def format_value(value):
        if isinstance(value, str):
            return value
        return f"{Decimal(repr(value)).quantize(Decimal('0.01'), ROUND_HALF_UP):z}"

    data_dir = request.getfixturevalue(folder)
    estimates = collect_records(profiling.approx_top_values(spark, data_dir))
    for table, value_column in {
        "price_feed": "price_eur_mwh",
        "load_feed": "load_mw",
    }.items():
        for column in ("country_code", "period_start", value_column):
            non_missing_values = read_non_missing_values(data_dir, table, column)
            exact_counts = Counter(
                format_value(value)
                for value in non_missing_values
                if isinstance(value, str) or abs(value) < 1e15
            )
            total = exact_counts.total()
            column_estimates = [
                row
                for row in estimates
                if (row["table_name"], row["column_name"]) == (table, column)
            ]
            estimates_by_value = {row["top_value"]: row for row in column_estimates}
            assert {
                value for value, count in exact_counts.items() if count >= 0.01 * total
            } <= estimates_by_value.keys()
            for value, row in estimates_by_value.items():
                assert row["value_count"] == total
                assert exact_counts[value] >= 0.005 * total
                assert (
                    abs(row["frequency_estimate"] - exact_counts[value])
                    <= 0.005 * total
                )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 100 = 0, 'stuck', string(id)) AS text", "double(NULL) AS empty"
    )
    assert values(
        estimate_frequent_values(df, df.columns), "top_value", "top_value"
    ) == ["stuck"]
    assert values(
        estimate_distinct(df), "distinct_estimate", "column_name"
    ) == pytest.approx([0, 297_001], rel=0.02)


def test_sample_is_fixed_size_uniform_and_independent_of_partitioning(
    spark, medium_data
):
    generation_df = read_table_from_folder(spark, medium_data, STORED_GENERATION)
    sample = collect_records(
        profiling.sample_rows(spark, medium_data, size=4000), *STORED_GENERATION.key
    )
    population = collect_records(generation_df)
    assert len(sample) == 4000
    assert (
        len(
            {tuple(row.values()) for row in sample}
            & {tuple(row.values()) for row in population}
        )
        == 4000
    )
    for get_stratum in (
        itemgetter("country_code"),
        itemgetter("fuel_type"),
        lambda row: row["period_start"].month,
    ):
        sample_counts = Counter(map(get_stratum, sample))
        for stratum, count in Counter(map(get_stratum, population)).items():
            expected = 4000 * count / len(population)
            assert abs(sample_counts[stratum] - expected) <= 4 * sqrt(expected) + 4

    for seed, should_match in ((42, True), (43, False)):
        resampled_df = sample_fixed_size(
            generation_df.repartition(5), 4000, STORED_GENERATION.key, seed=seed
        ).drop("population")
        assert (
            collect_records(resampled_df, *STORED_GENERATION.key) == sample
        ) is should_match


def test_sample_is_stratified_by_split_and_keeps_all_rows_of_small_splits(
    spark, medium_data
):
    split_sizes = Counter(
        read_non_missing_values(medium_data, "feature_files", "dataset")
    )
    sample = collect_records(profiling.sample_per_split(spark, medium_data, size=1000))
    assert Counter(row["dataset"] for row in sample) == {
        name: min(split_sizes[name], 1000) for name in SPLITS
    }
    assert len({row["row_pos"] for row in sample}) == len(sample)


def test_sampled_null_audit_is_exact_when_all_rows_are_sampled(spark, awkward_data):
    reference_sql = f"""
        SELECT dataset, column_name, row_count AS total_rows, row_count AS sampled_rows,
               missing * 100 / row_count AS missing_pct
        FROM ({audits_sql.MISSING_COUNTS}) WHERE dataset IN ('train', 'test')"""
    assert_matches_sql(
        audit_queries.sampled_null_audit(spark, awkward_data),
        reference_sql,
        awkward_data,
    )


def test_sampled_null_audit_is_within_one_percentage_point_on_large_dataset(spark):
    df = spark.range(400_000).selectExpr(
        "id AS row_pos", "'train' AS dataset", "IF(id < 120000, NULL, 1.0D) AS x"
    )
    (estimate,) = collect_records(audits.estimate_missing_values(df))
    assert (estimate["total_rows"], estimate["sampled_rows"]) == (400_000, 100_000)
    assert estimate["missing_pct"] == pytest.approx(30, abs=1)


def test_profile_files_handles_empty_and_unreadable_tables(spark, tmp_path):
    edge_case_df = create_local_dataframe(
        spark,
        [{"a.b": 1.0, "value": "NaN"}, {"a.b": NAN, "value": None}],
        "`a.b` double, value string",
    )
    edge_case_df.write.parquet(f"{tmp_path}/odd")
    # Write plain text to simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("no table")
    paths = {name: f"{tmp_path}/{name}" for name in ("odd", "broken.parquet", "absent")}
    reports = profile_files(
        spark,
        {**paths, "empty": write_table_file(tmp_path, STORED_PRICES, [])},
        f"{tmp_path}/reports",
    )

    assert values(reports["status"], "status", "table_name") == [
        "unreadable",
        "unreadable",
        "empty",
        "ok",
    ]
    assert values(
        reports["types"].where("table_name = 'odd'"), "data_type", "column_no"
    ) == ["double", "string"]
    assert reports["sample"].count() == 2
    stats = {
        tuple(row.values())[:3]: row["stat_value"]
        for row in collect_records(reports["statistics"])
    }
    assert [stats["odd", "a.b", name] for name in ("missing_pct", "p50", "std")] == [
        50,
        1,
        None,
    ]
    assert [
        stats["odd", "value", name] for name in ("missing", "distinct", "top1")
    ] == [1, 1, 1]
    assert [
        stats["empty", "price_eur_mwh", name]
        for name in ("count", "missing_pct", "p50")
    ] == [0, None, None]
    assert stats["empty", "period_start", "distinct"] == 0


def test_preview_returns_five_rows_per_stored_table(spark, small_data):
    preview = collect_records(profiling.preview_raw_tables(spark, small_data))
    assert list(Counter(row["table_name"] for row in preview).values()) == [5, 5, 5]
    assert len({row["row_json"] for row in preview}) == 15
