import pytest

from spotwatt.operators.drift import feature_drift
from tests.builders import collect_records
from tests.shuffles import get_shuffle_partition_counts


def test_drift_scales_partitions_with_row_count_and_handles_ties_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("spotwatt.operators.sizing.ROWS_PER_TASK", 60)
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 9
    train_df = spark.range(40 * num_partitions).selectExpr(
        "'FR' AS country_code", "id % 2 AS wind"
    )
    serving_df = spark.range(20 * num_partitions).selectExpr(
        "'FR' AS country_code", "sign(id % 4) AS wind"
    )
    drift_df = feature_drift(train_df, serving_df, ["wind"])
    assert num_partitions in get_shuffle_partition_counts(drift_df)
    assert [
        (row["train_count"], row["distance"]) for row in collect_records(drift_df)
    ] == [(40 * num_partitions, pytest.approx(0.25))] * 2
