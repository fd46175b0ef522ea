from spotwatt import feeds
from spotwatt.operators.cleaning import normalize
from spotwatt.operators.frames import create_local_dataframe
from tests.builders import landed, values
from tests.shuffles import get_shuffle_partition_counts


def test_normalize_shuffles_once_and_scales_partitions_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr("spotwatt.operators.sizing.ROWS_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    rows = [landed(5000 * hour, hour, load_mw=hour) for hour in range(num_partitions)]
    normalized_df = normalize(
        create_local_dataframe(spark, rows * 2, feeds.LOAD.landed.schema), feeds.LOAD
    )
    assert get_shuffle_partition_counts(normalized_df) == [num_partitions]
    assert values(normalized_df, "reading") == list(range(num_partitions))
