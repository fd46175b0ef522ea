from spotwatt.operators.profiling import count_duplicates
from tests.shuffles import get_shuffle_partition_counts


def test_count_duplicates_scales_partitions_with_row_count_and_shuffles_once(
    spark, monkeypatch
):
    monkeypatch.setattr("spotwatt.operators.sizing.ROWS_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    df = spark.range(2 * num_partitions).selectExpr(
        "id div 2 AS pair", "if(id % 2 = 0, 0d, -0d) AS zero", "map(1, 2) AS tags"
    )
    counts_df = count_duplicates(df)
    assert get_shuffle_partition_counts(counts_df) == [num_partitions]
    assert tuple(counts_df.first()) == (
        2 * num_partitions,
        num_partitions,
        num_partitions,
    )
