"""Read and write the full, train, val and test feature sets, each in a standalone Parquet directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from spotwatt.operators.frames import create_local_dataframe, union_labelled
from spotwatt.operators.splits import SPLIT
from spotwatt.schemas import (
    DATASET,
    DATASETS,
    FEATURE_MATRIX,
    POSITION,
    SERIES_KEY,
    SPLITS,
)
from spotwatt.scratch import checkpoint
from spotwatt.session import map_concurrently
from spotwatt.sources import folders

# A derived row position holds the in-file row index in this many low bits, and the file number in the high bits.
_ROW_INDEX_BITS = 36


def dataset_path(folder: str, dataset: str) -> str:
    return f"{folder}/{DATASET}={dataset}"


def write_feature_sets(split_matrix_df: DataFrame, folder: str) -> None:
    """Write the four feature sets sorted by zone and time, overwriting any existing or partial output.

    All four share one range-partitioned sort, which spreads a large zone over as many files as needed.
    """
    sorted_df = checkpoint(
        split_matrix_df.select(*FEATURE_MATRIX.columns, SPLIT).orderBy(*SERIES_KEY)
    )

    def write_dataset(dataset: str) -> None:
        df = sorted_df if dataset == "full" else sorted_df.filter(col(SPLIT) == dataset)
        df.drop(SPLIT).write.mode("overwrite").parquet(dataset_path(folder, dataset))

    map_concurrently(split_matrix_df.sparkSession, write_dataset, DATASETS)


def read_feature_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read all feature sets into one DataFrame with a ``dataset`` column. Raise if a split is missing or incomplete.

    Args:
        path: A directory written by :func:`write_feature_sets`, or an export that has its own ``dataset`` column.
    """
    if _is_single_export(spark, path):
        return spark.read.parquet(path)
    completed_sets = _read_completed_sets(spark, path)
    if missing := [name for name in SPLITS if name not in completed_sets]:
        raise FileNotFoundError(
            f"{path} lacks these feature sets: {', '.join(missing)}."
        )
    return union_labelled(completed_sets, DATASET)


def read_available_feature_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read the available feature sets with their inferred schemas and a ``row_pos`` column giving storage order."""
    if _is_single_export(spark, path):
        return spark.read.parquet(path)
    indexed_sets, file_offset = {}, 0
    for dataset, df in _read_completed_sets(spark, path).items():
        files = folders.list_child_names(spark, dataset_path(path, dataset))
        indexed_sets[dataset] = (
            df
            if POSITION in df.columns
            else _with_stored_position(df, files, file_offset)
        )
        file_offset += len(files)
    return (
        union_labelled(indexed_sets, DATASET)
        if indexed_sets
        else create_local_dataframe(spark, [], f"{DATASET} string")
    )


def _is_single_export(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single table, partitioned or not, rather than separately written feature sets."""
    names = folders.list_child_names(spark, path)
    has_dataset_layout = not names or any(
        name.startswith(f"{DATASET}=") for name in names
    )
    return "_SUCCESS" in names or not has_dataset_layout


def _read_completed_sets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    paths = {dataset: dataset_path(folder, dataset) for dataset in DATASETS}
    return {
        name: spark.read.parquet(path)
        for name, path in paths.items()
        if folders.exists(spark, f"{path}/_SUCCESS")
    }


def _with_stored_position(
    df: DataFrame, files: list[str], file_offset: int
) -> DataFrame:
    """Add a ``row_pos`` column that orders rows by file name, then by row index within the file."""
    file_numbers = [
        {"file_name": name, "file_no": number}
        for number, name in enumerate(files, file_offset)
    ]
    return (
        df.select("*", "_metadata.file_name", "_metadata.row_index")
        .join(
            create_local_dataframe(
                df.sparkSession, file_numbers, "file_name string, file_no long"
            ),
            "file_name",
        )
        .select(
            *df.columns,
            (shiftleft("file_no", _ROW_INDEX_BITS) + col("row_index")).alias(POSITION),
        )
    )
