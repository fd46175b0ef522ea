"""Directory operations built on the Hadoop FileSystem API, so they work wherever Spark can write."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_SEPARATOR = "\0"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", str(folder)) + f"/{pattern}"
    )
    return _statuses_to_paths(spark, fs.globStatus(hadoop_path))


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Convert file statuses to path strings, joining them on the JVM to avoid one Py4J call per entry."""
    if not (count := len(statuses or ())):
        return []
    path_array = spark.sparkContext._gateway.new_array(
        _get_jvm_class(spark, "java.lang.Object"), count
    )
    hadoop_paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    _get_jvm_class(spark, "java.lang.System").arraycopy(
        hadoop_paths, 0, path_array, 0, count
    )
    path_list = _get_jvm_class(spark, "java.util.Arrays").asList(path_array)
    return (
        _get_jvm_class(spark, "org.apache.hadoop.util.StringUtils")
        .join(_SEPARATOR, path_list)
        .split(_SEPARATOR)
    )


def _get_jvm_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def move_new_files(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move the contents of ``source`` into ``target``, skipping files that already exist there."""
    fs, _ = resolve_hadoop_path(spark, source)
    for name in list_child_names(spark, source):
        (_, src), (_, dst) = resolve_hadoop_path(
            spark, f"{source}/{name}"
        ), resolve_hadoop_path(spark, f"{target}/{name}")
        if not fs.exists(dst):
            if not fs.rename(src, dst):
                raise OSError(f"{source}/{name} could not be moved into {target}.")
        elif fs.isDirectory(src):
            move_new_files(spark, f"{source}/{name}", f"{target}/{name}")


def validate_overwrite_target(
    spark: SparkSession, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if ``folder`` holds anything but output of this format and layout, so a mistyped path can't lose data."""
    for name in list_child_names(spark, folder):
        if partition_by and name.startswith(f"{partition_by[0]}="):
            validate_overwrite_target(
                spark, f"{folder}/{name}", file_format, partition_by[1:]
            )
        elif not re.fullmatch(
            rf"_SUCCESS|_temporary|\..*\.crc|part-.*\.{file_format}", name
        ):
            raise FileExistsError(
                f"{folder} holds {name}, which is not earlier output, so it won't be replaced."
            )


def create_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has finished."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
