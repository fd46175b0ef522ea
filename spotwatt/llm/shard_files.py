"""A manifest-based commit protocol for file writes that tolerates failed, retried and speculative tasks.

Each file is written under a temporary name, then renamed to include its content hash. Tasks report their files as
rows, which Spark commits together as the directory's manifest. Readers treat the manifest as the only source of truth.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spotwatt.sources import folders

FILE_COLUMNS = "file string, file_bytes long, file_sha256 string"

_MANIFEST = "manifest"
_BYTES_PER_READ_TASK = 128 << 20


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI that tasks use to access a shared directory."""
    return quote(folders.qualify_path(spark, folder), safe=":/@")


def open_file(uri: str, file_name: str) -> pa.NativeFile:
    file_system, folder = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(f"{folder}/{file_name}")


class PendingFile:
    """An in-progress output file. ``entry`` holds its manifest entry once the file is finalized."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self.digest = hashlib.sha256()
        self.size = 0
        self.entry: dict[str, str | int] = {}

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self.digest.update(data)
        self.size += len(data)


@contextmanager
def new_file(uri: str, stem: str, suffix: str) -> Iterator[PendingFile]:
    """Open a temporary file for writing and rename it to its final name only if the block exits without an error."""
    file_system, folder = fs.FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{stem}-{uuid4().hex}.open"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            pending = PendingFile(stream)
            yield pending
        digest = pending.digest.hexdigest()
        file_name = f"{stem}-{digest[:16]}{suffix}"
        # Another attempt of the same task may have already written an identical file.
        if not file_system.get_file_info(f"{folder}/{file_name}").is_file:
            file_system.move(temp_path, f"{folder}/{file_name}")
        pending.entry = {
            "file": file_name,
            "file_bytes": pending.size,
            "file_sha256": digest,
        }
    finally:
        if file_system.get_file_info(temp_path).is_file:
            file_system.delete_file(temp_path)


def begin_write(spark: SparkSession, folder: str) -> str:
    """Create the output directory and return its URI. Raise ``FileExistsError`` if it has a committed write."""
    if _is_committed(spark, folder):
        raise FileExistsError(f"{folder} already holds a finished set of files.")
    folders.create_folder(spark, folder)
    return folder_uri(spark, folder)


def commit_write(entries: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write the files, and publish their entries as the manifest."""
    spark = entries.sparkSession
    temp_path = f"{folder}/.{_MANIFEST}-{uuid4().hex}"
    entries.write.parquet(temp_path)
    file_system, source = folders.resolve_hadoop_path(spark, temp_path)
    _, target = folders.resolve_hadoop_path(spark, f"{folder}/{_MANIFEST}")
    if _is_committed(spark, folder) or not file_system.rename(source, target):
        raise FileExistsError(f"Another job has published a manifest in {folder}.")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed write, with one row per file."""
    if not _is_committed(spark, folder):
        raise FileNotFoundError(
            f"{folder} has no manifest, so its write never finished."
        )
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest based on total file size and default parallelism, capped at the number of files."""
    num_files, total_bytes = manifest.agg(count("*"), F.sum("file_bytes")).first()
    num_tasks = max(
        4 * manifest.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // _BYTES_PER_READ_TASK,
    )
    return manifest.repartition(max(1, min(num_files, num_tasks)))


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return folders.exists(spark, f"{folder}/{_MANIFEST}")
