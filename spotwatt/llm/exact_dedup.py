"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table bucketed and sorted by digest. New documents are hashed, reduced to one row per digest,
and shuffled into the index's buckets. A sort-merge anti-join selects the new digests, which are appended. The index
itself is never shuffled or rewritten, and duplicates are identified without shuffling any text.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, replace, sha2, struct, unhex

from spotwatt.llm.corpus import (
    DOC_ID,
    DOC_KEY,
    TEXT,
    WHITESPACE,
    select_keyed_texts,
    select_deduplicated_by_keys,
    settle,
)
from spotwatt.sources import folders
from spotwatt.sources.tables import isolated_write_options

DIGEST = "digest"

_INDEX_ENTRY_SCHEMA = f"{DIGEST} binary, keep_id long, keep_hash long"
_BUCKETS_FOLDER = "buckets-"
_DIGESTS_PER_BUCKET = 4_000_000
_MIN_BUCKETS = 16


@dataclass(frozen=True)
class DigestIndex:
    """Persistent mapping from each text digest to its canonical document. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, expected_texts: int = 0
    ) -> "DigestIndex":
        """Open the index in ``folder`` with its existing bucket count, or create one sized for ``expected_texts``."""
        bucket_dirs = [
            name
            for name in folders.list_child_names(spark, folder)
            if name.startswith(_BUCKETS_FOLDER)
        ]
        if bucket_dirs:
            return cls(spark, folder, int(bucket_dirs[0].removeprefix(_BUCKETS_FOLDER)))
        index = cls(
            spark, folder, max(_MIN_BUCKETS, ceil(expected_texts / _DIGESTS_PER_BUCKET))
        )
        folders.create_folder(spark, index._location)
        return index

    @property
    def _location(self) -> str:
        return folders.qualify_path(
            self.spark, f"{self.folder}/{_BUCKETS_FOLDER}{self.buckets}"
        )

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table, as Spark reads bucketing only from the catalog."""
        name = f"digest_index_{uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        options = ", ".join(
            f"'{option}' '{value}'"
            for option, value in isolated_write_options().items()
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {name} ({_INDEX_ENTRY_SCHEMA}) USING parquet OPTIONS ({options}) "
            f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def unseen(self, digests_df: DataFrame, table_name: str) -> DataFrame:
        """Return index entries for the digests missing from the table, partitioned to match its buckets."""
        sort_key = struct(-col("n_chars"), col(DOC_ID).isNull(), *DOC_KEY)
        return (
            digests_df.groupBy(DIGEST)
            .agg(F.min(sort_key).alias("best"))
            .select(
                DIGEST,
                col("best.doc_id").alias("keep_id"),
                col("best.text_hash").alias("keep_hash"),
            )
            .repartition(self.buckets, DIGEST)
            .join(self.spark.table(table_name).hint("merge"), DIGEST, "left_anti")
        )

    def admit(self, digests_df: DataFrame) -> None:
        """Append new digests from :func:`compute_digests`. Idempotent, including when retried after a failure."""
        with self.as_table() as table_name:
            self.unseen(digests_df, table_name).write.insertInto(table_name)

    def resolve(self, digests_df: DataFrame) -> DataFrame:
        """Return ``keep_id``, ``kept`` and ``group_size`` (input rows sharing the digest) for each indexed row."""
        sizes_df = (
            digests_df.groupBy(DIGEST)
            .agg(count("*").alias("group_size"))
            .repartition(self.buckets, DIGEST)
        )
        with self.as_table() as table_name:
            groups_df = settle(
                sizes_df.join(self.spark.table(table_name).hint("merge"), DIGEST)
            )
        is_kept = col(DOC_ID).eqNullSafe(col("keep_id")) & (
            col("text_hash") == col("keep_hash")
        )
        return digests_df.join(groups_df, DIGEST).select(
            *DOC_KEY, "keep_id", "group_size", is_kept.alias("kept"), DIGEST
        )


def compute_digests(documents: DataFrame) -> DataFrame:
    """Return each document's key, length in code points, and SHA-256 of its text with ASCII whitespace removed."""
    stripped_text = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, col(TEXT)
    )
    digest = unhex(sha2(stripped_text, 256)).alias(DIGEST)
    return settle(
        select_keyed_texts(documents).select(
            *DOC_KEY, length(TEXT).alias("n_chars"), digest
        )
    )


def find_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the documents to the index and map each row to its canonical document.

    An already indexed document remains canonical. Among new duplicates, the one with the most code points is chosen,
    with ties broken by smallest id, nulls last. Null, empty and blank texts are duplicates of each other. Rows with
    the same id and text are treated as one document: each counts towards ``group_size``, and all get the same result.
    Empty input returns an empty DataFrame.
    """
    digests_df = compute_digests(documents)
    index.admit(digests_df)
    return index.resolve(digests_df)


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Return one row per document kept by :func:`find_exact_duplicates`, preserving all columns."""
    return select_deduplicated_by_keys(
        documents, find_exact_duplicates(documents, index).filter("kept")
    )
