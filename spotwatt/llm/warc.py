"""Write and read web pages as sharded WARC archives that are byte-for-byte reproducible.

Spark's range partitioner resamples on every run. Here the partition boundaries come from a size-weighted sample based
on page id hashes, so the same pages produce the same files on any cluster and in any input order.
"""

import gzip
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from spotwatt.llm import shard_files, warc_format
from spotwatt.llm.batches import (
    CHUNK_BYTES,
    Columns,
    records_to_columns,
    iter_chunks,
    map_batches,
)
from spotwatt.llm.corpus import (
    array_literal,
    draw,
    null_safe_join,
    settle,
    text_or_empty,
)
from spotwatt.llm.warc_format import Capture

PAGE_ID = "page_id"

_MANIFEST_SCHEMA = f"shard int, file_no int, n_records long, first_page_id long, last_page_id long, {shard_files.FILE_COLUMNS}"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload binary, file string"
)
_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ShardingConfig:
    """Shard and file size settings for an archive.

    Attributes:
        shard_bytes: Target uncompressed size of a shard. Each shard is written by one task.
        fewest_shards: Minimum shard count, to maintain parallelism on small inputs.
        most_shards: Maximum shard count, which bounds the boundary list. Past this limit, shards grow instead.
        file_bytes: Maximum compressed file size. Only a file with a single page may exceed it.
    """

    shard_bytes: int = 1 << 30
    fewest_shards: int = 24
    most_shards: int = 1 << 15
    file_bytes: int = 128 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    sharding: ShardingConfig = ShardingConfig(),
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, in id order, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response record and the others as revisit records. Rows that share that id are also responses, each with its own
    record id. Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and null ids sort
    first. Other columns are ignored. Empty input produces an empty manifest.

    Args:
        folder: Output directory on shared storage. Must not contain a committed write.
        captured_at: The ``WARC-Date`` of every record.
    """
    uri = shard_files.begin_write(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_or_empty("html").cast("binary")
    payload_df = pages.select(
        col(PAGE_ID).cast("long"),
        col("url").cast("string"),
        unhex(sha2(payload, 256)).alias("payload_key"),
        payload.alias("payload"),
    )
    metadata_df = settle(
        payload_df.select(
            PAGE_ID, "url", "payload_key", length("payload").alias("size")
        )
    )
    boundaries = _shard_boundaries(metadata_df, sharding)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sorted_rows = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
        )
        for shard, shard_rows in groupby(sorted_rows, itemgetter("shard")):
            for entry in _write_files(
                uri,
                shard,
                _compressed_records(shard_rows, date),
                date,
                sharding.file_bytes,
            ):
                yield records_to_columns([entry], entry)

    # Each revisit marker row sorts directly before its page, so the payloads are shuffled only once.
    sorted_df = (
        payload_df.unionByName(
            _find_revisits(metadata_df.filter(col("size") >= min_revisit_bytes)),
            allowMissingColumns=True,
        )
        .withColumn("shard", _assign_shard(col(PAGE_ID), boundaries))
        .repartitionById(len(boundaries) + 1, col("shard"))
        .sortWithinPartitions(PAGE_ID, "payload_key", col("original").isNull(), "url")
    )
    return shard_files.commit_write(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA), folder
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's response and revisit records, verifying lengths and digests. Revisits have a null payload."""
    uri = shard_files.folder_uri(spark, folder)
    column_names = StructType.fromDDL(_RECORD_SCHEMA).names

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        files = chain.from_iterable(batch["file"].to_pylist() for batch in batches)
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(
            _read_records(uri, file_name) for file_name in files
        ):
            buffer.append(record)
            buffered_bytes += len(record["payload"] or b"") + _HEADER_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield records_to_columns(buffer, column_names)
                buffer, buffered_bytes = [], 0
        yield records_to_columns(buffer, column_names)

    return map_batches(
        shard_files.repartition_manifest(shard_files.read_manifest(spark, folder)),
        read_partition,
        _RECORD_SCHEMA,
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return each record's full payload size and digest, resolving revisits to the page that stores the payload."""
    metadata_df = settle(
        records.withColumn("size", length("payload").cast("long")).drop("payload")
    )
    responses = metadata_df.filter(col("record_type") == "response").select(
        col("record_id").alias("holder"),
        col(PAGE_ID).alias("holder_page"),
        col("size").alias("payload_bytes"),
    )
    return (
        metadata_df.withColumn("holder", coalesce("refers_to_record", "record_id"))
        .join(responses, "holder", "left")
        .withColumn(
            "refers_to", when(col("record_type") == "revisit", col("holder_page"))
        )
        .select(
            PAGE_ID,
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
            "file",
        )
    )


def _find_revisits(metadata_df: DataFrame) -> DataFrame:
    originals = (
        metadata_df.groupBy("payload_key")
        .agg(
            F.max(struct(PAGE_ID, "url")).alias("original"), count("*").alias("copies")
        )
        .filter(col("copies") > 1)
    )
    duplicates = null_safe_join(
        metadata_df.select(PAGE_ID, "payload_key"),
        originals.drop("copies"),
        ["payload_key"],
    )
    return duplicates.filter(~col(PAGE_ID).eqNullSafe(col("original")[PAGE_ID]))


def _shard_boundaries(metadata_df: DataFrame, sharding: ShardingConfig) -> list[int]:
    """Return the starting page id of each shard after the first, computed from a bounded, size-weighted sample."""
    weight = col("size") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(weight)).first()[0] or 1
    n_shards = min(
        max(ceil(total_bytes / sharding.shard_bytes), sharding.fewest_shards),
        sharding.most_shards,
    )
    n_samples = n_shards * _SAMPLES_PER_SHARD
    sample_key = draw(PAGE_ID)
    sample_df = (
        metadata_df.filter(sample_key < weight * (n_samples / total_bytes))
        .select(PAGE_ID)
        .dropna()
        .distinct()
    )
    ids = sorted(
        sample_df.orderBy(sample_key, PAGE_ID)
        .limit(2 * n_samples)
        .toArrow()[PAGE_ID]
        .to_pylist()
    )
    return (
        sorted({ids[len(ids) * shard // n_shards] for shard in range(1, n_shards)})
        if ids
        else []
    )


def _assign_shard(page_id: Column, boundaries: list[int]) -> Column:
    """Return the shard index (the number of boundaries <= ``page_id``) using binary search."""
    bounds = array_literal(boundaries, "long")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds, acc + step - 1) <= page_id, acc + step
        ).otherwise(acc),
    )


def _compressed_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    for (page_id, payload_key), group in groupby(
        rows, itemgetter(PAGE_ID, "payload_key")
    ):
        original, duplicate_index = None, 0
        for row in group:
            if row["original"]:
                original = Capture(**row["original"], payload_key=payload_key)
            else:
                capture = Capture(page_id, row["url"], payload_key, duplicate_index)
                yield page_id, warc_format.build_page_record(
                    capture, row["payload"], date, original
                )
                duplicate_index += 1


def _write_files(
    uri: str,
    shard: int,
    records: Iterator[tuple[int | None, bytes]],
    date: str,
    max_file_bytes: int,
) -> Iterator[dict]:
    """Write records, rolling over to a new file at ``max_file_bytes``, and yield a manifest entry per file."""
    file_no, (page_id, record) = 0, next(records)
    while record:
        stem = f"pages-{shard:05d}-{file_no:04d}"
        entry = {
            "shard": shard,
            "file_no": file_no,
            "n_records": 0,
            "first_page_id": page_id,
        }
        with shard_files.new_file(uri, stem, ".warc.gz") as file:
            file.write(warc_format.build_warcinfo_record(stem, date))
            while record and (
                not entry["n_records"] or file.size + len(record) <= max_file_bytes
            ):
                file.write(record)
                entry.update(n_records=entry["n_records"] + 1, last_page_id=page_id)
                page_id, record = next(records, (None, None))
        yield entry | file.entry
        file_no += 1


def _read_records(uri: str, file_name: str) -> Iterator[dict]:
    with shard_files.open_file(uri, file_name) as file, gzip.GzipFile(
        fileobj=file, mode="rb"
    ) as stream:
        for fields, payload in warc_format.parse_records(stream):
            if fields["WARC-Type"] == "warcinfo":
                continue
            page_id = fields.get(warc_format.PAGE_ID_FIELD)
            yield {
                PAGE_ID: int(page_id) if page_id else None,
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "record_id": fields["WARC-Record-ID"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
                "payload": payload if fields["WARC-Type"] == "response" else None,
                "file": file_name,
            }
