"""Write and read a tokenized corpus as one ordered stream of token ids in plane-compressed files."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spotwatt.llm import shard_files
from spotwatt.llm.batches import (
    Columns,
    records_to_columns,
    iter_chunks,
    from_flat_bytes,
    map_batches,
    lengths_to_offsets,
    run_starts,
)
from spotwatt.llm.corpus import DOC_ID, DOC_KEY, TEXT, select_keyed_texts
from spotwatt.llm.text_encoder import load_encoder
from spotwatt.llm.token_file import PlaneLayout, TokenFileReader, TokenFileWriter

PACKED_IDS = "packed_ids"

_MANIFEST_SCHEMA = f"shard int, file_no int, n_documents long, n_tokens long, {shard_files.FILE_COLUMNS}"
_STORED_DOCUMENT_SCHEMA = (
    f"{DOC_ID} long, start long, n_tokens long, {PACKED_IDS} binary"
)
_IDS_PER_BATCH = 1 << 20


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    plane_bits: int = 8,
    block_ids: int = PlaneLayout.block_ids,
    file_ids: int = 1 << 27,
) -> DataFrame:
    """Tokenize every text, append the EOS token ``end_id``, write the ids in ``doc_id`` order, and return the manifest.

    Texts are sorted ascending with a single range shuffle, then tokenized and written as a stream. A null or empty
    text produces only the EOS token. Every row is written: null ids sort first, and ties are broken by text hash.
    Empty input produces an empty manifest.

    Args:
        folder: Output directory on shared storage. Must not contain a committed write.
        tokenizer_path: Path to a ``tokenizers`` file. Only needed on the driver.
        plane_bits: 8 for byte planes or 1 for bit planes.
        file_ids: Token count after which the writer rolls over to a new file, at a document boundary.
    """
    if end_id < 0:
        raise ValueError(f"Token ids can't be negative: {end_id}.")
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(load_encoder(tokenizer_path))
    layout = PlaneLayout(
        max(encoder.value.largest_id, end_id, 1).bit_length(), plane_bits, block_ids
    )
    uri = shard_files.begin_write(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        chunks = iter_chunks(batches)
        for file_no, first_chunk in enumerate(chunks):
            with shard_files.new_file(
                uri, f"tokens-{shard:06d}-{file_no:04d}", ".planes"
            ) as file:
                writer = TokenFileWriter(file, layout)
                for chunk in chain([first_chunk], chunks):
                    ids, offsets = encoder.value.encode(chunk[TEXT])
                    ids_with_eos = np.insert(ids.astype(np.uint32), offsets[1:], end_id)
                    writer.add(chunk[DOC_ID], np.diff(offsets) + 1, ids_with_eos)
                    if writer.n_tokens >= file_ids:
                        break
                writer.finish()
            entry = {
                "shard": shard,
                "file_no": file_no,
                "n_documents": writer.n_documents,
                "n_tokens": writer.n_tokens,
            }
            yield records_to_columns([entry | file.entry], entry | file.entry)

    sorted_df = (
        select_keyed_texts(documents)
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    return shard_files.commit_write(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA), folder
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read token shards into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids``.

    ``start`` is the document's global token offset. ``packed_ids`` holds its token ids, including the EOS token, as
    little-endian unsigned 32-bit integers. A corrupt file raises an error.
    """
    uri = shard_files.folder_uri(spark, folder)
    # This unpartitioned window only sorts the manifest (one row per file), not the documents.
    cumulative_window = Window.orderBy("shard", "file_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    files = shard_files.read_manifest(spark, folder).select(
        "file", "file_bytes", start.alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with shard_files.open_file(uri, entry["file"]) as file:
                yield from _read_documents(TokenFileReader(file), entry["start"])

    return map_batches(
        shard_files.repartition_manifest(files), read_partition, _STORED_DOCUMENT_SCHEMA
    )


def _read_documents(reader: TokenFileReader, file_start: int) -> Iterator[Columns]:
    doc_ids, lengths = reader.documents()
    offsets = lengths_to_offsets(lengths)
    for start, end in pairwise(
        [*run_starts(offsets[:-1] // _IDS_PER_BATCH), len(lengths)]
    ):
        ids = reader.read(int(offsets[start]), int(offsets[end])).astype("<u4")
        byte_offsets = (offsets[start : end + 1] - offsets[start]) * ids.itemsize
        yield {
            DOC_ID: doc_ids[start:end],
            "start": file_start + offsets[start:end],
            "n_tokens": lengths[start:end],
            PACKED_IDS: from_flat_bytes(ids.view(np.uint8), byte_offsets, pa.binary()),
        }
