"""Running NumPy code over the Arrow batches of a task, a few megabytes of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotwatt.llm.corpus import TEXT
from spotwatt.shipping import ship_library

# Working arrays take some tens of bytes for each byte of text, so this bounds a worker's memory.
CHUNK_BYTES = 2 << 20

Columns = Mapping[str, Any]

_NARROW_TYPES = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}
_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns by name."""
    declared, arrow = _prepare_output_schemas(rows, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow)
            for columns in transform(map(_downcast_large_types, batches))
        )

    return rows.mapInArrow(apply, declared)


def map_chunks(
    rows: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Turn each chunk of rows with a ``text`` into any number of rows."""
    return map_batches(
        rows, lambda batches: map(transform, iter_chunks(batches)), schema
    )


def derive_columns(
    rows: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    source: str = TEXT,
) -> DataFrame:
    """Replace the column ``source`` by those computed from it, row for row."""
    carried = rows.drop(source).schema

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, source):
            yield {name: chunk[name] for name in carried.names} | dict(
                compute(chunk[source])
            )

    return map_batches(
        rows, transform, StructType([*carried, *StructType.fromDDL(schema)])
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Give each group to ``transform`` as one batch. The caller must have bounded the size of the groups."""
    declared, arrow = _prepare_output_schemas(rows, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            transform(_downcast_large_types(pa.concat_batches(group.to_batches()))),
            arrow,
        )

    return rows.groupBy(*keys).applyInArrow(apply, declared)


def _prepare_output_schemas(
    rows: DataFrame, schema: StructType | str
) -> tuple[StructType, pa.Schema]:
    ship_library(rows.sparkSession)
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return declared, to_arrow_schema(declared)


def _downcast_large_types(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Text and binary columns with 32-bit offsets, even if the session is set to send 64-bit ones."""
    for place, field in enumerate(batch.schema):
        if field.type in _NARROW_TYPES:
            batch = batch.set_column(
                place, field.name, batch[place].cast(_NARROW_TYPES[field.type])
            )
    return batch


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = TEXT
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a chunk's ``column`` exceeds ``CHUNK_BYTES`` by at most one value."""
    for batch in filter(len, batches):
        offsets = _offsets(batch[column])
        cuts = run_starts((offsets[:-1] - offsets[0]) // CHUNK_BYTES)
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*cuts, len(batch)])
        )


def records_to_columns(
    records: list[Mapping[str, Any]], names: Iterable[str]
) -> Columns:
    return {name: [record[name] for record in records] for name in names}


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary values end to end, and the offsets that separate them."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(values)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """0 and the running totals of ``lengths``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all half-open ranges, one range after the other."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and every one where any of the columns differs from the position before."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(opens)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last position of each stretch over which all columns are constant."""
    firsts = run_starts(*columns)
    return firsts, np.append(firsts, len(columns[0]))[1:] - 1


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` values from each position on, or of as many as are left."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= _WINDOW_MULTIPLIER
        combined[:-step] += hashes[step:]
    return combined


def normalize_texts(texts: pa.Array, keep_digits: bool) -> pa.Array:
    """Lower-case the texts and turn all but letters, their marks and perhaps digits into spaces."""
    beyond_ascii = r"[^\x00-\x7f\pL\pM\pN]" if keep_digits else r"[^\x00-\x7f\pL\pM]"
    data, offsets = to_flat_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), beyond_ascii, " ")
    )
    stays = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    if keep_digits:
        stays |= (data >= ord("0")) & (data <= ord("9"))
    return from_flat_bytes(
        np.where(stays, data, np.uint8(ord(" "))), offsets, pa.string()
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts, end to end. A word is a run of anything but ASCII white space.

    Attributes:
        offsets: Text ``n`` has the words from ``offsets[n]`` up to ``offsets[n + 1]``.
    """

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            lists.flatten(),
            lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's place among them."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        distinct, codes = self.coded
        spellings = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(distinct)
        )[codes]

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """New texts: the words at ``positions``, so many to each as ``counts`` says, with one space between."""
        return pc.binary_join(
            list_array(self.flat.take(positions), lengths_to_offsets(counts)), " "
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return self.joined(concat_ranges(starts, ends), ends - starts)
