"""A binary file format for token ids, with per-plane compression and random access.

Ids are split into fixed-size blocks. Each block is transposed into byte planes or bit planes, and each plane is stored
as a Zstandard frame. High-order planes have low entropy, so they compress better separately than interleaved.

Layout, all little-endian: the frames; the chunk index (the offset of every frame, plus the end offset of the last);
a compressed table with one row per document; and a fixed-size footer.
"""

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from spotwatt.llm.shard_files import PendingFile

_MAGIC = b"TOKPLN01"
# Token count, the three layout fields, index offset, document table offset, and magic bytes.
_FOOTER = struct.Struct("<QIHHQQ8s")


@dataclass(frozen=True)
class PlaneLayout:
    """Block size and plane encoding of a token file.

    Attributes:
        id_bits: Bit width of the largest id.
        plane_bits: 8 for byte planes or 1 for bit planes.
        block_ids: Number of ids per block. A block is the smallest unit a reader can decompress.
    """

    id_bits: int
    plane_bits: int = 8
    block_ids: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 0 < self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(
                f"Planes hold 1 or 8 bits, ids 1 to 32, and blocks at least one id: {self}."
            )

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def planes_of(self, ids: np.ndarray) -> list[bytes]:
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return [
            (np.packbits(plane & 1) if self.plane_bits == 1 else plane).tobytes()
            for plane in planes
        ]

    def ids_of(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, np.uint32)
        for shift, plane_bytes in zip(self.shifts, planes, strict=True):
            plane = np.frombuffer(plane_bytes, np.uint8)
            ids |= (
                np.unpackbits(plane, count=count) if self.plane_bits == 1 else plane
            ).astype(np.uint32) << shift
        return ids


class TokenFileWriter:
    def __init__(self, file: PendingFile, layout: PlaneLayout) -> None:
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = np.zeros(0, np.uint32)
        self._frame_offsets = [0]
        self._table: list[np.ndarray] = []
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids."""
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._table.append(
            np.column_stack([has_id, doc_ids.fill_null(0).to_numpy(), lengths]).astype(
                "<i8"
            )
        )
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)
        buffer = np.concatenate([self._waiting, token_ids.astype(np.uint32)])
        block_size = self._layout.block_ids
        *blocks, self._waiting = np.split(
            buffer, range(block_size, len(buffer) + 1, block_size)
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block(self._waiting)
        index_offset = self._file.size
        self._file.write(np.array(self._frame_offsets, "<i8").tobytes())
        table_offset = self._file.size
        self._file.write(
            self._compressor.compress(b"".join(part.tobytes() for part in self._table))
        )
        layout_fields = (
            self._layout.block_ids,
            self._layout.id_bits,
            self._layout.plane_bits,
        )
        self._file.write(
            _FOOTER.pack(
                self.n_tokens, *layout_fields, index_offset, table_offset, _MAGIC
            )
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.planes_of(ids):
            self._file.write(self._compressor.compress(plane))
            self._frame_offsets.append(self._file.size)


class TokenFileReader:
    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._footer_at = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(self._footer_at, 0))
        if self._footer_at < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        (
            self.n_tokens,
            block_ids,
            id_bits,
            plane_bits,
            index_offset,
            self._table_at,
            _,
        ) = _FOOTER.unpack(footer)
        self.layout = PlaneLayout(id_bits, plane_bits, block_ids)
        self._frame_offsets = np.frombuffer(
            self._between(index_offset, self._table_at), "<i8"
        ).tolist()

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the id and token count of each document, in file order."""
        table = np.frombuffer(
            self._decompress(self._between(self._table_at, self._footer_at)), "<i8"
        ).reshape(-1, 3)
        return pa.array(table[:, 1], mask=table[:, 0] == 0), table[:, 2]

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"The file holds {self.n_tokens} ids, not {start} to {end}."
            )
        block_size = self.layout.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.zeros(0, np.uint32), *blocks])[start % block_size :][
            : end - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        n_planes = len(self.layout.shifts)
        block_size = self.layout.block_ids
        offsets = self._frame_offsets[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ]
        compressed = self._between(offsets[0], offsets[-1])
        planes = [
            self._decompress(compressed[start - offsets[0] : end - offsets[0]])
            for start, end in pairwise(offsets)
        ]
        return self.layout.ids_of(
            planes, min(block_size, self.n_tokens - block_index * block_size)
        )

    def _between(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)
