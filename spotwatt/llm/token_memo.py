"""A token id cache for recurring fragments, which make up about 90% of typical text."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from spotwatt.llm.batches import to_flat_bytes, from_flat_bytes

# Concatenated token ids, and the offsets that delimit each input's ids.
Encoded = tuple[np.ndarray, np.ndarray]

_MOST_FRAGMENTS = 800_000
_MAX_CACHE_BYTES = 64 << 20
_SLOT_BITS = 22
# A key packs a fragment's bytes followed by its length into three 64-bit words. Longer fragments always miss the cache.
_KEY_BYTES = 24
_KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ID_BYTES = 4


def letter_run_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking where an ASCII letter is followed by an ASCII non-letter."""
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_run_end = np.zeros(len(data) + 1, bool)
    is_run_end[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_run_end


class TokenCache:
    """A bounded hash table with vectorized lookups and exact byte comparison of keys.

    A collision overwrites the older entry. When the cache is full, the newer half is evicted, because frequent
    fragments tend to be inserted early.
    """

    def __init__(self) -> None:
        self._packed_ids = pa.array([b""])
        self._keys = np.zeros((_KEY_BYTES // 8, 1), np.uint64)

    @cached_property
    def _entry_in_slot(self) -> np.ndarray:
        return np.zeros(1 << _SLOT_BITS, np.int32)

    def encode(
        self, fragments: pa.Array, encode_misses: Callable[[pa.Array], Encoded]
    ) -> Encoded:
        """Return the token ids of all fragments, calling ``encode_misses`` on the deduplicated cache misses."""
        keys, slots, fits_in_key = _compute_cache_keys(fragments)
        entries = np.minimum(self._entry_in_slot.take(slots), len(self._packed_ids) - 1)
        if len(
            misses := np.flatnonzero(
                ~fits_in_key | (self._keys.take(entries, axis=1) != keys).any(axis=0)
            )
        ):
            uncached = fragments.take(misses).dictionary_encode()
            self._entry_in_slot[slots[misses]] = entries[misses] = (
                len(self._packed_ids) + uncached.indices.to_numpy()
            )
            _, first_indices = np.unique(uncached.indices.to_numpy(), return_index=True)
            self._add(
                keys[:, misses[first_indices]], *encode_misses(uncached.dictionary)
            )
        data, offsets = to_flat_bytes(self._packed_ids.take(entries))
        while (
            len(self._packed_ids) > _MOST_FRAGMENTS
            or self._packed_ids.nbytes > _MAX_CACHE_BYTES
        ):
            half = len(self._packed_ids) // 2
            self._packed_ids, self._keys = (
                self._packed_ids[:half],
                self._keys[:, :half].copy(),
            )
        return data.view(np.int32), offsets // _ID_BYTES

    def _add(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        packed = from_flat_bytes(
            ids.astype(np.int32).view(np.uint8), offsets * _ID_BYTES, pa.binary()
        )
        self._packed_ids, self._keys = pa.concat_arrays(
            [self._packed_ids, packed]
        ), np.hstack([self._keys, keys])


def _compute_cache_keys(
    fragments: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's cache key, its hash slot, and whether the whole fragment fits in the key."""
    data, offsets = to_flat_bytes(fragments)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = np.pad(data, (0, _KEY_BYTES))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    keys = np.zeros((_KEY_BYTES // 8, len(starts)), np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    keys[-1] = lengths << 56
    prefix_lengths = np.minimum(lengths, _KEY_BYTES - 1)
    for word, byte_offset in zip(keys, range(0, _KEY_BYTES, 8), strict=True):
        word |= uint64_view[starts + byte_offset] & _BYTE_PREFIX_MASKS.take(
            prefix_lengths - byte_offset, mode="clip"
        )
        hashes = (hashes ^ hashes >> 32 ^ word) * _KEY_MULTIPLIER
    return keys, (hashes >> 64 - _SLOT_BITS).view(np.int64), lengths < _KEY_BYTES
