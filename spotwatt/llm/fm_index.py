"""A run-length compressed FM-index over the passages of one shard, with vectorised batch search.

The Burrows-Wheeler transform (BWT) of repetitive text has long runs. Only the run heads are stored, in a wavelet tree
that answers the rank queries of backward search (Mäkinen and Navarro, 2005). When a match can't be extended, the
longest common prefix (LCP) array determines how far to shorten it (Ohlebusch, Gog and Kügel, 2010), so a passage
of n symbols needs at most 2n steps.
"""

import numpy as np

from spotwatt.llm.batches import lengths_to_offsets, run_starts

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """Wavelet tree stored as a wavelet matrix, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self._levels = []
        for bit in range((alphabet - 1).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position."""
        for bit, level in enumerate(self._levels):
            ones_before = level.rank(positions)
            positions = np.where(
                symbols >> bit & 1, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """FM-index over concatenated passages delimited by ``offsets``. All symbols must be less than ``alphabet``.

    Args:
        copies: Number of occurrences that each passage represents.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        alphabet: int,
        copies: np.ndarray,
    ) -> None:
        text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._rows = len(text)
        self._copies_before = lengths_to_offsets(
            np.repeat(copies, np.diff(offsets) + 1)[suffix_array]
        )

        bwt = text[suffix_array - 1]
        starts = run_starts(bwt)
        heads = bwt[starts]
        ends = np.append(starts[1:], len(text))
        head_order = np.argsort(heads, kind="stable")
        self._run_starts = BitVector(np.bincount(starts, minlength=len(text)))
        self._heads = WaveletTree(heads, alphabet + 1)
        self._first_run = lengths_to_offsets(np.bincount(heads, minlength=alphabet + 1))
        self._rows_before_run = lengths_to_offsets((ends - starts)[head_order]).astype(
            np.int32
        )
        self._run_ends = ends[head_order].astype(np.int32)

        # Entry n is the LCP length of rows n - 1 and n; _enclosing holds the interval of all rows with that prefix.
        self._common = np.concatenate([[-1], lcp, [-1]]).astype(np.int32)
        self._enclosing = np.stack(
            [_nearest_smaller(self._common, -1), _nearest_smaller(self._common, 1)]
        )
        self._enclosing[:, 0] = 0, self._rows

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest substring starting at each passage position that is indexed at least ``occurrences`` times.

        Returns:
            The length of each match, and the first suffix array row that starts with it.
        """
        lengths, rows = np.zeros((2, len(symbols)), np.int64)
        starts, pos = offsets[:-1], offsets[1:] - 1
        interval = np.tile([[0], [self._rows]], len(pos))
        match_len = np.zeros(len(pos), np.int64)
        while len(active := np.flatnonzero(pos >= starts)):
            starts = starts[active]
            pos = pos[active]
            match_len = match_len[active]
            interval = interval.take(active, axis=1)
            extended = self._prepend(symbols[pos] + 1, interval)
            can_extend = (
                self._copies_before[extended[1]] - self._copies_before[extended[0]]
                >= occurrences
            )
            should_advance = can_extend | (match_len == 0)
            boundary = np.where(
                self._common[interval[0]] >= self._common[interval[1]],
                interval[0],
                interval[1],
            )
            interval = np.where(
                can_extend, extended, self._enclosing.take(boundary, axis=1)
            )
            lengths[pos] = match_len = np.where(
                can_extend, match_len + 1, np.maximum(self._common[boundary], 0)
            )
            rows[pos] = interval[0]
            pos = pos - should_advance
        return lengths, rows

    def prefix_classes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return class ids that are equal if and only if the rows' suffixes share their first ``length`` symbols."""
        return np.cumsum(self._common < length)[rows]

    def _prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Apply one backward search step to both bounds of each interval."""
        run = self._heads.sorted_place(symbols, self._run_starts.rank(rows))
        overcount = np.where(
            run > self._first_run[symbols],
            np.maximum(self._run_ends[run - 1] - rows, 0),
            0,
        )
        return self._rows_before_run[run] - overcount


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP length of each suffix and the next.

    Each 0 terminates a passage and is treated as a unique sentinel, so matches never cross passage boundaries.
    """
    is_sentinel = text == 0
    rank = np.where(
        is_sentinel, np.cumsum(is_sentinel) - 1, text + np.count_nonzero(is_sentinel)
    )
    ranks = []
    while True:
        step = 1 << len(ranks)
        ranks.append(rank.astype(np.int32))
        keys = rank << 32
        keys[:-step] |= rank[step:]
        suffix_array = np.argsort(keys)
        dense_rank = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if dense_rank[-1] == len(text) - 1:
            break
        rank[suffix_array] = dense_rank

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of the nearest smaller value in ``direction`` for each interior position.

    The first and last values must be smaller than all others.
    """
    nearest = np.clip(
        np.arange(len(values), dtype=np.int32) + direction, 0, len(values) - 1
    )
    unresolved = np.arange(1, len(values) - 1)
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
