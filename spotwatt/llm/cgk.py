"""Locality-sensitive hashing (LSH) for edit distance between word sequences, with exact verification of candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, then advances or stays based on a random bit that depends on the step and the symbol. Two walks
misaligned by an edit tend to realign, so a small edit distance gives a small Hamming distance. An LSH key samples a few
positions of one walk; using many keys from many walks makes at least one collision likely.

Symbols are non-zero 32-bit word hashes, and 0 pads the end of a sequence.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

_KEYS_PER_WALK = 4
_SAMPLES_PER_KEY = 3
_WALKS_PER_TRIAL = 8
_MAX_WALKS = 1024
_EDITED_COPIES = 1000
_KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Walks:
    """Random walk parameters used to compute LSH keys for windows of a fixed length.

    Attributes:
        coins: Odd multipliers indexed by (step, walk). A walk advances if the top bit of multiplier * symbol is set.
        samples: The steps whose symbols are hashed into each key, indexed by (walk, key, sample).
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int, rng: np.random.Generator) -> "Walks":
        # A walk takes two steps per symbol on average. Steps beyond this limit would often sample the padding.
        num_steps = max(3 * length // 2, _SAMPLES_PER_KEY)
        multipliers = rng.integers(
            0, 2**32, (num_steps, num_walks), np.uint32
        ) | np.uint32(1)
        return cls(
            multipliers,
            rng.random((num_walks, _KEYS_PER_WALK, num_steps)).argsort()[
                ..., :_SAMPLES_PER_KEY
            ],
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embedding: the emitted symbols, indexed by (step, walk, window)."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(
            np.arange(len(windows)) * padded.shape[1], (self.coins.shape[1], 1)
        )
        embedding = np.empty((len(self.coins), *positions.shape), np.uint32)
        for step, multipliers in enumerate(self.coins):
            embedding[step] = padded.take(positions)
            positions += embedding[step] * multipliers[:, None] >> 31
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit LSH keys per window. Keys from different columns are unrelated."""
        embedding = self.embed(windows)
        walk_indices = np.arange(len(self.samples))[:, None]
        keys = np.arange(
            1, len(walk_indices) * _KEYS_PER_WALK + 1, dtype=np.uint64
        ).reshape(len(walk_indices), -1, 1)
        for sample in range(_SAMPLES_PER_KEY):
            keys = (
                keys * _KEY_MULTIPLIER
                + embedding[self.samples[..., sample], walk_indices]
            )
        return keys.reshape(-1, len(windows)).T


@cache
def walks_for_recall(length: int, num_edits: int, recall: float, seed: int) -> Walks:
    """Generate enough walks to reach the target ``recall`` on windows of ``length`` words with ``num_edits`` edits.

    The theoretical distortion bound is too loose to determine the number of walks, so walks are added until they reach
    the target on randomly edited copies. Recall is higher with fewer edits, and exact copies always share every key.
    """
    rng = np.random.default_rng([seed, length, num_edits])
    originals = rng.integers(1, 2**32, (_EDITED_COPIES, length), np.uint32)
    copies = np.array(
        [
            _apply_random_edits(original, num_edits, rng)
            for original in originals.tolist()
        ],
        np.uint32,
    )
    walk_batches = []
    missed = np.arange(_EDITED_COPIES)
    # Target half the allowed miss rate to leave a margin for sampling error.
    while not walk_batches or len(missed) > (1 - recall) / 2 * _EDITED_COPIES:
        if len(walk_batches) * _WALKS_PER_TRIAL >= _MAX_WALKS:
            raise ValueError(
                f"{_MAX_WALKS} walks miss the recall {recall} at {num_edits} edits in {length} words."
            )
        walk_batches.append(walks := Walks.draw(length, _WALKS_PER_TRIAL, rng))
        missed = missed[
            (walks.keys(originals[missed]) != walks.keys(copies[missed])).all(axis=1)
        ]
    return Walks(
        np.hstack([walks.coins for walks in walk_batches]),
        np.vstack([walks.samples for walks in walk_batches]),
    )


def _apply_random_edits(
    symbols: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, then truncate or randomly pad to the original length."""
    length = len(symbols)
    random_symbols = rng.integers(1, 2**32, 2 * num_edits).tolist()
    for relative_position, edit_type in zip(
        rng.random(num_edits).tolist(),
        rng.integers(0, 3, num_edits).tolist(),
        strict=True,
    ):
        index = int(relative_position * len(symbols))
        symbols[index : index + (edit_type != 1)] = [random_symbols.pop()] * (
            edit_type != 2
        )
    return (symbols + random_symbols)[:length]


def find_best_match(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return the edit distance, start and end of the span of ``text`` closest to ``pattern``.

    Return None if the distance exceeds ``max_edits``. Ties are broken by earliest end, then by shortest span.
    """
    distance, end = _find_best_match_end(pattern, text)
    if distance > max_edits:
        return None
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the distance and end of the best match anywhere in ``text``, using Myers' bit-parallel algorithm."""
    symbol_masks: dict[int, int] = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> top_bit & 1) - (horiz_neg >> top_bit & 1)
        if distance < best[0]:
            best = distance, end
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best
