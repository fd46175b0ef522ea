"""MinHash signatures of word shingles, with sequential Bayesian verification of candidate pairs."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spotwatt.llm.batches import Words, lengths_to_offsets, window_hashes

_PRODUCTS_PER_BATCH = 1 << 17
_BAND_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of two shingle sets, as an integer percentage so the comparison is exact.
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        miss_probability: Allowed false negative probability for a pair exactly at the threshold, applied separately
            to banding and verification. The probability drops sharply for more similar pairs.
        band_rows: Number of hashes per band. Higher values need more bands but produce fewer false positives.
        batch_hashes: Number of hashes compared between evaluations of the posterior.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_rows: int = 7
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.band_rows, self.batch_hashes
        if not (
            0 < self.percent < 100 and 0 < self.miss_probability < 1 and min(sizes) > 0
        ):
            raise ValueError(
                f"The threshold and miss probability must be proper shares, sizes positive: {self}."
            )

    @cached_property
    def bands(self) -> int:
        return ceil(
            log(self.miss_probability) / log(1 - (self.percent / 100) ** self.band_rows)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(
            0, 2**32, self.bands * self.band_rows, np.uint32
        ) | np.uint32(1)

    @cached_property
    def checkpoints(self) -> list[tuple[slice, int]]:
        """The slice for each hash batch and the minimum cumulative match count a pair needs to avoid pruning.

        Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior for the similarity. Its
        mass above the threshold t equals the binomial CDF at m for n + 1 trials with success probability t. A pair is
        pruned once that mass falls below this batch's share of the miss probability.
        """
        num_hashes = len(self._multipliers)
        t = self.percent / 100
        ends = [*range(self.batch_hashes, num_hashes, self.batch_hashes), num_hashes]
        checkpoints = []
        for start, n in pairwise([0, *ends]):
            log_coeffs = (
                lgamma(n + 2) - lgamma(m + 1) - lgamma(n + 2 - m) for m in range(n + 1)
            )
            cdf = accumulate(
                exp(log_c + m * log(t) + (n + 1 - m) * log(1 - t))
                for m, log_c in enumerate(log_coeffs)
            )
            checkpoints.append(
                (
                    slice(start, n),
                    sum(mass < self.miss_probability / len(ends) for mass in cdf),
                )
            )
        return checkpoints

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    window_hashes(word_hashes[start:end], self.shingle_words)[:1]
                )
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32) | np.uint32(1)
        nonempty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        signatures = np.zeros((len(shingle_sets), len(self._multipliers)), np.uint32)
        if len(hashes):
            batch_size = max(_PRODUCTS_PER_BATCH // len(hashes), 1)
            batches = np.split(
                self._multipliers[:, None],
                range(batch_size, len(self._multipliers), batch_size),
            )
            signatures[nonempty] = np.vstack(
                [
                    np.minimum.reduceat(batch * hashes, starts, axis=1)
                    for batch in batches
                ]
            ).T
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band for each signature."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_rows)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = keys * _BAND_MULTIPLIER + banded[..., row]
        return keys.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` whose signatures suggest they may meet the threshold with row ``query_index``."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.checkpoints:
            if not len(candidates):
                break
            matches += np.count_nonzero(
                signatures[candidates, batch] == signatures[query_index, batch], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def reached(
        self,
        intersection_sizes: np.ndarray,
        query_size: int,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            query_size + candidate_sizes - intersection_sizes
        )
