"""Fuzzy benchmark decontamination: detect exact and edited copies of benchmark items in documents.

Texts are compared as sequences of lower-cased alphanumeric words, ignoring case, punctuation and whitespace.
Items are indexed by the hash keys from :mod:`spotwatt.llm.cgk`, and the index is broadcast to avoid shuffling the
documents. Each item-sized window is embedded and looked up, and every candidate is verified by exact edit distance.

A q-gram prefilter skips the embedding for most windows: a copy within k edits retains all but k * q of an item's word
q-grams, so a window with fewer known q-grams than that cannot match.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from spotwatt.llm import cgk
from spotwatt.llm.batches import (
    Columns,
    Words,
    normalize_texts,
    map_chunks,
    concat_ranges,
    run_starts,
    runs,
    window_hashes,
)
from spotwatt.llm.corpus import (
    DOC_ID,
    DOC_KEY,
    TEXT,
    select_keyed_texts,
    null_safe_join,
    settle,
    text_or_empty,
    exclude_by_keys,
)
from spotwatt.operators.frames import union_all

ITEM_ID = "item_id"

_LEAK_FIELDS = ("edit_distance", ITEM_ID, "start", "end")
_LEAK_SCHEMA = f"doc_id long, text_hash long, {ITEM_ID} long, edit_distance long, start long, end long"
# Longer items are split into parts for lookup. If an item is within the allowed edit ratio, so is at least one part.
_MAX_PART_WORDS = 64
# Parts are bucketed by length in steps of this factor, and each bucket uses one window length.
_LENGTH_STEP = 1.25
_WINDOWS_PER_EMBEDDING = 1024
_PREFILTER_SLOTS_PER_WORD = 16


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Attributes:
        edit_share: Maximum word insertions, deletions and substitutions, as a fraction of the item's word count.
        recall: Minimum probability of detecting a copy at the maximum edit distance. Exact copies are always detected.
        shortest_item: Minimum item length in words. Shorter items are ignored, as they occur in clean text by chance.
        block_bytes: Approximate maximum size of the benchmark text in one index. The broadcast is under 100 times
            this size. A larger benchmark requires one pass over the documents per block.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    shortest_item: int = 5
    block_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share <= 0.5
            and 0 < self.recall < 1
            and self.shortest_item > 0
        ):
            raise ValueError(
                f"The edit share is at most a half, recall is below 1 and items have words: {self}."
            )

    def edits(self, word_counts: np.ndarray) -> np.ndarray:
        return (word_counts * self.edit_share + 1e-9).astype(np.int64)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document row and matching benchmark item, with the ``edit_distance`` of the best match.

    ``start`` and ``end`` (exclusive) locate the match in the document's normalised words; ties go to the earliest.
    Null and empty texts on either side never match, benchmark rows are deduplicated, and null ids are passed through.
    """
    texts_df = select_keyed_texts(documents)
    sc = documents.sparkSession.sparkContext
    leak_dfs = []
    for items in _iter_benchmark_blocks(benchmark, config.block_bytes):
        broadcast_index = sc.broadcast(_BenchmarkIndex(items, config))
        leak_dfs.append(
            settle(
                map_chunks(
                    texts_df, partial(_search_chunk, broadcast_index), _LEAK_SCHEMA
                )
            )
        )
        broadcast_index.unpersist()
    return union_all(leak_dfs)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``leaks`` from :func:`find_leaks`, best match first."""
    leaks = sort_array(collect_set(struct(*_LEAK_FIELDS))).alias("leaks")
    doc_leaks_df = find_leaks(documents, benchmark, config).groupBy(*DOC_KEY).agg(leaks)
    return null_safe_join(
        select_keyed_texts(documents).drop(TEXT), doc_leaks_df, DOC_KEY, "left"
    ).select(
        DOC_ID,
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks`, preserving all columns."""
    return exclude_by_keys(documents, find_leaks(documents, benchmark, config))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into blocks that exceed ``block_bytes`` by at most their longest item."""
    items_df = settle(
        benchmark.select(col(ITEM_ID).cast("long"), text_or_empty()).distinct()
    )
    size, num_blocks = octet_length(TEXT) + 1, 1
    while True:
        block_id = pmod(xxhash64(ITEM_ID, TEXT), lit(num_blocks))
        max_size = (
            items_df.groupBy(block_id)
            .agg((F.sum(size) - F.max(size)).alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )
        if (max_size or 0) <= block_bytes:
            return (items_df.where(block_id == i).toArrow() for i in range(num_blocks))
        num_blocks = ceil(1.1 * num_blocks * max_size / block_bytes)


def _search_chunk(index: Broadcast, chunk: pa.RecordBatch) -> Columns:
    best_matches = index.value.closest_copies(
        Words.of(normalize_texts(chunk[TEXT], keep_digits=True))
    )
    rows, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
    distances, starts, ends = (
        np.array(list(best_matches.values()), np.int64).reshape(-1, 3).T
    )
    leak_columns = {
        ITEM_ID: index.value.item_ids.take(items),
        "edit_distance": distances,
        "start": starts,
        "end": ends,
    }
    return {name: chunk[name].take(rows) for name in DOC_KEY} | leak_columns


def _window_symbols(
    hashes: np.ndarray, starts: np.ndarray, limits: np.ndarray, length: int
) -> np.ndarray:
    """Return the symbols of the ``length``-word window at each start, zero-padded from its limit onwards."""
    positions = starts[:, None] + np.arange(length)
    symbols = hashes.take(positions, mode="clip").astype(np.uint32) | np.uint32(1)
    return np.where(positions < limits[:, None], symbols, np.uint32(0))


class _LengthBucketIndex:
    """Hash tables and q-gram prefilter for item parts of similar length."""

    def __init__(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        items: np.ndarray,
        config: MatchConfig,
    ):
        lengths = ends - starts
        max_edits = config.edits(lengths)
        self._length = int(lengths.min())
        self._reach = int((lengths + max_edits).max())
        self._walks = cgk.walks_for_recall(
            self._length, int(max_edits.max()), config.recall, config.seed
        )

        batches = np.array_split(
            np.arange(len(starts)), ceil(len(starts) / _WINDOWS_PER_EMBEDDING)
        )
        keys = np.vstack(
            [
                self._walks.keys(
                    _window_symbols(hashes, starts[n], ends[n], self._length)
                )
                for n in batches
            ]
        )
        order = np.argsort(keys, axis=None)
        key_starts = run_starts(keys.ravel()[order])
        self._buckets = pd.Index(keys.ravel()[order[key_starts]])
        self._bucket_offsets = np.append(key_starts, keys.size)
        self._bucket_items = items[order // keys.shape[1]].astype(np.int32)

        min_shared_qgrams = {
            q: int((lengths - q + 1 - max_edits * q).min()) for q in (3, 2, 1)
        }
        self.run_words = next(
            q for q, count in min_shared_qgrams.items() if count >= self._length / 8
        )
        self._least_runs = min_shared_qgrams[self.run_words]
        qgram_hashes = window_hashes(hashes, self.run_words)[
            concat_ranges(starts, ends - self.run_words + 1)
        ]
        self._known_runs = np.zeros(
            1 << (_PREFILTER_SLOTS_PER_WORD * len(hashes)).bit_length(), bool
        )
        self._known_runs[self.slots(qgram_hashes)] = True

    def slots(self, qgram_hashes: np.ndarray) -> np.ndarray:
        return qgram_hashes.view(np.int64) & (len(self._known_runs) - 1)

    def candidates(
        self, words: Words, hashes: np.ndarray, slots: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield items that share a key with a window, with the first and last start of the adjacent windows probed."""
        hits = np.flatnonzero(self._known_runs[slots])
        # Only embed a window if the required number of q-gram hits falls within the maximum match length.
        first_hit = hits[: max(len(hits) - self._least_runs + 1, 0)]
        last_hit = hits[self._least_runs - 1 :]
        min_starts = np.maximum(
            last_hit + self.run_words - self._reach, np.append(0, first_hit + 1)[:-1]
        )
        starts = concat_ranges(np.minimum(min_starts, first_hit + 1), first_hit + 1)

        for batch in np.split(
            starts, range(_WINDOWS_PER_EMBEDDING, len(starts), _WINDOWS_PER_EMBEDDING)
        ):
            if not len(batch):
                return
            limits = words.offsets[np.searchsorted(words.offsets, batch, side="right")]
            keys = self._walks.keys(
                _window_symbols(hashes, batch, limits, self._length)
            )
            buckets = self._buckets.get_indexer(keys.ravel()).reshape(keys.shape)
            for first_window, last_window in zip(
                *runs(batch - np.arange(len(batch)), limits), strict=True
            ):
                hit_buckets = buckets[first_window : last_window + 1]
                hit_buckets = np.unique(hit_buckets[hit_buckets >= 0])
                entries = concat_ranges(
                    self._bucket_offsets[hit_buckets],
                    self._bucket_offsets[hit_buckets + 1],
                )
                for item in np.unique(self._bucket_items[entries]).tolist():
                    yield item, int(batch[first_window]), int(batch[last_window])


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        words = Words.of(
            normalize_texts(items[TEXT].combine_chunks(), keep_digits=True)
        )
        self.item_ids = items[ITEM_ID].combine_chunks()
        self._hashes = words.hashes()
        self._offsets = words.offsets
        self._edits = config.edits(words.counts)

        parts = defaultdict(list)
        for item, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            if end - start >= config.shortest_item:
                num_parts = ceil((end - start) / _MAX_PART_WORDS)
                for part_start, part_end in pairwise(
                    start + (end - start) * n // num_parts for n in range(num_parts + 1)
                ):
                    parts[int(log(part_end - part_start, _LENGTH_STEP))].append(
                        (part_start, part_end, item)
                    )
        self._classes = [
            _LengthBucketIndex(self._hashes, *np.array(group).T, config)
            for group in parts.values()
        ]

    def closest_copies(
        self, words: Words
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Map each matching (text, item) index pair to the edit distance, start and end of its best match."""
        hashes = words.hashes()
        slots = {}
        best_matches = {}
        for bucket in self._classes:
            if bucket.run_words not in slots:
                slots[bucket.run_words] = bucket.slots(
                    window_hashes(hashes, bucket.run_words)
                )
            for item, first, last in bucket.candidates(
                words, hashes, slots[bucket.run_words]
            ):
                text_idx = int(np.searchsorted(words.offsets, first, side="right")) - 1
                text_start, text_end = words.offsets[text_idx : text_idx + 2].tolist()
                pattern = self._hashes[
                    self._offsets[item] : self._offsets[item + 1]
                ].tolist()
                edits = self._edits[item]
                low = max(first - len(pattern) - edits, text_start)
                high = min(last + len(pattern) + edits, text_end)
                region = hashes[low:high].tolist()
                # Each item word missing from the region costs an edit, which rules out most false positives.
                if len(set(pattern).difference(region)) <= edits and (
                    match := cgk.find_best_match(pattern, region, edits)
                ):
                    text_match = (
                        match[0],
                        low - text_start + match[1],
                        low - text_start + match[2],
                    )
                    best_matches[text_idx, item] = min(
                        text_match, best_matches.get((text_idx, item), text_match)
                    )
        return best_matches
