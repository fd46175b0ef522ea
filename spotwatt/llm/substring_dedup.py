"""Exact substring deduplication: remove every long word sequence that occurs more than once, using per-shard FM-indexes.

Searching every document in every shard would be quadratic in corpus size. Instead, windows are partitioned by content
so that identical windows land in the same shard:

1. A window's *anchor* is its minimizer, the smallest hash among its word n-grams. Identical windows have the same
   anchor, and adjacent windows usually share one. Windows with a unique anchor can't be duplicates and are filtered out.
2. Each remaining anchor gets a partition key (``home``) derived from one of its occurrences. Consecutive windows with
   the same key are shuffled to their shard as a single passage.
3. Each shard indexes its passages and queries the index with them. A window is reported as a duplicate when the
   matching statistic for two occurrences reaches the window length.
4. Hot anchors, such as those in boilerplate, are salted across several shards. Each shard forwards one copy of every
   such window to another pass, where the whole window is the anchor. Every pass cuts the copy count by a large factor.

Hashes are used only for partitioning, not for comparing words, so the result is exact.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spotwatt.llm.batches import (
    Columns,
    Words,
    list_array,
    map_chunks,
    map_groups,
    lengths_to_offsets,
    concat_ranges,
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
    limit_duplicates,
)
from spotwatt.llm.fm_index import FMIndex
from spotwatt.operators.frames import union_all

# A passage is a contiguous span of a document's words; ``start`` is its word offset in the document.
_PASSAGE_KEY = (*DOC_KEY, "start")
_PASSAGE_SCHEMA = "doc_id long, text_hash long, start int"
_TRIMMED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
# Passages are split into blocks of this many windows, so that a very long document is spread over many shards.
_BLOCK_WINDOWS = 512
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class RoutingConfig:
    """Tuning options for routing windows to shards. They do not affect the result.

    Attributes:
        anchor_words: Anchor length in words. Longer anchors are more numerous; shorter ones recur more often by chance.
        crowd: Approximate maximum occurrences of one anchor per shard. Must be at least 4.
        shard_words: Approximate maximum number of words per index.
    """

    anchor_words: int = 8
    crowd: int = 64
    shard_words: int = 1 << 20

    def __post_init__(self) -> None:
        if self.anchor_words < 1 or self.crowd < 4 or self.shard_words < 1:
            raise ValueError(
                f"Anchors and shards need a word, and a crowd at least four members: {self}."
            )


def remove_duplicate_spans(
    documents: DataFrame, window: int = 50, routing: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first. Returns one row per input row with ``doc_id``, ``n_words``,
    ``n_removed``, ``removed`` (half-open word intervals) and ``text`` (the remaining words joined by single spaces).
    No words are removed from null, empty or short texts. Duplicate rows count as duplicates like any other, and ids
    may be null or non-unique.
    """
    intervals = find_duplicate_spans(documents, window, routing)
    doc_intervals = intervals.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("intervals")
    )
    return map_chunks(
        null_safe_join(select_keyed_texts(documents), doc_intervals, DOC_KEY, "left"),
        _remove_spans,
        _TRIMMED_SCHEMA,
    )


def find_duplicate_spans(
    documents: DataFrame, window: int = 50, routing: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Return word intervals (document key, ``start``, ``end``) covering all duplicate windows. They may overlap."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}.")
    passages = select_keyed_texts(documents).withColumn("start", lit(0))
    anchor_words = min(routing.anchor_words, window)
    duplicate_dfs = []
    while True:
        results = _run_search_pass(passages, window, anchor_words, routing)
        duplicate_dfs.append(results.filter("repeated").select(*_PASSAGE_KEY, "end"))
        passages = results.filter(~col("repeated")).select(*_PASSAGE_KEY, TEXT)
        anchor_words = window
        if passages.isEmpty():
            return union_all(duplicate_dfs)


def _run_search_pass(
    passages: DataFrame, window: int, anchor_words: int, routing: RoutingConfig
) -> DataFrame:
    """Run one pass, returning confirmed duplicates (``repeated``) and cross-shard candidates with their text."""
    find_anchors = partial(_compute_anchors, window=window, anchor_words=anchor_words)
    anchors = settle(
        map_chunks(
            passages,
            find_anchors,
            f"{_PASSAGE_SCHEMA}, first int, last int, anchor long, twice boolean",
        )
    )
    block_hash = xxhash64(*_PASSAGE_KEY, floor(col("first") / _BLOCK_WINDOWS))
    duplicate_anchors = settle(
        anchors.groupBy("anchor")
        .agg(
            F.sum(when(col("twice"), 2).otherwise(1)).alias("copies"),
            F.min(F.hash(block_hash)).alias("home"),
            F.sum(col("last") - col("first") + window).alias("words"),
        )
        .filter(col("copies") > 1)
    )
    total_words = duplicate_anchors.agg(F.sum("words")).first()[0] or 0
    n_shards = max(
        ceil(total_words / routing.shard_words),
        passages.sparkSession.sparkContext.defaultParallelism,
    )

    # Rounding up to a power of two gives adjacent anchors of similar frequency the same salt, which keeps passages intact.
    n_salts = F.pow(
        2, greatest(F.ceil(log2(col("copies") / routing.crowd)), lit(0))
    ).cast("long")
    shard = pmod(xxhash64("home", pmod(block_hash, n_salts)), lit(n_shards))
    route = struct("first", "last", shard.alias("shard"), (n_salts > 1).alias("spread"))
    routes = settle(
        anchors.join(duplicate_anchors, "anchor")
        .groupBy(*_PASSAGE_KEY)
        .agg(sort_array(collect_set(route)).alias("routes"))
    )
    # Salting can't separate identical rows. Two copies prove a duplicate, and the result applies to all rows with that key.
    passages = limit_duplicates(
        passages, anchors.filter(col("first") == 0).select(*_PASSAGE_KEY), most=2
    )
    routed = map_chunks(
        null_safe_join(passages, routes, _PASSAGE_KEY),
        partial(_route_windows, window=window),
        f"{_PASSAGE_SCHEMA}, shard long, spread boolean, {TEXT} string",
    )
    schema = f"{_PASSAGE_SCHEMA}, end int, repeated boolean, {TEXT} string"
    return settle(
        map_groups(routed, ["shard"], partial(_search_shard, window=window), schema)
    )


def _enumerate_windows(
    starts: np.ndarray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each full window's position in the flat word array, passage index, and offset within the passage."""
    counts = np.maximum(lengths - window + 1, 0)
    positions = concat_ranges(starts, starts + counts)
    passage_indices = np.repeat(np.arange(len(counts)), counts)
    return positions, passage_indices, positions - starts[passage_indices]


def _compute_anchors(chunk: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Return one row per run of windows with the same anchor. ``twice`` flags anchors that recur within the run."""
    words = Words.of(chunk[TEXT])
    hashes = window_hashes(words.hashes(), anchor_words)
    # Pack the position into the low bits, so the sliding minimum also locates the leftmost smallest hash.
    sliding_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        sliding_min[:-step] = np.minimum(sliding_min[:-step], sliding_min[step:])
        width += step

    positions, row_indices, window_offsets = _enumerate_windows(
        words.offsets[:-1], words.counts, window
    )
    anchor_positions = (sliding_min[positions] & _POSITION_MASK).astype(np.int64)
    first, last = runs(
        hashes[anchor_positions], row_indices, window_offsets // _BLOCK_WINDOWS
    )
    return {
        **{name: chunk[name].take(row_indices[first]) for name in _PASSAGE_KEY},
        "first": window_offsets[first],
        "last": window_offsets[last],
        "anchor": hashes[anchor_positions[first]].view(np.int64),
        "twice": anchor_positions[first] != anchor_positions[last],
    }


def _route_windows(chunk: pa.RecordBatch, window: int) -> Columns:
    """Extract the routed windows, merging consecutive windows with the same route into one passage."""
    words, row_indices = Words.of(chunk[TEXT]), _list_parent_indices(chunk["routes"])
    first, last, shard, is_salted = (
        field.to_numpy(zero_copy_only=False)
        for field in chunk["routes"].flatten().flatten()
    )
    skipped = first - lengths_to_offsets(last - first + 1)[:-1]
    run_first, run_last = runs(
        row_indices, skipped, shard, is_salted, first // _BLOCK_WINDOWS
    )
    row_indices, first, last = row_indices[run_first], first[run_first], last[run_last]
    return {
        **{name: chunk[name].take(row_indices) for name in DOC_KEY},
        "start": chunk["start"].to_numpy()[row_indices] + first,
        "shard": shard[run_first],
        "spread": is_salted[run_first],
        TEXT: words.excerpts(
            words.offsets[row_indices] + first,
            words.offsets[row_indices] + last + window,
        ),
    }


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    passages = shard[TEXT].dictionary_encode()
    words = Words.of(passages.dictionary)
    passage_indices = passages.indices.to_numpy()
    vocab, symbols = words.coded
    index = FMIndex(
        symbols, words.offsets, len(vocab), copies=np.bincount(passage_indices)
    )
    # Every passage matches itself in the index, so a duplicate requires two occurrences.
    match_lengths, match_rows = index.matching_statistics(
        symbols, words.offsets, occurrences=2
    )

    positions, row_indices, window_offsets = _enumerate_windows(
        words.offsets[passage_indices], words.counts[passage_indices], window
    )
    is_duplicate = match_lengths[positions] >= window
    should_forward = shard["spread"].to_numpy(zero_copy_only=False)[row_indices]
    salted_duplicates = np.flatnonzero(should_forward & is_duplicate)
    _, first_indices = np.unique(
        index.prefix_classes(match_rows[positions[salted_duplicates]], window),
        return_index=True,
    )
    should_forward[np.delete(salted_duplicates, first_indices)] = False

    duplicate_runs = _find_true_runs(row_indices, is_duplicate)
    forwarded_runs = _find_true_runs(row_indices, should_forward)
    first, last = np.hstack([duplicate_runs, forwarded_runs])
    is_duplicate_run = np.arange(len(first)) < len(duplicate_runs[0])
    start = shard["start"].to_numpy()[row_indices[first]]
    return {
        **{name: shard[name].take(row_indices[first]) for name in DOC_KEY},
        "start": start + window_offsets[first],
        "end": start + window_offsets[last] + window,
        "repeated": is_duplicate_run,
        TEXT: words.excerpts(
            positions[first],
            np.where(is_duplicate_run, positions[first], positions[last] + window),
        ),
    }


def _find_true_runs(
    row_indices: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, last = runs(row_indices, mask)
    return first[mask[first]], last[mask[first]]


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk[TEXT])
    doc_offsets, n_bins = (
        words.offsets[_list_parent_indices(chunk["intervals"])],
        len(words.flat) + 1,
    )
    starts, ends = (
        doc_offsets + field.to_numpy()
        for field in chunk["intervals"].flatten().flatten()
    )
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=n_bins) - np.bincount(ends, minlength=n_bins)
        )[:-1]
        > 0
    )
    n_removed = np.diff(lengths_to_offsets(is_removed)[words.offsets])

    first, last = _find_true_runs(words.owners, is_removed)
    doc_offsets = words.offsets[words.owners[first]]
    removed = pa.StructArray.from_arrays(
        [first - doc_offsets, last + 1 - doc_offsets], ["start", "end"]
    )
    return {
        DOC_ID: chunk[DOC_ID],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": list_array(removed, np.searchsorted(first, words.offsets)),
        TEXT: words.joined(np.flatnonzero(~is_removed), words.counts - n_removed),
    }


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
