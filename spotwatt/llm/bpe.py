"""Byte-level BPE encoding and decoding, using a segment tree to select each merge.

Each pre-tokenized piece has a tree whose leaves pack an adjacent pair's rank (high bits) and position (low bits), so
the root is the leftmost merge of lowest rank. A merge updates three leaves, and each update propagates to the root in
logarithmic time, so even a megabyte of text without whitespace is encoded in O(n log n).
"""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex, pre_tokenizers

from spotwatt.llm.batches import (
    Columns,
    derive_columns,
    to_flat_bytes,
    from_flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from spotwatt.llm.corpus import WHITESPACE, doc_id, select_texts
from spotwatt.llm.token_memo import Encoded, TokenCache, letter_run_ends

TOKEN_IDS = "token_ids"
DECODED = "decoded"

# The byte-level pre-tokenization pattern. Merges never cross the boundaries of the pieces it produces.
_PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"

_IS_WHITESPACE_BYTE = np.isin(np.arange(256), list(WHITESPACE.encode()))
# The leading UTF-8 bytes of all Unicode whitespace characters.
_MAYBE_WHITESPACE_BYTE = _IS_WHITESPACE_BYTE | np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = (1 << 30) - 1
_NO_MERGE = _NO_RANK << _POSITION_BITS
_NO_TOKEN = (1 << 30) - 1
# Pieces that fit trees with these leaf counts are merged in vectorized batches; the rare longer ones one at a time.
_TREE_WIDTHS = (4, 8, 16, 32, 64)


def encode(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, matching the ``tokenizers`` library without adding special tokens.

    Requires no shuffle. Null and empty texts produce empty lists. Duplicate rows and null ids are passed through.

    Args:
        tokenizer_path: Path to a byte-level BPE file in ``tokenizers`` format. Only the driver needs access to it.
        with_decoded: Also return ``decoded``, the text decoded from the ids, computed in the same pass.
    """
    codec = documents.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def encode_chunk(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        return {
            TOKEN_IDS: ids,
            DECODED: codec.value.decode(ids) if with_decoded else None,
        }

    return derive_columns(
        select_texts(documents),
        encode_chunk,
        f"{TOKEN_IDS} array<int>" + f", {DECODED} string" * with_decoded,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``decoded``.

    Null lists decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_path)
    )
    ids = coalesce(col(TOKEN_IDS), array()).cast("array<long>").alias(TOKEN_IDS)
    df = encoded_df.select(doc_id(), ids)
    return derive_columns(
        df,
        lambda id_lists: {DECODED: codec.value.decode(id_lists)},
        f"{DECODED} string",
        source=TOKEN_IDS,
    )


class BytePairCodec:
    """BPE encoder and decoder for one tokenizer file. Its size depends on the vocabulary, not on the corpus."""

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        symbols = _byte_symbols()
        self._byte_ids = np.array([vocabulary[symbol] for symbol in symbols])
        self._pairs = pd.Index(
            [
                vocabulary[left] << _POSITION_BITS | vocabulary[right]
                for left, right in merges
            ]
        )
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        id_to_bytes = {
            token_id: content.encode() for content, token_id in self._added_ids.items()
        }
        for token in vocabulary.keys() - self._added_ids.keys():
            id_to_bytes[vocabulary[token]] = token.translate(symbol_to_byte).encode(
                "latin-1"
            )
        # Unknown ids map to the extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._splitter = pre_tokenizers.Split(Regex(_PIECE_PATTERN), "isolated")
        self._memo = TokenCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_flat_bytes(texts)
        boundaries = self._safe_cuts(data, offsets)
        ids, id_offsets = self._memo.encode(
            from_flat_bytes(data, boundaries, pa.string()), self._encode_fragments
        )
        return list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = to_flat_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = from_flat_bytes(
            data,
            offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())],
            pa.binary(),
        )
        return [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets guaranteed to be piece boundaries, so the fragments between can be encoded independently."""
        is_boundary = letter_run_ends(data)
        is_boundary[:-2] |= _IS_WHITESPACE_BYTE.take(
            data[:-1]
        ) & ~_MAYBE_WHITESPACE_BYTE.take(data[1:])
        added_spans = self._added_token_spans(data, offsets)
        ends = np.concatenate([offsets, added_spans.ravel()])
        # Whitespace at the end of a text or before an added token is a single piece, regardless of what follows.
        is_boundary[ends - 1] = is_boundary[concat_ranges(*added_spans.T)] = False
        is_boundary[ends] = True
        return np.flatnonzero(is_boundary)

    def _added_token_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._added_ids:
            pattern = re.compile(
                "|".join(
                    map(re.escape, sorted(self._added_ids, key=len, reverse=True))
                ).encode()
            )
            bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
            spans = [
                match.span()
                for start, end in bounds
                for match in pattern.finditer(data.data, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_fragments(self, fragments: pa.Array) -> Encoded:
        added_tokens = pa.array(list(self._added_ids), pa.string())
        single_piece_mask = pc.or_(
            pc.match_substring_regex(fragments, _PLAIN_WORD),
            pc.is_in(fragments, added_tokens),
        )
        flagged_fragments = zip(
            fragments.to_numpy(zero_copy_only=False),
            single_piece_mask.to_numpy(zero_copy_only=False),
            strict=True,
        )
        split = self._splitter.pre_tokenize_str
        piece_lists = pa.array(
            [
                [text] if is_single_piece else [piece for piece, _ in split(text)]
                for text, is_single_piece in flagged_fragments
            ]
        )
        pieces = piece_lists.flatten()

        data, offsets = to_flat_bytes(pieces)
        tokens = self._byte_ids[data]
        self._merge_pieces(tokens, offsets)
        for piece_index in pc.indices_nonzero(
            pc.is_in(pieces, added_tokens)
        ).to_pylist():
            tokens[offsets[piece_index] : offsets[piece_index + 1]] = _NO_TOKEN
            tokens[offsets[piece_index]] = self._added_ids[pieces[piece_index].as_py()]
        keep_mask = tokens != _NO_TOKEN
        return (
            tokens[keep_mask],
            lengths_to_offsets(keep_mask)[offsets[piece_lists.offsets.to_numpy()]],
        )

    def _merge_pieces(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Apply all merges in place. A merged token occupies its first byte's slot; the rest become ``_NO_TOKEN``."""
        starts, ends = offsets[:-1], offsets[1:]
        # Pad each piece with a sentinel slot on both sides so that every token has two neighbours.
        size_buckets = np.searchsorted(_TREE_WIDTHS, ends - starts + 2)
        for bucket, width in enumerate(_TREE_WIDTHS):
            piece_starts = starts[size_buckets == bucket]
            piece_ends = ends[size_buckets == bucket]
            row_starts = np.arange(len(piece_starts)) * width + 1
            source = concat_ranges(piece_starts, piece_ends)
            target = concat_ranges(row_starts, row_starts + piece_ends - piece_starts)
            slots = np.full(len(piece_starts) * width, _NO_TOKEN)
            slots[target] = tokens[source]
            self._merge_side_by_side(slots, width)
            tokens[source] = slots[target]
        for piece_index in np.flatnonzero(size_buckets == len(_TREE_WIDTHS)):
            span = slice(starts[piece_index], ends[piece_index])
            tokens[span] = self._merge_alone(
                [_NO_TOKEN, *tokens[span].tolist(), _NO_TOKEN]
            )[1:-1]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << _POSITION_BITS | right) & _NO_RANK
        return ranks << _POSITION_BITS | slots

    def _merge_side_by_side(self, tokens: np.ndarray, width: int) -> None:
        """Merge a batch of pieces with one tree per ``width`` slots. Each iteration applies every tree's next merge."""
        slots = np.arange(len(tokens))
        prev_slot, next_slot = slots - 1, slots + 1
        trees = np.empty((len(tokens) // width, 2 * width), np.int64)
        trees[:, width:] = self._leaves(tokens, np.roll(tokens, -1), slots).reshape(
            -1, width
        )
        levels = width.bit_length() - 1
        for size in (1 << level for level in reversed(range(levels))):
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])

        nodes = trees.ravel()
        tree_offsets = np.arange(len(trees)) * 2 * width
        while len(tree_offsets := tree_offsets[nodes[tree_offsets + 1] < _NO_MERGE]):
            roots = nodes[tree_offsets + 1]
            left = roots & _POSITION_MASK
            right = next_slot[left]
            tokens[left], tokens[right] = (
                self._merged_ids[roots >> _POSITION_BITS],
                _NO_TOKEN,
            )
            next_slot[left] = next_slot[right]
            prev_slot[next_slot[left]] = left

            changed_slots = np.concatenate([prev_slot[left], left, right])
            base = np.tile(tree_offsets, 3)
            node = width | changed_slots & (width - 1)
            nodes[base + node] = self._leaves(
                tokens[changed_slots], tokens[next_slot[changed_slots]], changed_slots
            )
            for _ in range(levels):
                child, node = base + node, node >> 1
                nodes[base + node] = np.minimum(nodes[child], nodes[child ^ 1])

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        def pack_leaf(slot: int) -> int:
            pair = tokens[slot] << _POSITION_BITS | tokens[next_slot[slot]]
            return self._ranks.get(pair, _NO_RANK) << _POSITION_BITS | slot

        width = len(tokens) - 1
        prev_slot = list(range(-1, width))
        next_slot = list(range(1, width + 2))
        tree = [_NO_MERGE] * width + [pack_leaf(slot) for slot in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_MERGE:
            left = tree[1] & _POSITION_MASK
            right = next_slot[left]
            tokens[left], tokens[right] = (
                int(self._merged_ids[tree[1] >> _POSITION_BITS]),
                _NO_TOKEN,
            )
            next_slot[left] = next_slot[right]
            prev_slot[next_slot[left]] = left
            for slot in (prev_slot[left], left, right):
                node, value = width + slot, pack_leaf(slot)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return tokens


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next unused code point above 255."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout."
        )
