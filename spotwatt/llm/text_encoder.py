"""Batch text encoding with the ``tokenizers`` library, caching token ids per word where that is safe."""

import json
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from spotwatt.llm.batches import (
    Words,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from spotwatt.llm.token_memo import Encoded, TokenCache, letter_run_ends

# The standard lowercasing BPE pipeline with an end-of-word suffix. It drops whitespace and never merges across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"
# Matches words that the pipeline above neither modifies nor splits.
_PLAIN_WORD = r"\A[a-zß-öø-ÿ]+\z"
_WORDS_PER_CALL = 512


def load_encoder(tokenizer_path: str) -> "TextEncoder":
    """Load the fastest encoder that matches the library's ids exactly, without special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    can_cache_words = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and not config["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not any(token["normalized"] for token in config["added_tokens"])
    )
    return WordEncoder(tokenizer) if can_cache_words else TextEncoder(tokenizer)


class TextEncoder:
    """Encodes whole texts with any tokenizer. It is only as large as the vocabulary, so it can be broadcast."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Encoded:
        ids_per_text = [
            _encode_text(self._tokenizer, text) for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            np.array([len(ids) for ids in ids_per_text])
        )


class WordEncoder(TextEncoder):
    """Encoder for tokenizers that process each word independently. Each worker caches token ids per word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._memo = TokenCache()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(_WORD_END)
            ]
        ] = True
        self._merging_only = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merging_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )

    def encode(self, texts: pa.Array) -> Encoded:
        words = Words.of(texts)
        data, offsets = to_flat_bytes(words.flat)
        is_boundary = np.zeros(len(data) + 1, bool)
        lowercased = data.tobytes().lower()
        # Lowercase and split "Word," into "word" and "," to raise the cache hit rate. Added tokens must stay intact.
        if not any(token.encode().lower() in lowercased for token in self._added):
            may_precede_accent = np.roll(data, -1) > 0xC3
            data, is_boundary = np.where(
                may_precede_accent, data, np.frombuffer(lowercased, np.uint8)
            ), letter_run_ends(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = self._memo.encode(
            from_flat_bytes(data, boundaries, pa.string()), self._encode_fragments
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets[words.offsets])]

    def _encode_fragments(self, fragments: pa.Array) -> Encoded:
        is_plain = pc.match_substring_regex(fragments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        strings = fragments.to_numpy(zero_copy_only=False)
        encoded_batches = [
            *map(self._encode_any, batched(strings[~is_plain], _WORDS_PER_CALL)),
            *map(self._encode_plain, batched(strings[is_plain], _WORDS_PER_CALL)),
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_batches, strict=True))
        offsets = lengths_to_offsets(lengths)
        inverse_order = np.argsort(np.argsort(is_plain, kind="stable"))
        return ids[
            concat_ranges(offsets[inverse_order], offsets[inverse_order + 1])
        ], lengths_to_offsets(lengths[inverse_order])

    def _encode_plain(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = _encode_text(self._merging_only, " ".join(words))
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _encode_any(self, fragments: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(fragments)
        )
        return np.array(encoding.ids, np.int32), lengths


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )
