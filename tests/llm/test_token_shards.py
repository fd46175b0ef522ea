import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spotwatt.llm import queries
from spotwatt.llm.batches import to_flat_bytes
from spotwatt.llm.text_encoder import WordEncoder, load_encoder
from spotwatt.llm.token_file import TokenFileReader
from spotwatt.llm.token_memo import TokenCache
from spotwatt.llm.token_shards import read_token_shards, write_token_shards
from tests.builders import collect_records, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
    read_shared_rows,
    collect_sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\x85\xa0'.,<=1éÉßİΣ日J",
    "\u030c",
    "\u0338",
    "S",
    "ll",
    "Re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def encode_with_reference_tokenizer(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def stored(spark, shard_dir):
    rows = collect_records(read_token_shards(spark, str(shard_dir)), "start")
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows),
    ][:-1]
    return [
        (row["doc_id"], np.frombuffer(row["packed_ids"], "<u4").tolist())
        for row in rows
    ]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        (queries.WORD_TOKENIZER, {"end_id": 2}),
        (
            queries.BYTE_TOKENIZER,
            {"end_id": 2**32 - 1, "plane_bits": 1, "block_ids": 1001},
        ),
    ],
)
def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, name, options):
    rng = Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        "a ́b ΑΣ Σ",
        *(generate_text(rng, 30) for _ in range(50)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    corpus_df = create_documents_df(spark, rng.sample(rows, len(rows)))
    write_token_shards(
        corpus_df, str(tmp_path), queries.tokenizer_file(name), **options
    )
    expected = encode_with_reference_tokenizer(
        name, [text for _, text in rows], options["end_id"]
    )
    assert stored(spark, tmp_path) == [
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected, strict=True)
    ]


def test_file_rollover_random_access_and_corruption_detection(spark, tmp_path):
    texts = [generate_text(Random(seed), 100) + " " * 1_100_000 for seed in range(4)]
    corpus_df = documents(spark, texts)
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        manifest_df = write_token_shards(
            corpus_df, str(tmp_path), tokenizer_path, 2, block_ids=64, file_ids=1
        )
    expected = encode_with_reference_tokenizer(queries.WORD_TOKENIZER, texts, 2)
    assert stored(spark, tmp_path) == list(enumerate(expected))

    first_entry, _ = collect_records(manifest_df, "file_no")
    content = (tmp_path / first_entry["file"]).read_bytes()
    ids = expected[0] + expected[1]
    reader = TokenFileReader(pa.BufferReader(content))
    for start, end in [(0, 0), (63, 65), (64, 128), (100, len(ids))]:
        assert reader.read(start, end).tolist() == ids[start:end]

    corrupted_reader = TokenFileReader(
        pa.BufferReader(content[:20] + bytes([content[20] ^ 1]) + content[21:])
    )
    assert corrupted_reader.read(64, 70).tolist() == ids[64:70]
    with pytest.raises(zstandard.ZstdError):
        corrupted_reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))


def test_word_encoder_matches_full_text_tokenization():
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    encoder = load_encoder(tokenizer_path)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert isinstance(encoder, WordEncoder)

    @trials(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_token_cache_is_bounded_and_returns_correct_ids(monkeypatch):
    def encode_as_bytes(fragments):
        cache_misses.extend(fragments.to_pylist())
        return to_flat_bytes(fragments)

    monkeypatch.setattr("spotwatt.llm.token_memo._MOST_FRAGMENTS", 7)
    cache = TokenCache()
    cache_misses = []
    longest_key = "x" * 23
    for fragments in (
        ["a", longest_key, "a", ""],
        ["a\0", longest_key, longest_key + "y"],
        [longest_key + "z", "d", "e"],
        ["a", "e"],
    ):
        ids, offsets = cache.encode(pa.array(fragments), encode_as_bytes)
        assert [
            bytes(chunk.tolist()).decode() for chunk in np.split(ids, offsets[1:-1])
        ] == fragments
    assert cache_misses == [
        "a",
        longest_key,
        "a\0",
        longest_key + "y",
        longest_key + "z",
        "d",
        "e",
        "e",
    ]


def test_handles_empty_input_and_raises_on_missing_or_existing_output(spark, tmp_path):
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    with pytest.raises(FileNotFoundError):
        read_token_shards(spark, str(tmp_path))
    assert write_token_shards(
        documents(spark, []), str(tmp_path), tokenizer_path, 2
    ).isEmpty()
    assert stored(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ["a"]), str(tmp_path), tokenizer_path, 2)


def test_query_matches_reference_tokenizer(spark, small_data):
    rows = read_shared_rows(small_data)
    ids_per_doc = encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER, [row["text"] for row in rows], 2
    )
    expected = [
        (row["doc_id"], end - len(ids), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, end in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc)), strict=True
        )
    ]
    assert (
        collect_sorted_tuples(
            queries.stored_token_ids(spark, small_data),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
