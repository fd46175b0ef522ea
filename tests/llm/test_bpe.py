import hashlib
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spotwatt.llm import bpe, queries
from spotwatt.operators.frames import create_local_dataframe
from tests.builders import collect_records, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
    read_shared_rows,
    collect_sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'.,<1é日’",
    "  ",
    "s",
    "ll",
    "re",
    "A",
    "aaa",
    "<|endoftext|>",
    "|>",
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BytePairCodec(path)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(token_ids) == texts


def test_merge_breaks_ties_by_leftmost_pair_across_tree_sizes(codec, library):
    rng = Random(10)
    texts = [char * size for char in "a=\n0" for size in (*range(1, 70), 1000)]
    texts += [
        "".join(rng.choices("etaoin", k=size)) for size in (*range(1, 70), 100_000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_decode_matches_reference_tokenizer_on_partial_utf8_sequences(
    spark, path, library
):
    rng = Random(11)
    sequences = [[rng.randrange(256) for _ in range(20)] for _ in range(200)] + [
        [],
        [50256, 60_000, 13],
    ]
    rows = [
        {"doc_id": doc_id, "token_ids": token_ids}
        for doc_id, token_ids in enumerate([*sequences, None, [None, -1, 13]])
    ]
    decoded_df = bpe.decode(
        create_local_dataframe(spark, rows, "doc_id long, token_ids array<int>"), path
    )
    expected = [
        library.decode(token_ids, skip_special_tokens=False) for token_ids in sequences
    ]
    assert values(decoded_df, "decoded", "doc_id") == [*expected, "", "."]


def test_round_trips_edge_case_rows(spark, path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(12), 400_000)]),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    decoded_df = bpe.decode(bpe.encode(create_documents_df(spark, rows), path), path)
    assert collect_records(decoded_df, "doc_id") == [
        {"doc_id": doc_id, "decoded": text or ""} for doc_id, text in rows
    ]
    assert bpe.encode(documents(spark, []), path).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(queries.tokenizer_file(queries.WORD_TOKENIZER))


def test_round_trip_query_matches_reference_tokenizer(spark, small_data, library):
    expected = []
    for row in read_shared_rows(small_data):
        token_ids = library.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, token_ids)), library.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert (
        collect_sorted_tuples(queries.bpe_round_trip(spark, small_data), "*")
        == expected
    )
