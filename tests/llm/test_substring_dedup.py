from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotwatt.llm import queries, queries_sql
from spotwatt.llm.batches import lengths_to_offsets
from spotwatt.llm.fm_index import FMIndex
from spotwatt.llm.substring_dedup import RoutingConfig, remove_duplicate_spans
from tests.builders import collect_records
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    generate_words,
    generate_text,
    collect_sorted_tuples,
    split_words,
)

PASSAGES = st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=5)


def flatten_with_offsets(passages):
    return np.array(sum(passages, []), np.int64), lengths_to_offsets(
        np.array([len(passage) for passage in passages])
    )


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), words, ngrams in zip(
        rows, tokenized_docs, ngrams_per_doc, strict=True
    ):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append(
            (doc_id, len(words), len(removed_positions), deduped_text.decode())
        )
    return expected


@settings(deadline=None)
@given(PASSAGES, PASSAGES, st.integers(1, 3))
def test_matching_statistics_agree_with_brute_force(
    indexed_passages, query_passages, min_occurrences
):
    copies = np.arange(len(indexed_passages)) % 2 + 1
    corpus = [
        passage
        for passage, count in zip(indexed_passages, copies, strict=True)
        for _ in range(count)
    ]
    counts = Counter(
        tuple(passage[i:j])
        for passage in corpus
        for i in range(len(passage))
        for j in range(i + 1, len(passage) + 1)
    )
    expected = [
        sum(
            counts[tuple(passage[i:j])] >= min_occurrences
            for j in range(i + 1, len(passage) + 1)
        )
        for passage in indexed_passages + query_passages
        for i in range(len(passage))
    ]
    index = FMIndex(*flatten_with_offsets(indexed_passages), alphabet=4, copies=copies)
    assert (
        index.matching_statistics(
            *flatten_with_offsets(indexed_passages + query_passages), min_occurrences
        )[0].tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("window", "routing"),
    [(35, RoutingConfig()), (12, RoutingConfig(2, crowd=4, shard_words=3000))],
)
def test_removes_exactly_the_duplicate_windows_regardless_of_routing(
    spark, window, routing
):
    rng = Random(window)
    base_words = generate_words(rng, 150)
    boilerplate = generate_text(rng, window - 2)
    long_doc = generate_words(rng, 20_000)
    texts = [" ".join(apply_random_edits(rng, base_words, 4)) for _ in range(20)]
    texts += [
        f"{generate_text(rng, 9)} {rng.randrange(15)}\n{boilerplate}\t{rng.randrange(15)} end"
        for _ in range(200)
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(10)]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[490 : 490 + window]),
        " ".join(long_doc[2000 : 1999 + window]),
    ]
    texts += [" ".join(long_doc[5000:7000]).upper(), " ".join(long_doc[9000:11_000])]
    texts += ["x " * window, "y " * (window + 1), "p q " * 900]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    deduped_df = remove_duplicate_spans(
        create_documents_df(spark, rows), window, routing
    )
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_substring_dedup(rows, window)


def test_reports_removed_spans_with_duplicate_rows_and_null_or_shared_ids(spark):
    rows = [
        (None, "a b c d"),
        (None, "e f g h i"),
        (1, "k l m"),
        (1, "k l m"),
        (1, "n a b c o p f g h i"),
    ]
    deduped_df = remove_duplicate_spans(create_documents_df(spark, rows), 3)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_substring_dedup(rows, 3)
    assert collect_records(deduped_df, "n_words")[-1]["removed"] == [
        {"start": 1, "end": 4},
        {"start": 6, "end": 10},
    ]


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        remove_duplicate_spans(documents(spark, [None])), "*"
    ) == [(0, 0, 0, [], "")]


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_data),
        queries_sql.REPEATED_PASSAGES,
        medium_data,
    )
