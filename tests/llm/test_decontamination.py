from random import Random

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from spotwatt.llm import cgk, queries
from spotwatt.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from spotwatt.operators.frames import create_local_dataframe
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_documents_df,
    generate_words,
    generate_text,
    read_shared_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def create_benchmark_df(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id long, text string")
    )


def compute_edit_distances(pattern, text, free_start):
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=12),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    distance, start, end = cgk.find_best_match(pattern, text, len(pattern))
    assert distance == min(compute_edit_distances(pattern, text, free_start=True))
    assert (
        distance
        == compute_edit_distances(pattern, text[start:end], free_start=False)[-1]
    )
    assert cgk.find_best_match(pattern, text, distance - 1) is None


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_find_leaks_meets_recall_target_at_edit_limit_with_exact_distances(
    spark, block_bytes
):
    rng = Random(3)
    items = [
        generate_words(rng, size)
        for size in (5, 7, 10, 15, 24, 40, 64, 65, 150)
        for _ in range(3)
    ]
    injected = [
        (item_id, extra_edits)
        for item_id in range(len(items))
        for extra_edits in [0] * 12 + [1, 3]
    ]
    texts = [
        generate_words(rng, rng.choice([0, 30]))
        + apply_random_edits(
            rng, items[item_id], len(items[item_id]) // 5 + extra_edits
        )
        + generate_words(rng, rng.choice([0, 30]))
        for item_id, extra_edits in injected
    ]
    best_matches = [
        (
            i,
            item_id,
            min(compute_edit_distances(items[item_id], texts[i], free_start=True)),
        )
        for i, (item_id, _) in enumerate(injected)
    ]
    expected = {
        (i, item_id, distance)
        for i, item_id, distance in best_matches
        if distance <= len(items[item_id]) // 5
    }

    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(
        documents(spark, map(" ".join, texts)),
        benchmark_df,
        MatchConfig(block_bytes=block_bytes),
    )
    actual = set(collect_sorted_tuples(leaks_df, "doc_id", "item_id", "edit_distance"))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    rng = Random(4)
    item = "Où est la gare, s'il vous plaît? Voie 12."
    other_item = generate_text(rng, 20)
    reformatted_item = "OÙ | EST | LA | GARE*** S’IL\nVOUS PLAÎT!! VOIE 12"
    other_words = other_item.split()
    rows = [
        (None, item),
        (1, f"{generate_text(rng, 100_000)} {reformatted_item} {item} {other_item}"),
    ]
    rows += [(2, other_item), (2, other_item), (2, "clean")]
    rows += [
        (3, " ".join(other_words[:10])),
        (4, " ".join(other_words[10:])),
        (5, "too short"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    corpus_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (7, item),
            (7, item),
            (None, other_item),
            (8, None),
            (9, ""),
            (10, "too short"),
        ],
    )

    assert collect_sorted_tuples(
        find_leaks(corpus_df, benchmark_df), "doc_id", "item_id", "start", "end"
    ) == [
        (None, 7, 0, 10),
        (1, None, 100_020, 100_040),
        (1, 7, 100_000, 100_010),
        *[(2, None, 0, 20)] * 2,
    ]
    flags = collect_sorted_tuples(
        flag_contaminated(corpus_df, benchmark_df), "doc_id", "contaminated"
    )
    assert len(flags) == len(rows) and [
        doc_id for doc_id, flagged in flags if flagged
    ] == [None, 1, 2, 2]
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert (
        clean_df.columns == corpus_df.columns
        and collect_sorted_tuples(clean_df, "doc_id", "text") == rows[4:]
    )

    assert drop_contaminated(corpus_df, benchmark_df.limit(0)).count() == len(rows)
    assert flag_contaminated(corpus_df.limit(0), benchmark_df).isEmpty()


def test_query_flags_match_brute_force(spark, medium_data):
    def normalize_text(row):
        return " ".join(regex.findall(r"[\p{L}\p{N}]+", row["text"].lower()))

    def has_fuzzy_match(text, item):
        pattern, words = item.split(), text.split()
        max_edits = len(pattern) // 5
        return (
            len(set(pattern) - set(words)) <= max_edits
            and min(compute_edit_distances(pattern, words, free_start=True))
            <= max_edits
        )

    items = [normalize_text(row) for row in read_shared_rows(medium_data, "benchmark")]
    expected = [
        any(has_fuzzy_match(text, item) for item in items)
        for text in map(normalize_text, read_shared_rows(medium_data))
    ]
    assert any(expected)
    assert (
        values(queries.benchmark_leaks(spark, medium_data), "contaminated", "doc_id")
        == expected
    )
