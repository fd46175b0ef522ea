from itertools import combinations
from random import Random

import numpy as np
import pytest

from spotwatt.llm import queries, queries_sql
from spotwatt.llm.components import connected_components
from spotwatt.llm.minhash import SimilarityConfig
from spotwatt.llm.near_dedup import find_near_duplicates
from spotwatt.operators.frames import create_local_dataframe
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


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_dedup(texts, threshold_pct):
    tokenized_docs = [split_words(text, lower=True) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_docs
    ]
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in find_connected_components(range(len(texts)), edges).items()
    ]


@pytest.mark.parametrize(("percent", "cell_documents"), [(85, 6), (70, 24)])
def test_groups_match_brute_force_with_small_cell_sizes(spark, percent, cell_documents):
    rng = Random(percent)
    base_words = generate_words(rng, 120)
    boilerplate = generate_text(rng, 60)
    sliding_words = generate_words(rng, 400)
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(0, 6)))
        for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(2, 25))}" for _ in range(60)
    ]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 300, 7)
    ]
    texts += [" ".join(sliding_words[:size][::-1]) for size in (104, 89, 24, 20)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\n B ",
        "a b c",
        "É b",
        "é b",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent), cell_documents
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, percent)


def test_handles_threshold_boundary_null_and_duplicate_ids_and_long_texts(spark):
    rng = Random(5)
    long_doc = generate_words(rng, 150_000)
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    texts = [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (None, "same"),
        (7, "same"),
        (7, "same"),
        (8, "same"),
        (8, "b"),
        (9, "b"),
    ]
    rows += [(4, None), (5, "")]
    assert collect_sorted_tuples(
        find_near_duplicates(create_documents_df(spark, rows)),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        *[(None, None, True), (0, 0, True), (1, 0, False), (2, 2, True), (3, 2, False)],
        *[(4, 4, True), (4, 4, True), (5, 5, True), (5, 5, True)],
        *[(7, 7, True), (7, 7, True), (8, 7, False), (8, 7, False), (9, 7, False)],
    ]


def test_verification_respects_miss_probability_and_prunes_dissimilar_pairs():
    config = SimilarityConfig(80, miss_probability=0.01)
    rng = np.random.default_rng(6)

    def estimate_pass_rate(num_shared):
        num_passed = 0
        for _ in range(500):
            hashes = rng.integers(0, 2**64, 100, np.uint64)
            signatures = config.signatures(
                [hashes[: 50 + num_shared // 2], hashes[50 - num_shared // 2 :]]
            )
            num_passed += len(config.survivors(signatures, 0, np.array([1])))
        return num_passed / 500

    assert estimate_pass_rate(80) >= 0.99
    assert estimate_pass_rate(50) <= 0.01


def test_connected_components_on_long_path_and_random_edges(spark):
    rng = Random(7)
    path = rng.sample(range(1000, 1060), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *(rng.sample(range(200), 2) for _ in range(120)),
    ]
    edges_df = create_local_dataframe(
        spark,
        [{"node": max(edge), "root": min(edge)} for edge in edges],
        "node long, root long",
    )
    labels = find_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    expected = [(node, root) for node, root in labels.items() if node != root]
    assert (
        collect_sorted_tuples(connected_components(edges_df), "node", "root")
        == expected
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_data),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        medium_data,
    )
