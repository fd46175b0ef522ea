"""Data skew tests: copies of a heavily duplicated row (same ID and text) must not all land in one group."""

from random import Random

import pytest
from pyspark.sql import functions as F

from spotwatt.llm import batches, near_dedup, substring_dedup
from tests.llm.corpora import create_documents_df, generate_text, collect_sorted_tuples

DUPLICATE_COUNT = 600


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the largest group size in each `map_groups` call, which processes each group in a single task."""

    def spy_map_groups(df, keys, *args):
        sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0)
        return batches.map_groups(df, keys, *args)

    sizes = []
    for module in (near_dedup, substring_dedup):
        monkeypatch.setattr(module, "map_groups", spy_map_groups)
    return sizes


def test_duplicated_row_is_compared_once_with_its_near_duplicate(spark, group_sizes):
    text = generate_text(Random(1), 100)
    other_text = generate_text(Random(2), 100)
    docs_df = create_documents_df(
        spark, [(5, text)] * DUPLICATE_COUNT + [(3, f"{text} more"), (7, other_text)]
    )
    actual = collect_sorted_tuples(
        near_dedup.find_near_duplicates(docs_df), "doc_id", "component_id"
    )
    assert actual == [(3, 3), *[(5, 3)] * DUPLICATE_COUNT, (7, 7)]
    assert max(group_sizes) == 2


def test_duplicated_row_is_routed_to_its_shards_at_most_twice(spark, group_sizes):
    text, null_id_text, other_text = (
        generate_text(Random(seed), 12) for seed in range(3)
    )
    docs_df = create_documents_df(
        spark,
        [(5, text), (None, null_id_text)] * DUPLICATE_COUNT
        + [(3, f"{text} {other_text}")],
    )
    actual = collect_sorted_tuples(
        substring_dedup.remove_duplicate_spans(docs_df, window=10),
        "doc_id",
        "n_removed",
        "text",
    )
    assert actual == [
        *[(None, 12, "")] * DUPLICATE_COUNT,
        (3, 12, other_text),
        *[(5, 12, "")] * DUPLICATE_COUNT,
    ]
    # Capping duplicates at two copies leaves five rows with three windows each.
    assert max(group_sizes) <= 15
