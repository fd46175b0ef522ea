import re
import shutil

import pyarrow.parquet as pq
import pytest

from spotwatt.llm import queries, queries_sql
from spotwatt.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.builders import list_parquet_files
from tests.comparison import assert_matches_sql
from tests.llm.corpora import documents, create_documents_df, collect_sorted_tuples
from tests.test_plans import get_executed_plan

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex.open(spark, f"{tmp_path}/it's an index")


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, index):
    long_text = "word " * 500_000
    texts = [
        "ab",
        "a\tb",
        "a b",
        "a\xa0b",
        "AB",
        None,
        "",
        "\v\f\r\n",
        long_text,
        long_text + "\n",
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, texts), index), *DEDUP_COLUMNS
    ) == [
        *[
            (0, 1, 3, False),
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ],
        *[
            (5, 7, 3, False),
            (6, 7, 3, False),
            (7, 7, 3, True),
            (8, 9, 2, False),
            (9, 9, 2, True),
        ],
    ]


def test_index_persists_across_loads_and_reruns_are_idempotent(spark, index):
    find_exact_duplicates(documents(spark, [f"text {i}" for i in range(200)]), index)
    initial_files = list_parquet_files(index.folder)
    incremental_df = create_documents_df(
        spark, [(500, "text   7"), (501, "new"), (502, "n e w")]
    )
    for _ in range(2):
        reopened_index = DigestIndex.open(spark, index.folder, expected_texts=10**9)
        assert reopened_index.buckets == index.buckets
        actual = collect_sorted_tuples(
            find_exact_duplicates(incremental_df, reopened_index), *DEDUP_COLUMNS
        )
        assert actual == [(500, 7, 1, False), (501, 502, 2, False), (502, 502, 2, True)]

    assert initial_files < list_parquet_files(index.folder)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in list_parquet_files(index.folder)
    ]
    assert sum(map(len, digests_per_file)) == 201 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_task_output_from_aborted_load_is_not_committed(spark, index):
    index.admit(compute_digests(documents(spark, ["a"])))
    (file,) = list_parquet_files(index.folder)
    stale_task_dir = file.parent / "_temporary/0/task_202301010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    shutil.copy(file, stale_task_dir / f"part-9{file.name[6:]}")
    assert find_exact_duplicates(documents(spark, ["a", "b"]), index).count() == 2


def test_digest_lookup_uses_native_sort_merge_join_without_shuffling_index(
    spark, index
):
    digests_df = compute_digests(documents(spark, ["a", "b"]))
    index.admit(digests_df)
    with index.as_table() as table:
        plan = get_executed_plan(index.unseen(digests_df, table))
    assert re.search("SortMergeJoin.*LeftAnti", plan) and not re.search(
        "Python|Arrow|Pandas", plan
    )
    index_subplan = plan[plan.rindex("\n   +- Sort") :]
    assert "Bucketed: true" in index_subplan and "Exchange" not in index_subplan


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark, index):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a", "fr"),
            (1, "a", "en"),
            (1, "b"),
            (None, "b"),
            (None, "c"),
            (None, "c"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df, index)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "lang") == [
        (None, "c", None),
        (1, "a", "en"),
        (1, "b", None),
    ]


def test_empty_input_returns_empty_result(spark, index):
    assert find_exact_duplicates(documents(spark, []), index).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, medium_data),
        queries_sql.EXACT_DUPLICATE_GROUPS,
        medium_data,
    )
