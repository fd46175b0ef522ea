from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spotwatt.llm import queries
from spotwatt.scratch import materialize
from tests.builders import collect_records
from tests.llm.corpora import (
    documents,
    create_documents_df,
    generate_text,
    collect_sorted_tuples,
)

LETTERS = "aeiklmnt"
BENCHMARK_QUESTION = generate_text(Random(0), 30, LETTERS)
EXTRA_COLUMN_EXPRS = (
    "timestamp_micros(123456789) AS seen_at",
    "map('a', array(1.5, NULL)) AS tags",
    "X'00FF' AS raw",
)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [BENCHMARK_QUESTION, None]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, data_dir):
    rng = Random(16)
    clean_rows = [
        (doc_id, generate_text(rng, 200, LETTERS), "aa") for doc_id in range(20)
    ]
    clean_rows += [
        (20, generate_text(rng, 100_000, LETTERS), None),
        (None, generate_text(rng, 50, LETTERS), "aa"),
    ]
    dropped_by_stage = [
        [
            (30, None, "aa"),
            (31, "", None),
            (32, generate_text(rng, 200, "αβγδεζ"), None),
        ],
        [(40, clean_rows[0][1].replace(" ", "\n"), "aa"), clean_rows[1]],
        [
            (50, clean_rows[2][1] + " one more", "aa"),
            (51, clean_rows[2][1].upper(), None),
        ],
        [(60, f"{generate_text(rng, 100, LETTERS)} {BENCHMARK_QUESTION}", "aa")],
    ]
    docs = create_documents_df(
        spark, clean_rows + sum(dropped_by_stage, [])
    ).selectExpr("*", *EXTRA_COLUMN_EXPRS)
    input_columns = docs.columns
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = materialize(stage(spark, docs, data_dir))
        expected = create_documents_df(
            spark, clean_rows + sum(dropped_by_stage[stage_number:], [])
        ).selectExpr("*", *EXTRA_COLUMN_EXPRS)
        assert docs.columns == input_columns
        assert collect_sorted_tuples(docs, "*") == collect_sorted_tuples(expected, "*")

    reference_tokenizer = Tokenizer.from_file(
        queries.tokenizer_file(queries.BYTE_TOKENIZER)
    )
    encoded_rows = collect_records(
        corpus_pipeline.encode_tokens(spark, docs, data_dir), "doc_id"
    )
    assert [row["token_ids"] for row in encoded_rows] == [
        reference_tokenizer.encode(text).ids for _, text, _ in clean_rows
    ]


def test_drops_near_duplicates_from_uncleaned_input(spark, data_dir):
    docs = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (4, ""), (None, "a b")]
    )
    assert collect_sorted_tuples(
        corpus_pipeline.drop_near_copies(spark, docs, data_dir), "doc_id"
    ) == [(None,), (1,), (3,), (4,)]


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
