from random import Random

import pytest

from spotwatt.llm import bpe, queries, substring_dedup
from spotwatt.session import temporarily_enabled
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: bpe.encode(
            docs, queries.tokenizer_file(queries.BYTE_TOKENIZER), with_decoded=True
        ),
        lambda docs: substring_dedup.remove_duplicate_spans(docs, window=10),
    ],
    ids=["row by row", "by groups"],
)
def test_results_are_unchanged_with_arrow_large_var_types(spark, operator):
    docs = documents(spark, [*EDGE_CASE_TEXTS, *[generate_text(Random(3), 30)] * 2])
    expected = collect_sorted_tuples(operator(docs), "*")
    with temporarily_enabled(spark, "spark.sql.execution.arrow.useLargeVarTypes"):
        assert collect_sorted_tuples(operator(docs), "*") == expected
