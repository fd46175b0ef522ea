"""Secret scanning tests. All keys, tokens and passwords in this file are fake."""

import hashlib
import re
import string
from random import Random

import pytest
from pyspark.sql.functions import lit

from spotwatt.llm import queries
from spotwatt.llm.secret_scan import (
    RandomnessModel,
    generate_labelled_samples,
    scan_secrets,
)
from spotwatt.operators.frames import create_local_dataframe
from tests.builders import collect_records, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    read_shared_rows,
)
from tests.test_plans import get_executed_plan

SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
NON_SECRET_TEXTS = (
    *(
        "getElementsByTagName",
        "AbstractSingletonProxyFactoryBean",
        "MAX_RETRIES_BEFORE_FAILURE",
    ),
    *(
        "usr/local/share/applications",
        "x-forwarded-for-header",
        "4111111111111111",
        "2023-06-15-release-notes",
    ),
    *(
        "MERCHANTABILITY_AND_FITNESS",
        "convert_utf8_to_latin1",
        "internationalization",
        "-" * 40,
        "=" * 72,
    ),
)


def find_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def model(spark, small_data):
    return RandomnessModel.train(
        generate_labelled_samples(queries.read_corpus_table(spark, small_data))
    )


def test_rules_match_reference_regexes(spark, model):
    rng = Random(1)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "ABCDEFGH",
        "0123abcd",
        *"=: \"'x😀\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "a" * 23,
        "😀" + "a" * 24,
    ]
    texts.append("é secret: hunter2, token=x " * 20_000 + "f" * 300_000)
    for text, spans in zip(
        texts,
        values(scan_secrets(documents(spark, texts), model), "spans", "doc_id"),
        strict=True,
    ):
        assert [
            span for span in spans if span["kind"] != "random"
        ] == find_secret_spans(text)


def test_model_detects_unseen_keys_and_ignores_identifiers(spark, model):
    rng = Random(2)
    alphabets = (
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    corpus_df = documents(
        spark, [f"é ({text})." for text in (*keys, *NON_SECRET_TEXTS)]
    )
    spans_per_doc = values(scan_secrets(corpus_df, model), "spans", "doc_id")
    assert sum(
        {"kind": "random", "start": 3, "end": 35} in spans
        for spans in spans_per_doc[: len(keys)]
    ) >= 0.98 * len(keys)
    assert [
        text
        for text, spans in zip(
            NON_SECRET_TEXTS, spans_per_doc[len(keys) :], strict=True
        )
        if spans
    ] == []


def test_model_learns_from_custom_labels(spark):
    rows = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("abab", None),
        ("", False),
        ("é?", False),
    ] * 20
    samples_df = spark.createDataFrame(rows, "sample string, is_random boolean")
    score_fn = RandomnessModel.train(samples_df, max_samples=1000).evidence
    alternating_score, grouped_score = (
        spark.range(1).select(score_fn(lit("ababab")), score_fn(lit("aaabbb"))).first()
    )
    assert alternating_score > 0 > grouped_score
    assert set(RandomnessModel.train(samples_df.limit(0)).log_ratios) == {0}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, model):
    docs_df = create_documents_df(
        spark, [(None, "token=abcdef"), (1, "token=abcdef"), (1, "token=abcdef")]
    )
    assert (
        values(scan_secrets(docs_df, model), "spans", "doc_id")
        == [find_secret_spans("token=abcdef")] * 3
    )
    empty_df = create_local_dataframe(spark, [], "doc_id long, text string")
    assert scan_secrets(
        empty_df,
        RandomnessModel.train(generate_labelled_samples(empty_df, per_source=100)),
    ).isEmpty()


def test_query_returns_expected_digests_without_udfs_or_shuffles(spark, medium_data):
    result_df = queries.secret_spans(spark, medium_data)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    for document, row in zip(
        read_shared_rows(medium_data), collect_records(result_df, "doc_id"), strict=True
    ):
        expected = [
            "{kind}:{start}:{end}".format(**span)
            for span in find_secret_spans(document["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind, *_ in SECRET_RULES
        )
        assert set(expected) <= set(row["spans"].split(","))
