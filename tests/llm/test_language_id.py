import zlib
from random import Random

import numpy as np
import pytest

from spotwatt.llm import queries
from spotwatt.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from tests.builders import collect_records
from tests.llm.corpora import (
    documents,
    create_documents_df,
    generate_text,
    read_shared_rows,
    collect_sorted_tuples,
)

# Synthetic languages with disjoint alphabets. The second language uses two scripts.
LANGUAGE_ALPHABETS = (("aa", "aeiklmnt"), ("bb", "oubdgrsz"), ("bb", "оубдгрсз"))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(14)
    rows = [
        (i, generate_text(rng, 60, alphabet), lang)
        for i, (lang, alphabet) in enumerate(LANGUAGE_ALPHABETS * 40)
    ]
    return create_documents_df(
        spark,
        [
            *rows,
            rows[0],
            (None, None, "aa"),
            (500, "123", "cc"),
            (501, "unlabelled", None),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_per_language=30)


def test_identifies_each_script_of_a_language_and_rejects_unknown_languages(
    spark, model
):
    rng = Random(15)
    texts = [
        generate_text(rng, 200_000, LANGUAGE_ALPHABETS[0][1]),
        *(
            generate_text(rng, 60, alphabet).upper()
            for _, alphabet in LANGUAGE_ALPHABETS[1:]
        ),
    ]
    rows = collect_records(
        identify_languages(
            documents(spark, [*texts, "kale", generate_text(rng, 60, "αβγδεζ")]), model
        ),
        "doc_id",
    )
    assert [row["lang_pred"] for row in rows[:4]] == ["aa", "bb", "bb", "aa"]
    assert [row["rejected"] for row in rows] == [False] * 4 + [True]
    assert all(0.7 < row["score"] <= 1 for row in rows[:3]) and rows[4][
        "lang_pred"
    ] in ("aa", "bb")
    assert set(model.languages) == {"aa", "bb"}


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            (None, "kale"),
            (1, "kale"),
            (1, "kale"),
            *enumerate([None, "", " 12, 3!", "😀́"], 2),
        ],
    )
    predictions = collect_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[3:] == [(doc_id, "und", 0) for doc_id in range(2, 6)]
    accepted_df = drop_rejected(docs_df, model)
    assert accepted_df.columns == docs_df.columns and collect_sorted_tuples(
        accepted_df, "doc_id", "score"
    ) == [(None, "extra"), *[(1, "extra")] * 2]


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(labelled.repartition(5), sample_per_language=30)
    assert np.array_equal(refit_model.centroids, model.centroids) and np.array_equal(
        refit_model.idf, model.idf
    )


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = create_documents_df(
        spark, [(1, "same text", "zz"), (2, "same text", "mm")]
    )
    assert (
        collect_sorted_tuples(
            identify_languages(same_text_df, fit_language_model(same_text_df)),
            "lang_pred",
            "score",
        )
        == [("mm", 1)] * 2
    )


def test_empty_model_predicts_undetermined_and_rejects_nothing(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, ["text"]), model), "*"
    ) == [(0, "und", 0, False)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = collect_records(
        queries.document_languages(spark, medium_data), "doc_id"
    )
    pairs = list(zip(read_shared_rows(medium_data), predictions, strict=True))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for _, row in pairs
    )
    assert (
        np.mean(
            [
                document["lang"] == row["lang_pred"]
                for document, row in pairs
                if row["held_out"]
            ]
        )
        >= 0.95
    )
    assert np.mean([row["rejected"] for _, row in pairs]) <= 0.005
