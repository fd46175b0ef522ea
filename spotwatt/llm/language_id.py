"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as a unit TF-IDF vector over the hashed 1- to 3-byte n-grams of its lower-cased words.
Spherical k-means fits several centroids per language to cover different scripts or styles. The centroid with the
highest cosine similarity determines the language, and the text is rejected if that similarity is below a threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, size

from spotwatt.llm.batches import (
    Columns,
    iter_chunks,
    derive_columns,
    to_flat_bytes,
    normalize_texts,
    map_batches,
    map_groups,
    lengths_to_offsets,
)
from spotwatt.llm.corpus import (
    DOC_ID,
    TEXT,
    doc_id,
    draw,
    select_texts,
    row_struct,
    text_or_empty,
)
from spotwatt.operators.ordering import top_n_per_key

LANG = "lang"
UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# Limits the broadcast size: 1,024 centroids take 128 MB.
_MAX_CENTROIDS = 1024
_K_MEANS_ITERATIONS = 10
# A text with n distinct n-grams has about sqrt(n / (n + _HALF_COVERAGE)) times the cosine similarity of a long text
# in the same language.
_HALF_COVERAGE = 200
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

MIN_SIMILARITY = 0.2

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier with IDF weights and one ``centroids`` column per entry in ``languages``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]

    def predict(self, texts: pa.Array, min_similarity: float) -> Columns:
        labels, scores, rejected = [], [], []
        for features, weights in _tfidf_vectors(texts, self.idf):
            if len(features) and self.languages:
                similarities = weights @ self.centroids[features]
                label = self.languages[similarities.argmax()]
                score = min(round(float(similarities.max()), 6), 1.0)
                is_rejected = (
                    score
                    < min_similarity
                    * (len(features) / (len(features) + _HALF_COVERAGE)) ** 0.5
                )
            else:
                label = UNDETERMINED
                score = 0.0
                is_rejected = not len(features)
            labels.append(label)
            scores.append(score)
            rejected.append(is_rejected)
        return {"lang_pred": labels, "score": scores, "rejected": rejected}


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Fit a language classifier on the rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. Each language's centroids are fitted in a single task on
    at most ``sample_per_language`` documents. If there are no usable rows, the model has no languages.
    """
    train_df = labelled_df.select(
        doc_id(), text_or_empty(), col(LANG).cast("string")
    ).dropna(subset=[LANG])
    most_languages = _MAX_CENTROIDS // centroids_per_language
    doc_counts = dict(
        train_df.groupBy(LANG).count().limit(most_languages + 1).collect()
    )
    if len(doc_counts) > most_languages:
        raise ValueError(
            f"A model holds {_MAX_CENTROIDS} centroids, so at most {most_languages} languages."
        )
    idf = (
        np.log((1 + sum(doc_counts.values())) / (1 + _document_frequencies(train_df)))
        + 1
    ).astype(np.float32)

    def vectorize(texts: pa.Array) -> Columns:
        return dict(
            zip(
                ("features", "weights"),
                zip(*_tfidf_vectors(texts, idf), strict=True),
                strict=True,
            )
        )

    def fit_centroids(sample: pa.RecordBatch) -> Columns:
        centroids = _spherical_k_means(sample.sort_by("place"), centroids_per_language)
        return {
            LANG: sample[LANG][: len(centroids)],
            "number": np.arange(len(centroids)),
            "centroid": list(centroids),
        }

    sample_fraction = lit(0.0)
    if doc_counts:
        fractions = [
            lit(value)
            for lang, n in doc_counts.items()
            for value in (lang, 2 * sample_per_language / n)
        ]
        sample_fraction = create_map(*fractions)[col(LANG)]
    candidates = train_df.select(LANG, TEXT, draw(DOC_ID, TEXT).alias("lot")).filter(
        col("lot") < sample_fraction
    )
    vectors = derive_columns(
        candidates, vectorize, "features array<long>, weights array<float>"
    ).filter(size("features") > 0)
    sample = top_n_per_key(vectors, [LANG], ["lot"], sample_per_language, "place")
    fitted = map_groups(
        sample,
        [LANG],
        fit_centroids,
        f"{LANG} string, number long, centroid array<float>",
    ).toArrow()
    fitted = fitted.sort_by([(LANG, "ascending"), ("number", "ascending")])
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return LanguageModel(
        idf, np.ascontiguousarray(centroids.T), tuple(fitted[LANG].to_pylist())
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Classify each row from its text alone, returning ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine similarity. Null texts and texts with no letters are labelled ``und`` with score 0 and
    rejected. All other texts get the nearest language, even if rejected, with ties broken alphabetically. A model with
    no languages labels these ``und`` too, but does not reject them. Duplicate rows and null ids are passed through.

    Args:
        min_similarity: Cosine similarity below which a long text is rejected. A short text covers less of any
            centroid, so its threshold is scaled down accordingly.
    """
    return _with_predictions(select_texts(documents), model, min_similarity)


def drop_rejected(
    documents: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop the rows rejected by :func:`identify_languages`, preserving all columns. Does not shuffle."""
    predictions_df = _with_predictions(
        documents.select(row_struct(documents), text_or_empty()), model, min_similarity
    )
    return predictions_df.filter(~col("rejected")).select("row.*")


def _with_predictions(
    df: DataFrame, model: LanguageModel, min_similarity: float
) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return derive_columns(
        df,
        lambda texts: broadcast_model.value.predict(texts, min_similarity),
        _PREDICTION_SCHEMA,
    )


def _document_frequencies(df: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for chunk in iter_chunks(batches):
            for features, _ in _count_ngrams(chunk[TEXT]):
                doc_freqs[features] += 1
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "documents": doc_freqs[doc_freqs > 0],
        }

    partial_counts_df = map_batches(
        df.select(TEXT), count_documents, "feature long, documents long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), _NUM_FEATURES
    )


def _count_ngrams(texts: pa.Array) -> Iterator[SparseVector]:
    """Yield each text's distinct hashed n-grams and their counts. A text with no letters yields an empty vector."""
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(
            "", normalize_texts(texts, keep_digits=False), "", " "
        )
    )
    keep_mask = (data != ord(" ")) | (np.roll(data, 1) != ord(" "))
    keep_mask[offsets[:-1]] = True
    data = data[keep_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)

    packed = np.zeros(len(data), np.uint32)
    ngrams = []
    for length in range(_MAX_NGRAM_LENGTH):
        packed = packed << 8 | np.roll(data, -length)
        ngrams.append(
            (packed * _NGRAM_MULTIPLIER >> (32 - _FEATURE_BITS)).astype(np.uint16)
        )

    has_letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
    for (start, end), has_letter in zip(
        pairwise(offsets.tolist()), has_letter_mask, strict=True
    ):
        text_ngrams = [
            hashes[start : end - length if has_letter else start]
            for length, hashes in enumerate(ngrams)
        ]
        counts = np.bincount(np.concatenate(text_ngrams))
        features = np.flatnonzero(counts > 0)
        yield features, counts[features]


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    for features, counts in _count_ngrams(texts):
        weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
        yield features, weights / (np.linalg.norm(weights) or np.float32(1))


def _spherical_k_means(sample: pa.RecordBatch, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids to randomly ordered sparse unit vectors, initialising from the first ``k``."""
    features = sample["features"].flatten().to_numpy()
    weights = sample["weights"].flatten().to_numpy()
    lengths = sample["features"].value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    labels = np.minimum(np.arange(len(sample)), k)
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.bincount(
            np.repeat(labels, lengths) * _NUM_FEATURES + features,
            weights,
            (k + 1) * _NUM_FEATURES,
        )
        sums = sums.reshape(-1, _NUM_FEATURES)[:k]
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        labels = np.argmax(
            [
                np.add.reduceat(centroid[features] * weights, starts)
                for centroid in centroids
            ],
            axis=0,
        )
    return centroids
