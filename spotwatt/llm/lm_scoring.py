"""Score documents by marginal probability under a subword lattice, alongside a word unigram baseline.

The vocabulary and its initial scores come from an existing tokenizer file. Training only re-estimates the piece
weights, by expectation maximisation (EM) over the corpus word counts; no piece is added or removed.

The baseline needs exact word counts, and the number of distinct words is unbounded. The most frequent words, up to a
fixed limit, are broadcast and cover most tokens. Only the rest are looked up by a join, avoiding skew from hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from spotwatt.llm.batches import (
    Columns,
    Words,
    iter_chunks,
    derive_columns,
    list_array,
    map_batches,
    lengths_to_offsets,
)
from spotwatt.llm.corpus import DOC_ID, TEXT, settle, select_texts
from spotwatt.llm.lattice import PieceModel

_WORD_COUNT_SCHEMA = "word string, count long"
_MAX_COMMON_WORD_LENGTH = 32
_MAX_BUFFERED_COUNTS = 600_000


@dataclass(frozen=True)
class CorpusModel:
    """Fitted subword model and corpus statistics. Tokens are ASCII-lower-cased words plus one EOS token per text.

    Attributes:
        word_counts: DataFrame of every distinct ``word`` and its ``count``.
    """

    pieces: PieceModel
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int


def fit_corpus_model(
    train_df: DataFrame,
    base_model: PieceModel,
    num_iterations: int = 1,
    prior_strength: float = 10_000.0,
) -> CorpusModel:
    """Count words across all training rows, including duplicates, and re-estimate the piece weights.

    Args:
        num_iterations: Number of EM iterations. With zero iterations or no rows, the base model's scores are unchanged.
        prior_strength: Weight of the base model's scores as a prior, in pseudo-counts of pieces.
    """
    partial_counts_df = map_batches(
        select_texts(train_df).select(TEXT), _count_words, _WORD_COUNT_SCHEMA
    )
    word_counts = settle(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_documents = train_df.count()
    n_distinct_words, n_words = word_counts.agg(count("*"), F.sum("count")).first()
    piece_model = base_model
    for _ in range(num_iterations):
        piece_model = base_model.updated(
            np.append(_expected_counts(word_counts, piece_model), n_documents),
            prior_strength,
        )
    n_tokens = (n_words or 0) + n_documents
    n_distinct = n_distinct_words + bool(n_documents)
    return CorpusModel(piece_model, word_counts, n_documents, n_tokens, n_distinct)


def score_documents(
    documents: DataFrame, model: CorpusModel, max_broadcast_words: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is log10 of the text's probability summed over all segmentations. ``base_score`` is its log10 probability
    under a word unigram model with add-one smoothing, and ``n_known`` counts the tokens seen in training. A null or
    empty text consists of only the EOS token. Duplicate rows and null ids are passed through.

    Args:
        max_broadcast_words: Maximum number of words to broadcast, each at most 32 bytes. Does not affect the result.
    """
    is_common = (
        col("count") >= _common_word_threshold(model.word_counts, max_broadcast_words)
    ) & (octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    scorer = _Scorer(
        model.pieces,
        _with_likelihoods(model.word_counts.where(is_common), model.pieces).toArrow(),
    )
    broadcast_scorer = documents.sparkSession.sparkContext.broadcast(scorer)
    schema = "n_words long, n_common long, log_likelihood double, common_log_counts double, rare_words array<string>"
    scored_df = derive_columns(
        select_texts(documents),
        lambda texts: broadcast_scorer.value.score(texts),
        schema,
    )
    scored_df = settle(scored_df.withColumn("row", monotonically_increasing_id()))

    rare_stats_df = (
        scored_df.select("row", explode("rare_words").alias("word"))
        .join(model.word_counts.where(~is_common), "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(F.log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_words") + 1
    n_known_words = col("n_common") + coalesce("rare_known", lit(0))
    log_counts = (
        col("common_log_counts")
        + coalesce("rare_log_counts", lit(0.0))
        + log10(model.n_documents + 1)
    )
    return (
        scored_df.drop("rare_words")
        .join(rare_stats_df, "row", "left")
        .select(
            DOC_ID,
            n_tokens.alias("n_tokens"),
            (n_known_words + int(model.n_documents > 0)).alias("n_known"),
            (
                log_counts - n_tokens * log10(model.n_tokens + model.n_distinct + 1)
            ).alias("base_score"),
            ((col("log_likelihood") + model.pieces.log_end) / log(10)).alias("score"),
        )
    )


class _Scorer:
    """Scores texts with the piece model, using precomputed log-likelihoods for common words."""

    def __init__(self, piece_model: PieceModel, common_words: pa.Table) -> None:
        self._pieces = piece_model
        self._common = common_words.combine_chunks()
        self._index: pd.Index | None = None

    def score(self, texts: pa.Array) -> Columns:
        if self._index is None:
            self._index = pd.Index(self._common["word"].to_numpy(), dtype=object)
        words = Words.of(pc.ascii_lower(texts))
        distinct_words, codes = words.coded
        indices = self._index.get_indexer(distinct_words.to_numpy(zero_copy_only=False))
        is_rare = indices < 0
        common_stats = self._common.select(["count", "log_likelihood"]).take(
            indices[~is_rare]
        )

        log_probs, log_counts = np.zeros((2, len(distinct_words)))
        log_probs[is_rare] = self._pieces.log_likelihoods(
            distinct_words.filter(is_rare)
        )
        log_probs[~is_rare] = common_stats["log_likelihood"].to_numpy()
        log_counts[~is_rare] = np.log10(common_stats["count"].to_numpy() + 1)
        rare_offsets = lengths_to_offsets(is_rare[codes])[words.offsets]
        return {
            "n_words": words.counts,
            "n_common": words.counts - np.diff(rare_offsets),
            "log_likelihood": np.bincount(
                words.owners, log_probs[codes], len(texts)
            ).astype(float),
            "common_log_counts": np.bincount(
                words.owners, log_counts[codes], len(texts)
            ).astype(float),
            "rare_words": list_array(words.flat.filter(is_rare[codes]), rare_offsets),
        }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the words in a partition, pre-aggregating in a bounded buffer before sending the counts to the JVM."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> Columns:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return {
            "word": totals["values"].combine_chunks(),
            "count": totals["counts_sum"].combine_chunks(),
        }

    buffer = []
    for chunk in iter_chunks(batches):
        buffer.append(Words.of(pc.ascii_lower(chunk[TEXT])).flat.value_counts())
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _expected_counts(word_counts: DataFrame, piece_model: PieceModel) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(piece_model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        piece_counts = np.zeros(len(broadcast_model.value.pieces))
        for chunk in iter_chunks(batches, "word"):
            piece_counts += broadcast_model.value.expected_counts(
                chunk["word"], chunk["count"].to_numpy()
            )
        yield {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts > 0],
        }

    partial_counts_df = map_batches(word_counts, run_e_step, "piece long, uses double")
    totals = (
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(piece_model.pieces)
    )


def _common_word_threshold(word_counts: DataFrame, max_words: int) -> float:
    """Return the smallest observed count reached by at most ``max_words`` words, or infinity if there is none.

    The unpartitioned window stays small because N tokens have fewer than sqrt(2N) distinct counts.
    """
    histogram_df = word_counts.groupBy("count").agg(count("*").alias("words"))
    cumulative_df = histogram_df.withColumn(
        "reaching", F.sum("words").over(Window.orderBy(desc("count")))
    )
    return cumulative_df.where(col("reaching") <= max_words).agg(
        F.min("count")
    ).first()[0] or float("inf")


def _with_likelihoods(word_counts: DataFrame, piece_model: PieceModel) -> DataFrame:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(piece_model)
    df = word_counts.withColumn(TEXT, col("word"))
    return derive_columns(
        df,
        lambda words: {"log_likelihood": broadcast_model.value.log_likelihoods(words)},
        "log_likelihood double",
    )
