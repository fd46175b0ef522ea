"""Queries that run each corpus operator on a full table in a data directory and reduce the result to counts and digests.

Queries write their files and indexes to a new directory under ``spark.checkpoint.dir``. Tokenizer files are loaded from
``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from spotwatt.llm import (
    bpe,
    decontamination,
    language_id,
    lm_scoring,
    secret_scan,
    token_shards,
    warc,
)
from spotwatt.llm.corpus import DOC_ID, TEXT, settle
from spotwatt.llm.exact_dedup import DIGEST, DigestIndex, compute_digests
from spotwatt.llm.lattice import PieceModel
from spotwatt.llm.minhash import SimilarityConfig
from spotwatt.llm.near_dedup import find_near_duplicates
from spotwatt.llm.substring_dedup import remove_duplicate_spans
from spotwatt.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

END_OF_DOCUMENT = 2
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(percent=85)
REPEAT_WINDOW_WORDS = 35
# The pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_LONG_TEXT_THRESHOLD = 2000


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(file_name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def held_out(folds: int, fold: int) -> Column:
    """Flag documents whose id hashes to ``fold`` under CRC-32. Rows with a null id are always held out of training."""
    return coalesce(crc32(col(DOC_ID).cast("string")) % folds == fold, lit(True)).alias(
        "held_out"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule spans, and all rule and model spans."""
    documents = read_corpus_table(spark, data_dir)
    model = secret_scan.RandomnessModel.train(
        settle(secret_scan.generate_labelled_samples(documents))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(documents, model).select(
        DOC_ID,
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list each match as ``item_id:edit_distance:start:end``."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    leaks = transform(
        "leaks",
        lambda leak: concat_ws(
            ":", leak.item_id, leak.edit_distance, leak.start, leak.end
        ),
    )
    return decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir), benchmark
    ).select(
        DOC_ID,
        "contaminated",
        size("leaks").cast("long").alias("n_leaks"),
        array_join(leaks, ",").alias("leaks"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using an 85% Jaccard threshold on five-word shingles."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )
    return clusters.select(DOC_ID, "n_shingles", "component_id", "kept")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace.

    A new index is loaded in two batches, with the second deduplicated against the first. The index keeps the first
    copy it sees, so loading long texts first ensures that the longest copy is kept.
    """
    digests = compute_digests(read_corpus_table(spark, data_dir))
    index = DigestIndex.open(spark, new_scratch_path(spark, "digests"), digests.count())
    is_long = col("n_chars") >= _LONG_TEXT_THRESHOLD
    index.admit(digests.filter(is_long))
    index.admit(digests.filter(~is_long))
    hex_digest = lower(F.hex(DIGEST)).alias("text_sha256")
    return index.resolve(digests).select(
        DOC_ID, "keep_id", "group_size", "kept", hex_digest
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    documents = read_corpus_table(spark, data_dir)
    token_shards.write_token_shards(
        documents, output_dir, tokenizer_path, END_OF_DOCUMENT
    )
    checksum = crc32(token_shards.PACKED_IDS).alias("ids_crc32")
    return token_shards.read_token_shards(spark, output_dir).select(
        DOC_ID, "start", "n_tokens", checksum
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven corpus folds."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = held_out(folds=7, fold=2)
    vocabulary = PieceModel.from_sentencepiece(
        tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)
    )
    model = lm_scoring.fit_corpus_model(documents.filter(~is_held_out), vocabulary)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = lm_scoring.score_documents(documents, model)
    return scored.select(
        DOC_ID, is_held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using centroids trained on two of three corpus folds."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = held_out(folds=3, fold=1)
    model = language_id.fit_language_model(documents.filter(~is_held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(DOC_ID, is_held_out, "lang_pred", "score", "rejected")


def round_trip_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE ``token_ids``, token count, and digests of the ids and decoded text."""
    encoded = bpe.encode(
        documents, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        DOC_ID,
        size(bpe.TOKEN_IDS).cast("long").alias("n_tokens"),
        sha2(array_join(col(bpe.TOKEN_IDS).cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.DECODED, 256).alias("decoded_sha256"),
        bpe.TOKEN_IDS,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of the token ids and decoded text."""
    return round_trip_digests(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        bpe.TOKEN_IDS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read back each page's record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_warc(
        read_corpus_table(spark, data_dir, "pages"), output_dir, CAPTURE_TIME
    )
    return warc.list_captures(warc.read_warc(spark, output_dir)).drop("url", "file")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word spans and a digest of the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_corpus_table(spark, data_dir), REPEAT_WINDOW_WORDS
    )
    return deduplicated.select(
        DOC_ID, "n_words", "n_removed", sha2(TEXT, 256).alias("kept_sha256")
    )
