"""Clean and tokenize a corpus: language filtering, deduplication, benchmark decontamination and BPE encoding.

Each stage takes the session, the previous stage's output and the data directory. All but the last are filters that
leave every column unchanged, including extra ones. Empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spotwatt.llm import decontamination, exact_dedup, language_id, near_dedup
from spotwatt.llm.corpus import write_stage_output
from spotwatt.llm.queries import read_corpus_table, round_trip_digests
from spotwatt.scratch import new_scratch_path, remove_at_exit, scratch_scope
from spotwatt.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no language or have no letters."""
    return language_id.drop_rejected(docs, language_id.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    index = exact_dedup.DigestIndex.open(
        spark, new_scratch_path(spark, "digests"), docs.count()
    )
    return exact_dedup.drop_exact_duplicates(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id per cluster at 80% five-word shingle similarity. Rows with no id or no words are kept."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item from ``data_dir``, with up to 20% of the item's words edited."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text), with digests of the ids and of the decoded text."""
    return round_trip_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each output as Parquet for the next stage to read.

    A stage's temporary files are removed as soon as its output is written.
    """
    docs = read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            write_stage_output(stage(spark, docs, data_dir), path)
        remove_at_exit(spark, path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
