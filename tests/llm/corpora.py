"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spotwatt.operators.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "place",
        "kept",
        "score",
        "digest",
        "text_hash",
        "start",
        "node",
        "root",
        "spans",
        "leaks",
    ),
    *(
        "token_ids",
        "n_tokens",
        "count",
        "word",
        "rejected",
        "shard",
        "payload",
        "lookup_key",
        "odd.name",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00nul\x00 and \x1c separators \x85\xa0 　 end",
    "Ünïcödé İSTANBUL ΟΔΟΣ straße é 日本語のテキスト 👩‍👩‍👧 𝔘",
    "  it's  we'll\n\nthey've 'd\t<|endoftext|>  <|endoftext|><|startoftext|>\n\n",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows, with up to three partitions and conflicting columns."""
    records = [dict(zip(("doc_id", "text", "lang"), row, strict=False)) for row in rows]
    return with_conflicting_columns(
        create_local_dataframe(spark, records, "doc_id long, text string, lang string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    ).coalesce(3)


def generate_words(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(generate_words(rng, num_words, alphabet))


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    edited = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[index : index + num_removed] = generate_words(rng, num_added)
    return edited


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split text into words. Using bytes keeps splitting and lowercasing ASCII-only, as required of the operators."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def read_shared_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
