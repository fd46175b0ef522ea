"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    split,
    struct,
    to_json,
    xxhash64,
)

from spotwatt.operators.frames import exact_column
from spotwatt.operators.ordering import top_n_per_key
from spotwatt.scratch import materialize
from spotwatt.session import temporarily_enabled

DOC_ID = "doc_id"
TEXT = "text"
# Composite key: the text hash distinguishes documents whose IDs are null or duplicated.
DOC_KEY = (DOC_ID, "text_hash")

WHITESPACE = " \t\n\v\f\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_RANGE = 2**52


def doc_id() -> Column:
    return col(DOC_ID).cast("long").alias(DOC_ID)


def text_or_empty(name: str = TEXT) -> Column:
    return coalesce(col(name).cast("string"), lit("")).alias(TEXT)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select the document ID and text, replacing null text with an empty string."""
    return documents.select(doc_id(), text_or_empty())


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and the text."""
    return documents.select(*_key_columns(), text_or_empty())


def _key_columns() -> list[Column]:
    return [doc_id(), xxhash64(text_or_empty()).alias(DOC_KEY[1])]


def exclude_by_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``keys_df``, preserving all columns."""
    return (
        _to_key_row_structs(documents)
        .join(keys_df.select(struct(*DOC_KEY).alias("key")), "key", "left_anti")
        .select("row.*")
    )


def select_deduplicated_by_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row per ``DOC_KEY`` in ``keys_df``, breaking ties on the non-text columns."""
    tiebreak_cols = [
        col("row")[name].alias(f"_{n}")
        for n, name in enumerate(documents.columns)
        if name != TEXT
    ]
    deduplicated_df = top_n_per_key(
        _to_key_row_structs(documents),
        ["key"],
        [to_json(struct(*tiebreak_cols))],
        1,
        "place",
    )
    return deduplicated_df.join(
        keys_df.select(struct(*DOC_KEY).alias("key")), "key", "left_semi"
    ).select("row.*")


def row_struct(documents: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's columns."""
    return struct(*map(exact_column, documents.columns)).alias("row")


def _to_key_row_structs(documents: DataFrame) -> DataFrame:
    return documents.select(struct(*_key_columns()).alias("key"), row_struct(documents))


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that may be null or heavily skewed in ``df``.

    Comparing the keys as a single struct makes nulls match and forces a separate shuffle of ``lookup_df``, even if
    it was just grouped by these keys. AQE can only split a skewed key when both sides have their own shuffle.
    """
    keyed_lookup_df = lookup_df.withColumn("lookup_key", struct(*join_keys)).drop(
        *join_keys
    )
    return (
        df.withColumn("lookup_key", struct(*join_keys))
        .join(keyed_lookup_df, "lookup_key", how)
        .drop("lookup_key")
    )


def limit_duplicates(df: DataFrame, keys_df: DataFrame, most: int) -> DataFrame:
    """Keep up to ``most`` copies of each row, for steps whose result is unaffected by further duplicates.

    ``keys_df`` has one row per input row, with the columns that identify duplicates. Keys within the limit pass
    through unchanged; the rest are capped within each task before the shuffle.
    """
    key_cols = keys_df.columns
    hot_keys_df = settle(
        keys_df.groupBy(*key_cols).count().filter(col("count") > most).drop("count")
    )
    if hot_keys_df.isEmpty():
        return df
    capped_df = top_n_per_key(
        null_safe_join(df, hot_keys_df, key_cols, "left_semi"),
        key_cols,
        key_cols,
        most,
        "place",
    ).drop("place")
    return null_safe_join(df, hot_keys_df, key_cols, "left_anti").unionByName(capped_df)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and immediately clean up its shuffle files.

    Spark otherwise keeps them until garbage collection, so a long job would accumulate all its shuffle files on disk.
    """
    with temporarily_enabled(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def write_stage_output(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new directory at ``path``, cleaning up shuffle files like :func:`settle`."""
    with temporarily_enabled(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)


def draw(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Return all rows if within ``max_rows``; otherwise sample close to, but never over, that many by a :func:`draw` value."""
    return (
        df.filter(sample_key < max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a large numeric array as a single literal in the query plan."""
    csv_values = ",".join(map(str, numbers))
    return (split(lit(csv_values), ",") if csv_values else array()).cast(
        f"array<{element_type}>"
    )
