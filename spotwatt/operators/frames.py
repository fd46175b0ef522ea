"""Small helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator expression that explodes each input row into one row per record of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from records, using Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, quoting it to allow dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the schema's columns. Missing columns and failed casts become null."""
    actual_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in schema:
        source = col(field.name) if field.name in actual_types else lit(None)
        type_matches = actual_types.get(field.name) == field.dataType
        columns.append(
            source
            if type_matches
            else source.try_cast(field.dataType).alias(field.name)
        )
    return df.select(*columns)
