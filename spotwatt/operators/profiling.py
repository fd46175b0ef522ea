"""Column profiling for any table. All columns are profiled in shared passes to avoid one job per column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    rand,
    stddev_samp,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from spotwatt.functions.numbers import finite_or_null, is_missing, nan_to_null
from spotwatt.operators.frames import (
    exact_column,
    create_local_dataframe,
    explode_records,
    union_labelled,
)
from spotwatt.operators.ordering import top_n_per_key
from spotwatt.operators.quantiles import QUARTILES, exact_quartiles
from spotwatt.operators.sampling import DEFAULT_SEED
from spotwatt.operators.sizing import (
    PARTITION_BUCKET,
    repartition_by_bucket,
    estimate_num_partitions,
)

TABLE = "table_name"
COLUMN = "column_name"
VALUE = "value"

TOP_VALUES = 3
PREVIEW_ROWS = 5

# 2**16 registers give a standard error of 0.4 percent in 32 KiB per column.
_DISTINCT_SKETCH_BITS = 16
# Numbers of this magnitude are not accurate to two decimal places, so they can't be compared as readings.
_MAX_ABS_VALUE = 1e15


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one (``column_name``, ``value``) row per input row and column."""
    records = [
        {COLUMN: name, VALUE: exact_column(name).cast(value_type)} for name in columns
    ]
    return df.select(*by, explode_records(records))


def count_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and missing values per group and column. ``missing`` is null if the column does not exist."""
    dtypes = {column.name: column.dataType for column in df.schema}
    missing_counts = [
        (
            count_if(is_missing(exact_column(name), dtypes[name]))
            if name in dtypes
            else lit(None).cast("long")
        )
        for name in columns
    ]
    report = arrays_zip(
        lit(list(columns)).alias(COLUMN), array(*missing_counts).alias("missing")
    )
    totals_df = df.groupBy(*by).agg(
        count("*").alias("row_count"), report.alias("report")
    )
    return totals_df.select(*by, "row_count", inline("report"))


def compute_summary_stats(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count missing values and summarize finite values per group of numeric :func:`unpivot_columns` output."""
    finite_value = finite_or_null(col(VALUE))
    return values_df.groupBy(*by).agg(
        count_if(nan_to_null(col(VALUE)).isNull()).alias("missing"),
        count(finite_value).alias("value_count"),
        avg(finite_value).alias("mean_value"),
        stddev_samp(finite_value).alias("std_value"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def describe(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group of unpivoted numeric values."""
    quartiles_df = exact_quartiles(
        values_df.withColumn(VALUE, finite_or_null(col(VALUE))), by, VALUE
    )
    return (
        compute_summary_stats(values_df, by)
        .join(quartiles_df, list(by), "left")
        .select(
            *by,
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def top_missing_columns(
    values_df: DataFrame, by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return each group's ``n`` columns with the most missing values, with the mean and stddev of finite values."""
    incomplete_df = compute_summary_stats(values_df, [*by, COLUMN]).filter(
        col("missing") > 0
    )
    ranked_df = top_n_per_key(
        incomplete_df, by, [desc("missing"), COLUMN], n, "null_rank"
    )
    return ranked_df.select(
        *by, "null_rank", COLUMN, "missing", "mean_value", "std_value"
    )


def most_frequent_values(
    values_df: DataFrame, by: Sequence[str], n: int = TOP_VALUES
) -> DataFrame:
    """Return the ``n`` most frequent values and the exact distinct count per group.

    Expects :func:`unpivot_columns` output. Ties are broken by the smaller value.
    """
    frequencies_df = (
        values_df.dropna(subset=[VALUE])
        .groupBy(*by, VALUE)
        .agg(count("*").alias("frequency"))
    )
    # Referencing the frequency keeps the shuffle identical in both branches, so Spark reuses the exchange.
    distinct_counts_df = frequencies_df.groupBy(*by).agg(
        count_if(col("frequency") > 0).alias("distinct_values")
    )
    return (
        top_n_per_key(frequencies_df, by, [desc("frequency"), VALUE], n, "value_rank")
        .join(distinct_counts_df, list(by))
        .select(
            *by,
            "value_rank",
            col(VALUE).alias("top_value"),
            "frequency",
            "distinct_values",
        )
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row counting all rows, redundant duplicates, and distinct rows that occur more than once."""
    fields = []
    for column in df.schema:
        column_expr = exact_column(column.name)
        is_nested = isinstance(column.dataType, StructType)
        fields += (
            [column_expr[name] for name in column.dataType.fieldNames()]
            if is_nested
            else [column_expr]
        )
    flat_df = df.select(*[field.alias(f"field_{i}") for i, field in enumerate(fields)])
    row_hash = xxhash64(
        lit(0), *[name for name, dtype in flat_df.dtypes if "map<" not in dtype]
    )
    occurrences = col("count")
    return (
        repartition_by_bucket(
            flat_df, estimate_num_partitions(df.sparkSession, df.count()), row_hash
        )
        .groupBy(PARTITION_BUCKET, *flat_df.columns)
        .count()
        .agg(
            coalesce(F.sum(occurrences), lit(0)).alias("row_count"),
            coalesce(F.sum(occurrences - 1), lit(0)).alias("duplicates"),
            count_if(occurrences > 1).alias("repeated_rows"),
        )
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and a HyperLogLog estimate of its distinct count."""
    aggregates, records = [], []
    for i, column in enumerate(df.schema):
        value = exact_column(column.name)
        is_present = ~is_missing(value, column.dataType)
        sketch = hll_sketch_agg(
            when(is_present, xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        count_col = f"count_{i}"
        estimate_col = f"estimate_{i}"
        aggregates += [
            count_if(is_present).alias(count_col),
            hll_sketch_estimate(sketch).alias(estimate_col),
        ]
        records.append(
            {
                COLUMN: column.name,
                "value_count": col(count_col),
                "distinct_estimate": col(estimate_col),
            }
        )
    return df.agg(*aggregates).select(explode_records(records))


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find values with a relative frequency of at least ``support`` in each string or numeric column.

    Uses a frequent-items sketch with a guaranteed error bound of ``support / 20``. Values with a frequency between
    ``support / 2`` and ``support`` may also be returned; rarer ones never are. Numbers are compared at two decimals.
    """
    threshold = 0.75 * support
    aggregates, records = [], []
    for i, name in enumerate(columns):
        value = exact_column(name)
        if isinstance(df.schema[name].dataType, NumericType):
            value = when(F.abs(value) < _MAX_ABS_VALUE, value).cast("decimal(18,2)")
        top_k = call_function(
            "approx_top_k", value, lit(round(2 / support)), lit(round(80 / support))
        )
        aggregates += [count(value).alias(f"count_{i}"), top_k.alias(f"top_{i}")]
        top_k_strings = col(f"top_{i}").cast(
            "array<struct<top_value: string, frequency_estimate: bigint>>"
        )
        records.append(
            {COLUMN: name, "value_count": col(f"count_{i}"), "top": top_k_strings}
        )
    return (
        df.agg(*aggregates)
        .select(explode_records(records))
        .select(COLUMN, "value_count", inline("top"))
        .filter(
            col("top_value").isNotNull()
            & (col("frequency_estimate") >= col("value_count") * threshold)
        )
        .select(COLUMN, "top_value", "value_count", "frequency_estimate")
    )


def list_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the position and data type of every column in every table."""
    records = [
        {TABLE: table, "column_no": position, COLUMN: name, "data_type": dtype}
        for table, df in tables.items()
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_dataframe(
        spark,
        records,
        f"{TABLE} string, column_no int, {COLUMN} string, data_type string",
    )


def preview_rows(
    tables: Mapping[str, DataFrame], n: int = PREVIEW_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` random rows per table, serialized as JSON so that different schemas fit in one result."""
    row_json = to_json(
        struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    ).alias("row_json")
    previews = {
        name: df.orderBy(rand(seed)).limit(n).select(row_json)
        for name, df in tables.items()
    }
    return union_labelled(previews, TABLE)
