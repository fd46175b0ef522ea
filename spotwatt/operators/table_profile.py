"""Profile arbitrary tables into a single long-format report."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    stddev_samp,
    struct,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from spotwatt.functions.numbers import finite_or_null, is_missing, rounded_percent
from spotwatt.functions.times import format_utc
from spotwatt.operators.frames import exact_column, explode_records, union_all
from spotwatt.operators.profiling import (
    COLUMN,
    TABLE,
    VALUE,
    most_frequent_values,
    count_duplicates,
)
from spotwatt.operators.quantiles import QUARTILES, exact_quartiles
from spotwatt.scratch import materialize
from spotwatt.session import map_concurrently

WHOLE_TABLE = "*"

_CATEGORICAL_TYPES = (StringType, DateType, TimestampNTZType)
_SUMMARY_AGGREGATES = {
    "count": count,
    "mean": avg,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
}


class _ProfileTarget(NamedTuple):
    """A column or whole table to profile. Rows reference it by ``number``, which is cheaper to group by than names."""

    number: int
    table: str
    column: str
    kind: DataType | None


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile tables into rows of ``table_name``, ``column_name``, ``statistic``, ``stat_value`` and ``stat_text``.

    The report covers each table's shape and duplicate count (under the column ``*``), missing values per column,
    summary statistics for numeric columns, and the distinct count and most frequent values for string, date and
    timestamp columns.
    """
    targets = []
    for table_name, df in tables.items():
        for column, data_type in [
            (WHOLE_TABLE, None),
            *((field.name, field.dataType) for field in df.schema),
        ]:
            targets.append(_ProfileTarget(len(targets), table_name, column, data_type))

    profilers = []
    for table_name, df in tables.items():
        table_target, *column_targets = (
            target for target in targets if target.table == table_name
        )
        profilers += [
            partial(_profile_shape, df, table_target),
            partial(_profile_basic_stats, df, column_targets),
        ]
    if numeric_dfs := _unpivot_tables(tables, targets, NumericType, "double"):
        profilers.append(partial(_profile_quartiles, union_all(numeric_dfs)))
    if categorical_dfs := _unpivot_tables(
        tables, targets, _CATEGORICAL_TYPES, "string"
    ):
        profilers.append(
            partial(_profile_top_values, union_all(categorical_dfs), col("top_value"))
        )
    if timestamp_dfs := _unpivot_tables(tables, targets, TimestampType, "timestamp"):
        profilers.append(
            partial(
                _profile_top_values,
                union_all(timestamp_dfs),
                format_utc(col("top_value"), " "),
            )
        )

    spark = next(iter(tables.values())).sparkSession
    stats_dfs = map_concurrently(
        spark, lambda profiler: materialize(profiler()), profilers
    )
    return (
        union_all(stats_dfs)
        .groupBy("subject", "statistic")
        .agg(
            F.max("stat_value").alias("stat_value"),
            F.max("stat_text").alias("stat_text"),
        )
        .select(
            get(lit([target.table for target in targets]), "subject").alias(TABLE),
            get(lit([target.column for target in targets]), "subject").alias(COLUMN),
            "statistic",
            "stat_value",
            "stat_text",
        )
    )


def _profile_shape(rows: DataFrame, whole: _ProfileTarget) -> DataFrame:
    stats = _build_stats_map(
        rows=col("row_count"),
        columns=lit(len(rows.columns)),
        duplicates=col("duplicates"),
    )
    return _explode_stats(
        count_duplicates(rows).withColumn("subject", lit(whole.number)), stats
    )


def _profile_basic_stats(rows: DataFrame, columns: list[_ProfileTarget]) -> DataFrame:
    """Compute shuffle-free statistics, plus default quartiles and distinct counts for columns with no values."""
    records = []
    for target in columns:
        value = exact_column(target.column)
        missing_count = count_if(is_missing(value, target.kind))
        stats = {
            "missing": missing_count,
            "missing_pct": rounded_percent(missing_count, count("*")),
        }
        if isinstance(target.kind, NumericType):
            finite_value = finite_or_null(value.cast("double"))
            stats |= {
                name: aggregate(finite_value)
                for name, aggregate in _SUMMARY_AGGREGATES.items()
            }
            stats |= dict.fromkeys(QUARTILES, lit(None))
        elif isinstance(target.kind, (*_CATEGORICAL_TYPES, TimestampType)):
            stats["distinct"] = lit(0)
        records.append(
            struct(
                lit(target.number).alias("subject"),
                _build_stats_map(**stats).alias("figures"),
            )
        )
    return _explode_stats(
        rows.agg(array(*records).alias("columns")).select(inline("columns")),
        col("figures"),
    )


def _unpivot_tables(
    tables: Mapping[str, DataFrame],
    targets: list[_ProfileTarget],
    data_types: type | tuple[type, ...],
    cast_type: str,
) -> list[DataFrame]:
    """Unpivot columns of the given types into ``subject`` and ``value`` rows, one DataFrame per matching table."""
    unpivoted_dfs = []
    for table_name, df in tables.items():
        records = [
            {
                "subject": target.number,
                VALUE: exact_column(target.column).cast(cast_type),
            }
            for target in targets
            if target.table == table_name and isinstance(target.kind, data_types)
        ]
        if records:
            unpivoted_dfs.append(df.select(explode_records(records)))
    return unpivoted_dfs


def _profile_quartiles(numbers: DataFrame) -> DataFrame:
    quartiles_df = exact_quartiles(
        numbers.withColumn(VALUE, finite_or_null(col(VALUE))), ["subject"], VALUE
    )
    return _explode_stats(
        quartiles_df, _build_stats_map(**{name: col(name) for name in QUARTILES})
    )


def _profile_top_values(values_df: DataFrame, text_col: Column) -> DataFrame:
    distinct_stat = {
        "statistic": "distinct",
        "stat_value": col("distinct_values"),
        "stat_text": None,
    }
    top_stat = {
        "statistic": concat(lit("top"), "value_rank"),
        "stat_value": col("frequency"),
        "stat_text": text_col,
    }
    return most_frequent_values(values_df, ["subject"]).select(
        "subject", explode_records([distinct_stat, top_stat])
    )


def _build_stats_map(**stats: Column) -> Column:
    return map_from_arrays(
        lit(list(stats)), array(*stats.values()).cast("array<double>")
    )


def _explode_stats(rows: DataFrame, stats_map: Column) -> DataFrame:
    null_text = lit(None).cast("string").alias("stat_text")
    return rows.select(
        "subject", explode(stats_map).alias("statistic", "stat_value"), null_text
    )
