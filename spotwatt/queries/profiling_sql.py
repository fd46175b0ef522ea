"""DuckDB SQL equivalents of the queries in :mod:`spotwatt.queries.profiling` that have exact results."""

from pyspark.sql.types import DecimalType, StructField, TimestampType

from spotwatt.schemas import NUMERIC_FEATURES, PRICE, STORED_TABLES, Table

_FEEDS = ("price_feed", "load_feed", "generation_feed")
_NUMERIC_VALUES = ", ".join(
    f"('{name}', {name}::DOUBLE)" for name in (PRICE, *NUMERIC_FEATURES)
)
_UNPIVOTED_NUMERIC_COLUMNS = f"""
    SELECT dataset, column_name, number, IF(isfinite(number), number, NULL) AS finite
    FROM feature_files, LATERAL (VALUES {_NUMERIC_VALUES}) AS cells(column_name, number)"""

NUMERIC_SUMMARY = f"""
    SELECT dataset, column_name, count(finite) AS value_count, avg(finite) AS mean_value,
           stddev_samp(finite) AS std_value, min(finite) AS min_value, quantile_cont(finite, 0.25) AS p25,
           quantile_cont(finite, 0.5) AS p50, quantile_cont(finite, 0.75) AS p75, max(finite) AS max_value
    FROM ({_UNPIVOTED_NUMERIC_COLUMNS}) GROUP BY ALL"""

TOP_MISSING_COLUMNS = f"""
    SELECT dataset,
           (row_number() OVER (PARTITION BY dataset ORDER BY missing DESC, column_name))::INTEGER AS null_rank,
           column_name, missing, mean_value, std_value
    FROM (SELECT dataset, column_name, count(*) FILTER (number IS NULL OR isnan(number)) AS missing,
                 avg(finite) AS mean_value, stddev_samp(finite) AS std_value
          FROM ({_UNPIVOTED_NUMERIC_COLUMNS}) GROUP BY ALL)
    WHERE dataset IN ('train', 'test') AND missing > 0 QUALIFY null_rank <= 5"""


def _most_frequent_values_sql(table: str, column: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               (row_number() OVER (ORDER BY count(*) DESC, {column}))::INTEGER AS value_rank,
               {column} AS top_value, count(*) AS frequency, count(*) OVER () AS distinct_values
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY value_rank <= 3"""


MOST_FREQUENT_VALUES = " UNION ALL ".join(
    _most_frequent_values_sql(table, column)
    for table in _FEEDS
    for column in ("country_code", "period_start")
)


def _duplicate_counts_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
               row_count - count(*) AS duplicates, count(*) FILTER (copies > 1) AS repeated_rows
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""


DUPLICATE_COUNTS = " UNION ALL ".join(
    map(_duplicate_counts_sql, (*_FEEDS, "score_requests", "api_predictions"))
)


def _statistics_sql(
    table: str, column: str, source: str, stat_exprs: dict[str, str]
) -> str:
    value_exprs = ", ".join(f"({expr})::DOUBLE" for expr in stat_exprs.values())
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, unnest({list(stat_exprs)}) AS statistic,
               unnest([{value_exprs}]) AS stat_value, NULL::VARCHAR AS stat_text
        FROM {source}"""


def _column_profile_sql(table: str, column: StructField) -> str:
    name = column.name
    null_count = f"(count(*) - count({name}))"
    stat_exprs = {
        "missing": null_count,
        "missing_pct": f"(({null_count} * 20000 + count(*)) // (2 * count(*))) / 100",
    }
    if isinstance(column.dataType, DecimalType):
        agg_functions = {
            "count": "count",
            "mean": "avg",
            "std": "stddev_samp",
            "min": "min",
            "max": "max",
        }
        stat_exprs |= {
            statistic: f"{function}({name})"
            for statistic, function in agg_functions.items()
        }
        stat_exprs |= {
            f"p{percentile}": f"quantile_cont({name}::DOUBLE, {percentile / 100})"
            for percentile in (25, 50, 75)
        }
        return _statistics_sql(table, name, table, stat_exprs)
    is_timestamp = isinstance(column.dataType, TimestampType)
    text_expr = (
        "strftime(top_value AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
        if is_timestamp
        else "top_value"
    )
    return f"""
        {_statistics_sql(table, name, table, stat_exprs | {"distinct": f"count(DISTINCT {name})"})}
        UNION ALL
        SELECT table_name, column_name, 'top' || value_rank, frequency, {text_expr} FROM ({_most_frequent_values_sql(table, name)})"""


def _table_profile_sql(table: Table) -> str:
    stat_exprs = {
        "rows": "row_count",
        "columns": str(len(table.schema)),
        "duplicates": "duplicates",
    }
    table_stats_sql = _statistics_sql(
        table.name, "*", f"({_duplicate_counts_sql(table.name)})", stat_exprs
    )
    return " UNION ALL ".join(
        [
            table_stats_sql,
            *(_column_profile_sql(table.name, column) for column in table.schema),
        ]
    )


STORE_PROFILE = " UNION ALL ".join(map(_table_profile_sql, STORED_TABLES))
