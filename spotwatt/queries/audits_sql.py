"""DuckDB reference SQL for the queries in :mod:`spotwatt.queries.audits`."""

from spotwatt.schemas import NUMERIC_FEATURES, PRICE

_SPLIT_ROWS = "(SELECT * FROM feature_files WHERE dataset IN ('train', 'val', 'test'))"
_FINITE_PRICE = "IF(isfinite(price_eur_mwh), price_eur_mwh, NULL)"
_NULL_PRICE_COUNT = "count(*) FILTER (price_eur_mwh IS NULL OR isnan(price_eur_mwh))"
_HAS_EXTREME_PRICE = "count(*) FILTER (NOT isnan(price_eur_mwh) AND price_eur_mwh NOT BETWEEN -500 AND 2000) > 0"

_NUMERIC_MISSING_FLAGS = ", ".join(
    f"('{name}', coalesce(isnan({name}), true))" for name in (PRICE, *NUMERIC_FEATURES)
)

MISSING_COUNTS = f"""
    SELECT dataset, column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS missing
    FROM feature_files,
         LATERAL (VALUES ('country_code', country_code IS NULL), ('period_start', period_start IS NULL),
                         {_NUMERIC_MISSING_FLAGS}) AS cells(column_name, is_missing)
    GROUP BY ALL"""

MISSING_VALUE_AUDIT = f"""
    SELECT dataset, column_name,
           column_name IN ('price_eur_mwh', 'country_code', 'period_start', 'load_mw') AS critical, missing,
           ((missing * 20000 + row_count) // (2 * row_count)) / 100 AS missing_pct,
           (count(*) FILTER (missing > 0) OVER whole_set)::INTEGER AS columns_with_nulls,
           (sum(missing) OVER whole_set)::BIGINT AS total_missing,
           IF(total_missing = 0, 'Clean', 'Review') AS status
    FROM ({MISSING_COUNTS}) WHERE dataset IN ('train', 'test')
    WINDOW whole_set AS (PARTITION BY dataset) QUALIFY critical OR missing > 0"""

SPLIT_LEAKAGE = f"""
    WITH bounds AS (
        SELECT country_code, max(period_start) FILTER (dataset = 'train') AS train_end,
               min(period_start) FILTER (dataset = 'val') AS val_start,
               max(period_start) FILTER (dataset = 'val') AS val_end,
               min(period_start) FILTER (dataset = 'test') AS test_start
        FROM {_SPLIT_ROWS} GROUP BY country_code)
    SELECT bounds.*, (train_end < val_start AND val_end < test_start) IS NOT TRUE AS leak,
           count(*) FILTER (dataset <> 'train' AND period_start <= train_end
                            OR dataset = 'test' AND period_start <= val_end) AS leaking_rows
    FROM bounds JOIN {_SPLIT_ROWS} USING (country_code) GROUP BY ALL"""

SPLIT_OVERLAP = """
    WITH keys AS (SELECT list(DISTINCT dataset) AS found_in FROM feature_files GROUP BY country_code, period_start)
    SELECT *, IF(second_keys = 0, 0, shared_keys * 100 / second_keys) AS overlap_pct
    FROM (SELECT *,
                 (SELECT count(*) FROM keys WHERE first_split IN found_in AND second_split IN found_in)
                     AS shared_keys,
                 (SELECT count(*) FROM keys WHERE second_split IN found_in) AS second_keys
          FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) AS pairs(first_split, second_split))"""

STORED_ORDER = f"""
    SELECT country_code, count(*) AS row_count, count(*) FILTER (is_back) AS steps_back,
           arg_min(row_pos, place) FILTER (is_back) AS first_bad_pos, steps_back = 0 AS is_sorted
    FROM (SELECT *, period_start < lag(period_start) OVER as_stored AS is_back, row_number() OVER as_stored AS place
          FROM {_SPLIT_ROWS} WHERE country_code IS NOT NULL AND period_start IS NOT NULL
          WINDOW as_stored AS (
              PARTITION BY country_code ORDER BY list_position(['train', 'val', 'test'], dataset), row_pos))
    GROUP BY country_code"""

ROW_CONSISTENCY = """
    SELECT country_code, count(*) FILTER (dataset = 'full') AS full_rows,
           count(*) FILTER (dataset <> 'full') AS split_rows,
           split_rows - full_rows AS difference, difference = 0 AS consistent,
           count(DISTINCT period_start) - count(DISTINCT period_start) FILTER (dataset <> 'full') AS lost_hours
    FROM feature_files WHERE dataset IN ('full', 'train', 'val', 'test') GROUP BY country_code"""

DATASET_INVENTORY = """
    SELECT dataset, count(row_pos) AS row_count, row_count > 0 AS present
    FROM (VALUES ('full'), ('train'), ('val'), ('test')) AS expected(dataset)
         LEFT JOIN feature_files USING (dataset)
    GROUP BY dataset"""

MATRIX_OVERVIEW = f"""
    SELECT country_code, max(period_start) FILTER (dataset = 'train') AS train_end,
           min(period_start) FILTER (dataset = 'test') AS test_start,
           (SELECT count(*) FROM feature_files WHERE dataset = 'full') AS full_rows,
           (SELECT count(*) - 2 FROM (DESCRIBE feature_files))::INTEGER AS column_count,
           (SELECT {_NULL_PRICE_COUNT} FROM feature_files WHERE dataset = 'full') AS target_nulls
    FROM feature_files WHERE country_code IS NOT NULL GROUP BY country_code HAVING bool_or(dataset = 'full')"""

TARGET_DISTRIBUTION = f"""
    WITH labels AS (SELECT price_eur_mwh, {_FINITE_PRICE} AS price FROM {_SPLIT_ROWS})
    SELECT count(price) AS value_count, {_NULL_PRICE_COUNT} AS null_count, avg(price) AS mean_price,
           stddev_samp(price) AS std_price, min(price) AS min_price,
           list(price ORDER BY price)[floor(0.25 * (value_count - 1) + 1.5)::BIGINT] AS p25,
           list(price ORDER BY price)[floor(0.50 * (value_count - 1) + 1.5)::BIGINT] AS p50,
           list(price ORDER BY price)[floor(0.75 * (value_count - 1) + 1.5)::BIGINT] AS p75,
           max(price) AS max_price, {_HAS_EXTREME_PRICE} AS extreme
    FROM labels"""

_DRIFT_AGGREGATES = f"""
    count({_FINITE_PRICE}) FILTER (dataset = 'train') AS train_rows,
    count({_FINITE_PRICE}) FILTER (dataset = 'test') AS test_rows,
    avg({_FINITE_PRICE}) FILTER (dataset = 'train') AS train_mean,
    avg({_FINITE_PRICE}) FILTER (dataset = 'test') AS test_mean, test_mean - train_mean AS drift"""

TARGET_DRIFT = f"""
    SELECT 'zone' AS scope, country_code, {_DRIFT_AGGREGATES}
    FROM feature_files WHERE dataset IN ('train', 'test') AND country_code IS NOT NULL GROUP BY country_code
    UNION ALL SELECT 'all', '*', {_DRIFT_AGGREGATES} FROM feature_files"""

READINESS = f"""
    WITH checks AS (
        SELECT 'overlap' AS check_name, sum(shared_keys)::DOUBLE AS observed, observed = 0 AS passed
        FROM ({SPLIT_OVERLAP})
        UNION ALL
        SELECT 'row_count', coalesce(sum(difference), 0) AS surplus, surplus = 0 FROM ({ROW_CONSISTENCY})
        UNION ALL
        SELECT 'target_mean', (SELECT drift FROM ({TARGET_DRIFT}) WHERE scope = 'all'), count(DISTINCT dataset) = 2
        FROM feature_files WHERE dataset IN ('train', 'test')
        UNION ALL
        SELECT 'time_order',
               min(epoch(period_start)) FILTER (dataset = 'test')
                   - max(epoch(period_start)) FILTER (dataset = 'train') AS pause,
               (pause >= 0) IS TRUE
        FROM feature_files)
    SELECT * FROM checks
    UNION ALL SELECT 'ready', count(*), count(*) >= 3 FROM checks WHERE passed"""


def _required_columns_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, expected_type,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                    ELSE lower(column_type) END AS actual_type,
               CASE WHEN actual_type = expected_type THEN 'match' WHEN actual_type IS NULL THEN 'missing'
                    ELSE 'mismatch' END AS status,
               absent + IF(column_type = 'DOUBLE', nans, 0) AS null_count,
               status = 'match' AND null_count = 0 AS passed
        FROM (VALUES ('country_code', 'string'), ('period_start', 'timestamp'), ('price_eur_mwh', 'double'),
                     ('load_mw', 'double'), ('lag_24h', 'double'), ('lag_168h', 'double'),
                     ('price_mean_24h', 'double'), ('hour', 'tinyint'), ('is_weekend', 'tinyint'))
                 AS expected(column_name, expected_type)
             LEFT JOIN (DESCRIBE {table}) USING (column_name)
             LEFT JOIN (SELECT column_name, count(*) - count(cell) AS absent,
                               count(*) FILTER (cell IN ('nan', '-nan')) AS nans
                        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
                             UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
                        GROUP BY column_name) USING (column_name)"""


REQUIRED_COLUMNS = " UNION ALL ".join(
    map(_required_columns_sql, ("feature_files", "raw_load", "api_predictions"))
)

SPLIT_AUDIT = f"""
    WITH zones AS ({SPLIT_LEAKAGE})
    SELECT 'schema' AS check_name, column_name AS subject, status = 'match' AS passed
    FROM ({_required_columns_sql("feature_files")})
    WHERE column_name IN ('period_start', 'price_eur_mwh', 'load_mw', 'lag_24h', 'hour', 'is_weekend')
    UNION ALL
    SELECT 'nulls', column_name, sum(missing) = 0 FROM ({MISSING_COUNTS})
    WHERE dataset IN ('train', 'val', 'test')
      AND column_name IN ('price_eur_mwh', 'lag_24h', 'lag_168h', 'price_mean_24h')
    GROUP BY column_name
    UNION ALL
    SELECT 'order', country_code, is_sorted IS NOT FALSE FROM zones LEFT JOIN ({STORED_ORDER}) USING (country_code)
    UNION ALL SELECT 'extremes', 'price_eur_mwh', NOT {_HAS_EXTREME_PRICE} FROM {_SPLIT_ROWS}
    UNION ALL SELECT 'leakage', country_code, NOT leak FROM zones
    UNION ALL
    SELECT 'verdict', 'all', count(*) = 0 AND (SELECT count(DISTINCT dataset) = 3 FROM {_SPLIT_ROWS})
    FROM zones WHERE leak"""
