"""DuckDB SQL equivalents of the queries in :mod:`spotwatt.queries.features`."""

from spotwatt.queries.ingestion_sql import MERGED_GENERATION, MERGED_LOAD, MERGED_PRICES
from spotwatt.schemas import FUEL_COLUMNS, FUEL_LABELS, LOAD, NUMERIC_FEATURES, PRICE

HOUR = "date_trunc('hour', period_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"

_ZONE_WINDOW = "in_zone AS (PARTITION BY country_code ORDER BY period_start)"
_LAST_DAY_FRAME = "(in_zone ROWS 23 PRECEDING)"
_PRIOR_DAY_FRAME = "(in_zone ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)"
_LAST_WEEK_FRAME = "(in_zone ROWS 167 PRECEDING)"
_MARKET_COLUMNS = (PRICE, LOAD, *FUEL_COLUMNS)
_MATRIX_VALUES = (PRICE, *NUMERIC_FEATURES)
_STORED_TABLE_NAMES = ("raw_day_ahead_prices", "raw_load", "raw_generation_long")


def _pivot_generation_sql(generation: str) -> str:
    fuel_exprs = ", ".join(
        f"coalesce(sum(gen_mw) FILTER (fuel_type = '{fuel}'), 0)::DECIMAL(18, 2) AS {fuel.lower()}"
        for fuel in FUEL_LABELS
    )
    return f"SELECT country_code, period_start, {fuel_exprs} FROM {generation} GROUP BY ALL"


def _align_series_sql(prices: str, load: str, generation: str) -> str:
    value_exprs = ", ".join(f"{name}::DOUBLE AS {name}" for name in _MARKET_COLUMNS)
    return f"""
        SELECT country_code, period_start, {value_exprs}
        FROM {prices} LEFT JOIN {load} USING (country_code, period_start)
                      LEFT JOIN ({_pivot_generation_sql(generation)}) USING (country_code, period_start)"""


def _forward_fill_hourly_sql(*tables: str) -> str:
    mean_exprs = ", ".join(f"avg({name}) AS {name}" for name in _MARKET_COLUMNS)
    return f"""
        SELECT * RENAME (load_mw AS own_load),
               coalesce(last_value(load_mw IGNORE NULLS) OVER in_zone, 0) AS filled_load,
               max(period_start) FILTER (load_mw IS NOT NULL) OVER in_zone AS source_hour
        FROM (SELECT country_code, {HOUR} AS period_start, {mean_exprs} FROM ({_align_series_sql(*tables)}) GROUP BY 1, 2)
        WINDOW {_ZONE_WINDOW}"""


def _full_window_mean_sql(column: str, frame: str, window_size: int) -> str:
    return f"CASE WHEN count({column}) OVER {frame} = {window_size} THEN avg({column}) OVER {frame} END"


_CALENDAR = """
    hour(period_start AT TIME ZONE 'UTC')::TINYINT AS hour,
    isodow(period_start AT TIME ZONE 'UTC')::TINYINT AS dayofweek,
    month(period_start AT TIME ZONE 'UTC')::TINYINT AS month,
    (isodow(period_start AT TIME ZONE 'UTC') IN (6, 7))::TINYINT AS is_weekend"""
_PRICE_CAP = """
    (country_code = 'ES' AND period_start >= TIMESTAMPTZ '2022-06-01 00:00:00+00'
     AND period_start < TIMESTAMPTZ '2023-06-01 00:00:00+00')::TINYINT AS es_price_cap_flag"""
_SPLIT = """
    CASE WHEN row_number() OVER in_zone <= floor(count(*) OVER (PARTITION BY country_code) * 0.70::DOUBLE)
             THEN 'train'
         WHEN row_number() OVER in_zone <= floor(count(*) OVER (PARTITION BY country_code) * 0.85::DOUBLE)
             THEN 'val'
         ELSE 'test' END AS split"""


def _feature_matrix_sql(*tables: str) -> str:
    return f"""
        SELECT country_code, period_start, price_eur_mwh, filled_load AS load_mw, {", ".join(FUEL_COLUMNS)},
               {_CALENDAR},
               lag(price_eur_mwh, 24) OVER in_zone AS lag_24h, lag(price_eur_mwh, 168) OVER in_zone AS lag_168h,
               {_full_window_mean_sql(PRICE, _LAST_DAY_FRAME, 24)} AS price_mean_24h,
               {_full_window_mean_sql("filled_load", _LAST_WEEK_FRAME, 168)} AS load_mean_7d, {_PRICE_CAP}
        FROM ({_forward_fill_hourly_sql(*tables)}) WINDOW {_ZONE_WINDOW}
        QUALIFY price_eur_mwh + lag_24h + lag_168h IS NOT NULL"""


def assign_splits_sql(query: str) -> str:
    """Build SQL that adds a chronological train/val/test ``split`` column to ``query``, per zone."""
    return f"SELECT *, {_SPLIT} FROM ({query}) WINDOW {_ZONE_WINDOW}"


NAMED_SERIES = """
    SELECT 'price' AS series, country_code, period_start, price_eur_mwh::DOUBLE AS reading FROM raw_day_ahead_prices
    UNION ALL SELECT 'load', country_code, period_start, load_mw FROM raw_load
    UNION ALL SELECT 'generation:' || fuel_type, country_code, period_start, gen_mw FROM raw_generation_long"""

HOURLY_PRICES = f"""
    SELECT country_code, {HOUR} AS period_start, avg(price_eur_mwh) AS price_eur_mwh
    FROM raw_day_ahead_prices GROUP BY 1, 2"""

FEATURE_MATRIX = _feature_matrix_sql(*_STORED_TABLE_NAMES)

_MATRIX_AFTER_INGESTION = _feature_matrix_sql(
    f"({MERGED_PRICES})", f"({MERGED_LOAD})", f"({MERGED_GENERATION})"
)

SPLIT_MATRIX_AFTER_INGESTION = assign_splits_sql(_MATRIX_AFTER_INGESTION)

DATASET_SUMMARY = f"""
    SELECT dataset, country_code, count(*) AS row_count, min(period_start) AS first_period,
           max(period_start) AS last_period, avg(price_eur_mwh) AS price_mean
    FROM (SELECT *, unnest(['full', split]) AS dataset FROM ({assign_splits_sql(FEATURE_MATRIX)})) GROUP BY ALL"""

_ANY_DIFFERENCE = " OR ".join(
    f"(earlier.{name} IS NULL) <> (later.{name} IS NULL) OR abs(earlier.{name} - later.{name}) > 0.000001"
    for name in _MATRIX_VALUES
)

MATRIX_CHANGES = f"""
    WITH earlier AS ({FEATURE_MATRIX}), later AS ({_MATRIX_AFTER_INGESTION})
    SELECT country_code, period_start, {", ".join(f"later.{name}" for name in _MATRIX_VALUES)},
           CASE WHEN earlier.hour IS NULL THEN 'insert' WHEN later.hour IS NULL THEN 'delete' ELSE 'update' END
               AS change_kind
    FROM earlier FULL JOIN later USING (country_code, period_start) WHERE {_ANY_DIFFERENCE}"""

ZONE_COVERAGE = f"""
    SELECT country_code, count(*) FILTER (series = 'price') AS price_rows,
           count(*) FILTER (series = 'load') AS load_rows,
           count(*) FILTER (series LIKE 'generation%') AS generation_rows,
           min(period_start) AS first_period, max(period_start) AS last_period,
           count(load_mw) FILTER (series = 'price') AS prices_with_load,
           count(solar) FILTER (series = 'price') AS prices_with_generation
    FROM ({NAMED_SERIES}) LEFT JOIN ({_align_series_sql(*_STORED_TABLE_NAMES)}) USING (country_code, period_start)
    GROUP BY country_code"""

HOURLY_GAPS = f"""
    SELECT series, country_code,
           lag(present) OVER (PARTITION BY series, country_code ORDER BY present) + INTERVAL 1 HOUR AS gap_start,
           present AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 3600000000 AS missing_hours
    FROM (SELECT DISTINCT split_part(series, ':', 1) AS series, country_code, {HOUR} AS present
          FROM ({NAMED_SERIES}))
    QUALIFY missing_hours > 0"""

PIVOTED_GENERATION = _pivot_generation_sql("raw_generation_long")

ALIGNED_SERIES = _align_series_sql(*_STORED_TABLE_NAMES)

HOURLY_MEANS = f"""
    SELECT series, country_code, {HOUR} AS period_start, count(reading) AS readings, avg(reading) AS mean_value
    FROM ({NAMED_SERIES}) GROUP BY 1, 2, 3"""

FILLED_LOAD = f"""
    SELECT country_code, period_start, filled_load AS load_mw, source_hour FROM ({_forward_fill_hourly_sql(*_STORED_TABLE_NAMES)})"""

PRICE_LAGS = f"""
    SELECT *, lag(price_eur_mwh, 24) OVER in_zone AS lag_24h, lag(price_eur_mwh, 168) OVER in_zone AS lag_168h,
           (epoch_us(period_start) - epoch_us(lag(period_start, 24) OVER in_zone)) // 3600000000 AS age_24h,
           (epoch_us(period_start) - epoch_us(lag(period_start, 168) OVER in_zone)) // 3600000000 AS age_168h
    FROM ({HOURLY_PRICES}) WINDOW {_ZONE_WINDOW}"""

ROLLING_PRICE_MEANS = f"""
    SELECT *, {_full_window_mean_sql(PRICE, _LAST_DAY_FRAME, 24)} AS price_mean_24h,
           {_full_window_mean_sql(PRICE, _PRIOR_DAY_FRAME, 24)} AS prior_mean_24h
    FROM ({HOURLY_PRICES}) WINDOW {_ZONE_WINDOW}"""

ROLLING_LOAD_MEAN = f"""
    SELECT country_code, period_start, {_full_window_mean_sql("filled_load", _LAST_WEEK_FRAME, 168)} AS load_mean_7d,
           CASE WHEN load_mean_7d IS NOT NULL THEN 168 - count(own_load) OVER {_LAST_WEEK_FRAME} END::INTEGER
               AS filled_rows
    FROM ({_forward_fill_hourly_sql(*_STORED_TABLE_NAMES)}) WINDOW {_ZONE_WINDOW}"""

CALENDAR_FIELDS = f"SELECT country_code, period_start, {_CALENDAR}, {_PRICE_CAP} FROM raw_day_ahead_prices"

SPLIT_PRICES = f"""
    SELECT country_code, period_start, row_number() OVER in_zone AS row_no, {_SPLIT}
    FROM raw_day_ahead_prices WINDOW {_ZONE_WINDOW}"""

NEXT_HOUR_INPUTS = f"""
    SELECT country_code, latest + INTERVAL 1 HOUR AS next_hour, prices[24] AS lag_24h, prices[168] AS lag_168h,
           CASE WHEN list_count(prices[1:24]) = 24 THEN list_avg(prices[1:24]) END AS prior_mean_24h
    FROM (SELECT country_code, max(period_start) AS latest,
                 list(price_eur_mwh ORDER BY period_start DESC) AS prices
          FROM ({HOURLY_PRICES}) GROUP BY country_code)"""
