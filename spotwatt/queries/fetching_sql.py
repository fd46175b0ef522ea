"""DuckDB SQL equivalents of the queries in :mod:`spotwatt.queries.fetching`."""

from spotwatt.queries import ingestion_sql
from spotwatt.queries.ingestion_sql import CLEANED_ROWS, UNPIVOTED_GENERATION
from spotwatt.schemas import LABEL_TO_FUEL, NESTED_LABELS

PLANNED_WINDOWS = """
    WITH series AS (
        SELECT DISTINCT feed, country_code,
               (SELECT date_trunc('day', max(run_at) AT TIME ZONE 'UTC') FROM fetch_log) AS history_end,
               IF(feed = 'generation', INTERVAL 7 DAY, INTERVAL 1 MONTH) AS step
        FROM fetch_log),
    starts AS (SELECT *, unnest(range(TIMESTAMP '2020-01-01', history_end, step)) AS opens FROM series)
    SELECT feed, country_code,
           (row_number() OVER (PARTITION BY feed, country_code ORDER BY opens))::INTEGER AS window_no,
           opens AT TIME ZONE 'UTC' AS window_start,
           least(opens + step, history_end) AT TIME ZONE 'UTC' AS window_end
    FROM starts"""

UNSETTLED_WINDOWS = f"""
    SELECT feed, country_code, window_start, planned.window_end,
           count(fetch_id) AS attempts, count(error_text) AS failures, max(run_at) AS last_run_at
    FROM ({PLANNED_WINDOWS}) AS planned LEFT JOIN fetch_log USING (feed, country_code, window_start)
    GROUP BY feed, country_code, window_start, planned.window_end
    HAVING count(*) FILTER (error_text IS NULL AND fetch_log.window_end >= planned.window_end) = 0"""

CALL_STATUS = """
    WITH landed AS (
        SELECT 'price' AS feed, fetch_id, seq FROM price_feed
        UNION SELECT 'load', fetch_id, seq FROM load_feed
        UNION SELECT 'generation', fetch_id, seq FROM generation_feed)
    SELECT fetch_id, feed, country_code, window_start,
           CASE WHEN error_text IS NOT NULL THEN 'failed' WHEN count(seq) = 0 THEN 'empty' ELSE 'ok' END AS status,
           count(seq) AS row_count, left(error_text, 60) AS error_head
    FROM fetch_log LEFT JOIN landed USING (feed, fetch_id)
    GROUP BY fetch_id, feed, country_code, window_start, error_text"""

RUN_REPORT = f"""
    WITH clean AS (
        SELECT feed, fetch_id, (0, country_code, instant, '') AS item FROM ({CLEANED_ROWS})
        UNION ALL
        SELECT 'generation', fetch_id, (fetch_id, country_code, period_start, fuel_type)
        FROM ({UNPIVOTED_GENERATION}))
    SELECT feed, run_at, country_code, count(DISTINCT fetch_id) AS calls,
           count(DISTINCT fetch_id) FILTER (error_text IS NOT NULL) AS failed_calls,
           count(DISTINCT item) AS rows_sent, count(item) = 0 AS no_data
    FROM fetch_log LEFT JOIN clean USING (feed, fetch_id)
    GROUP BY feed, run_at, country_code"""

# Each recorded value becomes a separate feed row, with only the column for its fuel label populated.
_LABEL_COLUMNS = ", ".join(
    (
        f"{{'output_mw': IF(fuel.label = '{label}', mw, NULL), 'consumption_mw': NULL::DOUBLE}} AS {label}"
        if label in NESTED_LABELS
        else f"IF(fuel.label = '{label}', mw, NULL) AS {label}"
    )
    for label in LABEL_TO_FUEL
)
_CALL = "fetch_id, seq, country_code, run_at, window_start, reading.period_start"

STORE_AFTER_BACKFILL = f"""
    WITH answered AS (
        SELECT feed, response_id AS fetch_id, country_code, 0 AS run_at, window_start,
               generate_subscripts(readings, 1) AS seq, unnest(readings) AS reading
        FROM provider_responses SEMI JOIN ({UNSETTLED_WINDOWS}) USING (feed, country_code, window_start)
        WHERE error_text IS NULL),
    fuels AS (
        SELECT *, generate_subscripts(reading.fuels, 1) AS place, unnest(reading.fuels) AS fuel
        FROM answered WHERE feed = 'generation'),
    price_feed AS (SELECT {_CALL}, reading.amount AS price_eur_mwh FROM answered WHERE feed = 'price'),
    load_feed AS (SELECT {_CALL}, reading.amount AS load_mw FROM answered WHERE feed = 'load'),
    generation_feed AS (
        SELECT {_CALL}, place, side, {_LABEL_COLUMNS}
        FROM fuels, LATERAL (VALUES (1, fuel.output_mw), (2, fuel.consumption_mw)) AS sides(side, mw))
    SELECT 'price' AS feed, country_code, period_start, '' AS fuel_type, price_eur_mwh::DECIMAL(18, 2) AS amount,
           NULL::TIMESTAMPTZ AS ingestion_timestamp
    FROM ({ingestion_sql.MERGED_PRICES})
    UNION ALL
    SELECT 'load', country_code, period_start, '', load_mw, ingestion_timestamp FROM ({ingestion_sql.MERGED_LOAD})
    UNION ALL
    SELECT 'generation', * FROM ({ingestion_sql.MERGED_GENERATION})"""
