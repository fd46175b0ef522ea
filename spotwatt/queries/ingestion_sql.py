"""DuckDB SQL equivalents of the queries in :mod:`spotwatt.queries.ingestion`."""

from spotwatt.schemas import LABEL_TO_FUEL, NESTED_LABELS

_PARSED_TIMESTAMP = r"""
    CASE WHEN regexp_full_match(period_start, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(Z|[+-]\d\d:\d\d)')
         THEN TRY_CAST(period_start AS TIMESTAMPTZ) END"""

SERIES_ROWS = f"""
    SELECT *, {_PARSED_TIMESTAMP} AS instant,
           reading BETWEEN IF(feed = 'price', -500, 0) AND IF(feed = 'price', 5000, 100000) AS in_range
    FROM (SELECT DISTINCT 'price' AS feed, * RENAME (price_eur_mwh AS reading) FROM price_feed
          UNION ALL
          SELECT DISTINCT 'load', * FROM load_feed)"""

CLEANED_ROWS = f"""
    SELECT * FROM ({SERIES_ROWS}) WHERE instant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, fetch_id, country_code, instant ORDER BY seq) = 1 AND in_range"""

# Cast via VARCHAR to round the decimal representation rather than the binary float, so 1.005 becomes 1.01.
_INCOMING_PRICES = f"""
    SELECT country_code, instant AS period_start, reading::VARCHAR::DECIMAL(10, 2) AS incoming, fetch_id
    FROM ({CLEANED_ROWS}) WHERE feed = 'price'
    QUALIFY row_number() OVER (PARTITION BY country_code, instant ORDER BY run_at DESC, window_start, fetch_id) = 1"""

_INCOMING_LOAD = f"""
    SELECT country_code, instant AS period_start, reading::VARCHAR::DECIMAL(10, 2) AS incoming
    FROM ({CLEANED_ROWS}) WHERE feed = 'load' AND length(country_code) <= 5
    QUALIFY row_number() OVER (PARTITION BY country_code, instant ORDER BY run_at, window_start, fetch_id) = 1"""

_AMOUNTS = ", ".join(
    (
        f"('{label}', 'output', '{fuel}', {label}.output_mw), "
        f"('{label}', 'consumption', '{fuel}', {label}.consumption_mw)"
        if label in NESTED_LABELS
        else f"('{label}', 'output', '{fuel}', {label})"
    )
    for label, fuel in LABEL_TO_FUEL.items()
)

_GENERATION_AMOUNTS = f"""
    SELECT fetch_id, seq, raw_fuel, measure, country_code, instant AS period_start, fuel_type, gen_mw,
           run_at, window_start
    FROM (SELECT DISTINCT *, {_PARSED_TIMESTAMP} AS instant FROM generation_feed),
         LATERAL (VALUES {_AMOUNTS}) AS amounts(raw_fuel, measure, fuel_type, gen_mw)
    WHERE instant IS NOT NULL AND NOT isnan(gen_mw)"""

_EARLIEST_RESPONSE = """row_number() OVER (
    PARTITION BY country_code, period_start, fuel_type ORDER BY run_at, window_start, fetch_id) = 1"""

_INGESTION_TIMESTAMP = "TIMESTAMPTZ '2023-06-16 00:00:00+00'"

MERGED_PRICES = f"""
    SELECT country_code, period_start, coalesce(incoming, price_eur_mwh) AS price_eur_mwh
    FROM raw_day_ahead_prices FULL JOIN ({_INCOMING_PRICES}) USING (country_code, period_start)"""

MERGED_LOAD = f"""
    SELECT country_code, period_start, load_mw, ingestion_timestamp FROM raw_load
    UNION ALL
    SELECT country_code, period_start, incoming, {_INGESTION_TIMESTAMP}
    FROM ({_INCOMING_LOAD}) ANTI JOIN raw_load USING (country_code, period_start)"""

MERGED_GENERATION = f"""
    WITH totals AS (
        SELECT country_code, period_start, fuel_type, fetch_id, run_at, window_start,
               TRY_CAST(sum(TRY_CAST(gen_mw::VARCHAR AS DECIMAL(38, 10))) AS DECIMAL(18, 2)) AS total
        FROM ({_GENERATION_AMOUNTS}) GROUP BY ALL HAVING max(abs(gen_mw)) < 1e27),
    incoming AS (
        SELECT * FROM totals WHERE total IS NOT NULL AND length(country_code) <= 10
        QUALIFY {_EARLIEST_RESPONSE})
    SELECT country_code, period_start, fuel_type, gen_mw, ingestion_timestamp FROM raw_generation_long
    UNION ALL
    SELECT country_code, period_start, fuel_type, total, {_INGESTION_TIMESTAMP}
    FROM incoming ANTI JOIN raw_generation_long USING (country_code, period_start, fuel_type)"""

NORMALIZED_SERIES = f"""
    SELECT feed, fetch_id, seq, country_code, instant AS period_start, IF(isnan(reading), NULL, reading) AS reading
    FROM ({SERIES_ROWS})"""

REJECTED_ROWS = f"""
    SELECT feed, fetch_id, seq, country_code, period_start AS period_text,
           CASE WHEN instant IS NULL THEN 'bad_time'
                WHEN seq > min(seq) OVER (PARTITION BY feed, fetch_id, country_code, instant)
                    THEN 'repeated_instant'
                WHEN reading IS NULL OR isnan(reading) THEN 'missing_value'
                WHEN NOT in_range THEN 'out_of_range'
                WHEN feed = 'load' AND length(country_code) > 5 THEN 'zone_too_long' END AS reason
    FROM ({SERIES_ROWS}) QUALIFY reason IS NOT NULL"""

CLEANING_COUNTS = f"""
    WITH sizes AS (
        SELECT feed, fetch_id, count(*) AS landed, count(DISTINCT seq) AS received
        FROM (SELECT 'price' AS feed, fetch_id, seq FROM price_feed
              UNION ALL SELECT 'load', fetch_id, seq FROM load_feed)
        GROUP BY ALL),
    survivors AS (SELECT feed, fetch_id, count(*) AS surviving FROM ({CLEANED_ROWS}) GROUP BY ALL)
    SELECT feed, fetch_id, landed, received, coalesce(surviving, 0) AS kept, received - kept AS removed
    FROM sizes LEFT JOIN survivors USING (feed, fetch_id)"""

UNPIVOTED_GENERATION = (
    f"SELECT * EXCLUDE (run_at, window_start) FROM ({_GENERATION_AMOUNTS})"
)

OUTPUT_AND_CONSUMPTION = f"""
    SELECT country_code, period_start, fuel_type,
           sum(gen_mw) FILTER (measure = 'output') AS output_mw,
           sum(gen_mw) FILTER (measure = 'consumption') AS consumption_mw, fetch_id
    FROM ({_GENERATION_AMOUNTS})
    GROUP BY country_code, period_start, fuel_type, fetch_id, run_at, window_start
    QUALIFY {_EARLIEST_RESPONSE}"""

PRICE_CHANGES = f"""
    SELECT country_code, period_start, IF(known.country_code IS NULL, 'insert', 'update') AS change_kind,
           price_eur_mwh AS old_price, incoming AS new_price, fetch_id
    FROM ({_INCOMING_PRICES}) LEFT JOIN raw_day_ahead_prices AS known USING (country_code, period_start)
    WHERE incoming IS DISTINCT FROM price_eur_mwh"""

LOAD_MERGE_REPORT = f"""
    SELECT country_code,
           count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'same') AS ignored_same,
           count(*) FILTER (outcome = 'revised') AS ignored_revised,
           count(*) FILTER (outcome = 'untouched') AS untouched,
           (max(difference) FILTER (outcome = 'revised'))::DECIMAL(11, 2) AS largest_revision
    FROM (SELECT country_code, abs(incoming - load_mw) AS difference,
                 CASE WHEN known.country_code IS NULL THEN 'inserted' WHEN incoming IS NULL THEN 'untouched'
                      WHEN incoming = load_mw THEN 'same' ELSE 'revised' END AS outcome
          FROM ({_INCOMING_LOAD}) FULL JOIN raw_load AS known USING (country_code, period_start))
    GROUP BY country_code"""
