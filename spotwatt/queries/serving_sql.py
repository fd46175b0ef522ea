"""DuckDB SQL equivalents of the queries in :mod:`spotwatt.queries.serving` that need no fitted model."""

from spotwatt.operators.requests import JSON_KEYS, INTEGER_RANGES
from spotwatt.queries.features_sql import FEATURE_MATRIX, HOURLY_PRICES
from spotwatt.schemas import HISTORY_FEATURES, MODEL_INPUTS, NUMERIC_FEATURES

LOG_WITH_TIMESTAMPS = r"""
    SELECT *, IF(isfinite(prediction_eur_mwh), prediction_eur_mwh, NULL) AS finite,
           CASE WHEN regexp_full_match(logged_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?')
                THEN TRY_CAST(logged_at AS TIMESTAMP) END AS utc_time
    FROM api_predictions"""

PREDICTION_HISTORY = f"""
    SELECT utc_time AT TIME ZONE 'UTC' AS logged_time, prediction_eur_mwh, model_alias
    FROM ({LOG_WITH_TIMESTAMPS}) ORDER BY logged_time DESC NULLS LAST"""

PREDICTION_SUMMARY = f"""
    SELECT model_name, model_alias, count(*) AS logged, count(finite) AS prediction_count,
           avg(finite) AS prediction_mean, stddev_pop(finite) AS prediction_std,
           min(finite) AS prediction_min, max(finite) AS prediction_max
    FROM ({LOG_WITH_TIMESTAMPS}) GROUP BY ALL"""

EXPORTED_PREDICTIONS = """
    SELECT country_code, logged_at, prediction_eur_mwh, model_name, model_alias FROM api_predictions"""

_LOG_WITH_TARGET_HOUR = f"""
    SELECT *, CASE WHEN dayofweek BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23
                   THEN date_trunc('week', utc_time) + to_hours(dayofweek * 24 + hour) END AS this_week,
           IF(this_week > utc_time, this_week, this_week + INTERVAL 7 DAY) AT TIME ZONE 'UTC' AS period_start
    FROM ({LOG_WITH_TIMESTAMPS})"""

SERVED_ACCURACY = f"""
    SELECT model_name, model_alias, country_code, count(*) AS logged, count(finite - price_eur_mwh) AS matched,
           sqrt(avg(pow(finite - price_eur_mwh, 2))) AS rmse, avg(abs(finite - price_eur_mwh)) AS mae,
           avg(finite - price_eur_mwh) AS bias
    FROM ({_LOG_WITH_TARGET_HOUR}) LEFT JOIN ({HOURLY_PRICES}) USING (country_code, period_start) GROUP BY ALL"""

_FEATURE_DIFFERENCES = ", ".join(
    f"('{name}', sent.{name} - own.{name})" for name in HISTORY_FEATURES
)

INPUT_SKEW = f"""
    WITH sent AS ({_LOG_WITH_TARGET_HOUR}), own AS ({FEATURE_MATRIX})
    SELECT country_code, feature, count(*) AS compared, avg(excess) AS mean_difference,
           avg(abs(excess)) AS mean_absolute_difference
    FROM sent JOIN own USING (country_code, period_start),
         LATERAL (VALUES {_FEATURE_DIFFERENCES}) AS excesses(feature, excess)
    WHERE isfinite(excess) GROUP BY ALL"""


def _parse_number_sql(name: str) -> str:
    json_path = f"'$.{JSON_KEYS[name]}'"
    text_expr = f"json_extract_string(request, {json_path})"
    number_expr = rf"""
        CASE json_type(request, {json_path})
             WHEN 'BOOLEAN' THEN ({text_expr} = 'true')::DOUBLE
             WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract({text_expr}, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
             ELSE TRY_CAST({text_expr} AS DOUBLE) END"""
    if name not in INTEGER_RANGES:
        return f"{number_expr} AS {name}"
    min_value, max_value = INTEGER_RANGES[name]
    return f"CASE WHEN {number_expr} IN {tuple(range(min_value, max_value + 1))} THEN {number_expr} END::INTEGER AS {name}"


_FIELD_ERRORS = ", ".join(
    f"IF({name} IS NULL, '{name}', NULL)" for name in sorted(MODEL_INPUTS)
)
_ACCEPTED_INPUTS = ", ".join(
    f"IF(errors = '', {name}, NULL) AS {name}" for name in MODEL_INPUTS
)

VALIDATED_REQUESTS = f"""
    WITH parsed AS (SELECT DISTINCT request_id, IF(json_valid(body), body, 'null') AS request FROM score_requests),
    typed AS (
        SELECT request_id, json_type(request) = 'OBJECT' AS is_object,
               IF(json_type(request, '$.country_code') = 'VARCHAR', request ->> '$.country_code', NULL)
                   AS country_code,
               {", ".join(map(_parse_number_sql, NUMERIC_FEATURES))}
        FROM parsed)
    SELECT request_id, errors = '' AS accepted, errors, {_ACCEPTED_INPUTS}
    FROM (SELECT *, IF(is_object, concat_ws(',', {_FIELD_ERRORS}), 'body') AS errors FROM typed)"""

REJECTIONS_BY_FIELD = f"""
    SELECT field, count(*) AS requests, count(*) FILTER (field = errors) AS sole_fault
    FROM (SELECT errors, unnest(string_split(errors, ',')) AS field FROM ({VALIDATED_REQUESTS}) WHERE NOT accepted)
    GROUP BY field"""

_FEATURE_VALUES = ", ".join(f"('{name}', {name}::DOUBLE)" for name in NUMERIC_FEATURES)

DISTRIBUTION_DISTANCES = f"""
    WITH sides AS (
        SELECT true AS trained, * FROM feature_files WHERE dataset = 'train'
        UNION ALL BY NAME SELECT false AS trained, * REPLACE (dayofweek + 1 AS dayofweek) FROM api_predictions),
    cells AS (
        SELECT scope, zone, feature, trained, IF(isfinite(amount), amount + 0, NULL) AS finite
        FROM sides, LATERAL (VALUES {_FEATURE_VALUES}) AS features(feature, amount),
             LATERAL (VALUES ('zone', country_code), ('all', '*')) AS scopes(scope, zone)
        WHERE zone IS NOT NULL),
    shares AS (
        SELECT *, count(finite) FILTER (trained) OVER below / nullif(count(finite) FILTER (trained) OVER whole, 0)
                - count(finite) FILTER (NOT trained) OVER below
                  / nullif(count(finite) FILTER (NOT trained) OVER whole, 0) AS gap
        FROM cells WINDOW whole AS (PARTITION BY scope, zone, feature), below AS (whole ORDER BY finite))
    SELECT scope, zone AS country_code, feature,
           count(finite) FILTER (trained) AS train_count, count(finite) FILTER (NOT trained) AS served_count,
           count(*) FILTER (trained) - train_count AS train_missing,
           count(*) FILTER (NOT trained) - served_count AS served_missing, max(abs(gap)) AS distance
    FROM shares GROUP BY scope, zone, feature"""
