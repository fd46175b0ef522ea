"""DuckDB SQL equivalents of the queries in :mod:`spotwatt.queries.training` that need no fitted model."""

from spotwatt.schemas import NUMERIC_FEATURES

_FEATURES = ", ".join(
    f"IF(isnan({name}), NULL, {name}::DOUBLE)" for name in NUMERIC_FEATURES
)

ENCODED_SPLITS = f"""
    WITH zones AS (
        SELECT country_code, row_number() OVER (ORDER BY country_code) - 1 AS place
        FROM feature_files WHERE dataset = 'train' AND country_code IS NOT NULL GROUP BY country_code)
    SELECT row_pos, dataset, coalesce(place, (SELECT count(*) FROM zones))::INTEGER AS zone_index,
           [{_FEATURES}] AS features, IF(isnan(price_eur_mwh), NULL, price_eur_mwh) AS label
    FROM feature_files LEFT JOIN zones USING (country_code) WHERE dataset IN ('train', 'val', 'test')"""

_ERROR_METRICS = """
    count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    CASE WHEN count(DISTINCT price) = 1 THEN (max(abs(miss)) = 0)::DOUBLE
         ELSE 1 - avg(miss * miss) / var_pop(price) END AS r2,
    coalesce(avg(abs(miss / price)) FILTER (abs(price) > 1), 0) AS mape"""

NAIVE_FORECAST_ERRORS = f"""
    WITH misses AS (
        SELECT predictor, country_code, price_eur_mwh AS price, predicted - price_eur_mwh AS miss
        FROM feature_files,
             LATERAL (VALUES ('lag_24h', lag_24h), ('lag_168h', lag_168h)) AS forecasts(predictor, predicted)
        WHERE dataset = 'test' AND isfinite(price_eur_mwh) AND isfinite(predicted))
    SELECT predictor, 'zone' AS scope, country_code, {_ERROR_METRICS}
    FROM misses WHERE country_code IS NOT NULL GROUP BY predictor, country_code
    UNION ALL SELECT predictor, 'all', '*', {_ERROR_METRICS} FROM misses GROUP BY predictor"""
