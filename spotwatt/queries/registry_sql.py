"""DuckDB SQL equivalents of the queries in :mod:`spotwatt.queries.registry`."""

_RUNS = "(SELECT *, metrics['test_rmse'] AS test_rmse FROM model_runs)"


def _best_runs_sql(group_col: str) -> str:
    return f"""
        SELECT {group_col}, run_id, run_name, test_rmse, model_path,
               count(*) OVER (PARTITION BY {group_col}) AS measured_runs
        FROM {_RUNS} WHERE isfinite(test_rmse)
        QUALIFY row_number() OVER (PARTITION BY {group_col} ORDER BY test_rmse, start_time DESC, run_id) = 1"""


RUNS_BY_RECENCY = f"""
    SELECT run_id, experiment, run_name, start_time, IF(isnan(test_rmse), NULL, test_rmse) AS test_rmse,
           row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) AS recency
    FROM {_RUNS}"""

BEST_RUNS = _best_runs_sql("experiment")

EARLY_STOPPING_ROUNDS = """
    WITH losses AS (
        SELECT run_id, generate_subscripts(val_rmse, 1)::INTEGER AS round_no, unnest(val_rmse) AS loss
        FROM model_runs),
    gains AS (
        SELECT *, isfinite(loss) AND (loss < min(loss) FILTER (isfinite(loss)) OVER earlier) IS NOT FALSE AS gained
        FROM losses
        WINDOW earlier AS (
            PARTITION BY run_id ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    progress AS (
        SELECT run_id, round_no, max(round_no) OVER (PARTITION BY run_id) AS rounds,
               max(round_no) FILTER (gained) OVER so_far AS best_round,
               min(loss) FILTER (gained) OVER so_far AS best_rmse
        FROM gains WINDOW so_far AS (PARTITION BY run_id ORDER BY round_no))
    SELECT run_id, rounds, round_no AS stop_round, round_no - coalesce(best_round, 0) = 50 AS patience_spent,
           best_round, best_rmse
    FROM progress WHERE patience_spent OR round_no = rounds
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round_no) = 1"""

PROMOTED_VERSIONS = f"""
    WITH versions AS (
        SELECT model_name, version, run_id, model_alias, false AS is_new FROM model_versions
        UNION ALL
        SELECT model_name, coalesce(max(version), 0) + 1, best.run_id, 'champion', true
        FROM ({_best_runs_sql("model_name")}) AS best LEFT JOIN model_versions USING (model_name)
        GROUP BY model_name, best.run_id)
    SELECT *, (version = max(version) FILTER (model_alias = 'champion') OVER (PARTITION BY model_name)) IS TRUE
                  AS is_champion
    FROM versions"""

RESOLVED_MODELS = f"""
    WITH champions AS (
        SELECT model_name, max(version) AS version, arg_max_null(run_id, version) AS run_id
        FROM model_versions WHERE model_alias = 'champion' GROUP BY model_name),
    saved AS (
        SELECT champions.*, model_path FROM champions JOIN model_runs USING (run_id) WHERE model_path IS NOT NULL)
    SELECT model_name,
           CASE WHEN version IS NOT NULL THEN 'registry' WHEN best.run_id IS NOT NULL THEN 'run' ELSE 'none' END
               AS model_source,
           version, coalesce(saved.run_id, best.run_id) AS run_id,
           coalesce(saved.model_path, best.model_path) AS model_path
    FROM (SELECT model_name FROM model_runs UNION SELECT model_name FROM model_versions)
         LEFT JOIN saved USING (model_name) LEFT JOIN ({_best_runs_sql("model_name")}) AS best USING (model_name)"""
