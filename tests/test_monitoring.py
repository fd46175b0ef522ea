from spotwatt.operators import monitoring
from spotwatt.operators.frames import create_local_dataframe
from spotwatt.schemas import FEATURE_MATRIX, PREDICTION_LOG, STORED_PRICES
from tests.builders import (
    NAN,
    timestamp_at,
    feature_row,
    price_row,
    collect_records,
    settings,
)

WEDNESDAY = 2


def create_prediction_log_df(spark, *rows):
    defaults = {
        "country_code": "FR",
        "logged_at": "2023-01-25T00:10:00",
        "dayofweek": WEDNESDAY,
        "hour": 5,
    }
    return create_local_dataframe(
        spark, [defaults | row for row in rows], PREDICTION_LOG.schema
    )


def test_prediction_history_sorts_descending_with_invalid_timestamps_last(spark):
    timestamps = [
        "yesterday",
        *(f"2023-01-25T{hour:02}:00:00" for hour in (3, 1, 3, 9, 0)),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history = collect_records(
            monitoring.prediction_history(
                create_prediction_log_df(
                    spark, *[{"logged_at": ts} for ts in timestamps]
                )
            )
        )
    assert [row["logged_time"] for row in history] == [
        timestamp_at(9),
        timestamp_at(3),
        timestamp_at(3),
        timestamp_at(1),
        timestamp_at(0),
        None,
    ]


def test_served_accuracy_uses_mean_price_of_target_hour(spark):
    log_df = create_prediction_log_df(
        spark,
        {"prediction_eur_mwh": 18},
        {"prediction_eur_mwh": 14},
        {"prediction_eur_mwh": NAN},
        {"prediction_eur_mwh": 1, "hour": 0},
    )
    prices_df = create_local_dataframe(
        spark,
        [price_row(0, 1), price_row(5, 10), price_row(5.5, 20), price_row(5.75, None)],
        STORED_PRICES.schema,
    )
    (accuracy,) = collect_records(monitoring.served_accuracy(log_df, prices_df))
    assert [accuracy[name] for name in ("logged", "matched", "mae", "bias")] == [
        4,
        2,
        2,
        1,
    ]


def test_input_skew_compares_logged_inputs_with_feature_matrix(spark):
    log_df = create_prediction_log_df(
        spark, {"lag_24h": 4}, {"lag_24h": 0}, {"lag_24h": 99, "hour": 6}
    )
    (skew,) = collect_records(
        monitoring.input_skew(
            log_df,
            create_local_dataframe(spark, [feature_row(5)], FEATURE_MATRIX.schema),
        )
    )
    assert tuple(skew.values()) == ("FR", "lag_24h", 2, 1, 2)
