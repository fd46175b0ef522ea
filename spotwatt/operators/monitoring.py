"""Reports on served predictions and forecast accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    grouping,
    spark_partition_id,
    struct,
    when,
)

from spotwatt.functions import metrics
from spotwatt.functions.numbers import finite_or_null, is_finite
from spotwatt.functions.times import (
    epoch_hour,
    truncate_to_hour,
    next_epoch_hour_at,
    parse_utc,
)
from spotwatt.operators.frames import explode_records
from spotwatt.operators.series import aggregate_hourly_prices
from spotwatt.operators.split_checks import ALL_ZONES
from spotwatt.schemas import HISTORY_FEATURES, PREDICTION, PRICE, TIME, ZONE

MODEL = ("model_name", "model_alias")
NAIVE_PREDICTORS = ("lag_24h", "lag_168h")


def prediction_history(log_df: DataFrame) -> DataFrame:
    """Return all served predictions, newest first. Unparseable timestamps become null and sort last."""
    parsed_df = log_df.select(
        parse_utc(col("logged_at")).alias("logged_time"), PREDICTION, "model_alias"
    )
    # A tie-breaker avoids skew in the sort when many timestamps are equal or null.
    tagged_df = parsed_df.withColumn("origin", spark_partition_id())
    return tagged_df.orderBy(desc_nulls_last("logged_time"), "origin").drop("origin")


def prediction_summary(log_df: DataFrame) -> DataFrame:
    """Return the logged row count and statistics of the finite predictions per model and alias."""
    statistics = metrics.prediction_statistics(col(PREDICTION))
    return log_df.groupBy(*MODEL).agg(count("*").alias("logged"), *statistics)


def hourly_predictions(log_df: DataFrame) -> DataFrame:
    """Aggregate finite predictions per UTC hour, model and alias. Also supports streaming DataFrames."""
    valid_df = log_df.withColumn("logged_time", parse_utc(col("logged_at"))).filter(
        col("logged_time").isNotNull() & is_finite(col(PREDICTION))
    )
    return valid_df.groupBy(
        truncate_to_hour(col("logged_time")).alias("hour_start"), *MODEL
    ).agg(
        count("*").alias("prediction_count"),
        avg(PREDICTION).alias("prediction_mean"),
        F.min(PREDICTION).alias("prediction_min"),
        F.max(PREDICTION).alias("prediction_max"),
        F.max(struct("logged_time", PREDICTION))[PREDICTION].alias("latest_prediction"),
    )


def served_accuracy(log_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute error metrics for served predictions against actual prices, per model, alias and zone."""
    # Using a join key that differs from the grouping key forces a separate shuffle of the prices.
    # Adaptive query execution needs that shuffle to split a skewed, high-traffic hour.
    actuals = aggregate_hourly_prices(prices).select(
        ZONE, epoch_hour(col(TIME)).alias("target"), PRICE
    )
    actual = col(PRICE)
    predicted = finite_or_null(col(PREDICTION))
    return (
        _with_target_hour(log_df)
        .join(actuals, [ZONE, "target"], "left")
        .groupBy(*MODEL, ZONE)
        .agg(
            count("*").alias("logged"),
            count(predicted - actual).alias("matched"),
            metrics.rmse(actual, predicted).alias("rmse"),
            metrics.mae(actual, predicted).alias("mae"),
            avg(predicted - actual).alias("bias"),
        )
    )


def input_skew(log_df: DataFrame, matrix: DataFrame) -> DataFrame:
    """Compare request values with the feature matrix for the same hour, per zone and history feature.

    Callers compute lags and trailing means themselves. Computing them differently causes training-serving
    skew, which validating a single request cannot detect.
    """
    expected_df = matrix.select(
        ZONE,
        epoch_hour(col(TIME)).alias("target"),
        struct(*HISTORY_FEATURES).alias("own"),
    )
    differences = explode_records(
        {"feature": name, "excess": col(name) - col("own")[name]}
        for name in HISTORY_FEATURES
    )
    return (
        _with_target_hour(log_df)
        .join(expected_df, [ZONE, "target"])
        .select(ZONE, differences)
        .filter(is_finite(col("excess")))
        .groupBy(ZONE, "feature")
        .agg(
            count("*").alias("compared"),
            avg("excess").alias("mean_difference"),
            avg(F.abs("excess")).alias("mean_absolute_difference"),
        )
    )


def _with_target_hour(log_df: DataFrame) -> DataFrame:
    """Add ``target``, the next epoch hour matching the request's weekday and hour, since requests have no date."""
    target_hour = next_epoch_hour_at(
        parse_utc(col("logged_at")), col("dayofweek"), col("hour")
    )
    return log_df.withColumn("target", target_hour)


def forecast_errors(
    df: DataFrame, predictors: Sequence[str] = NAIVE_PREDICTORS
) -> DataFrame:
    """Compute error metrics for each predictor column against the actual price, per zone and overall."""
    actual = col(PRICE)
    predicted = col("predicted")
    is_overall = col("is_overall")
    return (
        df.select(
            ZONE,
            PRICE,
            explode_records(
                {"predictor": name, "predicted": col(name)} for name in predictors
            ),
        )
        .filter(is_finite(actual) & is_finite(predicted))
        .groupingSets([["predictor", ZONE], ["predictor"]], "predictor", ZONE)
        .agg(
            (grouping(ZONE) == 1).alias("is_overall"),
            struct(
                count("*").alias("row_count"), *metrics.error_metrics(actual, predicted)
            ).alias("errors"),
        )
        .filter(is_overall | col(ZONE).isNotNull())
        .select(
            "predictor",
            when(is_overall, "all").otherwise("zone").alias("scope"),
            when(is_overall, ALL_ZONES).otherwise(col(ZONE)).alias(ZONE),
            "errors.*",
        )
    )
