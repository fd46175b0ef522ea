"""Price history features required to request a prediction for a zone's next hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from spotwatt.functions.numbers import to_hundredths, mean_from_hundredths
from spotwatt.functions.times import epoch_hour, from_epoch_hour
from spotwatt.operators.features import DAY_ROWS, PRIOR_MEAN, WEEK_ROWS
from spotwatt.operators.ordering import top_n_per_key
from spotwatt.schemas import PRICE, TIME, ZONE

LAST_ARRIVAL = "last_arrival"


def hour_totals(prices: DataFrame, arrival: int = 0) -> DataFrame:
    """Convert price rows to partial sums and counts for the hourly mean, which can be merged across batches.

    Args:
        arrival: The batch number. Aggregates report the highest contributing batch as ``last_arrival``.
    """
    return prices.select(
        ZONE,
        epoch_hour(col(TIME)).alias("hour"),
        to_hundredths(col(PRICE)).alias("total"),
        col(PRICE).isNotNull().cast("long").alias("readings"),
        lit(arrival).cast("long").alias(LAST_ARRIVAL),
    )


def recent_hours(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals and keep each zone's latest 168 hours, ranked newest first in ``rows_back``."""
    hourly_totals = partial_totals.groupBy(ZONE, "hour").agg(
        F.sum("total").alias("total"),
        F.sum("readings").alias("readings"),
        F.max(LAST_ARRIVAL).alias(LAST_ARRIVAL),
    )
    return top_n_per_key(hourly_totals, [ZONE], [desc("hour")], WEEK_ROWS, "rows_back")


def request_inputs(recent_totals: DataFrame) -> DataFrame:
    """Compute each zone's next hour, with its lags and trailing mean, from the output of :func:`recent_hours`."""
    price = mean_from_hundredths(col("total"), col("readings"))
    rows_back = col("rows_back")
    last_day_price = when(rows_back <= DAY_ROWS, price)
    return recent_totals.groupBy(ZONE).agg(
        from_epoch_hour(F.max("hour") + 1).alias("next_hour"),
        *[
            F.max(when(rows_back == lag, price)).alias(f"lag_{lag}h")
            for lag in (DAY_ROWS, WEEK_ROWS)
        ],
        when(count(last_day_price) == DAY_ROWS, avg(last_day_price)).alias(PRIOR_MEAN),
        F.max(LAST_ARRIVAL).alias(LAST_ARRIVAL),
    )
