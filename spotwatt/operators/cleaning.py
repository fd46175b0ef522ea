"""Per-response cleaning of raw landed data.

A response is the set of rows with the same ``fetch_id``. Rows that also share a ``seq`` are ingestion duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    explode,
    first,
    length,
    lit,
    min_by,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from spotwatt.feeds import Feed
from spotwatt.functions.numbers import nan_to_null
from spotwatt.functions.times import HOURS_PER_WEEK, parse_instant
from spotwatt.operators.ordering import BLOCK, add_time_blocks
from spotwatt.operators.sizing import (
    PARTITION_BUCKET,
    repartition_by_bucket,
    estimate_num_partitions,
)
from spotwatt.schemas import SERIES_KEY, TIME, ZONE
from spotwatt.scratch import materialize

RESPONSE_KEY = ("fetch_id", *SERIES_KEY)


def with_parsed_timestamps(raw_df: DataFrame) -> DataFrame:
    """Parse ``period_start`` from a string to a timestamp, dropping rows that fail to parse."""
    # Exploding a single-element array keeps the optimizer from duplicating the parse expression in the filter.
    parsed_df = raw_df.withColumn(TIME, explode(array(parse_instant(col(TIME)))))
    return parsed_df.filter(col(TIME).isNotNull())


def is_valid_zone(feed: Feed) -> Column:
    """Return whether the zone code fits the length limit, if any, of the feed's stored table."""
    return (
        lit(True)
        if feed.max_zone_length is None
        else length(ZONE) <= feed.max_zone_length
    )


def normalize(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate raw price or load rows, parse their timestamps (null if invalid) and replace NaN with null."""
    reading = nan_to_null(col(feed.value)).alias("reading")
    parsed_df = raw_df.select(
        "fetch_id", "seq", ZONE, parse_instant(col(TIME)).alias(TIME), reading
    )
    # Co-locate adjacent rows of a response to improve shuffle compression.
    bucket_key = xxhash64("fetch_id", shiftright("seq", 10))
    bucketed_df = repartition_by_bucket(
        parsed_df,
        estimate_num_partitions(raw_df.sparkSession, raw_df.count()),
        bucket_key,
    )
    return (
        bucketed_df.groupBy(PARTITION_BUCKET, "fetch_id", "seq", *SERIES_KEY)
        .agg(first("reading").alias("reading"))
        .drop(PARTITION_BUCKET)
    )


def valid_first_readings(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Keep the first reading per response, zone and timestamp, if it is within the valid range.

    An invalid first reading drops that timestamp from the response, since later duplicates are no more reliable.
    """
    first_values = [
        min_by(name, "seq").alias(name)
        for name in ("run_at", "window_start", feed.value)
    ]
    # Partition by zone and week to improve compression and co-locate overlapping responses before the next shuffle.
    partitioned_df = add_time_blocks(parsed_df, HOURS_PER_WEEK).repartition(ZONE, BLOCK)
    first_readings = (
        partitioned_df.groupBy(BLOCK, *RESPONSE_KEY).agg(*first_values).drop(BLOCK)
    )
    return first_readings.filter(col(feed.value).between(*feed.valid_range))


def rejected_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct price or load rows that cleaning rejects, with their value and first matching reason."""
    parsed_df = raw_df.select(
        "fetch_id",
        "seq",
        ZONE,
        col(TIME).alias("period_text"),
        parse_instant(col(TIME)).alias(TIME),
        col(feed.value).alias("reading"),
    )
    duplicate_keys = materialize(
        with_parsed_timestamps(raw_df)
        .groupBy(*RESPONSE_KEY)
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .filter(col("first_seq") < col("last_seq"))
    )
    reading = col("reading")
    reason = (
        when(col(TIME).isNull(), "bad_time")
        .when(col("seq") > col("first_seq"), "repeated_instant")
        .when(nan_to_null(reading).isNull(), "missing_value")
        .when(~reading.between(*feed.valid_range), "out_of_range")
        .when(~is_valid_zone(feed), "zone_too_long")
    )
    return (
        parsed_df.join(duplicate_keys, list(RESPONSE_KEY), "left")
        .select("fetch_id", "seq", ZONE, "period_text", reason.alias("reason"), reading)
        .filter(col("reason").isNotNull())
        .distinct()
    )


def count_response_rows(
    raw_df: DataFrame, flags: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count each response's rows before (``landed``) and after (``received``) deduplication.

    Sequence numbers are packed into 64-bit bitmaps before the shuffle, which moves 1/64 of the rows
    that a distinct count would.

    Args:
        flags: Named conditions, each reported as true if any row of the response satisfies it.
    """
    flags = flags or {}
    position_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("seq", lit(64)).cast("int")
    )
    bitmaps = raw_df.groupBy("fetch_id", shiftright("seq", 6)).agg(
        count("*").alias("landed"),
        bit_or(position_bit).alias("positions"),
        *[bool_or(condition).alias(name) for name, condition in flags.items()],
    )
    return bitmaps.groupBy("fetch_id").agg(
        F.sum("landed").alias("landed"),
        F.sum(bit_count("positions")).alias("received"),
        *[bool_or(name).alias(name) for name in flags],
    )


def cleaning_counts(raw_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Count the rows landed, received, ``kept`` by :func:`valid_first_readings` and removed per response."""
    valid_counts = valid_df.groupBy("fetch_id").agg(count("*").alias("kept"))
    return (
        count_response_rows(raw_df)
        .join(valid_counts, "fetch_id", "left")
        .fillna(0, ["kept"])
        .withColumn("removed", col("received") - col("kept"))
    )
