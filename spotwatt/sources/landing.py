"""Read and write landing files: CSV for prices and load, and JSON Lines for generation, whose columns vary."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from spotwatt import feeds
from spotwatt.feeds import Feed
from spotwatt.operators.cleaning import normalize
from spotwatt.operators.frames import union_labelled
from spotwatt.schemas import TIME, ZONE
from spotwatt.sources import text_files

# CSV files are partitioned by a hash of the zone, since zone codes aren't safe to use as directory names.
ZONE_BUCKET = "zone_bucket"
ZONE_BUCKETS = 32


def write_landing_files(df: DataFrame, feed: Feed, landing_dir: str) -> None:
    """Append responses to a feed's landing files. Repeating a write is safe, as rows are deduplicated downstream."""
    path = f"{landing_dir}/{feed.landed.name}"
    if feed.is_wide:
        text_files.write_json(df, path, mode="append")
    else:
        bucketed_df = df.select(
            *feed.landed.columns, _zone_bucket_id(col(ZONE)).alias(ZONE_BUCKET)
        )
        text_files.write_csv(
            bucketed_df.hint("rebalance", ZONE_BUCKET), path, ZONE_BUCKET, mode="append"
        )


def read_landing_files(
    spark: SparkSession, landing_dir: str, feed: Feed, zone: str | None = None
) -> DataFrame:
    """Read a feed's landing files with its declared schema. Filtering by ``zone`` prunes the other CSV buckets."""
    path = f"{landing_dir}/{feed.landed.name}"
    if feed.is_wide:
        df = text_files.read_json(spark, path, feed.landed.schema)
    else:
        schema = StructType([*feed.landed.schema, StructField(ZONE_BUCKET, LongType())])
        df = text_files.read_csv(spark, path, schema)
        if zone is not None:
            df = df.filter(col(ZONE_BUCKET) == _zone_bucket_id(lit(zone)))
    return (df if zone is None else df.filter(col(ZONE) == zone)).drop(ZONE_BUCKET)


def read_zone_window(
    spark: SparkSession, landing_dir: str, zone: str, start: datetime, end: datetime
) -> DataFrame:
    """Read one zone's landed prices and load with timestamps between ``start`` and ``end``, inclusive."""
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("The ends of the window need a time zone.")
    feed_dfs = {
        feed.name: normalize(read_landing_files(spark, landing_dir, feed, zone), feed)
        for feed in feeds.SINGLE_VALUED
    }
    return union_labelled(feed_dfs, "feed").filter(col(TIME).between(start, end))


def _zone_bucket_id(zone: Column) -> Column:
    return pmod(xxhash64(zone), lit(ZONE_BUCKETS))
