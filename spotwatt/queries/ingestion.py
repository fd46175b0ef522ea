"""Ingestion dry runs, and reports on cleaning and merging the landed feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spotwatt import feeds
from spotwatt.feeds import Feed
from spotwatt.operators import cleaning, generation, merging
from spotwatt.operators.frames import union_labelled
from spotwatt.plans.ingestion import IngestOptions, ingest_feeds, quarantine_rejects
from spotwatt.queries.trial import TRIAL_CLOCK, copy_store
from spotwatt.schemas import (
    FUEL,
    GENERATION,
    PRICE,
    SERIES_KEY,
    STORED_GENERATION,
    STORED_LOAD,
    STORED_PRICES,
)
from spotwatt.scratch import new_scratch_path
from spotwatt.sources.tables import read_table_from_folder, repartition_feed


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed prices into a copy of the price table and return the result."""
    return _ingest_into_copy(spark, data_dir, feeds.PRICES, TRIAL_CLOCK)


def ingest_load(
    spark: SparkSession, data_dir: str, ingested_at: datetime = TRIAL_CLOCK
) -> DataFrame:
    """Return a copy of the load table with new keys inserted. Existing rows are never updated."""
    return _ingest_into_copy(spark, data_dir, feeds.LOAD, ingested_at)


def ingest_generation(
    spark: SparkSession, data_dir: str, ingested_at: datetime = TRIAL_CLOCK
) -> DataFrame:
    """Sum the wide responses by fuel type and return a copy of the generation table with new keys inserted."""
    return _ingest_into_copy(spark, data_dir, feeds.GENERATION, ingested_at)


def normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed prices and load into one typed series with UTC timestamps, without further cleaning."""
    series_by_feed = {
        feed.name: cleaning.normalize(_read_landed_feed(spark, data_dir, feed), feed)
        for feed in feeds.SINGLE_VALUED
    }
    return union_labelled(series_by_feed, "feed")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and load rows rejected during cleaning, with the rejection reason."""
    return quarantine_rejects(
        spark, data_dir, new_scratch_path(spark, "quarantine")
    ).drop("reading")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed, kept and removed rows in each price and load response."""
    counts = {}
    for feed in feeds.SINGLE_VALUED:
        valid_df = cleaning.valid_first_readings(
            _read_feed_with_timestamps(spark, data_dir, feed), feed
        )
        counts[feed.name] = cleaning.cleaning_counts(
            read_table_from_folder(spark, data_dir, feed.landed), valid_df
        )
    return union_labelled(counts, "feed")


def unpivot_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide generation responses to one row per provider label and measure, with its fuel type."""
    unpivoted_df = generation.unpivot(
        _read_feed_with_timestamps(spark, data_dir, feeds.GENERATION)
    )
    return unpivoted_df.select(
        "fetch_id", "seq", "raw_fuel", "measure", *SERIES_KEY, FUEL, GENERATION
    )


def generation_output_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output and consumption separately for each fuel type, unlike the stored table, which sums them."""
    candidates_df = generation.output_and_consumption(
        _read_feed_with_timestamps(spark, data_dir, feeds.GENERATION)
    )
    return merging.pick_response(
        candidates_df, STORED_GENERATION.key, ["output_mw", "consumption_mw"]
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices that ingestion would insert or update, with their old and new values."""
    stored_df = read_table_from_folder(spark, data_dir, STORED_PRICES)
    changes_df = merging.effective_changes(
        _prepare_incoming_rows(spark, data_dir, feeds.PRICES), stored_df, feeds.PRICES
    )
    old_price = col("stored_value").alias("old_price")
    new_price = col(PRICE).alias("new_price")
    return changes_df.select(
        *SERIES_KEY, "change_kind", old_price, new_price, "fetch_id"
    )


def load_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per zone, the rows that load ingestion would insert and the provider revisions it would ignore."""
    stored_df = read_table_from_folder(spark, data_dir, STORED_LOAD)
    return merging.ignored_revisions(
        _prepare_incoming_rows(spark, data_dir, feeds.LOAD), stored_df, feeds.LOAD
    )


def _ingest_into_copy(
    spark: SparkSession, data_dir: str, feed: Feed, ingested_at: datetime
) -> DataFrame:
    store_dir = copy_store(spark, data_dir, [feed.stored])
    (merged_df,) = ingest_feeds(
        spark, data_dir, store_dir, [feed], IngestOptions(clock=ingested_at)
    )
    return merged_df


def _read_landed_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return repartition_feed(read_table_from_folder(spark, data_dir, feed.landed))


def _read_feed_with_timestamps(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    return cleaning.with_parsed_timestamps(_read_landed_feed(spark, data_dir, feed))


def _prepare_incoming_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return merging.incoming_rows(
        merging.clean_responses(
            _read_feed_with_timestamps(spark, data_dir, feed), feed
        ),
        feed,
    )
