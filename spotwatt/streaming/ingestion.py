"""Incrementally merge landed responses into a stored table.

The result matches batch ingestion regardless of arrival order. This requires state, because a late row can
invalidate an earlier result: a lower ``seq`` with an implausible value retracts its response's reading, and the
key falls back to another response, reverts to its pre-stream value, or is deleted. The stream therefore stores
every landed row and each key's original value, and recomputes the keys affected by a batch from those alone.
Both are partitioned by day and zone bucket and compacted as they grow, so the amount a batch reads does not
increase with the number of previous batches. The load feed can neither update a stored timestamp nor add a fuel
type to it, so its rows for pre-existing keys have no effect and are neither stored nor merged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, floor, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from spotwatt.feeds import Feed
from spotwatt.functions.times import HOURS_PER_DAY, epoch_hour
from spotwatt.operators import merging
from spotwatt.operators.changes import row_changes
from spotwatt.operators.cleaning import with_parsed_timestamps
from spotwatt.operators.frames import union_all
from spotwatt.schemas import SERIES_KEY, TIME
from spotwatt.scratch import materialize
from spotwatt.session import map_concurrently
from spotwatt.sources.monthly import ZONE_BUCKET, MonthlyTable, zone_bucket
from spotwatt.streaming.batch_log import Ledger
from spotwatt.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_parquet_stream,
    start_stream,
)


def start_ingestion(
    spark: SparkSession,
    feed: Feed,
    feed_path: str,
    table_path: str,
    state_dir: str,
    config: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a stream that merges new files in ``feed_path`` into the table. It must be the table's only writer."""
    parsed_df = with_parsed_timestamps(
        read_parquet_stream(spark, feed_path, feed.landed, config)
    )
    day_bucket = floor(epoch_hour(col(TIME)) / (HOURS_PER_DAY * config.ledger_days))
    partitioning = {
        f"days_by_{config.ledger_days}": day_bucket,
        ZONE_BUCKET: zone_bucket(),
    }
    landed_ledger = Ledger(
        spark, f"{state_dir}/landed", parsed_df.schema, partitioning
    ).recovered()
    originals_ledger = Ledger(
        spark, f"{state_dir}/originals", feed.stored.schema, partitioning
    ).recovered()
    table = MonthlyTable(spark, table_path, feed.stored)
    join_keys = list(SERIES_KEY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return df.join(batch_keys_df, join_keys, "left_semi")

        incoming_df = materialize(batch_df)
        batch_keys_df = incoming_df.select(*join_keys).hint("merge")
        days, months = map_concurrently(
            spark,
            lambda target: target.parts_of(incoming_df),
            [landed_ledger.folder, table],
        )
        current_df = table.read(months)
        history_df = materialize(
            filter_to_batch_keys(landed_ledger.read(days, before_batch=batch_id))
        )
        seen_keys_df = history_df.select(*join_keys).hint("merge")
        unmodified_df = current_df.join(seen_keys_df, join_keys, "left_anti")
        if feed.revisable or feed.is_wide:
            ledger_writes = {
                originals_ledger: filter_to_batch_keys(unmodified_df),
                landed_ledger: incoming_df,
            }
            current_df = filter_to_batch_keys(current_df)
        else:
            incoming_df = materialize(
                incoming_df.join(unmodified_df.hint("merge"), join_keys, "left_anti")
            )
            ledger_writes = {landed_ledger: incoming_df}
            current_df = current_df.join(seen_keys_df, join_keys, "left_semi")
        map_concurrently(
            spark,
            lambda ledger: ledger.write(ledger_writes[ledger], batch_id, compact=days),
            ledger_writes,
        )
        merged_df = _merge_landed_rows(
            history_df.unionByName(incoming_df),
            filter_to_batch_keys(originals_ledger.read(days)),
            feed,
        )
        changes_df = row_changes(
            current_df.select(*merged_df.columns), merged_df, feed.stored.key
        )
        table.apply(
            materialize(
                changes_df.withColumn("ingestion_timestamp", current_timestamp())
            )
        )

    return start_stream(parsed_df, merge_batch, state_dir, config)


def _merge_landed_rows(
    landed_df: DataFrame, original_df: DataFrame, feed: Feed
) -> DataFrame:
    """Merge landed rows into the pre-stream rows and return the resulting value for each key."""
    incoming_df = merging.incoming_rows(merging.clean_responses(landed_df, feed), feed)
    dfs_by_priority = (
        (incoming_df, original_df) if feed.revisable else (original_df, incoming_df)
    )
    candidates_df = union_all(
        df.withColumn("preference", lit(rank))
        for rank, df in enumerate(dfs_by_priority)
    )
    return candidates_df.groupBy(*feed.stored.key).agg(
        min_by(feed.value, "preference").alias(feed.value)
    )
