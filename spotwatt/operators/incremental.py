"""Compute incremental changes to a saved feature matrix when readings change, avoiding a full rebuild.

Features only look back, by at most 168 rows except for the forward fill. Each zone is therefore rebuilt
from an *anchor*: its 168th saved row before the first changed hour. That row is unaffected and already
holds the forward-filled load, so no older data is needed. Zones without an anchor are fully rebuilt, and
unchanged zones are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from spotwatt.functions.times import epoch_hour, from_epoch_hour, truncate_to_hour
from spotwatt.operators.changes import row_changes
from spotwatt.operators.features import WEEK_ROWS, add_features
from spotwatt.operators.frames import union_all
from spotwatt.operators.ordering import top_n_per_key
from spotwatt.operators.series import aggregate_hourly_market
from spotwatt.schemas import LOAD, PRICE, SERIES_KEY, TIME, ZONE
from spotwatt.scratch import materialize

OUTDATED = "outdated"
DEFAULT_TOLERANCE = 1e-6
# The anchor is normally one week back. The wider search allows for gaps; longer gaps trigger a full zone rebuild.
ANCHOR_SEARCH_HOURS = 4 * WEEK_ROWS

_JOIN_SALTS = 32


def changed_zones(changed_keys: DataFrame, start_times: DataFrame) -> DataFrame:
    """Return each changed zone's ``first_changed`` hour and its previous start time (``opening``), if any.

    Args:
        start_times: Zones and timestamps. Each zone's minimum must be no later than its first existing price.
    """
    first_changes = changed_keys.groupBy(ZONE).agg(
        truncate_to_hour(F.min(TIME)).alias("first_changed")
    )
    return materialize(
        first_changes.join(
            start_times.groupBy(ZONE).agg(F.min(TIME).alias("opening")), ZONE, "left"
        )
    )


def anchor_search_start() -> Column:
    """Return the earliest timestamp to search in the saved matrix for a changed zone's anchor."""
    return from_epoch_hour(epoch_hour(col("first_changed")) - ANCHOR_SEARCH_HOURS)


def rebuild_start() -> Column:
    """Return the earliest timestamp that the rebuild reads for a row of :func:`rebuild_scope`."""
    return coalesce(col("anchor")[TIME], least("opening", "first_changed"))


def rebuild_scope(saved_matrix: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the changed zones, each with its ``anchor`` row if ``saved_matrix`` contains one."""
    time = col(TIME)
    unaffected_df = _salted_join_zones(saved_matrix, zones).filter(
        (time >= anchor_search_start()) & (time < col("first_changed"))
    )
    anchors = (
        top_n_per_key(unaffected_df, [ZONE], [desc(TIME)], WEEK_ROWS, "rows_back")
        .filter(col("rows_back") == WEEK_ROWS)
        .select(ZONE, struct(TIME, PRICE, LOAD).alias("anchor"))
    )
    return materialize(zones.join(anchors, ZONE, "left"))


def matrix_changes(
    saved_matrix: DataFrame,
    readings: DataFrame,
    scope: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the inserts, updates and deletes that bring ``saved_matrix`` up to date with ``readings``.

    Args:
        readings: The unioned series with the changes already applied.
        scope: The result of :func:`rebuild_scope`.
        tolerance: The largest difference in a value that does not count as an update.
    """
    rebuilt_df = rebuilt_rows(readings, scope).select(*saved_matrix.columns)
    return row_changes(
        _filter_affected_rows(saved_matrix, scope), rebuilt_df, SERIES_KEY, tolerance
    )


def rebuilt_rows(readings: DataFrame, scope: DataFrame) -> DataFrame:
    """Recompute feature rows from ``readings`` for each zone in ``scope``, starting at its first changed hour."""
    anchor = col("anchor")
    required_readings = _salted_join_zones(readings, scope).filter(
        anchor.isNull() | (truncate_to_hour(col(TIME)) > anchor[TIME])
    )
    anchors = scope.filter(anchor.isNotNull()).select(ZONE, "anchor.*")
    return _filter_affected_rows(
        add_features(union_all([aggregate_hourly_market(required_readings), anchors])),
        scope,
    )


def mark_outdated(saved_matrix: DataFrame, scope: DataFrame) -> DataFrame:
    """Add an ``outdated`` flag marking the saved rows superseded by :func:`rebuilt_rows`."""
    is_outdated = coalesce(col(TIME) >= col("first_changed"), lit(False))
    return _salted_join_zones(saved_matrix, scope, "left").select(
        *saved_matrix.columns, is_outdated.alias(OUTDATED)
    )


def _filter_affected_rows(matrix: DataFrame, scope: DataFrame) -> DataFrame:
    return (
        _salted_join_zones(matrix, scope)
        .filter(col(TIME) >= col("first_changed"))
        .select(*matrix.columns)
    )


def _salted_join_zones(
    series: DataFrame, zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one row per zone onto a series, salting the join key by hour to spread skewed zones across tasks."""
    salted_series = series.withColumn(
        "salt", pmod(epoch_hour(col(TIME)), lit(_JOIN_SALTS))
    )
    replicated_zones = zones.withColumn(
        "salt", explode(sequence(lit(0), lit(_JOIN_SALTS - 1)))
    )
    return salted_series.join(replicated_zones, [ZONE, "salt"], how).drop("salt")
