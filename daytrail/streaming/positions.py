"""Track the last known position of every device."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytrail.operators.columns import union_all
from daytrail.operators.lookup import semi_join
from daytrail.operators.merge import replace_groups
from daytrail.plans.location.movement import DEVICE_KEY
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.silver import ARRIVED_AT_COLUMN, LINEAGE_COLUMNS
from daytrail.session import cached
from daytrail.sources.feeds import LOCATION_BATCHES, Feeds
from daytrail.sources.lake import Lake
from daytrail.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_streams,
    start_foreach_batch,
)

POSITIONS_KEY = "gold/location/live_last_positions"

# Partition by the date a device last reported, to avoid rewriting inactive devices.
_RECEIVED_DATE_COLUMN = "_heard_on"
# Column order determines a device's latest point: event time first, then arrival order.
_POINT_COLUMNS = (
    "timestamp",
    *LINEAGE_COLUMNS,
    "latitude",
    "longitude",
    "battery_level",
    "motion",
)


def update_positions(batches: DataFrame, feeds: Feeds, lake: Lake) -> None:
    """Upsert each device's latest valid point from the GPS batches into the positions table.

    The point and its ``last_received_at`` are both max aggregates, so the update is idempotent and order-independent.
    """
    table = lake.register(POSITIONS_KEY)
    points_df = POINTS_JOB.valid_rows(feeds, batches).select(
        *DEVICE_KEY, *_POINT_COLUMNS, F.col(ARRIVED_AT_COLUMN).alias("last_received_at")
    )
    with cached(_get_latest_positions(points_df), fill=False) as latest_df:
        devices_df = latest_df.select(*DEVICE_KEY)
        merged_df = (
            _get_latest_positions(
                union_all([latest_df, semi_join(table.read(), devices_df)])
            )
            if table.exists()
            else latest_df
        )
        replace_groups(
            table,
            devices_df,
            merged_df.withColumn(_RECEIVED_DATE_COLUMN, F.to_date("last_received_at")),
            DEVICE_KEY,
            [_RECEIVED_DATE_COLUMN],
        )


def _get_latest_positions(points_df: DataFrame) -> DataFrame:
    aggregations = F.max(F.struct(*_POINT_COLUMNS)).alias("point"), F.max(
        "last_received_at"
    ).alias("last_received_at")
    return (
        points_df.groupBy(*DEVICE_KEY)
        .agg(*aggregations)
        .select(*DEVICE_KEY, "point.*", "last_received_at")
    )


def start_last_position(
    feeds: Feeds, lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the stream that updates each device's last known position."""
    update = partial(update_positions, feeds=feeds, lake=lake)
    return start_foreach_batch(
        "last_position", feeds, LOCATION_BATCHES, update, lake, trigger
    )


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream GPS batches and return each device's last known position and battery level."""
    lake = Lake.scratch(spark, "stream_last_position")
    await_streams(start_last_position(Feeds(spark, data_dir), lake))
    return (
        lake.table(POSITIONS_KEY).read().drop(*LINEAGE_COLUMNS, _RECEIVED_DATE_COLUMN)
    )
