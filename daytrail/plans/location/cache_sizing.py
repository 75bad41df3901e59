"""Estimate geocode cache costs at different precisions and TTLs by replaying daily runs over historical points.

A day's requests depend on earlier requests, but only in adjacent cells, so over n days a cell depends only on cells
at most n cells away. The grid is therefore partitioned into tiles with an n-cell margin, each of which replays n days
independently. Longer histories take multiple passes. A task holds at most one row per cell and day for its tile.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import partial
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.functions.geo import GeohashGrid
from daytrail.operators.columns import union_all
from daytrail.plans.location.addresses import with_cell
from daytrail.plans.location.features import features
from daytrail.session import materialize, run_concurrently
from daytrail.sources.feeds import CacheSettings, Feeds

COMPARED_SETTINGS = tuple(
    CacheSettings(precision, ttl_days)
    for precision, ttl_days in product((6, 7), (7, 30))
)
TILE_CELLS = 256
DAYS_PER_PASS = 32

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_cache_costs(
    points: DataFrame, scenarios: Sequence[CacheSettings] = COMPARED_SETTINGS
) -> DataFrame:
    """Count hits, billable requests, and new and valid entries per scenario and arrival date, from an empty cache.

    Each distinct coordinate pair not covered by an entry from an earlier day counts as one request.
    """
    day = F.unix_date(F.to_date("received_at")).alias("day")
    pairs = materialize(points.select(day, "latitude", "longitude").distinct())
    days = sorted(day for (day,) in pairs.select("day").distinct().collect())
    return union_all(
        run_concurrently(
            points.sparkSession,
            [
                partial(_estimate_setting_costs, pairs, days, settings)
                for settings in scenarios
            ],
        )
    )


def geocode_cache_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily billable geocoding requests at precisions 6 and 7 with TTLs of 7 and 30 days."""
    return estimate_cache_costs(features(Feeds(spark, data_dir)))


def _estimate_setting_costs(
    pairs: DataFrame, days: list[int], cache: CacheSettings
) -> DataFrame:
    visits = (
        with_cell(pairs, cache.grid)
        .groupBy("day", "cell")
        .agg(F.count("*").alias("points"))
    )
    entries = visits.limit(0)
    for day_batch in batched(days, DAYS_PER_PASS):
        active_entries = entries.filter(F.col("day") > day_batch[0] - cache.ttl_days)
        tiled = _assign_tiles(
            visits.filter(F.col("day").between(day_batch[0], day_batch[-1])).union(
                active_entries
            ),
            cache.grid,
            len(day_batch),
        )
        entries = entries.union(
            _simulate_cache_inserts(tiled, day_batch[0], cache.ttl_days)
        )

    billable = entries.groupBy("day").agg(
        F.sum("points").alias("requests"), F.count("*").alias("new_entries")
    )
    daily_stats = (
        pairs.groupBy("day")
        .agg(F.count("*").alias("unique_points"))
        .join(billable, "day", "left")
        .fillna(0)
    )
    ttl_window = (
        Window.partitionBy("ttl_days")
        .orderBy("day")
        .rangeBetween(1 - cache.ttl_days, 0)
    )
    return daily_stats.withColumn("ttl_days", F.lit(cache.ttl_days)).select(
        F.lit(cache.precision).alias("cache_precision"),
        "ttl_days",
        F.date_from_unix_date("day").alias("arrival_date"),
        "unique_points",
        (F.col("unique_points") - F.col("requests")).alias("hits"),
        "requests",
        "new_entries",
        F.sum("new_entries").over(ttl_window).alias("valid_entries"),
    )


def _assign_tiles(cells: DataFrame, grid: GeohashGrid, margin: int) -> DataFrame:
    """Replicate each row to every tile whose interior or margin contains it, adding tile-relative ``y`` and ``x``."""
    tile_size = min(TILE_CELLS, grid.width)
    cell = F.col("cell")

    def explode_tile_indices(index: Column) -> Column:
        return F.explode(
            F.sequence(
                F.floor((index - margin) / tile_size),
                F.floor((index + margin) / tile_size),
            )
        )

    y = grid.row(cell) - F.col("tile_y") * tile_size
    x = grid.column(cell) - F.col("unwrapped") * tile_size
    return (
        cells.withColumn("tile_y", explode_tile_indices(grid.row(cell)))
        .withColumn("unwrapped", explode_tile_indices(grid.column(cell)))
        .withColumns(
            {
                "y": y,
                "x": x,
                "inside": y.between(0, tile_size - 1) & x.between(0, tile_size - 1),
            }
        )
        .withColumn("tile_x", F.pmod("unwrapped", F.lit(grid.width // tile_size)))
    )


def _simulate_cache_inserts(
    tiled: DataFrame, first_day: int, ttl_days: int
) -> DataFrame:
    def replay(tile: pa.Table) -> pa.Table:
        return _replay_tile(tile, first_day, ttl_days)

    return materialize(
        tiled.groupBy("tile_y", "tile_x").applyInArrow(
            replay, "day int, cell bigint, points bigint"
        )
    )


def _replay_tile(tile: pa.Table, first_day: int, ttl_days: int) -> pa.Table:
    """Return the tile's interior visits that create a cache entry. Rows before ``first_day`` are existing entries."""
    days, y, x = (tile[name].to_numpy() for name in ("day", "y", "x"))
    y, x = y - y.min() + 1, x - x.min() + 1
    expiry = np.full((y.max() + 2, x.max() + 2), days.min())
    miss_mask = np.zeros(len(days), bool)
    for day in np.unique(days):
        indices = np.flatnonzero(days == day)
        if day >= first_day:
            for north, east in product((-1, 0, 1), repeat=2):
                indices = indices[expiry[y[indices] + north, x[indices] + east] <= day]
            miss_mask[indices] = True
        expiry[y[indices], x[indices]] = day + ttl_days
    return tile.filter(miss_mask & tile["inside"].to_numpy()).select(
        ["day", "cell", "points"]
    )
