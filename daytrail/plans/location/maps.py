"""Map datasets: a geohash heat map, connected areas per user, and pins for visited addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.geo import GeohashGrid
from daytrail.operators.columns import union_all
from daytrail.operators.grid import label_areas
from daytrail.operators.lookup import lookup
from daytrail.plans.location.addresses import CACHE_GRID, with_cell
from daytrail.plans.location.features import features
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.session import materialize
from daytrail.sources.feeds import GEOCODE_CACHE, Feeds

HEAT_MAP_PRECISIONS = (6, 7)


def build_heat_map(
    points: DataFrame, precisions: Sequence[int] = HEAT_MAP_PRECISIONS
) -> DataFrame:
    """Return each cell's point count, user count and neighbours, rolled up from the highest precision."""
    finest_grid = GeohashGrid(max(precisions))
    visits = (
        with_cell(points, finest_grid)
        .groupBy("cell", "user_id")
        .agg(F.count("*").alias("points"))
    )

    def roll_up(grid: GeohashGrid) -> DataFrame:
        cell = F.col("cell")
        cells = visits.groupBy(grid.enclosing(cell, finest_grid).alias("cell")).agg(
            F.sum("points").alias("points"), F.count_distinct("user_id").alias("users")
        )
        return cells.select(
            F.lit(grid.precision).alias("precision"),
            grid.geohash(cell).alias("geohash"),
            "points",
            "users",
            F.transform(F.array_compact(grid.steps(cell)), grid.geohash).alias(
                "neighbours"
            ),
        )

    return union_all(roll_up(GeohashGrid(precision)) for precision in precisions)


def connected_areas(points: DataFrame) -> DataFrame:
    """Return one row per user and connected component of visited cells, identified by its smallest geohash."""
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    daily_visits = materialize(
        with_cell(points)
        .withColumns(
            {"first_seen": F.col("timestamp"), "last_seen": F.col("timestamp")}
        )
        .groupBy("user_id", "cell", "date")
        .agg(F.count("*").alias("points"), *time_range_aggs)
    )
    areas = label_areas(
        daily_visits.select("user_id", "cell").distinct(), CACHE_GRID, "user_id"
    )
    return (
        daily_visits.join(
            areas.withColumn("geohash", CACHE_GRID.geohash(F.col("cell"))),
            ["user_id", "cell"],
        )
        .groupBy("user_id", "area")
        .agg(
            F.min("geohash").alias("area_id"),
            F.count_distinct("cell").alias("cells"),
            F.sum("points").alias("points"),
            F.count_distinct("date").alias("days"),
            *time_range_aggs,
        )
        .drop("area")
    )


def build_address_pins(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each user's visited addresses with coordinates from each address's latest cache entry, even if expired."""
    newest_first = F.struct(-F.unix_micros("cached_at"), "geohash")
    pins = cache.groupBy(
        F.col("geocoding_data.formatted_address").alias("formatted_address")
    ).agg(
        F.count("*").alias("candidates"),
        F.min_by("coordinates", newest_first).alias("pin"),
    )
    grouped_visits = points.filter("formatted_address is not null").groupBy(
        "user_id", "formatted_address"
    )
    return lookup(
        grouped_visits.agg(F.count("*").alias("points")), pins, ["formatted_address"]
    ).select(
        "user_id", "formatted_address", "points", "candidates", "pin.lat", "pin.lng"
    )


def geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of all reported points at two geohash precisions."""
    return build_heat_map(features(Feeds(spark, data_dir)))


def visited_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected areas each user has visited, such as a home town or a holiday region."""
    return connected_areas(POINTS_JOB.winners(Feeds(spark, data_dir)))


def address_to_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map pin for every address a user has visited."""
    feeds = Feeds(spark, data_dir)
    return build_address_pins(POINTS_JOB.compute(feeds), feeds.read(GEOCODE_CACHE))
