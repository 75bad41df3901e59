from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from daytrail.functions.geo import EARTH_RADIUS_M, GeohashGrid, haversine_distance_m
from tests import plain_geohash
from tests.builders import evaluate, create_df, values


def sample_points() -> list[tuple[float, float]]:
    rng = random.Random(1)
    edge_cases = [
        (90.0, 180.0),
        (-90.0, -180.0),
        (0.0, 0.0),
        (-0.0, -0.0),
        (-1e-20, -1e-20),
        (45.0, 179.99999),
    ]
    on_boundary = [
        (rng.randint(-999, 999) * 180 / 2**15, rng.randint(-999, 999) * 360 / 2**15)
        for _ in range(50)
    ]
    below_boundary = [
        (math.nextafter(lat, -90), math.nextafter(lng, -180))
        for lat, lng in on_boundary
    ]
    random_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    return edge_cases + on_boundary + below_boundary + random_points


def test_reference_geohash_matches_published_example():
    assert [
        plain_geohash.geohash(57.64911, 10.40744, precision) for precision in (6, 7)
    ] == ["u4pruy", "u4pruyd"]


@pytest.mark.parametrize("precision", [1, 6, 7, 12])
def test_cells_and_neighbours_match_reference(spark, precision):
    grid, cell = GeohashGrid(precision), F.col("cell")
    points_df = create_df(spark, sample_points(), "lat double, lng double")
    result_df = points_df.withColumn(
        "cell", grid.cell(F.col("lat"), F.col("lng"))
    ).select(
        "lat",
        "lng",
        grid.geohash(cell),
        F.transform(F.array_compact(grid.steps(cell)), grid.geohash),
        grid.parse(grid.geohash(cell)) == cell,
        grid.enclosing(
            GeohashGrid(12).cell(F.col("lat"), F.col("lng")), GeohashGrid(12)
        )
        == cell,
    )
    for (
        lat,
        lng,
        geohash,
        neighbours,
        round_trips,
        encloses_finer_cell,
    ) in result_df.collect():
        assert geohash == plain_geohash.geohash(lat, lng, precision)
        assert neighbours == plain_geohash.neighbours(lat, lng, precision)
        assert round_trips and encloses_finer_cell


def test_invalid_coordinates_and_malformed_geohashes_return_null(spark):
    grid = GeohashGrid(6)
    points_df = create_df(
        spark,
        [(91.0, 0.0), (0.0, -181.0), (None, 0.0), (math.nan, 0.0)],
        "lat double, lng double",
    )
    assert (
        values(points_df.select(grid.cell(F.col("lat"), F.col("lng")))) == [(None,)] * 4
    )
    malformed = dict.fromkeys(
        ["U4PRUY", "u4pru", "u4pruyd", "u4prua", " u4pru", "", None]
    )
    assert evaluate(spark, grid.parse, malformed) == malformed


def test_great_circle_distances(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
        (None, 0.0, 0.0, 0.0),
    ]
    pairs_df = create_df(spark, pairs, "a double, b double, c double, d double")
    distances = [
        metres
        for (metres,) in pairs_df.select(
            haversine_distance_m(*map(F.col, "abcd"))
        ).collect()
    ]
    assert distances[:3] == pytest.approx(
        [EARTH_RADIUS_M * math.pi / 180, EARTH_RADIUS_M * math.pi, 0]
    )
    assert distances[3] is None
