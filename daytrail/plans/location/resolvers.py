"""Resolvers, which find the addresses that the cache lacks."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from daytrail.functions.geo import GeohashGrid
from daytrail.operators.lookup import lookup
from daytrail.operators.ranking import keep_first
from daytrail.sources.feeds import GEOCODE_CACHE

# Takes rows with ``latitude`` and ``longitude`` and adds ``geocoding_data``, null where it found nothing.
Resolver = Callable[[DataFrame], DataFrame]


def label_with_coordinates(points: DataFrame) -> DataFrame:
    """A resolver that needs no network: a place's address is its own coordinates."""
    answer = F.struct(
        F.format_string("%.5f, %.5f", "latitude", "longitude").alias(
            "formatted_address"
        ),
        F.lit(None).cast("string").alias("place_id"),
        F.array().alias("address_components"),
    )
    return points.withColumn("geocoding_data", answer)


def make_table_resolver(answers: DataFrame, grid: GeohashGrid) -> Resolver:
    """A resolver that knows the ``geocoding_data`` that an outside one gave for some ``latitude`` and ``longitude``.

    An answer serves its whole cell, as it will in the cache. Of several in one cell, the southernmost counts.
    """
    cell = grid.cell(F.col("latitude"), F.col("longitude"))
    given = answers.where("geocoding_data is not null").withColumn("_cell", cell)
    known = keep_first(given, ["_cell"], ["latitude", "longitude"]).select(
        "_cell", "geocoding_data"
    )
    return lambda points: lookup(
        points.withColumn("_cell", cell), known, ["_cell"]
    ).drop("_cell")


def make_district_resolver(entries: DataFrame, precision: int = 5) -> Resolver:
    """A resolver that needs no network: the first cache entry, expired or not, in the same larger cell answers."""
    grid = GeohashGrid(precision)
    given = entries.where("geocoding_data is not null").withColumn(
        "_district", F.substring("geohash", 1, precision)
    )
    known = keep_first(given, ["_district"], ["geohash"]).select(
        "_district", "geocoding_data"
    )
    district = grid.geohash(grid.cell(F.col("latitude"), F.col("longitude")))
    return lambda points: lookup(
        points.withColumn("_district", district), known, ["_district"]
    ).drop("_district")


def make_service_resolver(
    ask: Callable[[float, float], dict[str, Any] | None],
    requests_per_second: float = 40,
    tasks: int = 8,
) -> Resolver:
    """A resolver that calls ``ask(latitude, longitude)`` from a few tasks, which share the service's rate limit.

    ``ask`` returns the fields of ``geocoding_data``, or None.
    """

    def resolve(points: DataFrame) -> DataFrame:
        (answer_field,) = GEOCODE_CACHE.fields("geocoding_data")
        answer_type = to_arrow_type(answer_field.dataType)

        def ask_in_turn(point: dict[str, Any]) -> dict[str, Any] | None:
            next_turn = time.monotonic() + tasks / requests_per_second
            answer = ask(point["latitude"], point["longitude"])
            time.sleep(max(next_turn - time.monotonic(), 0))
            return answer

        def add_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                answers = [ask_in_turn(point) for point in batch.to_pylist()]
                yield batch.append_column(
                    "geocoding_data", pa.array(answers, answer_type)
                )

        return points.repartition(tasks).mapInArrow(
            add_answers, StructType([*points.schema, answer_field])
        )

    return resolve
