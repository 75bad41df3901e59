"""Silver tables for health readings and workouts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.text import column_named, decimal_number, string_array_literal
from daytrail.functions.times import local_minute, local_second
from daytrail.operators.columns import compute_once
from daytrail.operators.validation import TableSchema, not_null
from daytrail.plans.health.uploads import (
    HEALTH,
    WORKOUT,
    cell_at,
    count_invalid_numbers,
    distinct_column_names,
    parse_uploads,
    find_column_indexes,
)
from daytrail.plans.silver import (
    ARRIVED_AT_COLUMN,
    LINEAGE_COLUMNS,
    SilverJob,
    StoreReport,
    build_lineage_columns,
)
from daytrail.sources.feeds import HEALTH_UPLOADS, Feeds
from daytrail.sources.lake import Lake

# Normalised metric column names in a health export.
HEALTH_METRICS = (
    "active_energy_kcal",
    "apple_exercise_time_min",
    "apple_move_time_min",
    "apple_stand_hour_hours",
    "apple_stand_time_min",
    "body_temperature_f",
    "breathing_disturbances_count",
    "environmental_audio_exposure_dbaspl",
    "flights_climbed_count",
    "headphone_audio_exposure_dbaspl",
    "heart_rate_min_bpm",
    "heart_rate_max_bpm",
    "heart_rate_avg_bpm",
    "heart_rate_variability_ms",
    "number_of_times_fallen_falls",
    "physical_effort_met",
    "respiratory_rate_count_min",
    "resting_energy_kcal",
    "resting_heart_rate_bpm",
    "running_power_watts",
    "running_speed_mi_hr",
    "step_count_steps",
    "walking_speed_mi_hr",
    "walking_step_length_in",
)

# Normalised metric column names in a workout export; "stoke" is the exporting app's spelling.
WORKOUT_METRICS = (
    "total_energy_kcal",
    "active_energy_kcal",
    "max_heart_rate_bpm",
    "avg_heart_rate_bpm",
    "distance_km",
    "avg_speed_km_hr",
    "step_count_count",
    "step_cadence_spm",
    "swimming_stroke_count_count",
    "swim_stoke_cadence_spm",
    "flights_climbed_count",
    "elevation_ascended_m",
    "elevation_descended_m",
)

# Map column holding a candidate row's undeclared columns. Each key becomes a string column in the stored table.
UNDECLARED_COLUMN = "_undeclared"
# Spark resolves column names case-insensitively, so distinct characters such as micro and mu can collide. A name that
# collides with an earlier one gets this separator and a numeric suffix. Normalised names never contain the separator.
_VARIANT_SEPARATOR = "__"

READINGS_SCHEMA = TableSchema(
    columns={
        "user_id": "bigint",
        "date_time_pst": "timestamp_ntz",
        "health_activity_id": "string",
        "activity_date": "string",
        **dict.fromkeys(HEALTH_METRICS, "double"),
    },
    rules=not_null("date_time_pst"),
    coerce=True,
)

WORKOUTS_SCHEMA = TableSchema(
    columns={
        "user_id": "bigint",
        "start_pst": "timestamp_ntz",
        "workout_activity_id": "string",
        "type": "string",
        "end_pst": "timestamp_ntz",
        "duration": "string",
        "activity_date": "string",
        **dict.fromkeys(WORKOUT_METRICS, "double"),
    },
    rules=not_null("start_pst", "end_pst", "type"),
    coerce=True,
)


class ExportJob(SilverJob):
    """Parses one type of CSV export into one row per user and timestamp.

    Phones upload each day's export the following day. An upload with a non-numeric metric value is rejected
    entirely, since its columns are probably misaligned. Deduplication prefers the latest arrival date, then
    the first row received on that date, so same-day resends are idempotent.
    """

    feed = HEALTH_UPLOADS
    day_column = "activity_date"
    measure = "active_energy_kcal"
    arrival_lag_days = 1
    data_type: str
    id_column: str
    time_columns: Mapping[str, Callable[[Column], Column]]
    text_columns: tuple[str, ...] = ()
    metrics: tuple[str, ...]

    @property
    def expected_columns(self) -> tuple[str, ...]:
        """The column names expected in a complete export."""
        return (*self.metrics, *self.time_columns, *self.text_columns)

    def precedence(self) -> list[Column]:
        return [
            F.to_date(ARRIVED_AT_COLUMN).desc(),
            *(F.asc(column) for column in LINEAGE_COLUMNS),
        ]

    def candidates(self, raw: DataFrame, feeds: Feeds) -> DataFrame:
        cell_exprs = {
            name: f"nullif(get(cells, places[{i}]), '')"
            for i, name in enumerate(self.expected_columns)
        }
        timestamps = {
            name: parse(F.expr(cell_exprs[name]))
            for name, parse in self.time_columns.items()
        }
        undeclared_map = F.transform_values(
            "undeclared_places", lambda _, index: cell_at(F.col("cells"), index)
        )
        event_time = F.col(self.time_column)
        return compute_once(self._lines(raw), ["*"], **timestamps).select(
            "user_id",
            *self.time_columns,
            F.md5(F.date_format(event_time, "yyyy-MM-dd HH:mm:ss")).alias(
                self.id_column
            ),
            event_time.cast("date").cast("string").alias("activity_date"),
            *(F.expr(f"{cell_exprs[name]} as {name}") for name in self.text_columns),
            *(F.expr(f"double({cell_exprs[name]}) as {name}") for name in self.metrics),
            undeclared_map.alias(UNDECLARED_COLUMN),
            *build_lineage_columns(self.feed, F.col("line_index") + 1, F.col("defect")),
        )

    def _lines(self, raw: DataFrame) -> DataFrame:
        """Explode uploads into rows of ``cells`` and column indexes. An upload with a ``defect`` yields one row."""
        undeclared_names = F.array_except(
            distinct_column_names(), string_array_literal(self.schema.columns)
        )
        indexed = compute_once(
            parse_uploads(raw.filter(F.col("data_type") == self.data_type)),
            ["*"],
            places=find_column_indexes(string_array_literal(self.expected_columns)),
            undeclared_places=F.map_from_arrays(
                undeclared_names, find_column_indexes(undeclared_names)
            ),
        )
        metric_indexes = F.slice("places", 1, len(self.metrics))
        rejection_reason = (
            F.when(~F.col("decodable"), "no_base64_of_utf8")
            .when(F.isnull("names"), "no_header")
            .when(
                count_invalid_numbers(F.col("lines"), metric_indexes) > 0, "bad_number"
            )
        )
        valid_lines = F.when(F.isnull("defect"), F.col("lines"))
        return (
            compute_once(indexed, ["*"], defect=rejection_reason)
            .select("*", F.posexplode_outer(valid_lines).alias("line_index", "cells"))
            .filter("defect is not null or cells != array('')")
        )

    def store(self, valid_df: DataFrame, feeds: Feeds, lake: Lake) -> StoreReport:
        stored_columns = lake.table(self.table_key).snapshot().schema.names
        return super().store(
            _promote_undeclared(valid_df, self.added_columns(stored_columns)),
            feeds,
            lake,
        )

    def added_columns(self, columns: list[str]) -> list[str]:
        """Return the stored columns that are neither declared in the schema nor internal."""
        return [
            name
            for name in columns
            if name not in self.schema.columns and name not in self.internal_columns
        ]

    def undeclared_values(self, lake: Lake) -> DataFrame:
        """Unpivot undeclared columns into one row per non-null cell, with its ``text`` and, if numeric, ``value``."""
        stored = lake.table(self.table_key).read()
        entries = [
            (F.lit(_normalised_name(name)), column_named(name))
            for name in self.added_columns(stored.columns)
        ]
        undeclared_map = F.create_map(*chain.from_iterable(entries)).cast(
            "map<string, string>"
        )
        return (
            stored.select(
                *self.key, F.explode(undeclared_map).alias("column_name", "text")
            )
            .filter("text is not null")
            .withColumn("value", decimal_number(F.col("text")))
        )


def _promote_undeclared(df: DataFrame, added_columns: list[str]) -> DataFrame:
    """Expand the map of undeclared values into top-level columns, reusing those already added to the table."""
    column_mapping = {_normalised_name(column): column for column in added_columns}
    used_names = {_casefold_name(column) for column in (*df.columns, *added_columns)}
    undeclared_names = {
        name
        for (name,) in df.select(F.explode(F.map_keys(UNDECLARED_COLUMN)))
        .distinct()
        .collect()
    }
    for name in sorted(undeclared_names.difference(column_mapping)):
        variants = chain(
            [name], (f"{name}{_VARIANT_SEPARATOR}{suffix}" for suffix in count(2))
        )
        column_mapping[name] = next(
            variant for variant in variants if _casefold_name(variant) not in used_names
        )
        used_names.add(_casefold_name(column_mapping[name]))
    columns = [
        F.try_element_at(UNDECLARED_COLUMN, F.lit(name)).alias(column)
        for name, column in column_mapping.items()
    ]
    return df.select("*", *columns).drop(UNDECLARED_COLUMN)


def _normalised_name(column: str) -> str:
    return column.partition(_VARIANT_SEPARATOR)[0]


def _casefold_name(column: str) -> str:
    return column.upper().casefold()


class ReadingsJob(ExportJob):
    """Builds one row per user and reading time, at second granularity."""

    name = "health_silver"
    table_key = "silver/health/readings"
    schema = READINGS_SCHEMA
    key = ("user_id", "date_time_pst")
    time_column = "date_time_pst"
    data_type = HEALTH
    id_column = "health_activity_id"
    time_columns = {"date_time_pst": local_second}
    metrics = HEALTH_METRICS


class WorkoutsJob(ExportJob):
    """Builds one row per user and workout start time, at minute granularity."""

    name = "workout_silver"
    table_key = "silver/health/workouts"
    schema = WORKOUTS_SCHEMA
    key = ("user_id", "start_pst")
    time_column = "start_pst"
    data_type = WORKOUT
    id_column = "workout_activity_id"
    time_columns = {"start_pst": local_minute, "end_pst": local_minute}
    text_columns = ("type", "duration")
    metrics = WORKOUT_METRICS


READINGS_JOB = ReadingsJob()
WORKOUTS_JOB = WorkoutsJob()


def health_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the health readings table and return its declared columns as stored."""
    return READINGS_JOB.build(spark, data_dir)


def workout_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the workouts table and return its declared columns as stored."""
    return WORKOUTS_JOB.build(spark, data_dir)
