"""The silver table of music plays. API calls cover overlapping time windows, so most plays arrive twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.text import hash_key
from daytrail.functions.times import iso_instant
from daytrail.operators.columns import compute_once
from daytrail.operators.validation import (
    TableSchema,
    in_range,
    not_null,
    one_of,
    summarize_rule_results,
)
from daytrail.plans.silver import LINEAGE_COLUMNS, SilverJob, build_lineage_columns
from daytrail.sources.feeds import PLAY_FETCHES, Feeds

ARTIST_IDS_COLUMN = "_artist_ids"

PLAYS_SCHEMA = TableSchema(
    columns={
        "user_id": "bigint",
        "play_history_id": "string",
        "played_at": "timestamp",
        "played_date": "date",
        "duration_seconds": "double",
        "duration_ms": "bigint",
        "artist_names": "array<string>",
        "song_id": "string",
        "song_name": "string",
        "album_name": "string",
        "popularity": "bigint",
        "is_explicit": "boolean",
        "song_release_date": "string",
        "no_of_available_markets": "bigint",
        "album_type": "string",
        "total_tracks": "bigint",
    },
    rules=(
        *not_null(
            "played_at",
            "duration_ms",
            "artist_names",
            "song_id",
            "song_name",
            "popularity",
            "is_explicit",
        ),
        *not_null(
            "album_name",
            "song_release_date",
            "no_of_available_markets",
            "album_type",
            "total_tracks",
        ),
        in_range("popularity", 0, 100),
        in_range("total_tracks", 1),
    ),
    strict=True,
)

# Violations are reported but not quarantined, because the service may introduce new album types.
ADVISORY_RULES = (one_of("album_type", "album", "single", "compilation"),)


def flatten_plays(fetches_df: DataFrame) -> DataFrame:
    """Flatten responses to one row per played item in the plays schema. Also supports streaming DataFrames."""
    items_df = fetches_df.select(
        "*", F.posexplode("played_items").alias("position", "item")
    )
    return compute_once(
        items_df, ["*"], played_at=iso_instant(F.col("item.played_at"))
    ).select(
        "user_id",
        hash_key("item.played_at", "item.track.id").alias("play_history_id"),
        "played_at",
        F.to_date("played_at").alias("played_date"),
        (F.col("item.track.duration_ms") / 1000).alias("duration_seconds"),
        "item.track.duration_ms",
        F.col("item.track.artists.name").alias("artist_names"),
        F.col("item.track.id").alias("song_id"),
        F.col("item.track.name").alias("song_name"),
        F.col("item.track.album.name").alias("album_name"),
        "item.track.popularity",
        F.col("item.track.explicit").alias("is_explicit"),
        F.col("item.track.album.release_date").alias("song_release_date"),
        F.array_size("item.track.album.available_markets")
        .cast("bigint")
        .alias("no_of_available_markets"),
        "item.track.album.album_type",
        "item.track.album.total_tracks",
        F.col("item.track.artists.id").alias(ARTIST_IDS_COLUMN),
        *build_lineage_columns(PLAY_FETCHES, F.col("position")),
    )


class PlaysJob(SilverJob):
    """Loads one row per user and play, keeping the most recently fetched valid record."""

    name = "plays_silver"
    feed = PLAY_FETCHES
    table_key = "silver/music/plays"
    schema = PLAYS_SCHEMA
    key = ("user_id", "play_history_id")
    day_column = "played_date"
    time_column = "played_at"
    measure = "popularity"
    internal_columns = (*LINEAGE_COLUMNS, ARTIST_IDS_COLUMN)

    def candidates(self, raw_df: DataFrame, feeds: Feeds) -> DataFrame:
        return flatten_plays(raw_df)


PLAYS_JOB = PlaysJob()


def plays_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of validated, deduplicated plays, and return the stored rows."""
    return PLAYS_JOB.build(spark, data_dir)


def plays_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming plays, including duplicates, that violate each validation rule."""
    plays = flatten_plays(Feeds(spark, data_dir).read(PLAY_FETCHES))
    return summarize_rule_results(plays, PLAYS_SCHEMA.rules + ADVISORY_RULES)
