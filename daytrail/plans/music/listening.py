"""Listening reports: genres, top artists, sessions and artist reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.functions.sketches import estimate_distinct_count
from daytrail.functions.times import week_start
from daytrail.operators.history import SCD_END_COL, SCD_START_COL, is_valid_on
from daytrail.operators.lookup import lookup
from daytrail.operators.ranking import top_n_per_key
from daytrail.operators.sequences import with_session_start
from daytrail.plans.music.artists import ARTIST_HISTORY_JOB
from daytrail.plans.music.plays import ARTIST_IDS_COLUMN, PLAYS_JOB
from daytrail.sources.feeds import PLAY_FETCHES, Feeds

TOP_ARTISTS = 10
SESSION_GAP_S = 1800


def genres_per_week(plays: DataFrame, history_df: DataFrame) -> DataFrame:
    """Aggregate plays and seconds per user, week and genre, using the artists' genres as of the play date.

    A play counts once, in full, towards each of its genres, or as ``unknown`` if it has none. Plays are
    pre-aggregated by user, day and artist list, so ``collect_list`` only collects a few artists' genres per group.
    """
    artist_plays_df = (
        plays.groupBy("user_id", "played_date", ARTIST_IDS_COLUMN)
        .agg(F.count("*").alias("plays"), F.sum("duration_seconds").alias("seconds"))
        .withColumn("line_up", F.md5(F.to_json(ARTIST_IDS_COLUMN)))
        .withColumn("artist_id", F.explode_outer(F.array_distinct(ARTIST_IDS_COLUMN)))
    )
    genre_history_df = history_df.select(
        "artist_id", SCD_START_COL, SCD_END_COL, "genres"
    )
    distinct_genres = F.array_distinct(F.filter("genres", lambda genre: genre != ""))
    return (
        lookup(
            artist_plays_df,
            genre_history_df,
            ["artist_id"],
            only_if=is_valid_on(F.col("played_date")),
        )
        .groupBy("user_id", "played_date", "line_up")
        .agg(
            F.max("plays").alias("plays"),
            F.max("seconds").alias("seconds"),
            F.flatten(F.collect_list("genres")).alias("genres"),
        )
        .withColumn("genre", F.explode_outer(distinct_genres))
        .fillna({"genre": "unknown"})
        .groupBy("user_id", week_start("played_date").alias("week_start"), "genre")
        .agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
    )


def top_artists(plays: DataFrame, count: int = TOP_ARTISTS) -> DataFrame:
    """Return each user's most played artists per week; ``is_new`` flags those not played in any earlier week."""
    weekly_df = (
        plays.withColumn("artist_name", F.explode(F.array_distinct("artist_names")))
        .filter(F.col("artist_name") != "")
        .groupBy(
            "user_id", week_start("played_date").alias("week_start"), "artist_name"
        )
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("song_id").alias("songs"),
            F.sum("duration_ms").alias("total_ms"),
        )
    )
    first_week = F.min("week_start").over(Window.partitionBy("user_id", "artist_name"))
    flagged_df = weekly_df.withColumn("is_new", F.col("week_start") == first_week)
    ranked_df = top_n_per_key(
        flagged_df,
        ["user_id", "week_start"],
        [F.desc("plays"), F.desc("total_ms"), "artist_name"],
        count,
    )
    return ranked_df.select(
        "user_id",
        "week_start",
        "rank",
        "artist_name",
        "plays",
        "songs",
        "total_ms",
        "is_new",
    )


def sessions(plays: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Return one row per user and listening session. A gap longer than ``gap_s`` starts a new session."""
    plays = plays.select("user_id", "played_at", "song_id", "duration_ms")
    sessionized_df = with_session_start(plays, ["user_id"], "played_at", gap_s)
    return sessionized_df.groupBy(
        "user_id", F.col("session_start").alias("first_played_at")
    ).agg(
        F.max("played_at").alias("last_played_at"),
        F.count("*").alias("plays"),
        F.count_distinct("song_id").alias("songs"),
        F.sum("duration_ms").alias("total_ms"),
    )


def estimate_artist_reach(fetches_df: DataFrame) -> DataFrame:
    """Estimate distinct listeners and plays per artist. Sketches ignore duplicates, so no deduplication is needed."""
    return (
        fetches_df.select("user_id", F.inline("played_items"))
        .filter("played_at is not null and track.id is not null")
        .select(
            "user_id",
            F.xxhash64("user_id", "played_at", "track.id").alias("play"),
            F.explode("track.artists.id").alias("artist_id"),
        )
        .filter(F.col("artist_id") != "")
        .groupBy("artist_id")
        .agg(
            estimate_distinct_count("user_id").alias("listeners"),
            estimate_distinct_count("play").alias("plays"),
        )
    )


def genre_listening_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's weekly play count and listening time per genre."""
    feeds = Feeds(spark, data_dir)
    return genres_per_week(PLAYS_JOB.compute(feeds), ARTIST_HISTORY_JOB.compute(feeds))


def top_artists_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most played artists per week, flagging those that are new to the user."""
    return top_artists(PLAYS_JOB.compute(Feeds(spark, data_dir)))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening sessions, which end after 30 minutes without a play."""
    return sessions(PLAYS_JOB.compute(Feeds(spark, data_dir)))


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's listener and play counts directly from the overlapping raw responses."""
    return estimate_artist_reach(Feeds(spark, data_dir).read(PLAY_FETCHES))
