"""Silver tables for daily game totals and daily game profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.text import hash_key
from daytrail.functions.times import iso_date, iso_instant, iso_wall_clock
from daytrail.operators.columns import compute_once
from daytrail.operators.lookup import lookup
from daytrail.operators.validation import TableSchema, not_null
from daytrail.plans.console.bronze import extract_title_details
from daytrail.plans.silver import SilverJob, build_lineage_columns
from daytrail.sources.feeds import CONSOLE_FETCHES, TITLE_DETAILS, Feeds

TROPHY_COLUMNS = {
    grade: f"{grade}_trophies" for grade in ("platinum", "gold", "silver", "bronze")
}

GAME_TOTALS_SCHEMA = TableSchema(
    columns={
        "user_id": "bigint",
        "processed_date": "date",
        "title_id": "string",
        "play_history_id": "string",
        "title_name": "string",
        "country": "string",
        "minimum_playable_age": "bigint",
        "content_rating": "string",
        "is_best_selling": "boolean",
        "genres": "array<string>",
        "game_release_date": "date",
        "publisher": "string",
        "store_score": "double",
        "play_count": "bigint",
        "first_played_date_time": "timestamp",
        "last_played_date_time": "timestamp",
        "play_duration_in_seconds": "double",
    },
    rules=not_null(
        "game_release_date", "first_played_date_time", "last_played_date_time"
    ),
    strict=True,
)

GAME_PROFILES_SCHEMA = TableSchema(
    columns={
        "processed_date": "date",
        "account_id": "string",
        "profile_id": "string",
        "user_id": "bigint",
        "online_id": "string",
        "trophy_level": "bigint",
        "trophy_progress": "bigint",
        **dict.fromkeys(TROPHY_COLUMNS.values(), "bigint"),
    },
    rules=not_null("account_id"),
    strict=True,
)


def extract_title_attributes(title_details: DataFrame) -> DataFrame:
    """Extract the game store attributes of each title that has details. Release dates get no time zone conversion."""
    product = F.col("detail.default_product")
    release_date = product["release_date"]
    titles_with_details = extract_title_details(title_details).filter(
        "detail is not null"
    )
    return titles_with_details.select(
        "title_id",
        F.lit(True).alias("in_store"),
        "detail.country",
        product["minimum_age"].alias("minimum_playable_age"),
        product["content_rating"]["name"].alias("content_rating"),
        product["is_best_selling"].alias("is_best_selling"),
        product["genres"].alias("genres"),
        F.coalesce(
            iso_date(release_date), F.to_date(iso_wall_clock(release_date))
        ).alias("game_release_date"),
        product["lead_publisher_name"].alias("publisher"),
        F.col("detail.star_rating.score").alias("store_score"),
    )


class GameTotalsJob(SilverJob):
    """Builds one row per user, day and title with that day's latest lifetime totals and game store details."""

    name = "console_play_silver"
    feed = CONSOLE_FETCHES
    table_key = "silver/console/game_totals"
    schema = GAME_TOTALS_SCHEMA
    measure = "play_count"
    key = ("user_id", "processed_date", "title_id")
    day_column = "processed_date"
    time_column = "processed_date"

    def candidates(self, raw: DataFrame, feeds: Feeds) -> DataFrame:
        titles = compute_once(
            raw.select(
                "fetch_id",
                "user_id",
                "fetched_at",
                F.posexplode("title_stats").alias("position", "title"),
            ),
            [
                "*",
                F.to_date("fetched_at").alias("processed_date"),
                "title.title_id",
                F.col("title.name").alias("title_name"),
                "title.play_count",
                F.col("title.play_duration").alias("play_duration_in_seconds"),
            ],
            first_played_date_time=iso_instant(F.col("title.first_played_date_time")),
            last_played_date_time=iso_instant(F.col("title.last_played_date_time")),
        )
        rejection_reason = F.when(F.isnull("in_store"), "no_title_details")
        return (
            lookup(
                titles,
                extract_title_attributes(feeds.read_lookup(TITLE_DETAILS)),
                ["title_id"],
            )
            .withColumn(
                "play_history_id",
                hash_key(F.col("processed_date").cast("string"), "title_id"),
            )
            .select(
                *self.schema.columns,
                *build_lineage_columns(self.feed, F.col("position"), rejection_reason),
            )
        )


class GameProfilesJob(SilverJob):
    """Builds one row per game account and day with that day's latest level and trophy counts."""

    name = "console_profile_silver"
    feed = CONSOLE_FETCHES
    table_key = "silver/console/game_profiles"
    schema = GAME_PROFILES_SCHEMA
    measure = "trophy_level"
    key = ("processed_date", "account_id")
    day_column = "processed_date"
    time_column = "processed_date"

    def candidates(self, raw: DataFrame, feeds: Feeds) -> DataFrame:
        fetch_date = F.to_date("fetched_at")
        summary = F.col("profile.trophy_summary")
        return raw.select(
            fetch_date.alias("processed_date"),
            "profile.account_id",
            hash_key(fetch_date.cast("string"), "profile.account_id").alias(
                "profile_id"
            ),
            "user_id",
            "profile.online_id",
            summary["level"].alias("trophy_level"),
            summary["progress"].alias("trophy_progress"),
            *(
                summary["earned_trophies"][grade].alias(column)
                for grade, column in TROPHY_COLUMNS.items()
            ),
            *build_lineage_columns(self.feed),
        )


GAME_TOTALS_JOB = GameTotalsJob()
GAME_PROFILES_JOB = GameProfilesJob()


def console_play_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily snapshots of game totals with game store details and return the stored rows."""
    return GAME_TOTALS_JOB.build(spark, data_dir)


def console_profile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily snapshots of game profiles and return the stored rows."""
    return GAME_PROFILES_JOB.build(spark, data_dir)
