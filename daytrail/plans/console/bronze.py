"""Bronze datasets for the game service: profiles, play totals and store details for every played title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import ALL_DAYS, DayRange
from daytrail.operators.lookup import broadcast_if_small, lookup
from daytrail.operators.ranking import keep_latest
from daytrail.session import cached, run_concurrently
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.feeds import CONSOLE_FETCHES, TITLE_DETAILS, Feeds
from daytrail.sources.lake import Lake

_FETCH_COLUMNS = ("fetch_id", "user_id", "fetched_at")
_DAILY_TITLE_KEY = ["processed_date", "title_id"]


def extract_title_details(title_details: DataFrame) -> DataFrame:
    """Extract the last element of each title's ``details`` array as ``detail``, or null if there is none."""
    return title_details.select(
        "title_id", F.try_element_at("details", F.lit(-1)).alias("detail")
    )


def build_daily_title_details(
    fetches: DataFrame, title_details: DataFrame
) -> DataFrame:
    """Return one row per day and title in any user's totals, enriched with the game store's ``detail``."""
    titles = fetches.select(
        F.to_date("fetched_at").alias("processed_date"),
        F.explode("title_stats.title_id").alias("title_id"),
    )
    return lookup(
        titles.dropna().distinct(), extract_title_details(title_details), ["title_id"]
    )


def profile_folders(lake: Lake) -> DayPartitionedStore:
    """Return the day-partitioned dataset of profiles, with one row per fetch."""
    return lake.folders(
        "bronze/console/profiles", CONSOLE_FETCHES.fields(*_FETCH_COLUMNS, "profile")
    )


def totals_folders(lake: Lake) -> DayPartitionedStore:
    """Return the day-partitioned dataset of per-title lifetime totals, with one row per fetch."""
    return lake.folders(
        "bronze/console/title_totals",
        CONSOLE_FETCHES.fields(*_FETCH_COLUMNS, "title_stats"),
    )


def details_folders(lake: Lake) -> DayPartitionedStore:
    """Return the day-partitioned dataset of game store details for the titles in each day's totals."""
    detail_type = TITLE_DETAILS.fields("details")[0].dataType.elementType.simpleString()
    schema = f"processed_date date, title_id string, revision int, detail {detail_type}"
    return lake.folders("bronze/console/title_details", schema)


def read_latest_title_details(lake: Lake, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read the latest revision of the details for each day and title."""
    return keep_latest(details_folders(lake).read(days), _DAILY_TITLE_KEY, ["revision"])


def store_console_bronze(feeds: Feeds, lake: Lake, days: DayRange = ALL_DAYS) -> int:
    """Write profiles, totals and title details to day-partitioned datasets and return the number of new fetches.

    If the game store returns different details on a rerun, they are written as a new revision for that day.
    """
    fetches = feeds.read(CONSOLE_FETCHES, days)
    stored = read_latest_title_details(lake, days).withColumnRenamed("detail", "known")
    details = build_daily_title_details(fetches, feeds.read_lookup(TITLE_DETAILS)).join(
        stored, _DAILY_TITLE_KEY, "left"
    )
    changes = details.filter("revision is null or not detail <=> known")
    changes = changes.withColumn("revision", F.zeroifnull("revision") + 1)
    write_tasks = [
        lambda: profile_folders(lake).store(fetches, ["fetch_id"], "fetched_at"),
        lambda: totals_folders(lake).store(fetches, ["fetch_id"], "fetched_at"),
        lambda: details_folders(lake).store(
            changes, ["title_id", "revision"], "processed_date"
        ),
    ]
    with cached(changes, fill=False):
        return run_concurrently(lake.spark, write_tasks)[0]


def from_console_bronze(feeds: Feeds, lake: Lake) -> Feeds:
    """Return feeds that read fetches and each title's latest details from the three bronze datasets."""

    def read_fetches(days: DayRange) -> DataFrame:
        profiles = profile_folders(lake).read(days)
        totals = totals_folders(lake).read(days)
        # Force a sort-merge join: compressed file sizes can lead Spark to broadcast data that is too large in memory.
        return profiles.join(totals.hint("merge"), list(_FETCH_COLUMNS)).drop("folder")

    def read_details(days: DayRange) -> DataFrame:
        latest = keep_latest(
            details_folders(lake).read(days),
            ["title_id"],
            ["processed_date", "revision"],
        )
        return broadcast_if_small(
            latest.select("title_id", F.array("detail").alias("details"))
        )

    return feeds.reading(CONSOLE_FETCHES, read_fetches).reading(
        TITLE_DETAILS, read_details
    )


def console_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw console data partitioned by day and return the game store details for each day's titles."""
    lake = Lake.scratch(spark, "console_bronze")
    store_console_bronze(Feeds(spark, data_dir), lake)
    return read_latest_title_details(lake).select(
        "processed_date",
        "title_id",
        F.isnotnull("detail").alias("found"),
        "detail.country",
        F.col("detail.default_product.lead_publisher_name").alias("publisher"),
        "detail.default_product.release_date",
        F.col("detail.star_rating.score").alias("store_score"),
    )
