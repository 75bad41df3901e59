"""Bronze ingestion of code host data. Each nightly run fetches recent events and keeps the previous day's."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import ALL_DAYS, DayRange
from daytrail.functions.times import iso_instant
from daytrail.operators.columns import union_all
from daytrail.operators.ranking import keep_latest
from daytrail.session import cached, run_concurrently
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.feeds import CODE_EVENTS, CODE_LOOKUPS, Feeds
from daytrail.sources.lake import Lake

logger = logging.getLogger(__name__)

HTTP_OK = 200
REPOSITORY_COUNTS = (
    "stargazers_count",
    "forks_count",
    "open_issues_count",
    "watchers_count",
)

_DAILY_REPOSITORY_KEY = ["partition_date", "repository"]


def daily_events(lake: Lake) -> DayPartitionedStore:
    """Return the bronze store of full event records, partitioned by event date."""
    return lake.folders(
        "bronze/code/daily_events", f"{CODE_EVENTS.schema}, partition_date date"
    )


def get_event_quarantine(lake: Lake) -> DayPartitionedStore:
    """Return the quarantine store for events whose timestamp is present but cannot be parsed."""
    return lake.folders(
        "quarantine/code_events_bronze", f"{CODE_EVENTS.schema}, reason string"
    )


def repository_statistics(lake: Lake) -> DayPartitionedStore:
    """Return the store of statistics per repository and day with events. Reruns append newer responses."""
    count_fields = ", ".join(f"{name} bigint" for name in REPOSITORY_COUNTS)
    time_fields = "created_at string, updated_at string, fetched_at timestamp"
    schema = f"partition_date date, repository string, {count_fields}, {time_fields}, lookup_id bigint"
    return lake.folders("bronze/code/repository_statistics", schema)


def get_failed_lookups_store(lake: Lake) -> DayPartitionedStore:
    """Return the quarantine store for repositories whose statistics were missing from a daily run."""
    return lake.folders(
        "quarantine/repo_stats_bronze", "partition_date date, repository string"
    )


def filter_successful_lookups(lookups_df: DataFrame, kind: str) -> DataFrame:
    """Return the successful code host responses of the given ``kind``: ``commit`` or ``repository``."""
    return lookups_df.filter(
        (F.col("kind") == kind) & (F.col("http_status") == HTTP_OK)
    )


def _day_before_fetch() -> Column:
    return F.date_sub(F.to_date("fetched_at"), 1)


def filter_previous_day_events(events_df: DataFrame) -> DataFrame:
    """Keep the events created the day before they were fetched, and add that date as ``partition_date``."""
    dated_df = events_df.withColumn("partition_date", _day_before_fetch())
    return dated_df.filter(
        F.to_date(iso_instant(F.col("created_at"))) == F.col("partition_date")
    )


def store_daily_events(feeds: Feeds, lake: Lake, days: DayRange = ALL_DAYS) -> int:
    """Store the events for ``days``, quarantine those with malformed timestamps, and return the new event count."""
    raw_df = feeds.read(CODE_EVENTS, days.shifted(1))
    valid_df = filter_previous_day_events(raw_df).distinct()
    malformed_df = raw_df.filter(
        (F.col("created_at") != "") & iso_instant(F.col("created_at")).isNull()
    )
    malformed_df = malformed_df.distinct().withColumn(
        "reason", F.lit("unreadable_time")
    )
    writes = [
        lambda: daily_events(lake).store(valid_df, ["record_id"], "partition_date"),
        lambda: get_event_quarantine(lake).store(
            malformed_df, ["record_id"], _day_before_fetch()
        ),
    ]
    with cached(valid_df, fill=False), cached(malformed_df, fill=False):
        inserted_count, _ = run_concurrently(lake.spark, writes)
    return inserted_count


def from_daily_events(feeds: Feeds, lake: Lake) -> Feeds:
    """Return ``feeds`` with code events read from the daily bronze partitions, which exclude late-arriving events."""

    def read_events(arrival_days: DayRange) -> DataFrame:
        return (
            daily_events(lake)
            .read(arrival_days.shifted(-1))
            .drop("partition_date", "folder")
        )

    return feeds.reading(CODE_EVENTS, read_events)


def store_repository_statistics(
    feeds: Feeds, lake: Lake, days: DayRange = ALL_DAYS
) -> list[date]:
    """Store daily statistics for every repository with an event that day, and return the days that failed.

    Only responses from that day's nightly run are used. A missing response fails the day, but the rest are stored.
    """
    active_df = filter_previous_day_events(feeds.read(CODE_EVENTS, days.shifted(1)))
    active_df = active_df.select(
        "partition_date", F.col("repo.name").alias("repository")
    ).filter("repository != ''")
    responses_df = filter_successful_lookups(
        feeds.read(CODE_LOOKUPS, days.shifted(1)), "repository"
    ).select(
        _day_before_fetch().alias("partition_date"),
        "repository",
        "repo_stats.*",
        "fetched_at",
        "lookup_id",
    )
    latest_df = keep_latest(
        responses_df, _DAILY_REPOSITORY_KEY, ["fetched_at", "lookup_id"]
    )
    with cached(
        active_df.distinct().join(latest_df, _DAILY_REPOSITORY_KEY, "left")
    ) as joined_df:
        found_df = joined_df.filter("lookup_id is not null")
        failed_df = joined_df.filter("lookup_id is null")
        actions = [
            lambda: repository_statistics(lake).store(
                found_df, ["lookup_id"], "partition_date"
            ),
            lambda: get_failed_lookups_store(lake).store(
                failed_df, ["repository"], "partition_date"
            ),
            failed_df.select("partition_date").distinct().collect,
        ]
        failed_days = sorted(
            day for (day,) in run_concurrently(lake.spark, actions)[-1]
        )
    if failed_days:
        logger.warning(
            "Repository lookups failed for %s", ", ".join(map(str, failed_days))
        )
    return failed_days


def read_lookup_outcomes(lake: Lake) -> DataFrame:
    """Return the latest lookup per repository and day with a ``found`` flag, omitting failures resolved by a rerun."""
    found_df = keep_latest(
        repository_statistics(lake).read(),
        _DAILY_REPOSITORY_KEY,
        ["fetched_at", "lookup_id"],
    )
    failed_df = (
        get_failed_lookups_store(lake)
        .read()
        .join(found_df, _DAILY_REPOSITORY_KEY, "left_anti")
    )
    outcomes_df = union_all(
        [
            found_df.withColumn("found", F.lit(True)),
            failed_df.withColumn("found", F.lit(False)),
        ]
    )
    return outcomes_df.select(
        *_DAILY_REPOSITORY_KEY,
        "found",
        *REPOSITORY_COUNTS,
        "created_at",
        "updated_at",
        "fetched_at",
    )


def code_events_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each day's code events from its nightly fetch, and return the stored events."""
    lake = Lake.scratch(spark, "code_events_bronze")
    store_daily_events(Feeds(spark, data_dir), lake)
    bronze_df = daily_events(lake).read().withColumn("repository", F.col("repo.name"))
    return bronze_df.select(
        "record_id",
        "partition_date",
        "user_id",
        "event_id",
        "event_type",
        "repository",
        "created_at",
    )


def repo_stats_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily statistics for all active repositories, and return them along with the failed lookups."""
    lake = Lake.scratch(spark, "repo_stats_bronze")
    store_repository_statistics(Feeds(spark, data_dir), lake)
    return read_lookup_outcomes(lake)
