"""Activity and growth metrics per repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytrail.functions.times import week_start
from daytrail.operators.ranking import keep_first, keep_latest
from daytrail.plans.code.bronze import filter_successful_lookups
from daytrail.plans.code.silver import CODE_EVENTS_JOB, PULL_REQUEST_EVENT, PUSH_EVENT
from daytrail.session import materialize
from daytrail.sources.feeds import CODE_LOOKUPS, Feeds


def weekly_activity(events: DataFrame) -> DataFrame:
    """Aggregate events, commits and changed lines by repository, week and branch type.

    A commit pushed more than once, for example to another branch, is attributed only to its first push.
    """
    group_cols = ["target_repo", "week_start", "branch_type"]
    events = events.withColumn("week_start", week_start("date"))
    activity_df = events.groupBy(*group_cols).agg(
        F.substring_index("target_repo", "/", 1).alias("owner"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(
            F.when(F.col("event_type") == PULL_REQUEST_EVENT, F.col("event_id"))
        ).alias("pull_requests"),
        F.count_distinct("user_id").alias("contributors"),
    )
    pushes_df = events.filter(F.col("event_type") == PUSH_EVENT)
    first_pushes_df = keep_first(
        pushes_df, ["target_repo", "commit_sha"], ["created_at", "event_id"]
    )
    commit_stats_df = first_pushes_df.groupBy(*group_cols).agg(
        F.count("*").alias("commits"),
        F.sum("code_additions").alias("additions"),
        F.sum("code_deletions").alias("deletions"),
    )
    return activity_df.join(commit_stats_df, group_cols, "left").fillna(0)


def compute_repository_growth(lookups_df: DataFrame) -> DataFrame:
    """Return stars and forks from each repository's latest valid lookup per day, with deltas from the previous one."""
    stats_df = (
        filter_successful_lookups(lookups_df, "repository")
        .select(
            "repository",
            F.to_date("fetched_at").alias("fetch_date"),
            "fetched_at",
            "lookup_id",
            "repo_stats.*",
        )
        .filter("repository != '' and stargazers_count >= 0 and forks_count >= 0")
    )
    window = Window.partitionBy("repository").orderBy("fetch_date")
    stars = F.col("stargazers_count")
    forks = F.col("forks_count")
    return keep_latest(
        stats_df, ["repository", "fetch_date"], ["fetched_at", "lookup_id"]
    ).select(
        "repository",
        "fetch_date",
        stars.alias("stars"),
        forks.alias("forks"),
        (stars - F.lag(stars).over(window)).alias("stars_gained"),
        (forks - F.lag(forks).over(window)).alias("forks_gained"),
        F.datediff("fetch_date", F.lag("fetch_date").over(window)).alias(
            "days_covered"
        ),
    )


def code_activity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly activity per repository and branch type from the raw feeds."""
    return weekly_activity(materialize(CODE_EVENTS_JOB.compute(Feeds(spark, data_dir))))


def repository_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's star and fork growth between nightly snapshots."""
    return compute_repository_growth(Feeds(spark, data_dir).read(CODE_LOOKUPS))
