"""The silver table of code events, with one row per event and commit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.text import null_if_empty
from daytrail.functions.times import iso_instant
from daytrail.operators.columns import compute_once
from daytrail.operators.lookup import lookup
from daytrail.operators.ranking import keep_latest
from daytrail.operators.validation import TableSchema, in_range, not_null
from daytrail.plans.code.bronze import filter_successful_lookups
from daytrail.plans.silver import (
    POSITION_COLUMN,
    RECORD_ID_COLUMN,
    SilverJob,
    build_lineage_columns,
)
from daytrail.sources.feeds import CODE_EVENTS, CODE_LOOKUPS, Feeds

PUSH_EVENT = "PushEvent"
PULL_REQUEST_EVENT = "PullRequestEvent"
DELETE_EVENT = "DeleteEvent"

BRANCH_PREFIX = "refs/heads/"
# Substrings are checked in order; the first one found in a branch name determines its type.
BRANCH_TYPES = {"feat": "feature", "fix": "fix", "chore": "chore"}
CHANGE_SIZE_COLUMNS = ("code_additions", "code_deletions", "number_of_changed_files")

EVENTS_SCHEMA = TableSchema(
    columns={
        "date": "date",
        "event_id": "string",
        "commit_sha": "string",
        "user_id": "bigint",
        "created_at": "timestamp",
        "event_type": "string",
        "target_repo": "string",
        "target_branch": "string",
        "branch_type": "string",
        **dict.fromkeys(CHANGE_SIZE_COLUMNS, "bigint"),
        "primary_key": "string",
    },
    rules=(
        *not_null("created_at", "event_id", "event_type", "target_repo"),
        *(in_range(column, 0) for column in CHANGE_SIZE_COLUMNS),
    ),
    strict=True,
)


def extract_commit_shas(event_type: Column, payload: Column) -> Column:
    """Return the SHAs to explode: a push's commits (or its head if none), a pull request's head, or a single null."""
    push_shas = F.when(
        F.array_size(payload["commits"]) > 0, payload["commits"]["sha"]
    ).otherwise(F.array(payload["head"]))
    pr_sha = F.when(
        event_type == PULL_REQUEST_EVENT, payload["pull_request"]["head"]["sha"]
    )
    return F.when(
        event_type == PUSH_EVENT, F.filter(push_shas, lambda sha: sha != "")
    ).otherwise(F.array(pr_sha))


def extract_branch_name(payload: Column) -> Column:
    """Return the event's ref without the branch prefix, falling back to the pull request's head ref."""
    ref = payload["ref"]
    branch = F.when(
        ref.startswith(BRANCH_PREFIX), F.replace(ref, F.lit(BRANCH_PREFIX))
    ).otherwise(null_if_empty(ref))
    return F.coalesce(branch, payload["pull_request"]["head"]["ref"])


def branch_type(branch: Column) -> Column:
    """Classify a branch as ``feature``, ``fix``, ``chore`` or ``other``."""
    matches = [
        F.when(F.lower(branch).contains(keyword), category)
        for keyword, category in BRANCH_TYPES.items()
    ]
    return F.coalesce(*matches, F.lit("other"))


def get_commit_sizes(lookups_df: DataFrame) -> DataFrame:
    """Return each commit's additions, deletions and changed file count from its latest successful lookup."""
    sizes_df = filter_successful_lookups(lookups_df, "commit").select(
        F.col("repository").alias("target_repo"),
        F.col("sha").alias("commit_sha"),
        F.col("commit_stats.additions").alias("code_additions"),
        F.col("commit_stats.deletions").alias("code_deletions"),
        F.array_size("commit_files").cast("bigint").alias("number_of_changed_files"),
        "fetched_at",
        "lookup_id",
    )
    order_by = ["fetched_at", "lookup_id"]
    return keep_latest(sizes_df, ["target_repo", "commit_sha"], order_by).drop(
        *order_by
    )


class CodeEventsJob(SilverJob):
    """Build one row per day, event and commit, excluding delete events. Commits without a lookup default to size 0."""

    name = "code_event_silver"
    feed = CODE_EVENTS
    table_key = "silver/code/events"
    schema = EVENTS_SCHEMA
    key = ("primary_key",)
    day_column = "date"
    time_column = "created_at"
    measure = "code_additions"

    def candidates(self, raw_df: DataFrame, feeds: Feeds) -> DataFrame:
        event_type = F.col("event_type")
        payload = F.col("payload")
        events_df = compute_once(
            raw_df.filter(~event_type.eqNullSafe(DELETE_EVENT)),
            [
                "record_id",
                "fetched_at",
                "user_id",
                "event_id",
                "event_type",
                F.col("repo.name").alias("target_repo"),
            ],
            happened_at=iso_instant(F.col("created_at")),
            target_branch=extract_branch_name(payload),
            shas=extract_commit_shas(event_type, payload),
        )
        commits_df = events_df.select(
            "*",
            F.col("happened_at").alias("created_at"),
            F.to_date("happened_at").alias("date"),
            branch_type(F.col("target_branch")).alias("branch_type"),
            F.posexplode("shas").alias("position", "commit_sha"),
        )
        # JSON encoding delimits the key fields unambiguously and distinguishes a null SHA from any string.
        primary_key = F.md5(
            F.to_json(F.array(F.col("date").cast("string"), "event_id", "commit_sha"))
        )
        keys_df = commits_df.selectExpr(
            "target_repo as repository", "commit_sha as sha"
        ).dropna()
        return (
            lookup(
                commits_df,
                get_commit_sizes(feeds.read_lookup(CODE_LOOKUPS, keys_df)),
                ["target_repo", "commit_sha"],
            )
            .fillna(0, subset=list(CHANGE_SIZE_COLUMNS))
            .withColumn("primary_key", primary_key)
            .select(
                *self.schema.columns,
                *build_lineage_columns(self.feed, F.col("position")),
            )
        )

    def precedence(self) -> list[Column]:
        return [F.desc("created_at"), F.desc(RECORD_ID_COLUMN), F.desc(POSITION_COLUMN)]


CODE_EVENTS_JOB = CodeEventsJob()


def code_event_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver code events table with branch types and change sizes, and return the stored rows."""
    return CODE_EVENTS_JOB.build(spark, data_dir)
