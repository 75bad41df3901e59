"""Daily data quality checks on raw code data. They report every failure without modifying the source data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.operators.columns import fill_missing_days
from daytrail.operators.merge import replace_partitions
from daytrail.operators.validation import TableSchema, in_range, not_null
from daytrail.plans.code.bronze import REPOSITORY_COUNTS, filter_successful_lookups
from daytrail.sources.feeds import CODE_EVENTS, CODE_LOOKUPS, Feeds
from daytrail.sources.lake import Lake
from daytrail.sources.table import Table

EVENT_FAILURES_KEY = "quarantine/code_events_check"
STATISTICS_FAILURES_KEY = "quarantine/repo_stats_check"

RAW_EVENTS_SCHEMA = TableSchema(
    columns={"event_id": "string", "event_type": "string", "created_at": "string"},
    rules=not_null("event_id", "event_type", "created_at"),
)

STATISTICS_SCHEMA = TableSchema(
    columns={
        "repository": "string",
        **dict.fromkeys(REPOSITORY_COUNTS, "bigint"),
        "created_at": "string",
        "updated_at": "string",
        "fetched_at": "timestamp",
    },
    rules=(
        *not_null("repository"),
        *(in_range(column, 0) for column in REPOSITORY_COUNTS),
    ),
    unique=("repository",),
)


def check_events(events: DataFrame, lake: Lake) -> DataFrame:
    """Validate the required fields of raw events, store the failure cases, and return a status per day."""
    column = F.col("column_name")
    metrics = {
        "null_ids": column == "event_id",
        "null_types": column == "event_type",
        "null_times": column == "created_at",
    }
    return _run_daily_checks(
        events,
        RAW_EVENTS_SCHEMA,
        "record_id",
        metrics,
        lake.register(EVENT_FAILURES_KEY),
    )


def check_statistics(lookups_df: DataFrame, lake: Lake) -> DataFrame:
    """Validate repository names and counts, store the failure cases, and return a status per day."""
    stats_df = filter_successful_lookups(lookups_df, "repository").select(
        "lookup_id", "fetched_at", "repository", "repo_stats.*"
    )
    rule = F.col("rule")
    metrics = {
        "null_repositories": rule == "not_null",
        "duplicate_rows": rule == "unique",
        "negative_values": rule == "range",
    }
    return _run_daily_checks(
        stats_df,
        STATISTICS_SCHEMA,
        "lookup_id",
        metrics,
        lake.register(STATISTICS_FAILURES_KEY),
    )


def _run_daily_checks(
    df: DataFrame,
    schema: TableSchema,
    id_col: str,
    metrics: Mapping[str, Column],
    failures_table: Table,
) -> DataFrame:
    """Validate ``df`` per fetch date. Each entry in ``metrics`` counts the failure cases matching its condition."""
    df = df.withColumn("fetch_date", F.to_date("fetched_at"))
    failures_df = schema.failure_cases(
        df, ["fetch_date", id_col], within=["fetch_date"]
    )
    replace_partitions(failures_table, failures_df, ["fetch_date"], covering=df)

    row_counts_df = fill_missing_days(
        df.groupBy("fetch_date").agg(F.count("*").alias("num_rows")), "fetch_date"
    )
    metrics_df = (
        failures_table.read()
        .groupBy("fetch_date")
        .agg(*(F.count_if(cond).alias(n) for n, cond in metrics.items()))
    )
    passed = F.greatest(*metrics) == 0
    status = (
        F.when(F.col("num_rows") == 0, "empty_input")
        .when(passed, "passed")
        .otherwise("failed")
    )
    return (
        row_counts_df.join(metrics_df, "fetch_date", "left")
        .fillna(0)
        .withColumns({"status": status, "passed": passed})
    )


def code_events_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each day's raw code events all have an ID, a type and a timestamp."""
    return check_events(
        Feeds(spark, data_dir).read_as_stored(CODE_EVENTS),
        Lake.scratch(spark, "code_events_check"),
    )


def repo_stats_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each day's statistics have unique, non-null repository names and no negative counts."""
    lookups_df = Feeds(spark, data_dir).read_as_stored(CODE_LOOKUPS)
    return check_statistics(lookups_df, Lake.scratch(spark, "repo_stats_check"))
