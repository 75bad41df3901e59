"""Data quality checks for schema drift and late-arriving data in health and workout uploads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.text import string_array_literal
from daytrail.functions.times import day_folder
from daytrail.operators.columns import compute_once, union_all
from daytrail.plans.health.silver import READINGS_JOB, WORKOUTS_JOB, ExportJob
from daytrail.plans.health.uploads import (
    count_invalid_numbers,
    distinct_column_names,
    parse_uploads,
    find_column_indexes,
)
from daytrail.plans.silver import ARRIVED_AT_COLUMN
from daytrail.sources.feeds import HEALTH_UPLOADS, Feeds

_JOBS = (READINGS_JOB, WORKOUTS_JOB)


def _column_names_by_data_type(
    get_names: Callable[[ExportJob], tuple[str, ...]],
) -> Column:
    return F.coalesce(
        *(
            F.when(
                F.col("data_type") == job.data_type,
                string_array_literal(get_names(job)),
            )
            for job in _JOBS
        )
    )


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Validate each upload that has a header against its schema. Unknown columns fail only the strict check."""
    upload_columns = ["request_id", "data_type"]
    with_header = parse_uploads(uploads).filter("header is not null")
    indexed = compute_once(
        with_header,
        ["*"],
        metric_places=find_column_indexes(
            _column_names_by_data_type(lambda job: job.metrics)
        ),
    )
    expected_columns = _column_names_by_data_type(lambda job: job.expected_columns)
    results = compute_once(
        indexed,
        upload_columns,
        missing_columns=F.sort_array(F.array_except(expected_columns, "names")),
        unknown_columns=F.sort_array(
            F.array_except(distinct_column_names(), expected_columns)
        ),
        bad_numbers=count_invalid_numbers(F.col("lines"), F.col("metric_places")),
    )
    passes_lenient = (F.size("missing_columns") == 0) & (F.col("bad_numbers") == 0)
    passes_strict = passes_lenient & (F.size("unknown_columns") == 0)
    return results.withColumns(
        {"passes_lenient": passes_lenient, "passes_strict": passes_strict}
    )


def summarize_header_variants(uploads: DataFrame) -> DataFrame:
    """List each raw column name with its normalised name, upload and user counts, and first and last seen times."""
    header_variants = F.array_distinct(F.arrays_zip("header", "names"))
    return (
        parse_uploads(uploads)
        .select(
            "data_type",
            "user_id",
            "received_at",
            F.inline(header_variants).alias("raw_name", "column_name"),
        )
        .filter(F.col("raw_name") != "")
        .groupBy("data_type", "raw_name", "column_name")
        .agg(
            F.count("*").alias("uploads"),
            F.count_distinct("user_id").alias("users"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def profile_daily_runs(job: ExportJob, feeds: Feeds) -> DataFrame:
    """Profile each daily run's source partition: row count, event time range, and late and early row counts."""
    event_time = F.col(job.time_column)
    partition_date = F.date_sub("arrival_date", job.arrival_lag_days)
    rows = (
        job.valid_rows(feeds)
        .select(F.to_date(ARRIVED_AT_COLUMN).alias("arrival_date"), *job.key)
        .distinct()
    )
    daily_stats = rows.groupBy("arrival_date").agg(
        F.count("*").alias("row_count"),
        F.min(event_time).alias("min_date_pst"),
        F.max(event_time).alias("max_date_pst"),
        F.count_if(event_time.cast("date") < partition_date).alias("late_rows"),
        F.count_if(event_time.cast("date") > partition_date).alias("early_rows"),
    )
    uploads = feeds.read(HEALTH_UPLOADS).filter(F.col("data_type") == job.data_type)
    partitions = uploads.select(
        "data_type", F.to_date("received_at").alias("arrival_date")
    ).distinct()
    runs = partitions.withColumns(
        {"partition_date": partition_date, "source_folder": day_folder("arrival_date")}
    )
    return runs.join(daily_stats, "arrival_date", "left").fillna(0).drop("arrival_date")


def upload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, unknown columns and invalid numbers for each upload."""
    return check_uploads(Feeds(spark, data_dir).read_for_parsing(HEALTH_UPLOADS))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all column name variants seen in exports, to detect header changes by the exporting app."""
    return summarize_header_variants(
        Feeds(spark, data_dir).read_for_parsing(HEALTH_UPLOADS)
    )


def health_day_late_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the assumed one-day arrival lag holds for each daily health and workout run."""
    feeds = Feeds(spark, data_dir)
    return union_all(profile_daily_runs(job, feeds) for job in _JOBS)
