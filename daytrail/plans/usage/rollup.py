"""Aggregate usage logs into total seconds per host, local day, app and device model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.operators.lookup import lookup
from daytrail.plans.usage.sessions import (
    app_sessions,
    is_valid_log_time,
    log_time_to_timestamp,
)
from daytrail.sources.feeds import USAGE_HOSTS, USAGE_SESSIONS, Feeds

# Default model: sessions that match no synced device are attributed to the desktop itself.
HOST_DEVICE_MODEL = "Mac"


def resolve_source_models(hosts_df: DataFrame) -> DataFrame:
    """Map each host's sources to device models, with the number of matching array entries in ``matches``.

    ``sources`` and ``peers`` are arrays in the same row, so matching them needs no join.
    """
    matching_peers = F.filter(
        "peers", lambda peer: peer["device_id"] == F.col("device_id")
    )
    return (
        hosts_df.select("host_id", "peers", F.inline("sources"))
        .select(
            "host_id",
            "source_no",
            F.explode_outer(matching_peers["model"]).alias("model"),
        )
        .groupBy("host_id", "source_no", "model")
        .agg(F.count("*").alias("matches"))
    )


def aggregate_daily_app_usage(sessions_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Sum usage per host, app, device model and local session start date, keeping only positive totals.

    A session is counted once per matching source and peer pair on its host, or once if there is no match.
    """
    distinct_sessions_df = (
        app_sessions(sessions_df)
        .filter(is_valid_log_time("end_s"))
        .select(
            "session_id",
            "host_id",
            F.col("value_string").alias("bundle_id"),
            "source_no",
            "start_s",
            "end_s",
        )
        .distinct()
    )
    offsets_df = hosts_df.select(
        "host_id",
        (F.zeroifnull("utc_offset_minutes").cast("bigint") * 60).alias("offset_s"),
    )
    local_date = F.to_date(
        log_time_to_timestamp(F.floor("start_s") + F.col("offset_s"))
    )
    usage_by_source_df = (
        lookup(distinct_sessions_df, offsets_df, ["host_id"], "inner")
        .groupBy("host_id", local_date.alias("usage_date"), "bundle_id", "source_no")
        .agg(F.sum(F.col("end_s") - F.col("start_s")).alias("seconds"))
    )
    return (
        lookup(
            usage_by_source_df,
            resolve_source_models(hosts_df),
            ["host_id", "source_no"],
        )
        .fillna({"model": HOST_DEVICE_MODEL, "matches": 1})
        .groupBy(
            "host_id", "usage_date", "bundle_id", F.col("model").alias("device_model")
        )
        .agg(F.sum(F.col("seconds") * F.col("matches")).alias("total_usage_seconds"))
        .filter("total_usage_seconds > 0")
        .withColumn(
            "total_usage_minutes", F.round(F.col("total_usage_seconds") / 60, 2)
        )
    )


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desktop's daily per-app usage from its log."""
    feeds = Feeds(spark, data_dir)
    return aggregate_daily_app_usage(
        feeds.read(USAGE_SESSIONS), feeds.read_lookup(USAGE_HOSTS)
    )
