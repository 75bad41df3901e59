"""Lag, lead and sessionization operators over each key's rows in time order.

A window partitioned only by key would sort all rows of a high-volume device or account in one task. To avoid this
skew, these operators process each key in separate time buckets and pass only the required data across boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytrail.functions.times import MICROS_PER_SECOND, time_bucket
from daytrail.operators.lookup import lookup
from daytrail.session import materialize

# Bucket width as a multiple of the maximum gap. About one in this many rows is replicated to an adjacent bucket.
GAPS_PER_BUCKET = 4


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    max_gap_s: int,
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``columns`` of the key's prior row, or null beyond ``max_gap_s``."""
    return _with_adjacent(df, key, time_col, columns, max_gap_s, "previous", 1).drop(
        "_bucket"
    )


def with_next(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    max_gap_s: int,
) -> DataFrame:
    """Add a ``next`` struct with the time and ``columns`` of the key's next row, or null beyond ``max_gap_s``."""
    return _with_adjacent(df, key, time_col, columns, max_gap_s, "next", -1).drop(
        "_bucket"
    )


def with_session_start(
    df: DataFrame, key: Sequence[str], time_col: str, max_gap_s: int
) -> DataFrame:
    """Sessionize each key's rows on gaps longer than ``max_gap_s`` and add ``session_start``.

    Buckets are ``max_gap_s`` wide, so a key's rows in one bucket share a session. Only each bucket's min and max
    timestamps are sorted, so the sort is bounded by the time range rather than the row count. Keys must not be null.
    """
    df = materialize(df.withColumn("_bucket", time_bucket(time_col, max_gap_s)))
    window = Window.partitionBy(*key).orderBy("_bucket")
    gap_micros = F.unix_micros("earliest") - F.unix_micros(F.lag("latest").over(window))
    session_starts_df = (
        df.groupBy(*key, "_bucket")
        .agg(F.min(time_col).alias("earliest"), F.max(time_col).alias("latest"))
        .withColumn(
            "start",
            F.when(gap_micros <= max_gap_s * MICROS_PER_SECOND, None).otherwise(
                F.col("earliest")
            ),
        )
        .select(*key, "_bucket", F.max("start").over(window).alias("session_start"))
    )
    return lookup(df, session_starts_df, [*key, "_bucket"]).drop("_bucket")


def with_run_start(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    max_gap_s: int,
    lag_cols: Sequence[str],
    breaks_run: Column,
) -> DataFrame:
    """Split each key's rows into consecutive runs and add ``run_start``, the start time of each row's run.

    A new run starts after a gap longer than ``max_gap_s`` or at a row where ``breaks_run`` is true. That
    condition can reference the prior row's ``lag_cols`` through the ``previous`` struct. Runs may have any
    length: those that cross a bucket boundary are resolved from a summary with one row per key and bucket.
    Keys must not be null.
    """
    starts_run = F.col("previous").isNull() | breaks_run
    bucket_window = Window.partitionBy(*key, "_bucket").orderBy(time_col)
    runs_df = materialize(
        _with_adjacent(df, key, time_col, lag_cols, max_gap_s, "previous", 1)
        .withColumn(
            "run_start", F.max(F.when(starts_run, F.col(time_col))).over(bucket_window)
        )
        .drop("previous")
    )

    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_runs_df = (
        runs_df.groupBy(*key, "_bucket")
        .agg(F.max("run_start").alias("last_start"))
        .select(
            *key,
            "_bucket",
            F.max("last_start").over(preceding_window).alias("run_start"),
        )
    )
    continued_df = (
        runs_df.filter(F.col("run_start").isNull())
        .drop("run_start")
        .join(open_runs_df, [*key, "_bucket"])
    )
    return (
        runs_df.filter(F.col("run_start").isNotNull())
        .unionByName(continued_df)
        .drop("_bucket")
    )


def _with_adjacent(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    max_gap_s: int,
    output_col: str,
    lag: int,
) -> DataFrame:
    """Compute a bucketed lag or lead, replicating rows within ``max_gap_s`` of a boundary to the adjacent bucket."""
    bucket_s = max_gap_s * GAPS_PER_BUCKET
    source_bucket = time_bucket(time_col, bucket_s)
    target_bucket = F.floor((F.unix_seconds(time_col) + lag * max_gap_s) / bucket_s)
    replicated_df = df.withColumn(
        "_bucket", F.explode(F.sequence(source_bucket, target_bucket))
    )

    bucket_window = Window.partitionBy(*key, "_bucket").orderBy(time_col)
    gap_micros = F.abs(
        F.unix_micros(time_col) - F.unix_micros(F.col(output_col)[time_col])
    )
    return (
        replicated_df.withColumn(
            output_col, F.lag(F.struct(time_col, *columns), lag).over(bucket_window)
        )
        .filter(F.col("_bucket") == source_bucket)
        .withColumn(
            output_col,
            F.when(gap_micros <= max_gap_s * MICROS_PER_SECOND, F.col(output_col)),
        )
    )
