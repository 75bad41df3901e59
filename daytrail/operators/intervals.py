"""Point-in-interval range joins and merging of overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytrail.functions.times import SECONDS_PER_HOUR, time_bucket
from daytrail.session import materialize

# Bucket widths range from an hour to millennia. Each interval uses the smallest that is at least 1/32 of its length.
_WIDTH_FACTOR = 32
_BUCKET_WIDTHS_S = tuple(SECONDS_PER_HOUR * _WIDTH_FACTOR**level for level in range(6))


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join points to intervals on ``join_keys`` where ``start_col <= time_col < end_col``.

    The join also uses a time bucket, so each point is compared only with nearby intervals and hot keys are
    spread across buckets. Very long intervals use wider buckets instead of millions of narrow ones, and
    points are replicated only for the widths in use. All three time columns must be timestamps.
    """
    length_s = F.unix_seconds(end_col) - F.unix_seconds(start_col)
    width = F.coalesce(
        *[
            F.when(length_s <= width * _WIDTH_FACTOR, width)
            for width in _BUCKET_WIDTHS_S
        ]
    )
    sized_intervals = materialize(
        intervals.filter(F.col(start_col) < F.col(end_col)).withColumn("_width", width)
    )
    buckets = F.sequence(
        time_bucket(start_col, F.col("_width")), time_bucket(end_col, F.col("_width"))
    )
    bucketed_intervals = sized_intervals.withColumn("_bucket", F.explode(buckets))

    widths_in_use = [
        row[0] for row in sized_intervals.select("_width").distinct().collect()
    ] or [_BUCKET_WIDTHS_S[0]]
    bucketed_points = points.withColumn(
        "_width", F.explode(F.lit(widths_in_use).cast("array<bigint>"))
    )
    bucketed_points = bucketed_points.withColumn(
        "_bucket", time_bucket(time_col, F.col("_width"))
    )

    candidates = bucketed_points.join(
        bucketed_intervals, [*join_keys, "_width", "_bucket"]
    )
    return candidates.filter(
        (F.col(time_col) >= F.col(start_col)) & (F.col(time_col) < F.col(end_col))
    ).drop("_width", "_bucket")


def merge_overlaps(
    intervals: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    slice_width: float,
) -> DataFrame:
    """Merge each key's overlapping or adjacent numeric intervals.

    The result has ``key_cols``, ``start_col``, ``end_col`` and ``summed_length``, the total length of the inputs
    to each merged interval. Intervals that start in the same bucket of ``slice_width`` are merged first, so a hot
    key is spread across buckets and only the few partial results are combined in a single task.
    """
    bucketed = intervals.select(
        *key_cols,
        start_col,
        end_col,
        (F.col(end_col) - F.col(start_col)).alias("summed_length"),
        F.floor(F.col(start_col) / slice_width).alias("_slice"),
    )
    return _merge_within_groups(
        _merge_within_groups(bucketed, [*key_cols, "_slice"], start_col, end_col),
        key_cols,
        start_col,
        end_col,
    )


def _merge_within_groups(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.col("_reached").isNull() | (
        F.col(start_col) > F.col("_reached")
    )
    return (
        intervals.withColumn("_reached", prev_max_end)
        .withColumn(
            "_stretch", F.max(F.when(is_new_interval, F.col(start_col))).over(window)
        )
        .groupBy(*group_cols, F.col("_stretch").alias(start_col))
        .agg(
            F.max(end_col).alias(end_col), F.sum("summed_length").alias("summed_length")
        )
    )
