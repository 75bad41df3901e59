"""Repartition DataFrames based on their uncompressed size.

Spark sizes tasks by compressed bytes, but request bodies and arrays can be 10-20 times larger once read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.functions.json_values import row_as_json

# Target bytes per task, measured as JSON. A task can sort or cache this much without spilling.
TASK_BYTES = 128 * 1024 * 1024

_MIN_TASK_BYTES = 256 * 1024
_SIZE_SAMPLE_INTERVAL = 16
_KEY_HASH_BUCKETS = 256
# To avoid a shuffle, a write may produce up to this multiple of the minimum file count.
_FILE_ALLOWANCE = 16


@dataclass(frozen=True)
class SizeEstimate:
    """Estimated JSON size in bytes of a whole DataFrame and of the rows for its most frequent key."""

    total: int
    hottest_key: int

    @property
    def has_hot_key(self) -> bool:
        """Whether a single key's rows exceed the target task size."""
        return self.hottest_key > TASK_BYTES


def estimate_size(df: DataFrame, key_cols: Sequence[str]) -> SizeEstimate:
    """Count rows and sample their sizes in one pass. A hot key shows up as a hash bucket with an above-average count."""
    is_sampled = F.monotonically_increasing_id() % _SIZE_SAMPLE_INTERVAL == 0
    row_bytes = F.when(is_sampled, F.octet_length(row_as_json(["*"])))
    sizes_df = df.select(
        F.pmod(F.xxhash64(*key_cols), _KEY_HASH_BUCKETS).alias("lot"),
        row_bytes.alias("weight"),
    )
    bucket_stats = (
        sizes_df.groupBy("lot")
        .agg(F.count("*"), F.count("weight"), F.zeroifnull(F.sum("weight")))
        .collect()
    )
    if not bucket_stats:
        return SizeEstimate(0, 0)
    _, counts, sample_counts, sample_bytes = zip(*bucket_stats, strict=True)
    avg_row_bytes = sum(sample_bytes) / sum(sample_counts)
    return SizeEstimate(
        int(sum(counts) * avg_row_bytes),
        int((max(counts) - sum(counts) / _KEY_HASH_BUCKETS) * avg_row_bytes),
    )


def repartition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], size: SizeEstimate
) -> DataFrame:
    """Range-partition into partitions of up to about ``TASK_BYTES``, or smaller ones if cores would otherwise be idle.

    If ``order_by`` starts with the output's partition columns, each task writes few files and a large table partition
    is split across several tasks.
    """
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size.total // _MIN_TASK_BYTES
    )
    return df.repartitionByRange(
        max(min_partitions, size.total // TASK_BYTES + 1), *order_by
    )


def repartition_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    key_cols: Sequence[str],
    size: SizeEstimate,
) -> DataFrame:
    """Apply ``repartition_by_range`` unless the current partitioning avoids both oversized tasks and many small files."""
    if size.total < _MIN_TASK_BYTES:
        return repartition_by_range(df, [*partition_by, *key_cols], size)
    file_stats = (
        df.select(F.spark_partition_id().alias("_task"), *partition_by)
        .groupBy("_task", *partition_by)
        .count()
    )
    task_stats = file_stats.groupBy("_task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    file_count, max_task_files, max_task_fraction = task_stats.agg(
        F.sum("files"), F.max("files"), F.max("rows") / F.sum("rows")
    ).first()
    min_files = max_task_files + size.total // TASK_BYTES
    has_few_files = file_count <= min(
        _FILE_ALLOWANCE * min_files, size.total // _MIN_TASK_BYTES
    )
    # Range boundaries are sampled, so even freshly repartitioned data may somewhat exceed the target size.
    fits_in_task = max_task_fraction * size.total <= 2 * TASK_BYTES
    return (
        df
        if fits_in_task and has_few_files
        else repartition_by_range(df, [*partition_by, *key_cols], size)
    )
