"""Weekly table maintenance: compact small files and vacuum unreferenced files."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytrail.operators.columns import create_report_df, union_all
from daytrail.session import materialize, run_concurrently
from daytrail.sources.lake import Lake
from daytrail.sources.table import Partition, Snapshot, Table, partition_values_column

logger = logging.getLogger(__name__)

MAINTAINED_LAYERS = ("silver", "gold")
ALL_LAYERS = (*MAINTAINED_LAYERS, "quarantine", "outbox", "index")
TARGET_FILE_BYTES = 128 * 1024 * 1024
DEFAULT_RETENTION_HOURS = 168
MIN_RETENTION_HOURS = 1
MAX_RETENTION_HOURS = 8760
EXPIRED_FILES_KEY = "outbox/maintenance/expired_files"

Metrics = dict[str, int]


def list_table_keys(
    lake: Lake, layers: Collection[str] = MAINTAINED_LAYERS
) -> list[str]:
    """Return the registered table keys that contain one of ``layers`` as a path segment."""
    return [
        key
        for key in lake.registered_keys()
        if not set(layers).isdisjoint(key.split("/"))
    ]


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Metrics:
    """Rewrite the partitions that have more files than their size requires, and return compaction metrics.

    The old files remain in storage until they are vacuumed.
    """
    base_snapshot = table.existing_snapshot()
    files_by_partition = base_snapshot.files().groupBy(
        partition_values_column(base_snapshot.partition_by).alias("partition")
    )
    target_file_count = F.greatest(F.ceil(F.sum("length") / target_bytes), F.lit(1))
    partition_stats = files_by_partition.agg(
        F.count("*").alias("files"), target_file_count.alias("needed")
    ).collect()
    partitions_to_compact = [
        stats for stats in partition_stats if stats.files > stats.needed
    ]
    if partitions_to_compact:
        _rewrite_partitions(
            table,
            base_snapshot,
            {tuple(stats.partition): stats.needed for stats in partitions_to_compact},
        )

    compacted_snapshot = table.existing_snapshot()
    compacted_df = compacted_snapshot.read()
    unchanged_file_count = sum(
        stats.files for stats in partition_stats if stats.files <= stats.needed
    )
    return {
        "row_count": compacted_df.count(),
        "partition_count": len(compacted_snapshot.partitions),
        "files_removed": sum(stats.files for stats in partitions_to_compact),
        "files_added": len(compacted_df.inputFiles()) - unchanged_file_count,
    }


def _rewrite_partitions(
    table: Table, snapshot: Snapshot, file_counts: Mapping[Partition, int]
) -> None:
    """Hash each input file to one write task, so large partitions are written in parallel and none gains files."""
    task_offsets = accumulate(file_counts.values(), initial=0)
    task_ranges = {
        "\0".join(partition): [offset, count]
        for (partition, count), offset in zip(file_counts.items(), task_offsets)
    }
    partition_key = F.array_join(partition_values_column(snapshot.partition_by), "\0")
    task_range = F.from_json(F.lit(json.dumps(task_ranges)), "map<string, array<int>>")[
        partition_key
    ]
    task_id = task_range[0] + F.pmod(F.hash(F.input_file_name()), task_range[1])
    repartitioned_df = (
        snapshot.read(file_counts)
        .withColumn("_task", task_id)
        .repartitionById(sum(file_counts.values()), "_task")
    )
    table.swap(
        snapshot,
        file_counts,
        repartitioned_df.drop("_task"),
        snapshot.partition_by,
        news=snapshot.read(()),
    )


def expired_files(table: Table, cutoff: datetime) -> DataFrame:
    """Return the files unreferenced since before ``cutoff``: replaced files and orphans from failed writes."""
    version = table.existing_snapshot().version
    history_df = table.history()
    active_df = history_df.filter(F.col("version") >= version).select(
        F.explode("folders").alias("folder")
    )
    retired_df = history_df.select(
        F.explode("retired").alias("folder"), F.col("written_at").alias("retired_at")
    )
    return (
        table.all_files()
        .join(active_df, "folder", "left_anti")
        .join(retired_df, "folder", "left")
        .select(
            "folder",
            "path",
            "length",
            F.coalesce("retired_at", "modificationTime").alias("unused_since"),
        )
        .filter(F.col("unused_since") < cutoff)
    )


def vacuum(table: Table, cutoff: datetime) -> tuple[Metrics, DataFrame]:
    """Delete the expired files written by the current run, and return metrics and the remaining expired files."""
    owned_folders = [
        {"folder": folder.name, "own": True} for folder in table.own_folders
    ]
    ownership_df = create_report_df(
        table.spark, owned_folders, "folder string, own boolean"
    )
    expired_df = materialize(
        expired_files(table, cutoff).join(ownership_df, "folder", "left")
    )

    is_owned = F.isnotnull("own")
    metrics_df = expired_df.agg(
        F.collect_set(F.when(is_owned, F.col("folder"))).alias("deletable"),
        F.count_if(is_owned).alias("files_deleted"),
        F.zeroifnull(F.sum(F.when(is_owned, F.col("length")))).alias("bytes_deleted"),
        F.count_if(~is_owned).alias("files_listed"),
        F.zeroifnull(F.sum(F.when(~is_owned, F.col("length")))).alias("bytes_listed"),
    )
    metrics = metrics_df.first().asDict()
    table.delete_own(set(metrics.pop("deletable")))
    return {"row_count": table.read().count(), **metrics}, expired_df.filter(
        ~is_owned
    ).select("path", "length", "unused_since")


def compact_lake(
    lake: Lake,
    target_bytes: int = TARGET_FILE_BYTES,
    layers: Collection[str] = MAINTAINED_LAYERS,
) -> DataFrame:
    """Compact every table in ``layers`` (silver and gold by default), and return one report row per table."""
    metrics_schema = "row_count bigint, partition_count bigint, files_removed bigint, files_added bigint"
    return _for_each_table(
        lake, layers, lambda key: compact(lake.table(key), target_bytes), metrics_schema
    )


def vacuum_lake(
    lake: Lake,
    retention_hours: int = DEFAULT_RETENTION_HOURS,
    now: datetime | None = None,
    layers: Collection[str] = MAINTAINED_LAYERS,
) -> DataFrame:
    """Vacuum files in ``layers`` unreferenced for longer than the retention period, and return one row per table.

    Files written through this ``lake`` object are deleted, so a long-running process can clean up its own output.
    Files from earlier runs are never deleted here. They are listed in the ``EXPIRED_FILES_KEY`` table for
    the storage owner to delete in bulk.
    """
    if not MIN_RETENTION_HOURS <= retention_hours <= MAX_RETENTION_HOURS:
        raise ValueError(
            f"The retention must be from {MIN_RETENTION_HOURS} to {MAX_RETENTION_HOURS} hours."
        )
    cutoff = (now or datetime.now(UTC)) - timedelta(hours=retention_hours)
    expired_file_dfs = []

    def vacuum_and_list(key: str) -> Metrics:
        metrics, remaining_df = vacuum(lake.table(key), cutoff)
        expired_file_dfs.append(remaining_df.select(F.lit(key).alias("table_key"), "*"))
        return metrics

    metrics_schema = "row_count bigint, files_deleted bigint, bytes_deleted bigint, files_listed bigint, bytes_listed bigint"
    report_df = _for_each_table(lake, layers, vacuum_and_list, metrics_schema)
    if expired_file_dfs:
        lake.register(EXPIRED_FILES_KEY).overwrite(union_all(expired_file_dfs))
    return report_df


def _for_each_table(
    lake: Lake,
    layers: Collection[str],
    operation: Callable[[str], Metrics],
    metrics_schema: str,
) -> DataFrame:
    """Run ``operation`` on each table concurrently. A failure is reported in its row and does not stop the others."""

    def run_operation(key: str) -> dict[str, object]:
        try:
            return {"table_key": key, "status": "success", **operation(key)}
        except Exception as error:
            logger.warning("Maintenance of %s failed: %s", key, error)
            return {
                "table_key": key,
                "status": "error",
                "error": f"{type(error).__name__}: {error}",
            }

    results = run_concurrently(
        lake.spark,
        [partial(run_operation, key) for key in list_table_keys(lake, layers)],
    )
    return create_report_df(
        lake.spark,
        results,
        f"table_key string, status string, {metrics_schema}, error string",
    )
