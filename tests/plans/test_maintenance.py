from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daytrail.plans.operations.maintenance import (
    ALL_LAYERS,
    EXPIRED_FILES_KEY,
    compact,
    compact_lake,
    vacuum_lake,
)
from daytrail.sources.lake import Lake
from daytrail.sources.paths import StoragePath
from tests.builders import get_executed_plan, values


def create_fragmented_table(lake, table_key, partition_by=("part",)):
    """Create a table with four files per partition, duplicate rows and a null partition value."""
    df = lake.spark.range(400, numPartitions=4).select(
        F.col("id") % 50, F.nullifzero(F.col("id") % 2)
    )
    table = lake.register(table_key)
    table.swap(table.snapshot(), (), df.toDF("value", "part"), partition_by)
    return table


def count_data_files(table):
    return len(list(Path(str(table.data)).rglob("*.parquet")))


def hours_from_now(hours):
    return datetime.now(UTC) + timedelta(hours=hours)


def test_silver_and_gold_compaction_continues_after_missing_table(lake):
    tables = [
        create_fragmented_table(lake, "silver/a"),
        create_fragmented_table(lake, "x/gold/b", ()),
        create_fragmented_table(lake, "bronze/c_silver"),
    ]
    lake.register("silver/a")
    lake.register("gold/missing")
    rows_before = [values(table.read()) for table in tables]

    assert values(compact_lake(lake).drop("error")) == [
        ("gold/missing", "error", None, None, None, None),
        ("silver/a", "success", 400, 2, 8, 2),
        ("x/gold/b", "success", 400, 1, 4, 1),
    ]
    assert [values(table.read()) for table in tables] == rows_before
    assert [count_data_files(table) for table in tables] == [10, 5, 8]
    assert compact(tables[0])["files_removed"] == 0


def test_quarantine_and_outbox_tables_are_compacted_on_request(lake):
    for table_key in ("quarantine/a", "outbox/b"):
        create_fragmented_table(lake, table_key)
    assert compact_lake(lake).count() == 0
    assert (
        values(compact_lake(lake, layers=ALL_LAYERS), "files_removed", "files_added")
        == [(8, 2)] * 2
    )


def test_compaction_shuffles_once_into_one_task_per_file(lake, monkeypatch):
    table = create_fragmented_table(lake, "silver/a")
    written_dfs = []
    monkeypatch.setattr(
        table,
        "swap",
        lambda _base, _partitions, df, *_args, **_kwargs: written_dfs.append(df),
    )
    compact(table)
    plan = get_executed_plan(written_dfs[0]).partition("Initial Plan")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert values(written_dfs[0].groupBy(F.spark_partition_id()).count()) == [
        (0, 200),
        (1, 200),
    ]


def test_compaction_skips_partitions_without_small_files(lake):
    table = create_fragmented_table(lake, "silver/a")
    metrics = compact(table, target_bytes=100)
    assert metrics == {
        "row_count": 400,
        "partition_count": 2,
        "files_removed": 0,
        "files_added": 0,
    }
    assert table.snapshot().version == 1


def test_failed_compaction_leaves_table_unchanged_and_orphan_files_are_vacuumed(
    lake, monkeypatch
):
    def fail_commit(*_args):
        raise OSError("stopped")

    table = create_fragmented_table(lake, "silver/a")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoragePath, "publish_text", fail_commit)
        compact(table)
    assert values(
        vacuum_lake(lake, now=hours_from_now(169)), "row_count", "files_deleted"
    ) == [(400, 2)]
    assert count_data_files(table) == 8


def test_vacuum_deletes_replaced_files_from_current_run_after_retention(lake):
    table = create_fragmented_table(lake, "silver/a")
    compact(table)
    assert values(vacuum_lake(lake, now=hours_from_now(167)), "files_deleted") == [(0,)]
    assert values(
        vacuum_lake(lake, now=hours_from_now(169)),
        "row_count",
        "files_deleted",
        "files_listed",
    ) == [(400, 8, 0)]
    assert count_data_files(table) == 2


def test_vacuum_lists_but_never_deletes_files_from_earlier_run(spark, lake):
    table = create_fragmented_table(lake, "silver/a")
    replaced_paths = values(table.snapshot().files(), "path")
    compact(table)

    next_run_lake = Lake(spark, str(lake.root))
    for _ in range(2):
        assert values(
            vacuum_lake(next_run_lake, 1, hours_from_now(2)),
            "files_deleted",
            "files_listed",
        ) == [(0, 8)]
    assert (
        values(next_run_lake.table(EXPIRED_FILES_KEY).read(), "path") == replaced_paths
    )
    assert count_data_files(table) == 10


@pytest.mark.parametrize("hours", [0, 8761])
def test_vacuum_rejects_out_of_range_retention(lake, hours):
    with pytest.raises(ValueError, match="from 1 to 8760"):
        vacuum_lake(lake, hours)
