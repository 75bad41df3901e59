from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from daytrail.operators import lookup
from daytrail.operators.lookup import DuplicateKeyError
from daytrail.operators.merge import (
    insert_missing,
    replace_groups,
    replace_partitions,
    save,
    upsert,
    upsert_by_precedence,
)
from tests.builders import (
    get_executed_plan,
    create_df,
    incompressible_text,
    measure_shuffle_bytes,
    values,
)

SCHEMA = "id int, day string, value int"


@pytest.fixture
def table(spark, lake):
    target_table = lake.table("silver/things")
    upsert(
        target_table,
        create_df(spark, [(1, "a", 10), (2, "b", 20), (3, "c", 30)], SCHEMA),
        ["id"],
        ["day"],
    )
    return target_table


def test_upsert_updates_inserts_and_moves_rows_across_partitions(spark, table):
    unchanged_folders = table.snapshot().folders_of({("c",)})
    updates_df = create_df(spark, [(1, "a", None), (2, "d", 21), (4, "a", 40)], SCHEMA)
    for _ in range(2):
        upsert(table, updates_df, ["id"], ["day"])
        assert values(table.read()) == [
            (1, "a", None),
            (2, "d", 21),
            (3, "c", 30),
            (4, "a", 40),
        ]
    assert table.snapshot().partitions == {("a",), ("c",), ("d",)}
    assert table.snapshot().folders_of({("c",)}) == unchanged_folders


def test_upsert_can_delete_keys(spark, table):
    upsert(
        table,
        create_df(spark, [(4, "a", 40)], SCHEMA),
        ["id"],
        ["day"],
        withdrawn=create_df(spark, [(3,)], "id int"),
    )
    assert values(table.read(), "id") == [(1,), (2,), (4,)]


def test_upsert_rejects_empty_key_list_and_duplicate_keys(spark, table):
    duplicates_df = create_df(spark, [(5, "a", 1), (5, "b", 2)], SCHEMA)
    with pytest.raises(ValueError, match="at least one key"):
        upsert(table, duplicates_df, [], ["day"])
    with pytest.raises(DuplicateKeyError, match="'id': 5"):
        upsert(table, duplicates_df, ["id"], ["day"])
    assert table.snapshot().version == 1


def test_upsert_by_precedence_keeps_top_ranked_row_from_source_or_target(spark, table):
    source_df = create_df(
        spark, [(1, "a", 5), (2, "b", 25), (2, "b", 22), (4, "b", 1)], SCHEMA
    )
    report = upsert_by_precedence(table, source_df, ["id"], [F.desc("value")], ["day"])
    assert values(table.read(), "id", "value") == [(1, 10), (2, 25), (3, 30), (4, 1)]
    assert (report.keys_added, report.partitions) == (1, {("a",), ("b",)})


def merge_by_value(table, rows):
    return upsert_by_precedence(table, rows, ["id"], [F.desc("value")], ["day"]).write


def merge_by_arrival(table, rows):
    return upsert(table, rows, ["id"], ["day"])


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, -1], ids=["small batch", "large batch"]
)
@pytest.mark.parametrize("merge", [merge_by_value, merge_by_arrival])
def test_merge_avoids_unnecessary_writes(
    spark, table, monkeypatch, merge, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    initial_folders = set(table.snapshot().folders)
    inserts_df = create_df(spark, [(4, "a", 40), (5, "b", 50)], SCHEMA)
    assert merge(table, inserts_df).row_count == 2
    append_snapshot = table.snapshot()
    assert initial_folders < set(append_snapshot.folders)

    assert [
        merge(table, df).row_count for df in (inserts_df, create_df(spark, [], SCHEMA))
    ] == [0, 0]
    assert table.snapshot() == append_snapshot and len(table.data.glob("_write=*")) == 2

    report = merge(table, create_df(spark, [(1, "a", 11), (5, "b", 50)], SCHEMA))
    assert (report.row_count, report.rows_carried, report.preview) == (
        1,
        1,
        ['{"id":1,"day":"a","value":11}'],
    )
    assert set(append_snapshot.folders) - set(table.snapshot().folders) == set(
        append_snapshot.folders_of({("a",)})
    )
    assert values(table.read(), "id", "value") == [
        (1, 11),
        (2, 20),
        (3, 30),
        (4, 40),
        (5, 50),
    ]


def test_semi_join_broadcasts_small_key_set_without_shuffling_target(spark, table):
    plan = get_executed_plan(
        lookup.semi_join(table.read(), create_df(spark, [(1,)], "id int"))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_replace_groups_deletes_rows_missing_from_source(spark, table):
    unchanged_folders = table.snapshot().folders_of({("b",), ("c",)})
    groups_df = create_df(spark, [("a",), ("b",)], "day string")
    source_df = create_df(spark, [(2, "b", 20), (6, "b", 60)], SCHEMA)
    assert replace_groups(table, groups_df, source_df, ["id"], ["day"]).row_count == 1
    assert values(table.read(), "id") == [(2,), (3,), (6,)]
    assert set(unchanged_folders) < set(table.snapshot().folders)


def test_insert_missing_does_not_rewrite_existing_data(spark, table):
    initial_folders = set(table.snapshot().folders)
    report = insert_missing(
        table, create_df(spark, [(1, "a", 99), (4, "a", 40)], SCHEMA), ["id"], ["day"]
    )
    assert report.row_count == 1
    assert values(table.read().where("day = 'a'")) == [(1, "a", 10), (4, "a", 40)]
    assert initial_folders < set(table.snapshot().folders)


def test_appends_trigger_compaction_at_folder_limit(spark, table, monkeypatch):
    monkeypatch.setattr("daytrail.operators.merge.MOST_FOLDERS", 3)
    folder_counts = []
    for new_id in range(4, 8):
        insert_missing(
            table, create_df(spark, [(new_id, "a", 0)], SCHEMA), ["id"], ["day"]
        )
        folder_counts.append(len(table.snapshot().folders_of({("a",)})))
    assert folder_counts == [2, 3, 1, 2]
    assert values(table.read(), "id") == [(n,) for n in range(1, 8)]


def test_replace_partitions_clears_listed_partitions_without_source_rows(spark, table):
    partitions_df = create_df(spark, [("a",), ("b",)], "day string")
    replace_partitions(
        table, create_df(spark, [(7, "a", 70)], SCHEMA), ["day"], partitions_df
    )
    assert values(table.read(), "id") == [(3,), (7,)]


def test_save_upserts_with_key_and_overwrites_without_key(spark, table):
    save(table, create_df(spark, [(4, "a", 40)], SCHEMA), ["id"], ["day"])
    assert table.read().count() == 4
    save(table, pd.DataFrame({"name": ["only"]}))
    assert values(table.read()) == [("only",)]
    with pytest.raises(TypeError, match="list"):
        save(table, [("x",)])


def test_merge_shuffles_batch_once(spark, lake):
    def create_batch_df(start_id, value):
        day = F.floor(F.col("id") / 100).alias("day")
        text = incompressible_text(F.col("id"), 1024).alias("text")
        return spark.range(start_id, start_id + 2000).select(
            "id", day, F.lit(value).alias("value"), text
        )

    table = lake.table("silver/wide")
    batch_bytes = 2000 * 1024
    assert (
        batch_bytes / 2
        < measure_shuffle_bytes(
            spark, lambda: merge_by_value(table, create_batch_df(0, 1))
        )
        < 1.3 * batch_bytes
    )
    assert (
        batch_bytes / 2
        < measure_shuffle_bytes(
            spark, lambda: merge_by_value(table, create_batch_df(1990, 2))
        )
        < 1.4 * batch_bytes
    )
    assert values(table.read(), "id", "value") == [
        (n, 1 if n < 1990 else 2) for n in range(3990)
    ]


def test_merge_deduplicates_hot_key_before_shuffle(spark, lake, monkeypatch):
    monkeypatch.setattr("daytrail.operators.layout.TASK_BYTES", 100_000)
    skewed_df = spark.range(2000).select(
        F.lit(1), F.lit("a"), "id", incompressible_text(F.col("id"), 1024)
    )
    table = lake.table("silver/hot")
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: merge_by_value(table, skewed_df.toDF("id", "day", "value", "text")),
        )
        < 200_000
    )
    assert values(table.read(), "id", "value") == [(1, 1999)]
