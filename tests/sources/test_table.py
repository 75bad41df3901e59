from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from daytrail.sources.table import count_rows_by_partition
from tests.builders import create_df, values


@pytest.fixture
def table(spark, lake):
    numbers_table = lake.table("silver/numbers")
    numbers_table.overwrite(
        spark.range(20).select((F.col("id") % 2).alias("parity"), "id"), ["parity"]
    )
    return numbers_table


def test_read_raises_on_missing_table(lake):
    with pytest.raises(FileNotFoundError, match="nothing"):
        lake.table("silver/nothing").read()


def test_rejects_path_traversal_in_table_key(lake):
    with pytest.raises(ValueError, match="no key"):
        lake.table("silver/../../elsewhere")


def test_overwrite_from_same_table_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(table.read().agg(F.sum("id").alias("total")))
    assert (table.read().columns, values(table.read())) == (["total"], [(190,)])
    assert snapshot_df.count() == 20


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stop')) as id"
    )
    with pytest.raises(Exception, match="stop"):
        table.swap(
            table.snapshot(),
            {("0",)},
            failing_df.withColumn("parity", F.lit(0).cast("bigint")),
            ["parity"],
        )
    assert values(table.read(), "id") == [(n,) for n in range(20)]


def test_write_from_stale_snapshot_fails_without_losing_updates(table):
    stale_snapshot = table.snapshot()
    table.append(table.read(), ["parity"])
    with pytest.raises(FileExistsError):
        table.swap(stale_snapshot, (), stale_snapshot.read(), ["parity"])
    assert table.read().count() == 40


def test_history_records_counts_and_preview_for_each_write(table):
    for _ in range(4):
        table.append(table.read().filter("id = 3").limit(1), ["parity"])
    history = values(table.history(), "version", "row_count", "column_count", "preview")
    assert [entry[:3] for entry in history] == [
        (1, 20, 2),
        *((version, 1, 2) for version in (2, 3, 4, 5)),
    ]
    assert len(history[0][3]) == 5
    assert [json.loads(row) for row in history[-1][3]] == [{"parity": 1, "id": 3}]


def test_append_allows_new_columns_but_rejects_type_and_partitioning_changes(table):
    table.append(
        table.read().filter("id = 0").withColumn("o2 (%).`x`", F.lit("new")), ["parity"]
    )
    assert values(table.read().filter("id = 0")) == [(0, 0, None), (0, 0, "new")]
    with pytest.raises(ValueError, match="stored as bigint"):
        table.append(table.read().withColumn("id", F.lit("text")), ["parity"])
    with pytest.raises(ValueError, match="partitioned by"):
        table.append(table.read())


def test_edge_case_partition_values_round_trip(spark, lake):
    table = lake.table("silver/odd")
    df = create_df(
        spark,
        enumerate([None, "a/b", "x=1", "50%", "a b+c", "{[*]}", "007"]),
        "id int, part string",
    )
    table.overwrite(df, ["part"])
    assert table.snapshot().partitions == set(count_rows_by_partition(df, ["part"]))
    assert values(table.read()) == values(df)


def test_empty_table_preserves_schema(table):
    table.overwrite(table.read().filter("id < 0"), ["parity"])
    assert (table.read().dtypes, table.read().count()) == (
        [("parity", "bigint"), ("id", "bigint")],
        0,
    )
