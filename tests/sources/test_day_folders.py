from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daytrail.days import DayRange
from tests.builders import (
    at,
    create_df,
    incompressible_text,
    measure_shuffle_bytes,
    values,
)

SCHEMA = "id int, time timestamp, tags array<string>"
RECORDS = [
    (1, at("2026-02-01 10:00:00.000001"), None),
    (2, at("2026-02-01 23:59:59.999999"), []),
    (3, at("2026-02-02"), ["b", None, "", ' "é\n🌿" ']),
]


@pytest.fixture
def folders(lake):
    return lake.folders("bronze/things", SCHEMA)


def test_records_round_trip_and_rerun_appends_only_new_keys(spark, folders):
    assert folders.store(create_df(spark, RECORDS[:1], SCHEMA), ["id"], "time") == 1
    assert folders.store(create_df(spark, RECORDS, SCHEMA), ["id"], "time") == 2
    assert folders.store(create_df(spark, RECORDS, SCHEMA), ["id"], "time") == 0
    assert values(folders.read().drop("folder")) == RECORDS


def test_read_prunes_partitions_outside_day_range(spark, folders):
    assert folders.read().count() == 0
    folders.store(create_df(spark, RECORDS, SCHEMA), ["id"], "time")
    second_day_df = folders.read(DayRange(first=date(2026, 2, 2)))
    assert values(second_day_df, "id", "folder") == [(3, "2026_02_02")]
    assert all("2026_02_02" in file for file in second_day_df.inputFiles())


def test_each_kind_round_trips_through_separate_partition(spark, lake):
    kinds = [
        "mac",
        "health.v2",
        "../up",
        "a=b/*{c}%20 d",
        "007",
        "",
        "x" * 300,
        "x" * 301,
        "zoë",
        "zoé",
    ]
    folders = lake.folders("bronze/things", "id int, name string", by_kind=True)
    df = create_df(spark, enumerate(kinds), "id int, name string")
    assert [
        folders.store(df, ["id"], F.lit(date(2026, 2, 1)), F.col("name"))
        for _ in range(3)
    ] == [len(kinds), 0, 0]
    assert [values(folders.read(kind=kind), "id", "name") for kind in kinds] == [
        [row] for row in enumerate(kinds)
    ]
    assert (
        len(folders.path.glob("kind=*")) == len(kinds)
        and (folders.path / "kind=health.v2").exists()
    )


def test_existing_files_are_parsed_for_keys_at_most_once(spark, folders):
    def store_ids(*ids):
        return folders.store(
            create_df(spark, [(n, at("2026-02-01"), None) for n in ids], SCHEMA),
            ["id"],
            "time",
        )

    store_ids(1)
    (first_file,) = Path(str(folders.path)).glob("*/*.json")
    assert store_ids(1, 2) == 1
    # Deliberately corrupt the file so that parsing it again would fail.
    first_file.write_text("no JSON")
    assert store_ids(1, 2, 3) == 1
    first_file.unlink()
    assert store_ids(1, 2, 3) == 1


def test_store_texts_preserves_content(spark, folders):
    texts = [("a/b", "two\r\nlines"), ("é", "ends in a line feed\n")]
    for _ in range(2):
        folders.store_texts(
            create_df(spark, texts, "name string, text string"),
            "name",
            "text",
            F.lit(date(2026, 2, 1)),
        )
    assert values(folders.read_day(), "text") == sorted((text,) for _, text in texts)


def test_read_day_defaults_to_latest_partition(spark, folders):
    folders.store(create_df(spark, RECORDS, SCHEMA), ["id"], "time")
    assert values(folders.read_day(), "id", "folder") == [(3, "2026_02_02")]
    assert values(folders.read_day(date(2026, 2, 1)), "id") == [(1,), (2,)]


def test_read_day_supports_json_arrays_json_objects_and_text_files(folders):
    day_dir = Path(str(folders.path)) / "2026_02_03"
    day_dir.mkdir(parents=True)
    (day_dir / "list.json").write_text('[\n {"id": 1},\n {"id": 2}\n]')
    (day_dir / "one.json").write_text('{\n "id": 3\n}')
    (day_dir / "note.txt").write_text("two\nlines")
    assert values(folders.read_day(), "id", "text") == [
        (None, "two\nlines"),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_read_day_detects_format_from_content_and_raises_on_malformed_json(folders):
    day_dir = Path(str(folders.path)) / "2026_02_03"
    day_dir.mkdir(parents=True)
    (day_dir / "export.json").write_text(
        '{"id": 1}\n\n{"id": 2}\n[{"id": 3}, {"id": 4}]\n'
    )
    (day_dir / "part-1.json").write_text('[\n {"id": 5},\n {"id": 6}\n]')
    assert values(folders.read_day(), "id") == [(n,) for n in range(1, 7)]
    (day_dir / "run on.json").write_text('{"id": 7} {"id": 8}')
    with pytest.raises(Exception, match="neither one JSON value nor one per line"):
        values(folders.read_day())


def test_read_day_raises_on_missing_or_empty_partition(folders):
    with pytest.raises(FileNotFoundError, match="any day"):
        folders.read_day()
    (Path(str(folders.path)) / "2026_02_03").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="2026-02-03"):
        folders.read_day()


def test_large_batch_is_compressed_without_payload_shuffle_and_read_with_uncompressed_files(
    spark, folders, monkeypatch
):
    tags = F.array_repeat(incompressible_text(F.col("id"), 512), 8).alias("tags")
    df = spark.range(2000, numPartitions=4).select(
        F.col("id").cast("int"), F.lit(at("2026-02-01")), tags
    )
    df = df.toDF("id", "time", "tags")
    assert (
        measure_shuffle_bytes(
            spark, lambda: folders.store(df.filter("id > 0"), ["id"], "time")
        )
        < 200_000
    )
    assert folders.path.size() < 2000 * 512 * 2

    monkeypatch.setattr("daytrail.operators.lookup.BROADCAST_BYTES", 1000)
    assert [folders.store(df, ["id"], "time") for _ in range(2)] == [1, 0]
    assert folders.path.glob("*/*.json") and folders.path.glob("*/*.json.gz")
    assert (
        values(folders.read(), *df.columns)
        == values(folders.read_day(), *df.columns)
        == values(df)
    )
