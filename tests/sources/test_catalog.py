from __future__ import annotations

import gzip
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.sources.catalog import (
    ENVIRONMENT_VARIABLE,
    Catalog,
    CsvDialect,
    read_path,
)
from daytrail.sources.feeds import PLAY_FETCHES, Feeds
from tests.builders import at, get_executed_plan, create_df, values

FILES = {"csv": "things.CSV", "parquet": "things.parquet", "table": "things"}


@pytest.fixture
def config(tmp_path):
    return {
        "paths": {
            "shop": {
                name: {"local": str(tmp_path / file), "prod": ""}
                for name, file in FILES.items()
            }
        }
    }


@pytest.fixture
def catalog(spark, config, monkeypatch):
    monkeypatch.delenv(ENVIRONMENT_VARIABLE, raising=False)
    return Catalog(spark, config)


@pytest.mark.parametrize("name", FILES)
def test_edge_case_values_round_trip_in_every_format(spark, catalog, name):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "x\\",
        '\\"',
        "#x",
        "\\N",
        "é🌿",
    ] * 2
    rows = [(text, at("2026-02-03 04:05:06.000007"), text) for text in texts]
    source_df = create_df(spark, rows, "first string, time timestamp, last string")
    catalog.create("shop", name, source_df)
    assert values(catalog.load("shop", name)) == values(source_df)
    with pytest.raises(FileExistsError):
        catalog.create("shop", name, source_df)


def test_unknown_names_and_formats_raise_descriptive_errors(
    spark, config, catalog, monkeypatch
):
    with pytest.raises(KeyError, match="data set 'farm'"):
        catalog.load("farm", "csv")
    with pytest.raises(KeyError, match="table 'xml'"):
        catalog.load("shop", "xml")
    with pytest.raises(ValueError, match="format .* is unknown"):
        catalog.load("shop", "table")
    with pytest.raises(ValueError, match="malformed"):
        Catalog(spark, {"shop": {}})
    monkeypatch.setenv(ENVIRONMENT_VARIABLE, "prod")
    with pytest.raises(KeyError, match="environment 'prod'"):
        Catalog(spark, config).load("shop", "csv")


@pytest.mark.parametrize("suffix", ["json", "yml"])
def test_loads_config_from_file(spark, config, tmp_path, suffix):
    config_path = tmp_path / f"paths.{suffix}"
    config_path.write_text(json.dumps(config))
    assert (
        Catalog.from_file(spark, str(config_path), "local")
        .path("shop", "csv")
        .endswith("things.CSV")
    )


def test_infers_schema_for_external_csv(catalog, tmp_path):
    (tmp_path / FILES["csv"]).write_bytes(b"id,name\r\n1,a\r\n2,b\r\n")
    assert values(catalog.load("shop", "csv")) == [(1, "a"), (2, "b")]


def test_int96_parquet_timestamps_preserve_microseconds(spark, catalog, settings):
    settings({"spark.sql.parquet.outputTimestampType": "INT96"})
    rows = [(at("2026-02-03 04:05:06.000007"),), (at("9999-12-31"),)]
    catalog.create("shop", "parquet", create_df(spark, rows, "time timestamp"))
    assert values(catalog.load("shop", "parquet")) == rows


def test_filters_compare_numerically_and_prune_partitions(spark, catalog, tmp_path):
    catalog.create(
        "shop",
        "table",
        spark.range(1, 13).withColumn("month", F.col("id").cast("int")),
        ["month"],
    )
    for file in (tmp_path / FILES["table"]).glob("data/*/month=2/*.parquet"):
        file.write_text("Made up for the test: reading this file would fail.")

    def load_ids(*filters):
        return [
            n for (n,) in values(catalog.load("shop", "table", filters, columns=["id"]))
        ]

    assert load_ids(("month", "in", ["01", "3"]), ("id", "!=", 3)) == [1]
    assert load_ids(("month", ">", "9"), ("month", "not in", ["11"])) == [10, 12]
    assert load_ids(("month", "=", "13")) == []
    with pytest.raises(ValueError, match="like"):
        load_ids(("month", "like", "1"))


def test_load_with_limit_and_map_batches(spark, catalog):
    def take_first_row_per_batch(batches):
        for batch in batches:
            yield batch.slice(0, 1)

    catalog.create("shop", "parquet", spark.range(25_000, numPartitions=1))
    assert catalog.load("shop", "parquet", limit=7).count() == 7
    assert values(
        catalog.map_batches("shop", "parquet", take_first_row_per_batch, "id bigint")
    ) == [(0,), (10_000,), (20_000,)]


def test_day_range_is_pushed_down_to_parquet_scan(spark, small_data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    df = Feeds(spark, small_data_dir).read(
        PLAY_FETCHES, DayRange.only(date(2026, 2, 3))
    )
    plan = get_executed_plan(df.select("fetch_id"))
    assert "GreaterThanOrEqual(fetched_at" in plan
    assert "ReadSchema: struct<fetch_id:bigint,fetched_at:timestamp>" in plan


@pytest.mark.parametrize(
    "dialect",
    [
        CsvDialect(";", "UTF-16", line_end="\n"),
        CsvDialect("\t", header=False, compression="gzip", line_end="\n"),
    ],
    ids=["semicolons in UTF-16", "compressed tabs"],
)
def test_edge_case_values_round_trip_in_custom_csv_dialect(spark, catalog, dialect):
    texts = [
        None,
        "",
        " 007 ",
        '"',
        "a;b\tc",
        "a\r\nb",
        "\r",
        "\n",
        "x\\",
        "#x",
        "\ufeffé🌿",
        "id",
    ] * 2
    schema = "id int, time timestamp, text string, number long"
    source_df = create_df(
        spark,
        [(1, at("2026-02-03 04:05:06.000007"), text, None) for text in texts],
        schema,
    )
    catalog.create("shop", "table", source_df.repartition(3), dialect=dialect)
    loaded_df = catalog.load(
        "shop",
        "table",
        columns=["time", "text", "number"],
        schema=schema,
        dialect=dialect,
    )
    assert values(loaded_df) == values(source_df.drop("id"))


def test_reads_external_csv_with_dialect_options(spark, tmp_path):
    path = tmp_path / "export.csv.gz"
    path.write_bytes(
        gzip.compress("007|café|2026-02-03 04:05:06\r\n".encode("latin-1"))
    )
    dialect = CsvDialect("|", "ISO-8859-1", header=False, line_breaks=False)
    loaded_df = read_path(
        spark, str(path), "code string, name string, time timestamp", dialect
    )
    assert values(loaded_df) == [("007", "café", at("2026-02-03 04:05:06"))]
