"""Data catalog of tables and their columns, with temporary views for querying them in SQL."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.text import column_named
from daytrail.operators.columns import union_all
from daytrail.sources.feeds import ALL_FEEDS, Feeds
from daytrail.sources.lake import Lake

CATALOG_KEY = "gold/overview/data_catalog"
CATALOG_VIEW = "data_catalog"


@dataclass(frozen=True)
class CatalogEntry:
    """A table and its catalog metadata. ``name`` is also the name of its SQL view."""

    name: str
    layer: str
    domain: str
    rows: DataFrame


def list_raw_entries(feeds: Feeds) -> list[CatalogEntry]:
    """Return a catalog entry for each raw feed, named after the feed."""
    return [
        CatalogEntry(feed.name, "bronze", feed.domain, feeds.read(feed))
        for feed in ALL_FEEDS
    ]


def list_lake_entries(lake: Lake) -> list[CatalogEntry]:
    """All stored tables of a lake; ``silver/music/plays`` is named ``silver_music_plays``."""
    split_keys = [
        key.split("/") for key in lake.registered_keys() if lake.table(key).exists()
    ]
    return [
        CatalogEntry(
            "_".join(key), key[0], "/".join(key[1:-1]), lake.table("/".join(key)).read()
        )
        for key in split_keys
    ]


def create_views(entries: Iterable[CatalogEntry]) -> None:
    """Register each entry as a temporary view under its name."""
    for entry in entries:
        entry.rows.createOrReplaceTempView(entry.name)


def describe(entry: CatalogEntry) -> DataFrame:
    """Profile a table in a single pass, returning one row per column with its data type and null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count_if(column_named(name).isNull()).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(entry.rows.dtypes, start=1)
    ]
    stats_df = entry.rows.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    return stats_df.select("row_count", F.inline("columns")).select(
        F.lit(entry.name).alias("table_name"),
        "column_name",
        "position",
        F.lit(entry.layer).alias("layer"),
        F.lit(entry.domain).alias("domain"),
        "data_type",
        F.lit(len(column_stats)).alias("column_count"),
        "row_count",
        "null_count",
    )


def publish_catalog(entries: list[CatalogEntry], lake: Lake) -> DataFrame:
    """Write and return the catalog table, registering temporary views for it and for each entry."""
    table = lake.register(CATALOG_KEY)
    table.overwrite(union_all(map(describe, entries)))
    catalog = table.read()
    create_views([*entries, CatalogEntry(CATALOG_VIEW, "gold", "overview", catalog)])
    return catalog


def data_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog all raw feeds and register them and ``data_catalog`` as temporary views."""
    return publish_catalog(
        list_raw_entries(Feeds(spark, data_dir)), Lake.scratch(spark, "data_catalog")
    )
