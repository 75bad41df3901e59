"""The silver table of GPS points, enriched with addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.operators.merge import insert_missing
from daytrail.operators.validation import TableSchema, in_range, not_null, reasons
from daytrail.plans.location.addresses import (
    ADDRESS_COLUMNS,
    find_nearby_entries,
    is_expired,
    valid_entries,
    with_addresses,
)
from daytrail.plans.location.features import READING_TYPES, explode_batches
from daytrail.plans.silver import (
    ARRIVED_AT_COLUMN,
    LINEAGE_COLUMNS,
    WHOLE_RECORD_POSITION,
    SilverJob,
    StoreReport,
    build_lineage_columns,
)
from daytrail.sources.feeds import GEOCODE_CACHE, LOCATION_BATCHES, Feeds
from daytrail.sources.lake import Lake

# The source of a stored point's address. Null until the point matches a cache entry.
ADDRESS_SOURCE_COLUMN = "_address_source"
# When a point's address was backfilled after a cache miss. The first backfill adds this column to the table.
ADDRESSED_AT_COLUMN = "_addressed_at"

_READING_RULES = (
    in_range("speed", -1),
    in_range("battery_level", 0, 1, reason="battery_range"),
)

POINTS_SCHEMA = TableSchema(
    columns={
        "user_id": "bigint",
        "device_id": "string",
        "timestamp": "timestamp",
        "timestamp_utc": "timestamp",
        "date": "date",
        "latitude": "double",
        "longitude": "double",
        **READING_TYPES,
        **dict.fromkeys(ADDRESS_COLUMNS, "string"),
    },
    rules=(
        *not_null("timestamp", "device_id", "latitude", "longitude"),
        in_range("latitude", -90, 90),
        in_range("longitude", -180, 180),
        *_READING_RULES,
    ),
)


class PointsJob(SilverJob):
    """Loads one row per device and timestamp. A resent point replaces the earlier record."""

    name = "location_silver"
    feed = LOCATION_BATCHES
    table_key = "silver/location/points"
    schema = POINTS_SCHEMA
    key = ("user_id", "device_id", "timestamp")
    day_column = "date"
    time_column = "timestamp"
    measure = "horizontal_accuracy"
    internal_columns = (*LINEAGE_COLUMNS, ADDRESS_SOURCE_COLUMN, ADDRESSED_AT_COLUMN)
    change_times = (ARRIVED_AT_COLUMN, ADDRESSED_AT_COLUMN)

    def candidates(self, raw_df: DataFrame, feeds: Feeds) -> DataFrame:
        lineage_columns = build_lineage_columns(
            self.feed, F.col("position"), F.col("defect")
        )
        return explode_batches(raw_df).select(
            *self.key, "date", "latitude", "longitude", *READING_TYPES, *lineage_columns
        )

    def finish(self, df: DataFrame, feeds: Feeds) -> DataFrame:
        return _enrich_with_addresses(df, valid_entries(feeds), feeds)

    def store(self, valid_df: DataFrame, feeds: Feeds, lake: Lake) -> StoreReport:
        cache_df = find_nearby_entries(
            valid_df, feeds.read(GEOCODE_CACHE), feeds.cache.grid
        ).filter(~is_expired(feeds.as_of))
        table = lake.register(self.table_key)
        merge_report = self.merge(
            table,
            valid_df,
            lambda deduped_df: self.conformed(
                _enrich_with_addresses(deduped_df, cache_df, feeds)
            ),
        )
        return StoreReport(merge_report, merge_report.write)


def _enrich_with_addresses(
    points: DataFrame, cache_df: DataFrame, feeds: Feeds
) -> DataFrame:
    enriched_df = with_addresses(
        points, cache_df, grid=feeds.cache.grid, rank=ADDRESS_SOURCE_COLUMN
    )
    address_source = F.when(F.isnotnull(ADDRESS_SOURCE_COLUMN), "cache")
    return enriched_df.withColumns(
        {"timestamp_utc": F.col("timestamp"), ADDRESS_SOURCE_COLUMN: address_source}
    )


POINTS_JOB = PointsJob()


def failure_cases(batches: DataFrame) -> DataFrame:
    """Return one row per rejected batch or point and failure reason, with the invalid reading if there is one."""
    failure_reasons = F.when(F.isnull("defect"), reasons(POINTS_JOB.rules)).otherwise(
        F.array("defect")
    )
    failure_values = [
        F.when(F.col("reason") == rule.reason, F.col(rule.column))
        for rule in _READING_RULES
    ]
    return (
        explode_batches(batches)
        .withColumn("reason", F.explode(failure_reasons))
        .select(
            "request_id",
            F.coalesce("position", F.lit(WHOLE_RECORD_POSITION)).alias("position"),
            "reason",
            "user_id",
            F.coalesce(*failure_values).alias("failure_value"),
            F.to_date("received_at").alias("arrival_date"),
        )
    )


def store_failure_cases(batches: DataFrame, lake: Lake) -> DataFrame:
    """Insert new failure cases into the quarantine table, partitioned by arrival date, and return the table."""
    table = lake.register("quarantine/location_failure_cases")
    insert_missing(
        table,
        failure_cases(batches),
        ["request_id", "position", "reason"],
        ["arrival_date"],
    )
    return table.read()


def location_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of validated, deduplicated GPS points with addresses, and return the stored rows."""
    return POINTS_JOB.build(spark, data_dir)


def location_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records rejected from the GPS points table, to help identify faulty trackers."""
    batches = Feeds(spark, data_dir).read_for_parsing(LOCATION_BATCHES)
    return store_failure_cases(
        batches, Lake.scratch(spark, "location_failure_cases")
    ).drop("arrival_date")
