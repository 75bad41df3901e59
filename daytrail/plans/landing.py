"""Base class for jobs that ingest pushed requests. Each request is stored or rejected exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Container
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytrail.days import ALL_DAYS, DayRange
from daytrail.operators.columns import union_all
from daytrail.operators.layout import repartition_by_range, estimate_size
from daytrail.operators.merge import insert_missing
from daytrail.session import cached, run_concurrently
from daytrail.sources.day_folders import DayPartitionedStore
from daytrail.sources.feeds import Feed, Feeds
from daytrail.sources.lake import Lake

_KEY = ["request_id"]


@dataclass(frozen=True)
class LandingReport:
    """Counts of newly stored and newly rejected requests for one run."""

    stored: int
    rejected: int


class LandingJob(ABC):
    """Ingests one feed's requests into bronze, partitioned by ``kind_column`` (if set) and then by day.

    If the data is not partitioned by arrival date, a small index table maps each arrival date to its partitions.
    """

    name: str
    feed: Feed
    record_schema: str
    kind_column: str | None = None
    by_arrival_day: bool = True

    @abstractmethod
    def route(self, requests: DataFrame) -> DataFrame:
        """Add the record columns, the partition ``day``, and a rejection ``reason`` (null if accepted)."""

    def stored(self, lake: Lake) -> DayPartitionedStore:
        """Return the bronze store of accepted requests."""
        return lake.folders(
            f"bronze/{self.feed.domain}/landed",
            self.record_schema,
            self.kind_column is not None,
        )

    def rejected(self, lake: Lake) -> DayPartitionedStore:
        """Return the quarantine store, which holds rejected requests in full, partitioned by arrival date."""
        return lake.folders(
            f"quarantine/{self.name}", f"{self.feed.schema}, reason string"
        )

    def land(self, requests: DataFrame, lake: Lake) -> LandingReport:
        """Store or reject every request that is not already in the lake.

        Requests are first range-partitioned by arrival time, sized by payload regardless of the input file count.
        """
        kind = F.col(self.kind_column) if self.kind_column else None
        repartitioned = repartition_by_range(
            requests, ["received_at", *_KEY], estimate_size(requests, _KEY)
        )
        with cached(self.route(repartitioned)) as routed:
            if not self.by_arrival_day:
                index_rows = routed.filter("reason is null").select(
                    F.to_date("received_at").alias("arrival_date"), "day"
                )
                insert_missing(
                    lake.register(self._filing_key),
                    index_rows.distinct(),
                    ["arrival_date", "day"],
                    (),
                )
            writes = [
                lambda: self.stored(lake).store(
                    routed.filter("reason is null"), _KEY, "day", kind
                ),
                lambda: self.rejected(lake).store(
                    routed.filter("reason is not null"), _KEY, "received_at"
                ),
            ]
            return LandingReport(*run_concurrently(lake.spark, writes))

    def run(self, feeds: Feeds, lake: Lake, days: DayRange = ALL_DAYS) -> LandingReport:
        """Ingest the requests that arrived on the given days."""
        return self.land(feeds.read(self.feed, days), lake)

    def filed_under(self, lake: Lake, days: Container[date]) -> DataFrame:
        """Read stored requests from the given day partitions, converted back to the feed schema."""
        return self._restore_body(self.stored(lake).read(days)).to(
            StructType.fromDDL(self.feed.schema)
        )

    def requests(self, lake: Lake, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read stored requests that arrived on the given days, scanning only the partitions that contain them."""
        index_table = lake.table(self._filing_key)
        partition_days = days
        if not self.by_arrival_day and index_table.exists():
            index_rows = index_table.read().filter(
                days.covers(F.col("arrival_date").cast("timestamp"))
            )
            partition_days = {
                day for (day,) in index_rows.select("day").distinct().collect()
            }
        return self.feed.arrived_on(self.filed_under(lake, partition_days), days)

    def feeding(self, feeds: Feeds, lake: Lake) -> Feeds:
        """Return ``feeds`` with this feed redirected to its bronze store, as input for the silver jobs."""
        return feeds.reading(self.feed, partial(self.requests, lake))

    def receipts(self, lake: Lake) -> DataFrame:
        """Return every request in the lake with its ``status`` and, if stored, its ``folder`` and record columns."""
        stored = self.stored(lake).read().withColumn("status", F.lit("stored"))
        if self.kind_column:
            stored = stored.withColumn(
                "folder", F.concat_ws("/", self.kind_column, "folder")
            )
        rejected = (
            self.rejected(lake)
            .read()
            .select("request_id", "user_id", "received_at", "reason")
        )
        return union_all([stored, rejected.withColumn("status", F.lit("rejected"))])

    def build(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Ingest the full feed into a scratch lake and return each request with its status."""
        lake = Lake.scratch(spark, self.name)
        self.run(Feeds(spark, data_dir), lake)
        return self.receipts(lake)

    @property
    def _filing_key(self) -> str:
        return f"index/{self.name}_days"

    def _restore_body(self, records: DataFrame) -> DataFrame:
        return records
