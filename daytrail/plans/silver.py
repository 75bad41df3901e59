"""Shared logic for silver jobs: flatten raw rows, quarantine invalid records, deduplicate by key, and upsert.

Stored rows keep their lineage (``LINEAGE_COLUMNS``), so the ordering that deduplicates a batch also resolves
conflicts between existing and incoming rows. A table therefore ends up the same whether its input is loaded
in full, incrementally by day, out of order, twice or as a stream.
"""

from __future__ import annotations

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import ALL_DAYS, DayRange, to_epoch_day
from daytrail.operators.merge import MergeReport, insert_missing, upsert_by_precedence
from daytrail.operators.ranking import keep_first
from daytrail.operators.validation import (
    ValidationRule,
    TableSchema,
    violates_any,
    reasons,
)
from daytrail.session import cached, run_concurrently
from daytrail.sources.feeds import Feed, Feeds
from daytrail.sources.lake import Lake
from daytrail.sources.table import Table, WriteReport, count_rows_by_partition

logger = logging.getLogger(__name__)

ARRIVED_AT_COLUMN = "_arrived_at"
RECORD_ID_COLUMN = "_record_id"
POSITION_COLUMN = "_position"
LINEAGE_COLUMNS = (ARRIVED_AT_COLUMN, RECORD_ID_COLUMN, POSITION_COLUMN)

# Set when a record cannot be parsed at all. It is then the record's only quarantine reason.
DEFECT_COLUMN = "_defect"

# Sentinel position for a candidate that represents a whole raw row rather than one of its elements.
WHOLE_RECORD_POSITION = -1

_LOADS_KEY = "logs/loads"
_LOADS_SCHEMA = """
    job string, loaded_at timestamp, valid_rows bigint, quarantined_rows bigint, duplicates_removed bigint,
    earliest string, latest string,
    write struct<version int, row_count bigint, rows_carried bigint, column_count int, preview array<string>>"""


@dataclass(frozen=True)
class StoreReport:
    """Metrics from merging a batch's candidates and writing the job's table."""

    merge: MergeReport
    write: WriteReport


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. Duplicates are counted by key within the batch; ``write`` counts new or updated rows."""

    job: str
    valid_rows: int
    quarantined_rows: int
    duplicates_removed: int
    earliest: str | None
    latest: str | None
    write: WriteReport


def build_lineage_columns(
    feed: Feed, position: Column | None = None, defect: Column | None = None
) -> list[Column]:
    """Build the lineage and defect columns for a candidate parsed from a row of ``feed``."""
    default_position = F.lit(WHOLE_RECORD_POSITION)
    return [
        F.col(feed.arrival).alias(ARRIVED_AT_COLUMN),
        F.col(feed.id_column).alias(RECORD_ID_COLUMN),
        (
            default_position
            if position is None
            else F.coalesce(position, default_position)
        ).alias(POSITION_COLUMN),
        (F.lit(None) if defect is None else defect).cast("string").alias(DEFECT_COLUMN),
    ]


class SilverJob(ABC):
    """Base class for jobs that load one feed into one validated table.

    ``key`` identifies a candidate and determines its ``day_column``, the table's partition column.
    Each load reports the range of ``time_column``. ``measure`` is a SQL expression summed as a control total.
    The run for a day reads data that arrived ``arrival_lag_days`` later. ``internal_columns`` are stored for other
    jobs but not published. ``change_times`` are the internal columns that record when a row arrived or was updated.
    """

    name: str
    feed: Feed
    table_key: str
    schema: TableSchema
    key: tuple[str, ...]
    day_column: str
    time_column: str
    measure: str
    arrival_lag_days: int = 0
    internal_columns: tuple[str, ...] = LINEAGE_COLUMNS
    change_times: tuple[str, ...] = (ARRIVED_AT_COLUMN,)

    @abstractmethod
    def candidates(self, raw_df: DataFrame, feeds: Feeds) -> DataFrame:
        """Parse each incoming record into a typed row with lineage columns, keeping invalid rows and duplicates."""

    @property
    def rules(self) -> tuple[ValidationRule, ...]:
        """The validation rules that a candidate must pass."""
        return self.schema.rules

    def precedence(self) -> list[Column]:
        """Return the deduplication sort order. The first row per key is kept, by default the latest to arrive."""
        return [F.desc(column) for column in LINEAGE_COLUMNS]

    def finish(self, df: DataFrame, feeds: Feeds) -> DataFrame:
        """Transform valid candidates into the table's final rows. A no-op by default."""
        return df

    def store(self, valid_df: DataFrame, feeds: Feeds, lake: Lake) -> StoreReport:
        """Merge a batch of valid candidates into the table, enforcing its schema."""
        table = lake.register(self.table_key)
        merge_report = self.merge(
            table,
            valid_df,
            lambda deduped_df: self.conformed(self.finish(deduped_df, feeds)),
        )
        return StoreReport(merge_report, merge_report.write)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Validate columns and types against the table's schema and return the conformed DataFrame."""
        return self.schema.conform(df, also_allowed=self.internal_columns)

    def merge(
        self,
        table: Table,
        source_df: DataFrame,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> MergeReport:
        """Upsert rows by the job's key and precedence into a table partitioned by day."""
        return upsert_by_precedence(
            table, source_df, self.key, self.precedence(), [self.day_column], finalize
        )

    def valid_rows(self, feeds: Feeds, raw_df: DataFrame | None = None) -> DataFrame:
        """Return the valid candidates, including duplicates, from ``raw_df`` or by default the whole feed."""
        candidates_df = self.candidates(
            feeds.read_for_parsing(self.feed) if raw_df is None else raw_df, feeds
        )
        return candidates_df.filter(~self._is_rejected()).drop(DEFECT_COLUMN)

    def rejections(self, feeds: Feeds) -> DataFrame:
        """Return the records that a full load of the feed would quarantine."""
        return self._cases(
            self.candidates(feeds.read_for_parsing(self.feed), feeds).filter(
                self._is_rejected()
            )
        )

    def winners(self, feeds: Feeds) -> DataFrame:
        """Deduplicate valid candidates, keeping the highest-precedence row per key."""
        return keep_first(self.valid_rows(feeds), self.key, self.precedence())

    def compute(self, feeds: Feeds) -> DataFrame:
        """Compute the table from the whole feed, including internal columns, as a single plan with no writes."""
        return self.finish(self.winners(feeds), feeds)

    def load(self, raw_df: DataFrame, feeds: Feeds, lake: Lake) -> LoadReport:
        """Load a batch of raw rows: quarantine invalid records, store valid ones, and log the load metrics."""
        with cached(
            self.candidates(raw_df, feeds).withColumn("_rejected", self._is_rejected()),
            fill=False,
        ) as flagged_df:
            is_rejected = F.col("_rejected")
            valid_time = F.when(~is_rejected, F.col(self.time_column))
            time_range = (
                agg_func(valid_time).cast("string") for agg_func in (F.min, F.max)
            )
            metrics_df = flagged_df.agg(
                F.count_if(~is_rejected), F.count_if(is_rejected), *time_range
            )
            valid_count, quarantined_count, earliest, latest = metrics_df.first()
            write_actions = [
                lambda: self.store(
                    flagged_df.filter(~is_rejected).drop("_rejected", DEFECT_COLUMN),
                    feeds,
                    lake,
                ),
                lambda: self._quarantine(
                    flagged_df.filter(is_rejected).drop("_rejected"), lake
                ),
            ]
            store_report, _ = run_concurrently(lake.spark, write_actions)

        report = LoadReport(
            job=self.name,
            valid_rows=valid_count,
            quarantined_rows=quarantined_count,
            duplicates_removed=valid_count - store_report.merge.batch_keys,
            earliest=earliest,
            latest=latest,
            write=store_report.write,
        )
        _log_load_report(report, lake)
        return report

    def run(self, feeds: Feeds, lake: Lake, days: DayRange = ALL_DAYS) -> LoadReport:
        """Run the job for a range of days."""
        return self.load(
            feeds.read_for_parsing(self.feed, days.shifted(self.arrival_lag_days)),
            feeds,
            lake,
        )

    def read(self, lake: Lake) -> DataFrame:
        """Read the table's published columns, or return an empty DataFrame if nothing has been loaded yet."""
        table = lake.table(self.table_key)
        return (
            table.read().select(*self.schema.columns)
            if table.exists()
            else self.schema.empty(lake.spark)
        )

    @property
    def winners_key(self) -> str:
        """The lake key of the table that holds the deduplicated candidates and their lineage."""
        return self.table_key

    def days_changed(self, lake: Lake, arrival_days: DayRange) -> set[int]:
        """Return the partitions, as epoch days, with rows that arrived or were updated during ``arrival_days``.

        File statistics let the scan skip the other data.
        """
        snapshot = lake.table(self.winners_key).existing_snapshot()
        change_columns = [
            F.col(column)
            for column in self.change_times
            if column in snapshot.schema.names
        ]
        changed_df = snapshot.read().filter(
            reduce(or_, map(arrival_days.covers, change_columns))
        )
        return {
            to_epoch_day(day)
            for (day,) in count_rows_by_partition(changed_df, snapshot.partition_by)
        }

    def quarantined(self, lake: Lake) -> DataFrame:
        """Read the quarantined records, with their rejection reasons and any content that could be parsed."""
        return lake.table(f"quarantine/{self.name}").read()

    def build(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load a whole feed into a scratch lake and return the stored table."""
        lake = Lake.scratch(spark, self.name)
        self.run(Feeds(spark, data_dir), lake)
        return self.read(lake)

    def _is_rejected(self) -> Column:
        return F.col(DEFECT_COLUMN).isNotNull() | violates_any(self.rules)

    def _cases(self, rejected_df: DataFrame) -> DataFrame:
        """Convert rejected candidates to quarantine records, deduplicating copies of the same raw row."""
        content_columns = [
            column
            for column in rejected_df.columns
            if column not in (*LINEAGE_COLUMNS, DEFECT_COLUMN)
        ]
        return rejected_df.select(
            F.to_date(ARRIVED_AT_COLUMN).alias("arrival_date"),
            F.col(RECORD_ID_COLUMN).alias("record_id"),
            F.col(POSITION_COLUMN).alias("position"),
            F.when(F.col(DEFECT_COLUMN).isNull(), reasons(self.rules))
            .otherwise(F.array(DEFECT_COLUMN))
            .alias("reasons"),
            F.to_json(F.struct(*content_columns)).alias("content"),
        ).distinct()

    def _quarantine(self, rejected_df: DataFrame, lake: Lake) -> None:
        table = lake.register(f"quarantine/{self.name}")
        insert_missing(
            table, self._cases(rejected_df), ["record_id", "position"], ["arrival_date"]
        )


def read_load_history(lake: Lake) -> DataFrame:
    """Read a lake's load history, with one row of metrics per load."""
    return lake.spark.read.schema(_LOADS_SCHEMA).json(
        str(lake.path(_LOADS_KEY)), recursiveFileLookup=True
    )


def _log_load_report(report: LoadReport, lake: Lake) -> None:
    now = datetime.now(UTC)
    report_json = json.dumps({**asdict(report), "loaded_at": now.isoformat()})
    (
        lake.path(_LOADS_KEY)
        / report.job
        / f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
    ).publish_text(report_json)
    logger.info(
        "%s: %d valid rows, %d quarantined, %d duplicates removed",
        report.job,
        report.valid_rows,
        report.quarantined_rows,
        report.duplicates_removed,
    )
