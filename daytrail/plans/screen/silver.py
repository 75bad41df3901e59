"""Silver screen time tables. Devices send several reports for each usage date, and only the latest is kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.functions.json_values import as_string, as_integer, default_if_absent
from daytrail.functions.text import hash_key, null_if_empty, parse_integer
from daytrail.functions.times import iso_date
from daytrail.operators.columns import compute_once
from daytrail.operators.lookup import semi_join
from daytrail.operators.merge import replace_groups
from daytrail.operators.ranking import keep_first
from daytrail.operators.validation import (
    ValidationRule,
    TableSchema,
    in_range,
    not_null,
)
from daytrail.plans.screen.reports import (
    DESKTOP,
    PHONE,
    parse_reports,
    parse_report_time,
)
from daytrail.plans.silver import (
    ARRIVED_AT_COLUMN,
    RECORD_ID_COLUMN,
    WHOLE_RECORD_POSITION,
    SilverJob,
    StoreReport,
    build_lineage_columns,
)
from daytrail.sources.feeds import SCREEN_REPORTS, Feeds
from daytrail.sources.lake import Lake

_REPORT_RULES = not_null("updated_at", "device_id", "usage_date")
_SECONDS_RULES = (*not_null("total_usage_seconds"), in_range("total_usage_seconds", 0))
_IDENTITY_COLUMNS = {
    "user_id": "bigint",
    "id": "string",
    "device_id": "string",
    "usage_date": "string",
}
_USAGE_COLUMNS = {
    "total_usage_seconds": "bigint",
    "updated_at": "timestamp",
    "device_name": "string",
    "device_type": "string",
}

PHONE_SCHEMA = TableSchema(
    columns={**_IDENTITY_COLUMNS, **_USAGE_COLUMNS},
    rules=(*_REPORT_RULES, *_SECONDS_RULES),
    strict=True,
    coerce=True,
)

DESKTOP_SCHEMA = TableSchema(
    columns={
        **_IDENTITY_COLUMNS,
        "bundle_id": "string",
        "app_name": "string",
        **_USAGE_COLUMNS,
    },
    rules=(*_REPORT_RULES, *not_null("bundle_id"), *_SECONDS_RULES),
    strict=True,
    coerce=True,
)


class ScreenTimeJob(SilverJob):
    """Deduplicates to the latest report per device and day, breaking ties by earliest arrival."""

    feed = SCREEN_REPORTS
    key = ("user_id", "device_id", "usage_date")
    day_column = "usage_date"
    time_column = "updated_at"
    measure = "total_usage_seconds"
    device_type: str

    def precedence(self) -> list[Column]:
        return [F.desc("updated_at"), F.asc(ARRIVED_AT_COLUMN), F.asc(RECORD_ID_COLUMN)]

    def reports(self, raw_df: DataFrame) -> DataFrame:
        """Return the reports for this device type, plus unparseable ones, whose device type is unknown."""
        device_reports = parse_reports(raw_df).filter(
            F.isnull("report") | (F.col("device_type") == self.device_type)
        )
        return compute_once(
            device_reports,
            ["*", F.when(F.isnull("report"), "no_json_object").alias("defect")],
            device_id=as_string(F.col("report.device_id")),
            device_name=as_string(F.col("report.device_name")),
            stated_day=null_if_empty(as_string(F.col("report.usage_date"))),
            updated_at=parse_report_time(as_string(F.col("report.updated_at"))),
        )


class PhoneScreenJob(ScreenTimeJob):
    """Builds one row per phone and day. A missing usage date defaults to the date of ``updated_at``."""

    name = "phone_screen_silver"
    table_key = "silver/screen/phone_days"
    schema = PHONE_SCHEMA
    device_type = PHONE

    def candidates(self, raw_df: DataFrame, feeds: Feeds) -> DataFrame:
        usage_date = F.when(F.isnull("stated_day"), F.to_date("updated_at")).otherwise(
            iso_date(F.col("stated_day"))
        )
        raw_seconds = F.col("report.usage_seconds")
        seconds = default_if_absent(
            raw_seconds,
            0,
            F.coalesce(
                as_integer(raw_seconds), parse_integer(F.trim(as_string(raw_seconds)))
            ),
        )
        return (
            compute_once(
                self.reports(raw_df),
                ["*"],
                usage_date=usage_date.cast("string"),
                total_usage_seconds=seconds,
            )
            .withColumn("id", hash_key("device_id", "usage_date"))
            .select(
                *self.schema.columns,
                *build_lineage_columns(self.feed, defect=F.col("defect")),
            )
        )


class DesktopScreenJob(ScreenTimeJob):
    """Builds one row per desktop, day and app from that day's latest report.

    Deduplication is at report level. The latest reports are stored in a separate table, from which the app rows
    are rebuilt for each desktop and day in a batch. A newer report therefore deletes any apps it omits, and even
    an empty report prevents a stale one from reinserting them.
    """

    name = "desktop_screen_silver"
    table_key = "silver/screen/desktop_apps"
    winners_key = "silver/screen/desktop_reports"
    schema = DESKTOP_SCHEMA
    device_type = DESKTOP

    @property
    def rules(self) -> tuple[ValidationRule, ...]:
        return _REPORT_RULES

    def candidates(self, raw_df: DataFrame, feeds: Feeds) -> DataFrame:
        """Return one row per report with its valid ``apps``, plus one row flagged for rejection per invalid entry."""
        parsed_df = compute_once(
            self.reports(raw_df),
            ["*"],
            entries=F.transform("report.data", _parse_app_entry),
        )
        valid_entries = F.filter(
            "entries", lambda entry: _entry_rejection_reason(entry).isNull()
        )
        invalid_entries = F.filter(
            "entries", lambda entry: _entry_rejection_reason(entry).isNotNull()
        )
        report_part = _part(
            valid_entries, F.lit(WHOLE_RECORD_POSITION), F.col("defect")
        )
        rejected_parts = F.transform(
            invalid_entries,
            lambda entry: _part(
                F.array(entry), entry["place"], _entry_rejection_reason(entry)
            ),
        )
        parts = F.array_prepend(F.coalesce(rejected_parts, F.array()), report_part)
        return parsed_df.select("*", F.inline(parts)).select(
            "user_id",
            "device_id",
            iso_date(F.col("stated_day")).cast("string").alias("usage_date"),
            "updated_at",
            "device_name",
            "apps",
            *build_lineage_columns(self.feed, F.col("position"), F.col("part_defect")),
        )

    def finish(self, df: DataFrame, feeds: Feeds) -> DataFrame:
        apps = df.select(*self.key, "updated_at", "device_name", F.inline("apps"))
        derived_columns = {
            "id": hash_key("device_id", "usage_date", "bundle_id"),
            "app_name": F.substring_index("bundle_id", ".", -1),
            "device_type": F.lit(DESKTOP),
        }
        return (
            keep_first(apps, [*self.key, "bundle_id"], ["place"])
            .withColumns(derived_columns)
            .drop("place")
        )

    def store(self, valid_df: DataFrame, feeds: Feeds, lake: Lake) -> StoreReport:
        reports_table = lake.register(self.winners_key)
        apps_table = lake.register(self.table_key)
        merge_result = self.merge(reports_table, valid_df)
        if not apps_table.exists():
            apps = self.conformed(self.finish(reports_table.read(), feeds))
            return StoreReport(
                merge_result, apps_table.overwrite(apps, [self.day_column])
            )

        batch_keys = valid_df.select(*self.key).distinct()
        apps = self.conformed(
            self.finish(
                semi_join(
                    reports_table.snapshot().read(merge_result.partitions), batch_keys
                ),
                feeds,
            )
        )
        write_result = replace_groups(
            apps_table,
            batch_keys,
            apps,
            [*self.key, "bundle_id"],
            [self.day_column],
            merge_result.partitions,
        )
        return StoreReport(merge_result, write_result)


def _parse_app_entry(app: Column, place: Column) -> Column:
    seconds = app["total_usage_seconds"]
    return F.struct(
        place.alias("place"),
        as_string(app["bundle_id"]).alias("bundle_id"),
        default_if_absent(seconds, 0, as_integer(seconds)).alias("total_usage_seconds"),
    )


def _part(apps: Column, position: Column, rejection_reason: Column) -> Column:
    return F.struct(
        apps.alias("apps"),
        position.alias("position"),
        rejection_reason.alias("part_defect"),
    )


def _entry_rejection_reason(entry: Column) -> Column:
    entry_rules = [rule for rule in DESKTOP_SCHEMA.rules if rule not in _REPORT_RULES]
    return F.coalesce(
        *(F.when(rule.is_bad(entry[rule.column]), rule.reason) for rule in entry_rules)
    )


PHONE_SCREEN_JOB = PhoneScreenJob()
DESKTOP_SCREEN_JOB = DesktopScreenJob()


def phone_screen_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of screen time per phone and day, and return its stored contents."""
    return PHONE_SCREEN_JOB.build(spark, data_dir)


def desktop_screen_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of screen time per desktop, day and app, and return its stored contents."""
    return DESKTOP_SCREEN_JOB.build(spark, data_dir)
