"""Publish reports as gold tables, computed from a lake's stored silver tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytrail.days import ALL_DAYS, DayRange, to_epoch_day, format_epoch_day
from daytrail.operators.columns import union_all
from daytrail.plans.code.activity import weekly_activity
from daytrail.plans.code.silver import CODE_EVENTS_JOB
from daytrail.plans.console.progress import playtime_between_snapshots, trophy_gains
from daytrail.plans.console.silver import GAME_PROFILES_JOB, GAME_TOTALS_JOB
from daytrail.plans.health import readings, workouts
from daytrail.plans.health.silver import READINGS_JOB, WORKOUTS_JOB
from daytrail.plans.location import maps, movement
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music import listening
from daytrail.plans.music.artists import ARTIST_HISTORY_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from daytrail.plans.operations.refresh import compute_daily_totals
from daytrail.plans.overview import life
from daytrail.plans.screen import summaries
from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB, PHONE_SCREEN_JOB
from daytrail.plans.silver import SilverJob
from daytrail.session import run_concurrently
from daytrail.sources.feeds import GEOCODE_CACHE, Feeds
from daytrail.sources.lake import Lake
from daytrail.sources.table import (
    Partition,
    WriteReport,
    rebalance_for_write,
    create_empty_df,
)


@dataclass(frozen=True)
class ImpactWindow:
    """The report days a silver day affects, from ``before`` days earlier to ``after`` days later (None: unbounded)."""

    before: int = 0
    after: int | None = 0

    def affected(self, changed_days: set[int], stored_days: set[int]) -> set[int]:
        """Return the report days that may be affected by the changed silver days."""
        if self.after is None:
            changed_days = {
                day for day in stored_days if day >= min(changed_days, default=math.inf)
            }
        return _expand_days(changed_days, self.before, self.after or 0)

    def needed(self, report_days: set[int], stored_days: set[int]) -> set[int]:
        """Return the silver days required to compute ``report_days``."""
        required_days = _expand_days(report_days, self.after or 0, self.before)
        last_day = max(required_days, default=-math.inf)
        return (
            required_days
            if self.after is not None
            else {day for day in stored_days if day <= last_day}
        )


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its report function, silver inputs and date partition column.

    If ``reach`` gives an impact window per input, the table can be refreshed incrementally. Otherwise it is rebuilt.
    """

    domain: str
    name: str
    report: Callable[..., DataFrame]
    inputs: tuple[SilverJob, ...]
    partition_by: str | None = None
    reach: tuple[ImpactWindow, ...] = ()

    @property
    def key(self) -> str:
        """The table's key in a lake."""
        return f"gold/{self.domain}/{self.name}"

    def publish(
        self, lake: Lake, changed_days: Mapping[SilverJob, set[int]] | None = None
    ) -> WriteReport:
        """Recompute the partitions affected by the inputs' ``changed_days``, or the whole table by default."""
        table = lake.register(self.key)
        partition_by = [self.partition_by] if self.partition_by else []
        snapshots = [
            lake.table(job.table_key).existing_snapshot() for job in self.inputs
        ]
        if changed_days is None or not (self.reach and table.exists()):
            return table.overwrite(
                self.report(*(snapshot.read() for snapshot in snapshots)), partition_by
            )

        stored_days_per_input = [
            {to_epoch_day(day) for (day,) in snapshot.partitions}
            for snapshot in snapshots
        ]
        dependencies = list(
            zip(self.inputs, self.reach, snapshots, stored_days_per_input, strict=True)
        )
        affected_days = set().union(
            *(
                impact.affected(changed_days[job], stored_days)
                for job, impact, _, stored_days in dependencies
            )
        )
        report_df = self.report(
            *(
                snapshot.read(
                    _days_to_partitions(impact.needed(affected_days, stored_days))
                )
                for _, impact, snapshot, stored_days in dependencies
            )
        )
        report_df = report_df.filter(
            F.col(self.partition_by)
            .cast("string")
            .isin([format_epoch_day(day) for day in affected_days])
        )
        return table.swap(
            table.snapshot(),
            _days_to_partitions(affected_days),
            rebalance_for_write(report_df, partition_by),
            partition_by,
        )


def _expand_days(days: Iterable[int], before: int, after: int) -> set[int]:
    return {day + offset for day in days for offset in range(-before, after + 1)}


def _days_to_partitions(days: Iterable[int]) -> set[Partition]:
    return {(format_epoch_day(day),) for day in days}


_SAME_DAY_IMPACT = ImpactWindow()
_SAME_WEEK_IMPACT = ImpactWindow(before=6)
_NEXT_WEEK_IMPACT = ImpactWindow(before=6, after=7)
# The duration of a week's last point depends on the next point, which may fall on the following Monday.
_LAST_STAY_IMPACT = ImpactWindow(before=7)
# A day's first leg may start at the last point of the previous day.
_LEGS_IMPACT = ImpactWindow(after=1)
_BASELINE_IMPACT = ImpactWindow(after=readings.BASELINE_DAYS)
_MOVING_AVERAGE_IMPACT = ImpactWindow(after=summaries.MOVING_AVERAGE_DAYS - 1)
# A title's next snapshot may be any number of days later. The life summary attributes it to the previous day.
_SNAPSHOT_IMPACT = ImpactWindow(after=None)
# A week's first occurrences and gains depend on all preceding weeks.
_LATER_WEEKS_IMPACT = ImpactWindow(before=6, after=None)
_LIFE_INPUT_IMPACTS = (
    _LEGS_IMPACT,
    *[_SAME_DAY_IMPACT] * 3,
    ImpactWindow(before=1, after=None),
    *[_SAME_DAY_IMPACT] * 3,
)

_SCREEN_INPUTS = (PHONE_SCREEN_JOB, DESKTOP_SCREEN_JOB)
_LIFE_INPUTS = (
    POINTS_JOB,
    READINGS_JOB,
    WORKOUTS_JOB,
    PLAYS_JOB,
    GAME_TOTALS_JOB,
    CODE_EVENTS_JOB,
    PHONE_SCREEN_JOB,
    DESKTOP_SCREEN_JOB,
)

GOLD_TABLES = (
    GoldTable(
        "location",
        "daily_movement",
        movement.movement_per_day,
        (POINTS_JOB,),
        "date",
        (_LEGS_IMPACT,),
    ),
    GoldTable("location", "location_stays", movement.stays, (POINTS_JOB,)),
    GoldTable(
        "location",
        "time_per_city",
        movement.city_time_per_week,
        (POINTS_JOB,),
        "week_start",
        (_LAST_STAY_IMPACT,),
    ),
    GoldTable("location", "battery_drain", movement.drain_rates, (POINTS_JOB,)),
    GoldTable(
        "location",
        "gps_accuracy_quantiles",
        movement.accuracy_quantiles,
        (POINTS_JOB,),
        "date",
        (_SAME_DAY_IMPACT,),
    ),
    GoldTable("location", "visited_areas", maps.connected_areas, (POINTS_JOB,)),
    GoldTable(
        "health",
        "health_daily_summary",
        readings.daily_summary,
        (READINGS_JOB,),
        "day",
        (_SAME_DAY_IMPACT,),
    ),
    GoldTable(
        "health",
        "resting_heart_rate_trend",
        readings.resting_trend,
        (READINGS_JOB,),
        "day",
        (_BASELINE_IMPACT,),
    ),
    GoldTable(
        "health", "health_metric_quantiles", readings.metric_ranges, (READINGS_JOB,)
    ),
    GoldTable(
        "health",
        "health_metric_correlation",
        readings.metric_correlations,
        (READINGS_JOB,),
    ),
    GoldTable(
        "health",
        "workout_weekly_trend",
        workouts.weekly_trend,
        (WORKOUTS_JOB,),
        "week_start",
        (_NEXT_WEEK_IMPACT,),
    ),
    GoldTable(
        "health", "workout_heart_rate", workouts.intensity, (WORKOUTS_JOB, READINGS_JOB)
    ),
    GoldTable(
        "health", "workout_places", workouts.starting_places, (WORKOUTS_JOB, POINTS_JOB)
    ),
    GoldTable(
        "health", "workout_soundtrack", workouts.soundtrack, (WORKOUTS_JOB, PLAYS_JOB)
    ),
    GoldTable(
        "music",
        "genre_listening_weekly",
        listening.genres_per_week,
        (PLAYS_JOB, ARTIST_HISTORY_JOB),
        "week_start",
    ),
    GoldTable(
        "music",
        "top_artists_weekly",
        listening.top_artists,
        (PLAYS_JOB,),
        "week_start",
        (_LATER_WEEKS_IMPACT,),
    ),
    GoldTable("music", "listening_sessions", listening.sessions, (PLAYS_JOB,)),
    GoldTable(
        "console",
        "console_daily_playtime",
        playtime_between_snapshots,
        (GAME_TOTALS_JOB,),
        "processed_date",
        (_SNAPSHOT_IMPACT,),
    ),
    GoldTable(
        "console",
        "trophy_gains_weekly",
        trophy_gains,
        (GAME_PROFILES_JOB,),
        "week_start",
        (_LATER_WEEKS_IMPACT,),
    ),
    GoldTable(
        "code",
        "code_activity_weekly",
        weekly_activity,
        (CODE_EVENTS_JOB,),
        "week_start",
        (_LATER_WEEKS_IMPACT,),
    ),
    GoldTable(
        "screen",
        "screen_time_daily",
        summaries.screen_time_per_day,
        _SCREEN_INPUTS,
        "day",
        (_MOVING_AVERAGE_IMPACT, _MOVING_AVERAGE_IMPACT),
    ),
    GoldTable(
        "screen",
        "top_apps_weekly",
        summaries.top_apps,
        (DESKTOP_SCREEN_JOB,),
        "week_start",
        (_SAME_WEEK_IMPACT,),
    ),
    GoldTable(
        "overview",
        "activity_streaks",
        life.streaks,
        (WORKOUTS_JOB, CODE_EVENTS_JOB, PLAYS_JOB),
    ),
    GoldTable(
        "overview",
        "daily_life_summary",
        life.life_summary,
        _LIFE_INPUTS,
        "day",
        _LIFE_INPUT_IMPACTS,
    ),
)

# Maps each daily table to the column that is summed for its control total.
DAILY_MEASURES = {
    "daily_movement": "distance_m",
    "health_daily_summary": "steps",
    "resting_heart_rate_trend": "baseline",
    "screen_time_daily": "week_avg_seconds",
    "console_daily_playtime": "seconds_played",
    "daily_life_summary": "listening_seconds",
}


def publish(
    lake: Lake,
    tables: Sequence[GoldTable] = GOLD_TABLES,
    arrival_days: DayRange = ALL_DAYS,
) -> dict[str, WriteReport]:
    """Refresh gold tables with the data that arrived on ``arrival_days``, and return write reports by table name.

    The days to recompute are derived only from stored silver rows, so this can be called at any time after the load.
    """
    changed_days = None
    if arrival_days != ALL_DAYS:
        jobs = {
            job
            for table in tables
            if table.reach and lake.table(table.key).exists()
            for job in table.inputs
        }
        change_queries = {
            job: partial(job.days_changed, lake, arrival_days) for job in jobs
        }
        changed_days = dict(
            zip(
                change_queries,
                run_concurrently(lake.spark, list(change_queries.values())),
                strict=True,
            )
        )
    publish_tasks = {
        table.name: partial(table.publish, lake, changed_days) for table in tables
    }
    return dict(
        zip(
            publish_tasks,
            run_concurrently(lake.spark, list(publish_tasks.values())),
            strict=True,
        )
    )


def gold_refresh(
    spark: SparkSession, data_dir: str, second_run_from: date = date(2026, 2, 23)
) -> DataFrame:
    """Load the silver tables in two runs, refresh the daily gold tables after each, and return daily control totals."""
    empty_cache_df = create_empty_df(spark, StructType.fromDDL(GEOCODE_CACHE.schema))
    feeds = Feeds(spark, data_dir).reading(GEOCODE_CACHE, lambda _days: empty_cache_df)
    lake = Lake.scratch(spark, "gold_refresh")
    tables = [table for table in GOLD_TABLES if table.name in DAILY_MEASURES]
    for arrival_days in DayRange.split_at(second_run_from):
        loads = [
            partial(job.run, feeds, lake, arrival_days.shifted(-job.arrival_lag_days))
            for job in _LIFE_INPUTS
        ]
        run_concurrently(spark, loads)
        publish(lake, tables, arrival_days)
    return union_all(
        compute_daily_totals(
            table.name,
            lake.table(table.key).read(),
            table.partition_by,
            F.col(DAILY_MEASURES[table.name]),
        )
        for table in tables
    )
