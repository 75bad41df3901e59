"""Daily refresh: ingest a range of arrival dates into bronze and incrementally update the silver tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.days import DayRange
from daytrail.operators.columns import union_all
from daytrail.plans.jobs import SILVER_JOBS
from daytrail.plans.operations.bronze_steps import (
    ARCHIVE_STEPS,
    COLLECTOR_STEPS,
    BronzeStep,
)
from daytrail.plans.operations.environment import Environment
from daytrail.plans.silver import SilverJob
from daytrail.session import run_concurrently
from daytrail.sources.feeds import Feed, Feeds
from daytrail.sources.lake import Lake

logger = logging.getLogger(__name__)

SUCCESS = "success"
ERROR = "error"

_RUNS_KEY = "logs/runs"
_OUTCOME_SCHEMA = """
    job string, days string, status string, error string,
    batch_rows bigint, row_count bigint, column_count int, preview array<string>, finished_at timestamp"""


@dataclass(frozen=True)
class JobOutcome:
    """Result of a job run: either an error, or the batch row count plus write metrics and a row preview."""

    job: str
    status: str
    error: str | None = None
    row_count: int | None = None
    column_count: int | None = None
    preview: list[str] | None = None
    batch_rows: int | None = None


class RunLog:
    """Log of job outcomes for a run over one date range. A run stays open until all of its jobs have succeeded."""

    def __init__(self, lake: Lake, days: DayRange) -> None:
        runs_dir = lake.path(_RUNS_KEY) / str(days)
        self._days = days
        self._folder = runs_dir / f"{len(runs_dir.glob('*/_closed')) + 1:04d}"

    def has_succeeded(self, job: SilverJob) -> bool:
        """Return whether the job has already succeeded in this run."""
        return bool(self._folder.glob(f"{job.name}.*.{SUCCESS}.json"))

    def record(self, outcome: JobOutcome) -> None:
        """Write a job outcome to the log as JSON."""
        now = datetime.now(UTC)
        record = {
            **asdict(outcome),
            "days": str(self._days),
            "finished_at": now.isoformat(),
        }
        (
            self._folder / f"{outcome.job}.{now:%Y%m%dT%H%M%S%f}.{outcome.status}.json"
        ).publish_text(json.dumps(record))

    def close(self) -> None:
        """Mark the run as complete, so the next refresh of the same date range starts a new run."""
        (self._folder / "_closed").publish_text("")


def refresh(
    environment: Environment,
    arrival_days: DayRange,
    jobs: Sequence[SilverJob] = SILVER_JOBS,
    resume: bool = True,
    on_outcome: Callable[[JobOutcome], None] | None = None,
    max_concurrent_feeds: int = 4,
    bronze: Mapping[Feed, BronzeStep] = ARCHIVE_STEPS,
) -> list[JobOutcome]:
    """Run the given silver jobs for a range of arrival dates and return the outcomes of those that ran.

    Each job reads the output of its feed's ``bronze`` step. A failure blocks only its downstream jobs.
    Rerunning after an interruption or failure skips jobs that already succeeded, unless ``resume`` is false; an
    interrupted job is safe to retry. ``on_outcome`` is called as each job finishes, for example to raise an alert.
    """
    run_log = RunLog(environment.lake, arrival_days)
    pending_jobs = [job for job in jobs if not (resume and run_log.has_succeeded(job))]

    def report_outcome(outcome: JobOutcome) -> JobOutcome:
        run_log.record(outcome)
        if on_outcome:
            on_outcome(outcome)
        return outcome

    def run_and_report(feed_jobs: list[SilverJob]) -> list[JobOutcome]:
        step = bronze[feed_jobs[0].feed]
        return [
            report_outcome(outcome)
            for outcome in _run_jobs_of_feed(step, feed_jobs, environment, arrival_days)
        ]

    feeds = dict.fromkeys(job.feed for job in pending_jobs)
    tasks = [
        partial(run_and_report, [job for job in pending_jobs if job.feed == feed])
        for feed in feeds
    ]
    outcomes = list(
        chain.from_iterable(
            run_concurrently(environment.lake.spark, tasks, max_concurrent_feeds)
        )
    )
    if all(outcome.status == SUCCESS for outcome in outcomes):
        run_log.close()
    return outcomes


def require_success(outcomes: Sequence[JobOutcome]) -> None:
    """Raise a ``RuntimeError`` listing all errors if any job failed."""
    if errors := [
        f"{outcome.job}: {outcome.error}" for outcome in outcomes if outcome.error
    ]:
        raise RuntimeError("; ".join(errors))


def _run_jobs_of_feed(
    step: BronzeStep,
    jobs: Sequence[SilverJob],
    environment: Environment,
    arrival_days: DayRange,
) -> Iterator[JobOutcome]:
    """Ingest the jobs' shared feed once, then run the jobs sequentially on the bronze files."""
    feeds, lake = environment.feeds, environment.lake
    try:
        ingested_count = step.store(feeds, lake, arrival_days)
    except Exception as error:
        yield from [
            _make_error_outcome(name, error)
            for name in (step.name, *(job.name for job in jobs))
            if name
        ]
        return
    if step.name:
        yield JobOutcome(step.name, SUCCESS, row_count=ingested_count)
    for job in jobs:
        try:
            report = job.run(
                step.feeding(feeds, lake),
                lake,
                arrival_days.shifted(-job.arrival_lag_days),
            )
        except Exception as error:
            yield _make_error_outcome(job.name, error)
        else:
            write, batch_rows = (
                report.write,
                report.valid_rows - report.duplicates_removed,
            )
            yield JobOutcome(
                job.name,
                SUCCESS,
                None,
                write.row_count,
                write.column_count,
                write.preview,
                batch_rows,
            )


def _make_error_outcome(name: str, error: Exception) -> JobOutcome:
    logger.error("%s failed", name, exc_info=error)
    return JobOutcome(name, ERROR, error=f"{type(error).__name__}: {error}")


def read_run_history(lake: Lake) -> DataFrame:
    """Read the logged job outcomes of all refresh runs in the lake."""
    return lake.spark.read.schema(_OUTCOME_SCHEMA).json(
        str(lake.path(_RUNS_KEY)), recursiveFileLookup=True
    )


def summarize_silver_tables(
    lake: Lake, jobs: Sequence[SilverJob] = SILVER_JOBS
) -> DataFrame:
    """Return one row per job with the row count and date coverage of its silver table."""

    def summarize_table(job: SilverJob) -> DataFrame:
        daily_counts = (
            job.read(lake).groupBy(F.to_date(job.day_column).alias("day")).count()
        )
        return daily_counts.agg(
            F.lit(job.name).alias("table_name"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count("day").alias("day_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )

    return union_all(map(summarize_table, jobs))


def compute_daily_totals(
    table_name: str, df: DataFrame, day_column: str, measure: Column
) -> DataFrame:
    """Compute a table's daily ``row_count`` and measure ``total`` for reconciliation against another copy."""
    grouped = df.groupBy(
        F.lit(table_name).alias("table_name"), F.to_date(day_column).alias("day")
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(measure.cast("double"))).alias("total"),
    )


def compute_silver_totals(
    lake: Lake, jobs: Sequence[SilverJob] = SILVER_JOBS
) -> DataFrame:
    """Apply ``compute_daily_totals`` to each job's silver table and union the results."""
    return union_all(
        compute_daily_totals(
            job.name, job.read(lake), job.day_column, F.expr(job.measure)
        )
        for job in jobs
    )


def bronze_silver_chain(
    spark: SparkSession, data_dir: str, split_date: date = date(2026, 2, 28)
) -> DataFrame:
    """Load all data through the collector steps into bronze and silver in two runs, and return the silver totals."""
    environment = Environment(
        Feeds(spark, data_dir), Lake.scratch(spark, "bronze_silver_chain")
    )
    for arrival_days in DayRange.split_at(split_date):
        require_success(refresh(environment, arrival_days, bronze=COLLECTOR_STEPS))
    return compute_silver_totals(environment.lake)
