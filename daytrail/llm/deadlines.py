"""Parallel earliest-deadline-first (EDF) scheduling of unit-length jobs, using only built-in Spark functions."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytrail.llm.frames import Materializer, let


def assign_edf_slots(jobs: DataFrame, num_lanes: int, store: Materializer) -> DataFrame:
    """Add a ``slot`` column by assigning each time slot to the released job with the earliest deadline.

    Each job has a ``release``, a ``deadline`` and a tie-breaking ``lane`` less than ``num_lanes``. Deadlines must be
    unique within a lane, and a schedule that meets all deadlines must exist.

    Time is partitioned into fixed-length intervals (``stretch``). Once the backlog at the end of each interval is
    known, the intervals are scheduled independently. The interval length only affects how the work is distributed:
    the result always matches that of a sequential scheduler.
    """
    length = max(256, 16 * isqrt(num_lanes))
    jobs = store(jobs.withColumn("job", F.col("deadline") * num_lanes + F.col("lane")))
    job_intervals = jobs.select(
        "job", "release", "deadline", F.expr(f"release div {length}").alias("stretch")
    )
    interval = F.col("stretch") + F.coalesce("delay", F.lit(0))
    earliest_offset = F.greatest(F.col("release") - interval * length, F.lit(0)).cast(
        "int"
    )
    slots = (
        job_intervals.join(_compute_delays(job_intervals, length, store), "job", "left")
        .select(
            interval.alias("stretch"),
            F.struct("job", earliest_offset.alias("earliest")).alias("entry"),
        )
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(
            "stretch",
            F.inline(
                F.arrays_zip(
                    F.col("entries.job").alias("job"),
                    _assign_slot_offsets(length).alias("offset"),
                )
            ),
        )
        .select("job", (F.col("stretch") * length + F.col("offset")).alias("slot"))
    )
    return jobs.join(slots, "job", "left").drop("job")


def _compute_delays(jobs: DataFrame, length: int, store: Materializer) -> DataFrame:
    """Compute the ``delay``, in intervals, of each ``job`` that is not scheduled in its release interval.

    The queue length is independent of the scheduling order. Whenever the queue shrinks to k jobs, those are the k
    with the latest deadlines. It is therefore enough to know the slack (``room``) of each job that is not yet due,
    defined here as the minimum queue length since its release.
    """

    def keep_latest_deadlines(queue: Column, arrival: Column) -> Column:
        return F.slice(
            F.sort_array(F.concat(queue, arrival["jobs"]), asc=False),
            1,
            arrival["room"],
        )

    backlog = F.aggregate(
        "arrivals", F.array().cast("array<long>"), keep_latest_deadlines
    )
    return (
        _compute_slack(jobs, length, store)
        .filter("room > 0")
        .groupBy("stretch", "room")
        .agg(F.collect_list("job").alias("jobs"))
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list(F.struct("room", "jobs"))).alias("arrivals"))
        .select(F.explode(backlog).alias("job"))
        .groupBy("job")
        .agg(F.count("*").alias("delay"))
    )


def _compute_slack(jobs: DataFrame, length: int, store: Materializer) -> DataFrame:
    """Compute each ``job``'s slack (``room``) at every interval end between its release and its deadline.

    The ``level`` is the number of jobs released minus the slots elapsed. Idle slots lower it permanently, so the queue
    length is the level minus its running minimum (``floor``).
    """
    arrival_window = Window.partitionBy("stretch").orderBy("release", "job")
    elapsed_slots = F.coalesce(
        F.lead("release").over(arrival_window) % length, F.lit(length)
    )
    level_before = F.row_number().over(arrival_window) - 1 - F.col("release") % length
    levels = store(
        jobs.withColumns(
            {
                "level_before": level_before,
                "level": F.row_number().over(arrival_window) - elapsed_slots,
            }
        )
        .withColumn("low_before", F.min("level_before").over(arrival_window))
        .withColumn(
            "low_after",
            F.min("level").over(
                arrival_window.orderBy(F.desc("release"), F.desc("job"))
            ),
        )
    )
    max_deadline = levels.agg(F.max("deadline")).first()[0] or 0
    min_level = F.min(F.least("level_before", "level"))
    interval_stats = levels.groupBy("stretch").agg(
        F.count("*").alias("released"), min_level.alias("low")
    )
    preceding_window = (
        Window.partitionBy(F.lit(0))
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = store(
        jobs.sparkSession.range(max_deadline // length + 1)
        .toDF("stretch")
        .join(interval_stats, "stretch", "left")
        .fillna({"released": 0, "low": -length})
        .withColumn(
            "opening",
            F.coalesce(
                F.sum(F.col("released") - length).over(preceding_window), F.lit(0)
            ),
        )
        .withColumn(
            "floor",
            F.least(
                F.min(F.col("opening") + F.col("low")).over(preceding_window), F.lit(0)
            ),
        )
    )

    last_interval = F.expr(f"(deadline - 1) div {length}") - 1
    job_intervals = levels.filter(F.col("stretch") <= last_interval).select(
        "job",
        "low_before",
        "low_after",
        F.posexplode(F.sequence("stretch", last_interval)).alias("age", "stretch"),
    )
    job_window = Window.partitionBy("job").orderBy("age")
    is_release_interval = F.col("age") == 0
    interval_min = F.col("opening") + F.when(
        is_release_interval, F.col("low_after")
    ).otherwise(F.col("low"))
    min_at_release = F.when(
        is_release_interval, F.least("floor", F.col("opening") + F.col("low_before"))
    )
    slack = F.greatest(
        F.min(interval_min).over(job_window) - F.min(min_at_release).over(job_window),
        F.lit(0),
    )
    return job_intervals.join(intervals, "stretch").select(
        "job", "stretch", slack.cast("int").alias("room")
    )


def _assign_slot_offsets(length: int) -> Column:
    """Return slot offsets for an interval's ``entries``, greedily assigning each its earliest eligible free slot."""

    def assign_slot(state: Column, entry: Column) -> Column:
        def reserve_slot(position: Column) -> Column:
            occupied = F.overlay(state["taken"], F.lit("x"), position)
            return F.struct(
                occupied.alias("taken"),
                F.concat(state["offsets"], F.array(position - 1)).alias("offsets"),
            )

        return let(
            F.position(F.lit("."), state["taken"], entry["earliest"] + 1), reserve_slot
        )

    initial_state = F.struct(F.lit("." * length), F.array()).cast(
        "struct<taken: string, offsets: array<int>>"
    )
    return F.aggregate("entries", initial_state, assign_slot)["offsets"]
