"""Type 2 slowly changing dimensions (SCD2): one row per version of a key, with its effective date range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinel dates for the start of a key's first version and the end of its current version.
SCD_INITIAL_START_DATE = date(1990, 1, 1)
SCD_OPEN_END_DATE = date(9999, 12, 31)

SCD_START_COL = "start_date_scd"
SCD_END_COL = "end_date_scd"


def versions(
    snapshots: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    tracked_cols: Sequence[Column | str],
) -> DataFrame:
    """Build SCD2 versions from daily snapshots.

    There must be at most one row per key and date, which also bounds each key's window size. A row opens a new
    version if a tracked value differs from the key's previous row. The version keeps all of that row's columns,
    including ``date_col``, so stored versions can be passed back in along with later snapshots.
    """
    window = Window.partitionBy(*key_cols).orderBy(date_col)
    state = F.struct(*tracked_cols)
    return (
        snapshots.withColumn("_before", F.lag(state).over(window))
        .filter(~F.col("_before").eqNullSafe(state))
        .withColumn(
            SCD_START_COL,
            F.when(F.col("_before").isNull(), F.lit(SCD_INITIAL_START_DATE)).otherwise(
                F.col(date_col)
            ),
        )
        .withColumn(
            SCD_END_COL,
            F.coalesce(F.lead(date_col).over(window), F.lit(SCD_OPEN_END_DATE)),
        )
        .drop("_before")
    )


def daily_changes(history: DataFrame, date_col: str) -> DataFrame:
    """Return the change records that each daily run would upsert, with ``run_date`` and ``change`` columns.

    Every version is emitted as open-ended on the date it appears (``new`` for a key's first version, otherwise
    ``opened``), and again as ``closed`` on the date it ends.
    """

    def build_change(
        run_date_col: str, change_type: Column, end_date: Column
    ) -> Column:
        return F.struct(
            F.col(run_date_col).alias("run_date"),
            change_type.alias("change"),
            end_date.alias(SCD_END_COL),
        )

    opened = build_change(
        date_col,
        F.when(F.col(SCD_START_COL) == SCD_INITIAL_START_DATE, "new").otherwise(
            "opened"
        ),
        F.lit(SCD_OPEN_END_DATE),
    )
    closed = build_change(SCD_END_COL, F.lit("closed"), F.col(SCD_END_COL))
    changes = F.when(
        F.col(SCD_END_COL) == SCD_OPEN_END_DATE, F.array(opened)
    ).otherwise(F.array(opened, closed))
    return history.select(
        *[
            column
            for column in history.columns
            if column not in (date_col, SCD_END_COL)
        ],
        F.inline(changes),
    )


def is_valid_on(as_of_date: Column) -> Column:
    """Return whether a version was in effect on ``as_of_date``."""
    return (F.col(SCD_START_COL) <= as_of_date) & (as_of_date < F.col(SCD_END_COL))
