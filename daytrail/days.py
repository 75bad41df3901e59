"""Date ranges and the default as-of timestamp for evaluating a completed extract."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Used as the current time by jobs with no explicit as-of timestamp. Fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2026, 3, 2, tzinfo=UTC)

# Models train on data before this date and are evaluated on the remaining two-week holdout.
DEFAULT_HOLD_OUT_FROM = DEFAULT_AS_OF.date() - timedelta(weeks=2)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"The day range {self} ends before it starts.")

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def __str__(self) -> str:
        return f"{self.first or 'start'}_to_{self.last or 'end'}"

    @classmethod
    def only(cls, day: date) -> DayRange:
        """Return a single-day range."""
        return cls(day, day)

    @classmethod
    def before(cls, day: date, length: int) -> DayRange:
        """Return the range of ``length`` days immediately preceding ``day``."""
        return cls(day - timedelta(days=length), day - timedelta(days=1))

    @classmethod
    def split_at(cls, day: date) -> tuple[DayRange, DayRange]:
        """Return two open-ended ranges: before ``day``, and from ``day`` onward."""
        return cls(last=day - timedelta(days=1)), cls(first=day)

    def shifted(self, days: int) -> DayRange:
        """Return this range shifted by the given number of days."""
        offset = timedelta(days=days)
        return DayRange(
            self.first and self.first + offset, self.last and self.last + offset
        )

    def covers(self, timestamp: Column) -> Column:
        """Build a filter for timestamps whose UTC date is in this range. Supports Parquet predicate pushdown."""
        condition = F.lit(True)
        if self.first:
            condition &= timestamp >= datetime.combine(self.first, time.min, UTC)
        if self.last:
            condition &= timestamp <= datetime.combine(self.last, time.max, UTC)
        return condition


ALL_DAYS = DayRange()


def to_epoch_day(text: str) -> int:
    """Convert a Spark date string to days since the Unix epoch.

    Uses NumPy because time zone offsets can shift a timestamp into years that ``date`` does not support.
    """
    return int(np.datetime64(text, "D").astype(int))


def format_epoch_day(epoch_day: int) -> str:
    """Format an epoch day as a Spark date string. Inverse of ``to_epoch_day``."""
    text = str(np.datetime64(epoch_day, "D"))
    return f"+{text}" if epoch_day > to_epoch_day("9999-12-31") else text
