"""Date range types shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from liftlab.functions.expressions import literal


def as_date(day: date | str) -> date:
    """Parse an ISO date string, or return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


@dataclass(frozen=True, init=False)
class Period:
    """An inclusive range of calendar days."""

    first: date
    last: date

    def __init__(self, first: date | str, last: date | str):
        object.__setattr__(self, "first", as_date(first))
        object.__setattr__(self, "last", as_date(last))
        if self.first > self.last:
            raise ValueError(f"the period {self} is reversed")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse ``FIRST..LAST`` or a single date."""
        first, _, last = text.partition("..")
        return cls(first, last or first)

    @classmethod
    def starting(cls, first: date | str, days: int) -> Period:
        """Create a period of ``days`` days starting on ``first``."""
        return cls(first, as_date(first) + timedelta(days - 1))

    @classmethod
    def ending(cls, last: date | str, days: int) -> Period:
        """Create a period of ``days`` days ending on ``last``."""
        return cls(as_date(last) - timedelta(days - 1), last)

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that contains both this period and ``other``."""
        return Period(min(self.first, other.first), max(self.last, other.last))

    def dates(self) -> list[date]:
        """Return every date in the period."""
        return [self.first + timedelta(offset) for offset in range(self.days)]

    def covers(self, day_col: str = "day") -> str:
        """Return a SQL predicate that checks whether ``day_col`` falls within the period."""
        return f"({day_col} >= {literal(self.first)} AND {day_col} <= {literal(self.last)})"


@dataclass(frozen=True)
class StudyPeriods:
    """A model's training period (``pre``) and the later period in which the effect is measured (``post``)."""

    pre: Period
    post: Period

    def __post_init__(self):
        if self.pre.last >= self.post.first:
            raise ValueError(
                f"the pre-period {self.pre} must end before the post-period {self.post} starts"
            )

    @property
    def span(self) -> Period:
        """The period from the start of the pre-period to the end of the post-period."""
        return self.pre.spanning(self.post)


def filter_to_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Filter to rows whose ``day`` falls within ``period``. Return all rows if ``period`` is ``None``."""
    return df.filter(period.covers()) if period else df
