"""Study configuration that defines which trips are in scope."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence codes of the two services under study, with their display names.
SERVICES = {"HV0003": "Uber", "HV0005": "Lyft"}


class Month(NamedTuple):
    """A year and calendar month, formatted like ``2023-05``."""

    year: int
    number: int

    @classmethod
    def parse(cls, text: str) -> Month:
        first_day = date.fromisoformat(f"{text}-01")
        return cls(first_day.year, first_day.month)

    def __str__(self) -> str:
        return f"{self.year:04}-{self.number:02}"

    @property
    def key(self) -> int:
        """The month as a YYYYMM integer, matching ``month_key``."""
        return 100 * self.year + self.number

    @property
    def period(self) -> Period:
        return Period.of_month(*self)

    def through(self, last: Month) -> list[Month]:
        """Return the months from this one to ``last``, inclusive."""
        return Period(self.period.start, last.period.end).months


def month_key() -> Column:
    """Combine the ``year`` and ``month`` columns into a YYYYMM integer, such as 202305."""
    return 100 * F.col("year") + F.col("month")


def in_months(months: Iterable[Month]) -> Column:
    """Return a predicate for rows in ``months``, matching on month alone if ``year`` is null."""
    months = list(months)
    matches_month_number = F.col("month").isin([month.number for month in months])
    return F.coalesce(
        month_key().isin([month.key for month in months]), matches_month_number
    )


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def of_month(cls, year: int, month: int) -> Period:
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    @classmethod
    def of_year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def months(self) -> list[Month]:
        """The calendar months that overlap the period, in chronological order."""
        return [
            Month(period.start.year, period.start.month) for period in self.by_month()
        ]

    def by_month(self) -> list[Period]:
        """Split the period at month boundaries."""
        periods, start = [], self.start
        while start < self.end:
            end = min(Period.of_month(start.year, start.month).end, self.end)
            periods.append(Period(start, end))
            start = end
        return periods

    def contains(self, column: str) -> Column:
        """Return a predicate that checks whether a date or timestamp column is in the period.

        The bounds are passed as strings so that Spark casts them to the column's type, which
        avoids a time zone conversion when comparing them with wall-clock timestamps.
        """
        time_col = F.col(column)
        return (time_col >= self.start.isoformat()) & (time_col < self.end.isoformat())


@dataclass(frozen=True)
class Study:
    """Scope and validation thresholds of a study. Its last month is held out from training."""

    period: Period = Period(date(2023, 5, 1), date(2023, 12, 1))
    services: dict[str, str] = field(default_factory=SERVICES.copy)
    first_zone: int = 1
    last_zone: int = 263
    miles_above: float = 0.15
    seconds_above: int = 60
    tips_at_least: float = 0.0
    pay_above: float = 3.0

    def __post_init__(self) -> None:
        if len(self.period.months) < 2:
            raise ValueError(
                "a study spans at least two calendar months, since one is held out"
            )

    @property
    def holdout(self) -> Period:
        return self.period.by_month()[-1]

    @property
    def training(self) -> Period:
        return Period(self.period.start, self.holdout.start)


DEFAULT_STUDY = Study()
