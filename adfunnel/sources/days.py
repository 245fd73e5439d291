"""Day ranges for backfills: `[begin, end)`, or the single day `begin` when the two are equal."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.schema import DAY

_DAY_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(text: str) -> date:
    """Parse a `yyyy-MM-dd` day strictly; anything else (`2019-9-4`, `2019-02-30`) raises ValueError."""
    if not isinstance(text, str) or not _DAY_TEXT.match(text):
        raise ValueError(f"not a yyyy-MM-dd day: {text!r}")
    return datetime.strptime(text, "%Y-%m-%d").date()


@dataclass(frozen=True)
class DayRange:
    """Half-open range of landing days. `DayRange.of(b, e)` validates and normalises it."""

    begin: str
    end: str  # exclusive

    @staticmethod
    def of(begin: str, end: str | None = None) -> "DayRange":
        b = parse_day(begin)
        e = b if end is None else parse_day(end)
        if e < b:
            raise ValueError(f"day range is reversed: {begin} > {end}")
        if e == b:
            e = b + timedelta(days=1)
        return DayRange(b.isoformat(), e.isoformat())

    def contains(self, day: Column | str = DAY) -> Column:
        col = F.col(day) if isinstance(day, str) else day
        return (col >= F.lit(self.begin)) & (col < F.lit(self.end))

    def days(self) -> list[str]:
        b, e = parse_day(self.begin), parse_day(self.end)
        return [(b + timedelta(days=i)).isoformat() for i in range((e - b).days)]


def optional_range(begin: str | None, end: str | None) -> DayRange | None:
    """A DayRange when `begin` is given, else None (meaning every day present)."""
    if begin is None:
        if end is not None:
            raise ValueError("an end day needs a begin day")
        return None
    return DayRange.of(begin, end)


def restrict(df, days: DayRange | None):
    """Keep the rows whose landing day lies in `days` (all rows when None)."""
    return df if days is None else df.where(days.contains())


@dataclass(frozen=True)
class DaySet:
    """An explicit set of landing days (for refreshing scattered days such as late arrivals)."""

    members: tuple[str, ...]

    @staticmethod
    def of(days) -> "DaySet":
        return DaySet(tuple(sorted({parse_day(d).isoformat() for d in days})))

    def contains(self, day: Column | str = DAY) -> Column:
        col = F.col(day) if isinstance(day, str) else day
        return col.isin(list(self.members)) if self.members else F.lit(False)

    def days(self) -> list[str]:
        return list(self.members)
