"""Sets of dates, such as run dates, the dates present in a table, or trading days."""

import re
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from equipoise.functions.dates import ISO_DATE_PATTERN, date_literal

DateArgument = date | str | None


def parse_date(argument: DateArgument) -> date:
    """Parse a run date in strict YYYY-MM-DD format. ``None`` defaults to today."""
    if argument is None:
        return date.today()
    if isinstance(argument, date):
        return date(argument.year, argument.month, argument.day)
    if not re.fullmatch(ISO_DATE_PATTERN, argument):
        raise ValueError(f"{argument!r} is not a date written as YYYY-MM-DD")
    try:
        return date.fromisoformat(argument)
    except ValueError as error:
        raise ValueError(f"{argument!r} is not a real date: {error}") from None


class Calendar:
    """An ordered, immutable set of dates.

    Its size scales with the length of the history, not the number of securities, so it is safe
    to collect, broadcast and convert to filters that are pushed down to file scans.
    """

    def __init__(self, days: Iterable[date] = ()):
        self._days = tuple(sorted(set(days)))

    @classmethod
    def between(cls, start: DateArgument, end: DateArgument) -> "Calendar":
        """Return all dates from ``start`` to ``end`` inclusive; empty if ``start`` is later."""
        first, last = parse_date(start), parse_date(end)
        return cls(
            first + timedelta(offset) for offset in range((last - first).days + 1)
        )

    @classmethod
    def of(cls, df: DataFrame, column: str = "date") -> "Calendar":
        """Collect the distinct non-null dates in a column."""
        return cls(day for (day,) in df.select(column).dropna().distinct().collect())

    def __iter__(self) -> Iterator[date]:
        return iter(self._days)

    def __len__(self) -> int:
        return len(self._days)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Calendar) and self._days == other._days

    def __hash__(self) -> int:
        return hash(self._days)

    def __sub__(self, other: Iterable[date]) -> "Calendar":
        return Calendar(set(self).difference(other))

    def __repr__(self) -> str:
        ranges = (str(a) if a == b else f"{a}..{b}" for a, b in self._spans())
        return f"[{', '.join(ranges)}]"

    @property
    def first(self) -> date:
        return self._days[0]

    @property
    def last(self) -> date:
        return self._days[-1]

    def since(self, start: DateArgument) -> "Calendar":
        """Return the dates on or after ``start``."""
        first = parse_date(start)
        return Calendar(day for day in self if day >= first)

    def through(self, end: DateArgument) -> "Calendar":
        """Return the dates on or before ``end``."""
        last = parse_date(end)
        return Calendar(day for day in self if day <= last)

    def yesterdays(self) -> "Calendar":
        """Return the previous calendar day for each date."""
        return Calendar(day - timedelta(1) for day in self if day > date.min)

    def reaching_back(self, days: int) -> "Calendar":
        """Return these dates plus a lookback window of ``days`` days before each."""
        return Calendar(
            day - timedelta(lag)
            for day in self
            for lag in range(min(days + 1, day.toordinal()))
        )

    def month_starts(self) -> "Calendar":
        """Return the earliest date present in each month."""
        return Calendar(min(days) for _, days in groupby(self, key=_month_start))

    def month_ends(self) -> "Calendar":
        """Return the latest date present in each month."""
        return Calendar(max(days) for _, days in groupby(self, key=_month_start))

    def stand_ins(self, max_age_days: int) -> dict[date, date]:
        """Map days to their as-of date in this calendar, forward-filling up to ``max_age_days``."""
        return {
            day + timedelta(age): day
            for day in self
            for age in range(min(max_age_days, (date.max - day).days) + 1)
        }

    def covers(self, column: str) -> Column:
        """Build a filter for these dates, using ranges so Parquet statistics can skip data."""
        return _any_of(
            [col(column).between(*map(date_literal, span)) for span in self._spans()]
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``date``."""
        return spark.createDataFrame(
            pa.table({"date": pa.array(self._days, pa.date32())})
        )

    def _spans(self) -> Iterator[tuple[date, date]]:
        for _, group in groupby(
            enumerate(self), key=lambda pair: pair[1].toordinal() - pair[0]
        ):
            days = [day for _, day in group]
            yield days[0], days[-1]


def _month_start(day: date) -> date:
    return day.replace(day=1)


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
