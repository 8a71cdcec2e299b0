"""Helpers for dates and exchange-local timestamps, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    struct,
    substring_index,
    translate,
    trunc,
    when,
)

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as YYYY-MM-DD, returning null if invalid. Stricter than a plain cast."""
    return when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def date_literal(day: date) -> Column:
    """Build a date literal. ``lit`` fails on years before 1000, which feeds use as sentinels."""
    return lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would treat a datetime as local time and shift it."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def timestamp_ntz_to_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since 0001-01-01, unaffected by daylight saving."""
    return (timestamp - timestamp_ntz_literal(datetime.min)).cast("long")


def format_hour_partition(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as a path-safe hourly partition value, such as 2024-12-27T09."""
    return translate(substring_index(timestamp.cast("string"), ":", 1), " ", "T")


def truncate_to_month(value: Column) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return trunc(value.cast("date"), "month")


def explode_periods(day: Column, periods: Sequence[str]) -> Column:
    """Explode ``day`` into one ``(period, period_start)`` row for each of ``periods``.

    Supported periods are ``week`` (starting on Monday), ``month``, ``quarter`` and ``year``.
    """
    period_starts = [
        struct(lit(period).alias("period"), trunc(day, period).alias("period_start"))
        for period in periods
    ]
    return inline(array(*period_starts))
