"""Forward-fill trading-day data to calendar dates.

The index has a row for every calendar date; a non-trading day repeats the last trading day.
Expensive work is therefore done per trading day, and only the result is forward-filled.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, datediff

from equipoise.calendars import Calendar
from equipoise.functions.numbers import is_finite
from equipoise.operators.common.frames import create_local_dataframe
from equipoise.scope import Scope
from equipoise.sources.scratch import materialize


class LookbackExhaustedError(ValueError):
    """Raised when requested dates have no trading day within the lookback window."""

    def __init__(self, dates: Calendar):
        super().__init__(f"no trading day within the lookback of {dates}")
        self.dates = dates


def filter_lookback_window(df: DataFrame, scope: Scope) -> DataFrame:
    """Filter bars or closes to ``scope`` and its lookback. The filter is pushed down to the scan."""
    return df.filter(
        scope.dates.reaching_back(scope.rules.max_age_days).covers("trade_date")
    )


def resolve_trading_days(
    sessions: DataFrame, scope: Scope, allow_gaps: bool = False
) -> DataFrame:
    """Map each ``date`` in ``scope`` to the latest ``trade_date`` of ``sessions`` in its lookback.

    The mapping is market-wide, so a ticker that misses a trading day is not forward-filled from
    an earlier one. ``trade_date_yesterday`` is the previous date's trading day, if that date is
    also in scope.

    Raises:
        LookbackExhaustedError: If a date has no such trading day and ``allow_gaps`` is false.
    """
    trading_day_lookup = Calendar.of(sessions, "trade_date").stand_ins(
        scope.rules.max_age_days
    )
    gaps = scope.dates - trading_day_lookup
    if gaps and not allow_gaps:
        raise LookbackExhaustedError(gaps)
    resolved = {day: trading_day_lookup[day] for day in scope.dates - gaps}
    return create_local_dataframe(
        sessions.sparkSession,
        [
            (day, trade_date, resolved.get(day - timedelta(1)))
            for day, trade_date in resolved.items()
        ],
        "date date, trade_date date, trade_date_yesterday date",
    )


def carry_forward(sessions: DataFrame, date_mapping: DataFrame) -> DataFrame:
    """Forward-fill ``sessions`` using the date mapping from :func:`resolve_trading_days`."""
    return sessions.join(broadcast(date_mapping), "trade_date")


def on_calendar(
    sessions: DataFrame, scope: Scope, allow_gaps: bool = False
) -> DataFrame:
    """Materialize and forward-fill ``sessions``, which must have a row on every trading day."""
    sessions = materialize(sessions, "sessions")
    return carry_forward(sessions, resolve_trading_days(sessions, scope, allow_gaps))


def with_trading_day(
    df: DataFrame, sessions: DataFrame, max_age_days: int
) -> DataFrame:
    """Add the latest ``trade_date`` of ``sessions`` in the lookback of each ``date``, or null."""
    trading_day_lookup = Calendar.of(sessions, "trade_date").stand_ins(max_age_days)
    date_mapping = create_local_dataframe(
        df.sparkSession, trading_day_lookup.items(), "date date, trade_date date"
    )
    return df.join(broadcast(date_mapping), "date", "left")


def carry_forward_audit(
    calendar: DataFrame, closes: DataFrame, max_age_days: int
) -> DataFrame:
    """Report each date's source trading day, its age, and its total and priced ticker counts."""
    counts = closes.groupBy("trade_date").agg(
        count("*").alias("tickers"), count_if(is_finite(col("close"))).alias("priced")
    )
    counts = materialize(counts, "trading-days")
    return (
        with_trading_day(calendar, counts, max_age_days)
        .join(broadcast(counts), "trade_date", "left")
        .withColumn("age_days", datediff("date", "trade_date"))
        .fillna(0, ["tickers", "priced"])
        .select("date", "trade_date", "age_days", "tickers", "priced")
    )
