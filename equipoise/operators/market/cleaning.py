"""Validate closing prices for calculations that must be robust to a single bad price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from equipoise.calendars import Calendar
from equipoise.functions.numbers import is_positive
from equipoise.operators.market.bars import BAR_KEY, get_latest_bars
from equipoise.sources.scratch import materialize

_RANGE_TOLERANCE = 0.01


def validate_closes(
    bars: DataFrame, closed_days: Calendar
) -> tuple[DataFrame, Calendar]:
    """Return the latest closes with a ``problem`` column (null if valid) and the session calendar.

    A valid close is positive, lies within its bar's high-low range if available, and falls on a
    trading session. A date is a session unless it is in ``closed_days`` or has only first-time
    closes, which are treated as offer prices. The number of closes on a date does not matter.
    """
    close = col("close")
    high = col("high")
    low = col("low")
    has_range = is_positive(high) & is_positive(low)
    in_range = close.between(
        least(high, low) * (1 - _RANGE_TOLERANCE),
        greatest(high, low) * (1 + _RANGE_TOLERANCE),
    )
    rejection_reason = (
        when(closed_days.covers("trade_date"), "closed_day")
        .when(~is_positive(close), "no_close")
        .when(has_range & ~in_range, "outside_range")
    )
    closes = get_latest_bars(bars).select(
        *BAR_KEY, "close", rejection_reason.alias("problem")
    )
    closes = materialize(closes, "closes")
    sessions = _infer_sessions(filter_valid_closes(closes))
    offer_price_reason = when(~sessions.covers("trade_date"), "offer_price")
    return (
        closes.withColumn("problem", coalesce("problem", offer_price_reason)),
        sessions,
    )


def filter_valid_closes(closes: DataFrame) -> DataFrame:
    """Return closes that passed validation, dropping the ``problem`` column."""
    return closes.filter(col("problem").isNull()).drop("problem")


def filter_invalid_closes(closes: DataFrame) -> DataFrame:
    """Return closes that failed validation, with the rejection reason in ``problem``."""
    return closes.filter(col("problem").isNotNull()).select(
        *BAR_KEY, "close", "problem"
    )


def _infer_sessions(closes: DataFrame) -> Calendar:
    """Return the first date and every later date with a close for a previously seen ticker."""
    first_seen = closes.groupBy("ticker").agg(F.min("trade_date").alias("trade_date"))
    count_deltas = closes.select("trade_date", lit(1)).union(
        first_seen.select("trade_date", lit(-1))
    )
    existing_ticker_counts = dict(
        count_deltas.toDF("date", "vote").groupBy("date").sum("vote").collect()
    )
    first_date = min(existing_ticker_counts, default=None)
    return Calendar(
        day
        for day, count in existing_ticker_counts.items()
        if count or day == first_date
    )
