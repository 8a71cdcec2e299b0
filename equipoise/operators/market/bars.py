"""Deduplicate fetched daily price bars to the latest bar per ticker and day."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, min_by

from equipoise.functions.dates import truncate_to_month
from equipoise.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    nan_to_null,
    positive_or_zero,
)

BAR_KEY = ["trade_date", "ticker"]
PRICE_COLUMNS = ("open", "high", "low", "close")


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar per ticker and day, including any null values.

    Uses an aggregation instead of a window, so a task holds only one row per day even for a
    frequently polled ticker. The result has at most one row per ticker and calendar day, which
    bounds skew in downstream per-ticker windows and joins.
    """
    value_cols = [name for name in bars.columns if name not in BAR_KEY]
    return bars.groupBy(*BAR_KEY).agg(
        *[max_by(c, "fetched_at").alias(c) for c in value_cols]
    )


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched ``close`` per ticker and day, without validating it."""
    return get_latest_bars(bars).select(*BAR_KEY, "close")


def filter_finite_closes(closes: DataFrame) -> DataFrame:
    """Return rows with a finite ``close``, including zero and negative values."""
    return closes.filter(is_finite(col("close")))


def filter_positive_closes(closes: DataFrame) -> DataFrame:
    """Return rows with a positive ``close``, as required to compute returns."""
    return closes.filter(is_positive(col("close")))


def with_previous_quote(quotes: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_close`` from the ticker's previous row."""
    return quotes.withColumns(
        {
            "previous_date": lag("trade_date").over(_ticker_window()),
            "previous_close": lag("close").over(_ticker_window()),
        }
    )


def with_next_quote(quotes: DataFrame) -> DataFrame:
    """Add ``next_date`` and ``next_close`` from the ticker's next row."""
    return quotes.withColumns(
        {
            "next_date": lead("trade_date").over(_ticker_window()),
            "next_close": lead("close").over(_ticker_window()),
        }
    )


def replace_nan_with_null(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null."""
    return bars.withColumns(
        {c: nan_to_null(col(c)) for c in PRICE_COLUMNS if c in bars.columns}
    )


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and month, using days whose latest close is positive."""
    return (
        filter_positive_closes(get_latest_bars(bars))
        .withColumns({c: finite_or_null(col(c)) for c in PRICE_COLUMNS})
        .groupBy("ticker", truncate_to_month(col("trade_date")).alias("month"))
        .agg(
            min_by("open", "trade_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "trade_date").alias("close"),
            F.sum(positive_or_zero(col("volume"))).alias("volume"),
            count("*").alias("bars"),
        )
    )


def _ticker_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")
