"""Market caps: *quotes* per trading day and ticker, and the *panel* per calendar date and ticker.

Any bar for an eligible stock marks its date as a trading day, regardless of its close. Invalid
quotes are therefore kept, with a null close and market cap, until after calendar alignment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    last,
    lit,
    max_by,
    when,
)

from equipoise.functions.numbers import is_finite
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.common.skew import repartition_by_size

UNKNOWN = "Unknown"


def get_eligible_stocks(ticker_lists: DataFrame, share_lookups: DataFrame) -> DataFrame:
    """Return every ticker on any list with ``shares_outstanding`` from its latest lookup.

    The share count is null if the latest lookup was invalid or the ticker has no lookup.
    """
    return (
        union_by_name(
            ticker_lists.select("ticker", lit(True).alias("is_listed")), share_lookups
        )
        .groupBy("ticker")
        .agg(
            bool_or("is_listed").alias("is_listed"),
            max_by("shares_outstanding", "fetched_at").alias("shares_outstanding"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def build_stock_quotes(
    closes: DataFrame, stocks: DataFrame, include_all_tickers: bool = False
) -> DataFrame:
    """Return the ``close`` and ``market_cap`` per trading day for each ticker in ``stocks``.

    Both are null unless the close is finite and the share count is known. Zero and negative
    closes are kept. ``include_all_tickers`` also keeps unmatched tickers, with a null share count.
    """
    join_type = "left" if include_all_tickers else "inner"
    shares = col("shares_outstanding")
    close = when(is_finite(col("close")) & shares.isNotNull(), col("close"))
    joined = closes.join(stocks.select("ticker", shares), "ticker", join_type)
    return joined.withColumns({"close": close, "market_cap": close * shares})


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a non-null market cap."""
    return quotes.filter(col("market_cap").isNotNull())


def filter_invalid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a null market cap, with the rejection reason in ``problem``."""
    rejection_reason = when(isnull("shares_outstanding"), "no_shares").otherwise(
        "no_close"
    )
    invalid_quotes = quotes.filter(col("market_cap").isNull())
    return invalid_quotes.select(
        "trade_date", "ticker", rejection_reason.alias("problem")
    )


def build_panel(filled_quotes: DataFrame) -> DataFrame:
    """Build the panel from quotes forward-filled onto the calendar."""
    return filter_valid_quotes(filled_quotes).select(
        "date", "ticker", "close", "shares_outstanding", "market_cap"
    )


def with_point_in_time_caps(
    closes: DataFrame, list_changes: DataFrame, shares: DataFrame, row_count: int = 0
) -> DataFrame:
    """Add the point-in-time share count, and the market cap if the ticker was on a list that day.

    ``list_changes`` and ``shares`` must have at most one row per ticker and ``date``. Both as-of
    joins share one running window over each ticker's unioned history, with partitions sized for
    ``row_count`` closes.
    """
    updates = union_by_name(list_changes, shares).withColumnRenamed(
        "date", "trade_date"
    )
    as_of_window = Window.partitionBy("ticker").orderBy("trade_date")
    history = repartition_by_size(
        union_by_name(closes, updates), row_count, "ticker"
    ).select(
        *closes.columns,
        F.sum("lists_joined").over(as_of_window).alias("lists"),
        last("shares_outstanding", True).over(as_of_window).alias("shares_outstanding"),
    )
    market_cap = when(col("lists") > 0, col("close") * col("shares_outstanding"))
    return (
        history.filter(col("close").isNotNull())
        .withColumn("market_cap", market_cap)
        .drop("lists")
    )


def coverage(closes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count the eligible ``stocks`` loaded per trading day, and those excluded for each reason."""
    has_close = is_finite(col("close"))
    has_shares = col("shares_outstanding").isNotNull()
    daily_counts = (
        closes.join(stocks, "ticker")
        .groupBy("trade_date")
        .agg(
            count("*").alias("bars"),
            count_if(~has_close).alias("no_close"),
            count_if(has_close & ~has_shares).alias("no_shares"),
            count_if(has_close & has_shares).alias("loaded"),
        )
    )
    missing_bar_count = stocks.agg(count("*")).scalar() - col("bars")
    return daily_counts.select(
        "trade_date",
        missing_bar_count.alias("no_bar"),
        "no_close",
        "no_shares",
        "loaded",
    )


def with_listing_attributes(
    df: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """Add listing ``columns`` such as the sector, filling missing values with 'Unknown'."""
    attributes = listings.select("ticker", *columns)
    return df.join(attributes, "ticker", "left").fillna(UNKNOWN, list(columns))


def diff_panels(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Count missing, extra and changed rows per date in ``stored`` relative to ``recomputed``."""

    def has_changed(column: str) -> Column:
        return col(f"stored.{column}") != col(f"fresh.{column}")

    return (
        stored.alias("stored")
        .join(recomputed.alias("fresh"), ["date", "ticker"], "full")
        .groupBy("date")
        .agg(
            count("stored.close").alias("stored_rows"),
            count_if(isnull("stored.close")).alias("missing_rows"),
            count_if(isnull("fresh.close")).alias("surplus_rows"),
            count_if(has_changed("close")).alias("changed_closes"),
            count_if(has_changed("shares_outstanding")).alias("changed_shares"),
        )
    )
