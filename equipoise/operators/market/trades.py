"""Reduce individual trades to partial aggregates that can be merged in any order."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    max_by,
    sequence,
    struct,
    when,
    window,
)

from equipoise.calendars import Calendar
from equipoise.functions.dates import timestamp_ntz_to_seconds
from equipoise.functions.numbers import is_positive, positive_or_zero
from equipoise.operators.common.skew import salted_join
from equipoise.operators.market.bars import get_latest_closes, filter_positive_closes

# Struct type for a single trade; sorts by timestamp, then by trade ID.
TRADE_TYPE = "struct<traded_at: timestamp_ntz, trade_id: bigint, price: double>"


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add the ``trade_date`` on which each trade took place."""
    return trades.withColumn("trade_date", col("traded_at").cast("date"))


def get_closing_trades(trades: DataFrame) -> DataFrame:
    """Return the ``last_price`` per ticker and day, excluding off-book trades."""
    is_off_book = array_contains("conditions", "off_book").eqNullSafe(True)
    last_trade = F.max(struct("traded_at", "trade_id", "price"))
    return (
        with_trade_date(trades.filter(is_positive(col("price")) & ~is_off_book))
        .groupBy("trade_date", "ticker")
        .agg(
            last_trade["traded_at"].alias("last_trade_at"),
            last_trade["price"].alias("last_price"),
        )
    )


def validate_trades(trades: DataFrame, max_delay: timedelta) -> DataFrame:
    """Add ``problem``, the reason a trade is excluded from the bars; null for valid trades."""
    problem = (
        when(~is_positive(col("price")), "bad_price")
        .when(positive_or_zero(col("quantity")) == 0, "bad_quantity")
        .when(col("received_at") > col("traded_at") + max_delay, "late")
    )
    return trades.withColumn("problem", problem)


def aggregate_partial_bars(trades: DataFrame, window_duration: str) -> DataFrame:
    """Aggregate a batch of valid trades into partial bars per ticker and tumbling window."""
    trade = struct("traded_at", "trade_id", "price")
    return (
        trades.groupBy("ticker", window("traded_at", window_duration))
        .agg(
            F.min(trade).alias("first_trade"),
            F.max(trade).alias("last_trade"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("quantity").alias("volume"),
            F.sum(col("price") * col("quantity")).alias("turnover"),
            count("*").alias("trades"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )


def merge_partial_bars(parts: DataFrame) -> DataFrame:
    """Merge the output of :func:`aggregate_partial_bars` into bars, which can be merged again."""
    return parts.groupBy("ticker", "window_start").agg(
        F.min("first_trade")["price"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last_trade")["price"].alias("close"),
        F.sum("volume").alias("volume"),
        (F.sum("turnover") / F.sum("volume")).alias("vwap"),
        F.sum("trades").alias("trades"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.sum("turnover").alias("turnover"),
    )


def aggregate_partial_spells(trades: DataFrame, max_pause: timedelta) -> DataFrame:
    """Pre-aggregate trades per ticker into time buckets too short to span two trading spells."""
    time_bucket = floor(
        timestamp_ntz_to_seconds(col("traded_at")) / int(max_pause.total_seconds())
    )
    grouped = with_trade_date(trades).groupBy(
        "ticker", "trade_date", time_bucket.alias("slot")
    )
    return grouped.agg(
        F.min("traded_at").alias("first_trade_at"),
        F.max("traded_at").alias("last_trade_at"),
        count("*").alias("trades"),
        F.sum(positive_or_zero(col("quantity"))).alias("volume"),
    ).drop("slot")


def whole_spells(parts: DataFrame, keys: list[str], max_pause: timedelta) -> DataFrame:
    """Merge partial or complete spells per key that overlap or are at most ``max_pause`` apart."""
    key_window = Window.partitionBy(*keys).orderBy("first_trade_at")
    previous_end = F.max("last_trade_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn(
            "after_pause", col("first_trade_at") > previous_end + max_pause
        )
        .withColumn("spell", count_if("after_pause").over(key_window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_trade_at").alias("first_trade_at"),
            F.max("last_trade_at").alias("last_trade_at"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
        )
        .drop("spell")
    )


def get_previous_closes(
    bars: DataFrame, dates: Calendar, max_age_days: int
) -> DataFrame:
    """Return each ticker's latest positive close in the ``max_age_days`` days before each date."""
    recent_bars = bars.filter(dates.reaching_back(max_age_days).covers("trade_date"))
    forward_fill_dates = sequence(
        date_add("closed_on", 1), date_add("closed_on", max_age_days)
    )
    return (
        filter_positive_closes(get_latest_closes(recent_bars))
        .withColumnRenamed("trade_date", "closed_on")
        .withColumn("trade_date", explode(forward_fill_dates))
        .filter(dates.covers("trade_date"))
        .groupBy("ticker", "trade_date")
        .agg(max_by("close", "closed_on").alias("previous_close"))
    )


def find_outlier_trades(
    trades: DataFrame, previous_closes: DataFrame, tolerance: float
) -> DataFrame:
    """Find trades more than ``tolerance`` away from the previous close for their ``trade_date``."""
    price = col("price")
    previous_close = col("previous_close")
    is_up = price > (1 + tolerance) * previous_close
    is_down = price < (1 - tolerance) * previous_close
    priced_trades = trades.filter(is_positive(price))
    return (
        salted_join(
            priced_trades, previous_closes, ["ticker", "trade_date"], "trade_id"
        )
        .withColumn("direction", when(is_up, "up").when(is_down, "down"))
        .dropna(subset="direction")
    )
