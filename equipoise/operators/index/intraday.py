"""Intraday index levels, rebalanced and valued at half-hourly marks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    greatest,
    least,
    lit,
    struct,
)

from equipoise.functions.numbers import is_positive
from equipoise.operators.common.frames import create_local_dataframe
from equipoise.operators.index.members import top_n_by_market_cap
from equipoise.operators.market.trades import with_trade_date
from equipoise.scope import IndexRules

FIRST_MARK_OFFSET = timedelta(hours=10)
MARK_INTERVAL = timedelta(minutes=30)
MARKS_PER_DAY = 13


def with_mark_number(trades: DataFrame) -> DataFrame:
    """Assign each positively priced trade the 0-based ``mark_number`` of the first mark it affects.

    A trade after the last mark gets the next number: it affects no price, but still opens its date.
    """
    since_first_mark = col("traded_at") - _mark_time(col("trade_date"), lit(0))
    num_intervals = ceil(
        since_first_mark.cast("decimal(20, 6)") / int(MARK_INTERVAL.total_seconds())
    )
    return with_trade_date(trades.filter(is_positive(col("price")))).select(
        "trade_date",
        "ticker",
        least(greatest(num_intervals, lit(0)), lit(MARKS_PER_DAY))
        .cast("int")
        .alias("mark_number"),
        struct("traded_at", "trade_id", "price").alias("trade"),
    )


def last_trades(marked: DataFrame) -> DataFrame:
    """Return the latest ``trade`` per ticker and mark, regardless of duplicates or arrival order."""
    return marked.groupBy("trade_date", "ticker", "mark_number").agg(
        F.max("trade").alias("trade")
    )


def compute_intraday_levels(
    trades: DataFrame,
    panel: DataFrame,
    levels: DataFrame,
    rules: IndexRules,
    mark_keys: list[tuple[date, int]],
) -> DataFrame:
    """Compute ``value`` and ``traded_members`` for each (date, mark number) in ``mark_keys``.

    Stocks with a positive previous close are priced at their latest trade, falling back to that
    close. The largest by market cap at those prices are the members, and their mean price ratio
    is applied to the previous day's level.
    """
    next_date = date_add("date", 1)
    price_history = trades.groupBy(col("trade_date").alias("date"), "ticker").agg(
        collect_list(struct("mark_number", "trade.price")).alias("tape")
    )
    prices_up_to_mark = F.filter(
        "tape", lambda entry: entry["mark_number"] <= col("mark_number")
    )
    price = coalesce("traded_price", "close")
    requested_marks = create_local_dataframe(
        trades.sparkSession, mark_keys, "date date, mark_number int"
    )
    candidates = (
        panel.filter(col("close") > 0)
        .withColumn("date", next_date)
        .join(price_history, ["date", "ticker"], "left")
        .join(broadcast(requested_marks), "date")
        .withColumn("traded_price", array_max(prices_up_to_mark)["price"])
        .withColumn("market_cap", price * col("shares_outstanding"))
    )
    mark_stats = (
        top_n_by_market_cap(candidates, rules.top_n, ["date", "mark_number"])
        .groupBy("date", "mark_number")
        .agg(
            avg(price / col("close")).alias("growth"),
            count("traded_price").alias("traded_members"),
        )
    )
    opening_level = coalesce("value", lit(rules.base_value))
    return mark_stats.join(
        broadcast(levels.withColumn("date", next_date)), "date", "left"
    ).select(
        _mark_time(col("date"), col("mark_number")).alias("mark"),
        F.round(opening_level * col("growth"), 2).alias("value"),
        "traded_members",
        "date",
        "mark_number",
    )


def _mark_time(trade_date: Column, mark_number: Column) -> Column:
    return (
        trade_date.cast("timestamp_ntz")
        + FIRST_MARK_OFFSET
        + mark_number * MARK_INTERVAL
    )
