"""Equal-weight rebalancing trades and their transaction costs for an index-tracking fund."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    product,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from equipoise.operators.common.days import date_ordered_window
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.index.members import hold_to_next_date
from equipoise.operators.market.bars import filter_positive_closes

# Weight changes below this threshold are floating-point rounding error.
_MIN_TRADE = 1e-12


def compute_rebalance_trades(members: DataFrame) -> DataFrame:
    """Compute each holding's ``action`` and its weight before and after the daily rebalance.

    ``members`` must include next quotes. A holding drifts overnight by its price ratio if both
    closes are positive, and keeps its value otherwise.
    """
    close = col("close")
    close_before = col("close_before")
    drift = when((close > 0) & (close_before > 0), close / close_before).otherwise(1.0)
    current_holdings = hold_to_next_date(members).select(
        "date", "ticker", drift.alias("held")
    )
    target_holdings = members.select("date", "ticker", lit(1.0).alias("wanted"))
    action = (
        when(isnull("held"), "enter").when(isnull("wanted"), "exit").otherwise("stay")
    )

    def normalize_weight(column: str) -> Column:
        return zeroifnull(
            try_divide(column, F.sum(column).over(Window.partitionBy("date")))
        )

    return (
        union_by_name(current_holdings, target_holdings)
        .groupBy("date", "ticker")
        .agg(F.max("held").alias("held"), F.max("wanted").alias("wanted"))
        .select(
            "date",
            "ticker",
            action.alias("action"),
            normalize_weight("held").alias("weight_before"),
            normalize_weight("wanted").alias("weight_after"),
        )
    )


def compute_levels_after_costs(
    trades: DataFrame, levels: DataFrame, cost_rate: float
) -> DataFrame:
    """Compute daily ``entries``, the fraction of the fund ``traded``, and gross and net levels.

    Every buy and sell costs ``cost_rate`` times its value, including the initial purchase.
    """
    entry_count = count_if(col("action") == "enter")
    cumulative_cost_factor = product(1 - cost_rate * col("traded")).over(
        date_ordered_window()
    )
    return (
        trades.groupBy("date")
        .agg(entry_count.alias("entries"), F.sum(_trade_size()).alias("traded"))
        .join(broadcast(levels), "date", "left")
        .withColumn("net_value", col("value") * cumulative_cost_factor)
    )


def compute_average_turnover(latest_bars: DataFrame, lookback_bars: int) -> DataFrame:
    """Compute the rolling mean traded value per ``ticker`` and ``date`` over days with volume."""
    rolling_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_date")
        .rowsBetween(1 - lookback_bars, 0)
    )
    turnover = avg(col("close") * col("volume")).over(rolling_window)
    traded_bars = filter_positive_closes(latest_bars).filter(col("volume") > 0)
    return traded_bars.select(
        "ticker", col("trade_date").alias("date"), turnover.alias("turnover")
    )


def compute_fund_capacity(
    trades: DataFrame, turnover: DataFrame, participation_rate: float
) -> DataFrame:
    """Compute the daily maximum fund size with no trade above ``participation_rate`` of turnover.

    A trade in a stock with no volume that day counts as ``postponed`` and uses the last known
    turnover. If there is none, the trade cannot be executed and the capacity is zero.
    """
    as_of_window = Window.partitionBy("ticker").orderBy("date")
    latest_turnover = F.max(
        when(isnotnull("turnover"), struct("date", "turnover"))
    ).over(as_of_window)
    capacity = participation_rate * zeroifnull("known.turnover") / _trade_size()
    return (
        union_by_name(trades.filter(_trade_size() > _MIN_TRADE), turnover)
        .withColumn("known", latest_turnover)
        .dropna(subset="action")
        .groupBy("date")
        .agg(
            count("*").alias("trades"),
            count_if(~equal_null("known.date", "date")).alias("postponed"),
            F.min(struct(capacity.alias("capacity"), "ticker", "action")).alias(
                "tightest"
            ),
        )
        .select("date", "trades", "postponed", "tightest.*")
    )


def compute_event_returns(
    trades: DataFrame, excess_returns: DataFrame, sessions: DataFrame, max_offset: int
) -> DataFrame:
    """Compute the mean ``excess_return`` at each ``session`` offset from an index entry or exit.

    ``sessions`` holds the numbered trading days. Entries on the first session are excluded
    because they form the initial composition and are not membership changes.
    """
    day_numbers = broadcast(sessions.select("trade_date", "day_number"))
    return (
        trades.filter(col("action") != "stay")
        .join(day_numbers, col("date") == col("trade_date"))
        .filter(col("day_number") > 1)
        .withColumn("session", explode(sequence(lit(-max_offset), lit(max_offset))))
        .withColumn("day_number", col("day_number") + col("session"))
        .drop("trade_date")
        .join(excess_returns.join(day_numbers, "trade_date"), ["ticker", "day_number"])
        .groupBy("action", "session")
        .agg(count("*").alias("events"), avg("excess_return").alias("excess_return"))
    )


def _trade_size() -> Column:
    """Return the absolute trade size as a fraction of the fund."""
    return F.abs(col("weight_after") - col("weight_before"))
