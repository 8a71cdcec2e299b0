"""Variants of the published index with different universes, sizes, weights and rebalance rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    last,
    lit,
    product,
    try_divide,
    when,
)

from equipoise.calendars import Calendar
from equipoise.operators.common.days import date_ordered_window
from equipoise.operators.common.frames import create_local_dataframe, union_by_name
from equipoise.operators.index.carry import carry_forward, resolve_trading_days
from equipoise.operators.index.levels import (
    chain_levels,
    compute_daily_growth,
    compute_growth_with_member_counts,
)
from equipoise.operators.index.members import (
    prefilter_top_n_candidates,
    compute_daily_moves,
    hold_to_next_date,
    top_n_by_market_cap,
    filter_to_member_tickers,
    with_price_ratios,
)
from equipoise.operators.index.panel import filter_valid_quotes
from equipoise.operators.market.actions import total_return_ratio, with_actions_between
from equipoise.operators.market.bars import with_previous_quote
from equipoise.scope import IndexRules, Scope
from equipoise.sources.scratch import materialize

ALL_STOCKS = "all"


def compute_index_per_group(
    quotes: DataFrame, bars: DataFrame, group_col: str, scope: Scope
) -> DataFrame:
    """Compute one index per value of ``group_col``, a static ticker attribute such as sector."""
    moves = compute_daily_moves(quotes, bars, scope, [group_col])
    return chain_levels(
        compute_daily_growth(moves, [group_col]), scope.rules.base_value, [group_col]
    )


def compute_index_per_size(
    quotes: DataFrame, sizes: Sequence[int], scope: Scope
) -> DataFrame:
    """Compute one index per member count in ``sizes``, plus an index of all stocks.

    The quotes are ranked only once, up to the largest size.
    """
    sizes, size_col = sorted(set(sizes)), "index_size"
    quotes = materialize(
        with_previous_quote(quotes).drop("shares_outstanding"), "quotes"
    )
    quotes_by_size = (
        top_n_by_market_cap(
            prefilter_top_n_candidates(quotes, sizes[-1]), sizes[-1], ["trade_date"]
        )
        .withColumn("size", explode(lit(sizes)))
        .filter(col("rank") <= col("size"))
        .withColumn(size_col, col("size").cast("string"))
    )
    members = filter_valid_quotes(
        union_by_name(quotes_by_size, quotes.withColumn(size_col, lit(ALL_STOCKS)))
    )
    growth = compute_daily_growth(
        with_price_ratios(carry_forward(members, resolve_trading_days(quotes, scope))),
        [size_col],
    )

    size_labels = lit([*map(str, sizes), ALL_STOCKS])
    date_spine = scope.dates.frame(quotes.sparkSession).withColumn(
        size_col, explode(size_labels)
    )
    calendar_growth = date_spine.join(broadcast(growth), [size_col, "date"], "left")
    return chain_levels(calendar_growth, scope.rules.base_value, [size_col]).drop(
        "members"
    )


def compute_cap_weighted_growth(moves: DataFrame) -> DataFrame:
    """Compute daily growth weighted by the previous day's market cap, using only positive caps."""
    cap_yesterday = col("close_yesterday") * col("shares_outstanding")
    weight = when(col("ratio").isNotNull() & (cap_yesterday > 0), cap_yesterday)
    growth = try_divide(F.sum(col("ratio") * weight), F.sum(weight))
    return moves.groupBy("date").agg(
        count("*").alias("members"), growth.alias("growth")
    )


def compute_lagged_member_growth(members: DataFrame) -> DataFrame:
    """Compute daily growth from the previous day's members to avoid look-ahead bias."""
    holdings = hold_to_next_date(members)
    holdings = holdings.filter(
        (datediff("date", "chosen_on") == 1) & (col("close_before") > 0)
    )
    return compute_growth_with_member_counts(
        members, holdings.withColumn("ratio", try_divide("close", "close_before"))
    )


def with_actions_reinvested(moves: DataFrame, actions: DataFrame) -> DataFrame:
    """Adjust each member's ``ratio`` for the splits and dividends between its two closes."""
    member_actions = filter_to_member_tickers(actions, moves)
    moves = with_actions_between(
        moves, member_actions, "trade_date_yesterday", "trade_date"
    )
    return moves.withColumn(
        "ratio", when(isnotnull("ratio"), total_return_ratio("close_yesterday"))
    )


def compute_monthly_rebalanced_levels(panel: DataFrame, rules: IndexRules) -> DataFrame:
    """Compute unrounded index levels, rebalancing to equal weights on each month's first date.

    Weights drift between rebalances. A holding's missing closes are forward-filled.
    """
    valid_panel = panel.filter(col("close") > 0)
    dates = Calendar.of(valid_panel)
    is_rebalance_date = dates.month_starts().covers("date")
    holdings = materialize(
        top_n_by_market_cap(valid_panel.filter(is_rebalance_date), rules.top_n),
        "holdings",
    )

    purchases = holdings.select(
        col("date").alias("rebalance_date"), "ticker", col("close").alias("cost")
    )
    holding_window = Window.partitionBy("rebalance_date", "ticker").orderBy("date")
    price = coalesce(last("close", True).over(holding_window), "cost")
    drift = (
        purchases.join(
            broadcast(_holding_periods(panel.sparkSession, dates)), "rebalance_date"
        )
        .join(
            filter_to_member_tickers(valid_panel, holdings), ["date", "ticker"], "left"
        )
        .withColumn("drift", price / col("cost"))
        .groupBy("date", "rebalance_date")
        .agg(avg("drift").alias("drift"))
    )
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_periods_growth = product(when(is_rebalance_date, col("drift"))).over(
        preceding_window
    )
    level = rules.base_value * coalesce(prior_periods_growth, lit(1.0)) * col("drift")
    return drift.select("date", "rebalance_date", level.alias("value"))


def _holding_periods(spark: SparkSession, dates: Calendar) -> DataFrame:
    """Map each ``date`` to the last ``rebalance_date`` before it; the first date maps to itself."""
    month_starts = dates.month_starts()
    periods = [
        (day, max((s for s in month_starts if s < day), default=day)) for day in dates
    ]
    return create_local_dataframe(spark, periods, "date date, rebalance_date date")
