"""Analytics jobs for the index and the broader market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from equipoise.operators.common.days import build_date_index
from equipoise.operators.index import holdings, rebalancing, reports
from equipoise.operators.index.carry import on_calendar
from equipoise.operators.index.members import (
    get_member_bars,
    compute_index_returns,
    top_n_by_market_cap,
    compute_member_returns,
    filter_to_member_tickers,
)
from equipoise.operators.index.panel import with_listing_attributes
from equipoise.operators.market.bars import filter_positive_closes
from equipoise.operators.stats import correlation, cross_section, tickers
from equipoise.operators.stats.overlap import find_nearest_lists
from equipoise.plans.market import Market
from equipoise.scope import DEFAULT_SCOPE, Scope
from equipoise.sources.scratch import materialize


def membership_spells(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List each stock's continuous periods of index membership.

    Returns:
        One row per ``ticker`` and period: ``first_date``, ``last_date``, the number of ``days``,
        the ``best_rank`` reached, and whether the period ``is_current``.
    """
    return holdings.spells(Market(spark, data_dir, scope).members)


def rebalance_trades(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the daily trades needed to rebalance the members to equal weights.

    Returns:
        One row per ``date`` and ``ticker`` held before or after, with the ``action`` (enter,
        exit or stay), ``weight_before`` and ``weight_after``.
    """
    return rebalancing.compute_rebalance_trades(Market(spark, data_dir, scope).moves)


def turnover_costs(
    spark: SparkSession,
    data_dir: str,
    *,
    cost_rate: float = 0.001,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute the transaction costs of daily rebalancing at ``cost_rate`` on every buy and sell.

    Returns:
        One row per ``date`` with members: the number of ``entries``, the fraction of the fund
        ``traded``, the published ``value``, and the ``net_value`` after cumulative costs.
    """
    market = Market(spark, data_dir, scope)
    trades = rebalancing.compute_rebalance_trades(market.moves)
    return rebalancing.compute_levels_after_costs(trades, market.levels, cost_rate)


def fund_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    participation: float = 0.1,
    lookback_bars: int = 20,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute the largest fund size whose daily trades stay within the participation limit.

    Each trade is limited to ``participation`` of the stock's mean daily turnover. All trades are
    included. A trade in a stock with no volume that day is postponed and measured against the
    last known turnover.

    Returns:
        One row per ``date`` with ``trades``: the number ``postponed``, the ``capacity`` in
        currency units, and the ``ticker`` and ``action`` of the limiting trade.
    """
    market = Market(spark, data_dir, scope)
    turnover = rebalancing.compute_average_turnover(
        get_member_bars(market.bars, market.moves), lookback_bars
    )
    return rebalancing.compute_fund_capacity(
        rebalancing.compute_rebalance_trades(market.moves), turnover, participation
    )


def entry_exit_returns(
    spark: SparkSession, data_dir: str, *, reach: int = 10, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run an event study of excess returns around index entries and exits.

    If added stocks then underperform and removed stocks recover, the index buys high and sells low.

    Returns:
        One row per ``action`` and ``session`` offset from the event, up to ``reach`` in either
        direction, with the number of ``events`` and their mean ``excess_return``.
    """
    market = Market(spark, data_dir, scope)
    moves = market.moves
    excess_returns = tickers.compute_excess_returns(
        market.total_returns_of(moves), compute_index_returns(moves)
    )
    trades = rebalancing.compute_rebalance_trades(moves)
    sessions = build_date_index(moves, "trade_date")
    return rebalancing.compute_event_returns(trades, excess_returns, sessions, reach)


def sector_attribution(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Attribute index returns to sectors. Daily returns are summed, not compounded.

    Returns:
        One row per ``month`` and ``sector``, with its ``contribution``, its ``member_days`` and
        its number of distinct ``tickers``.
    """
    market = Market(spark, data_dir, scope)
    listings = filter_to_member_tickers(market.listings, market.moves)
    returns = with_listing_attributes(
        compute_member_returns(market.moves), listings, "sector"
    )
    return holdings.compute_monthly_attribution(returns, "sector")


def index_period_stats(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute fact sheet statistics for the index by week, month, quarter and year.

    Returns:
        One row per ``period`` and ``period_start``: the last, highest and lowest level, the
        ``pct_return`` since the level before the period, and the number of ``additions``.
    """
    market = Market(spark, data_dir, scope)
    return reports.compute_period_stats(market.levels, market.moves)


def index_drawdowns(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List the drawdown periods in which the index was below a previous peak.

    Returns:
        One row per ``peak_date``, with ``trough_date``, ``recovery_date`` (null if ongoing)
        and ``depth_pct``.
    """
    return reports.compute_drawdowns(Market(spark, data_dir, scope).levels)


def cap_decile_transitions(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count market cap decile transitions between consecutive month ends.

    Returns:
        One row per ending ``date``, ``from_decile`` and ``to_decile``, with the number of
        ``tickers``. Decile 1 holds the largest stocks, and 0 means absent.
    """
    return cross_section.count_decile_transitions(Market(spark, data_dir, scope).panel)


def market_breadth(
    spark: SparkSession, data_dir: str, *, lookback_bars: int = 20
) -> DataFrame:
    """Compute daily market breadth indicators.

    Returns:
        One row per ``trade_date``: ``advancers``, ``decliners`` and ``unchanged``, and the
        ``new_highs`` and ``new_lows`` against each stock's last ``lookback_bars`` closes.
    """
    market = Market(spark, data_dir)
    return cross_section.compute_market_breadth(
        market.by_ticker(filter_positive_closes(market.closes)), lookback_bars
    )


def market_cap_rollup(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Roll up market cap and index coverage by exchange and sector.

    Returns:
        One row per ``date``, ``breakdown`` (venue_sector, venue, sector or total), ``venue`` and
        ``sector``, with 'All' for rolled-up dimensions: ``tickers`` and their ``market_cap``,
        ``members`` and their ``index_share`` of that cap.
    """
    market = Market(spark, data_dir, scope)
    quotes = materialize(
        with_listing_attributes(market.quotes, market.listings, "venue", "sector"),
        "quotes",
    )
    members = top_n_by_market_cap(quotes, scope.rules.top_n, ["trade_date"])
    totals = on_calendar(cross_section.aggregate_market_caps(quotes, members), scope)
    return totals.filter(col("tickers") > 0).select(
        "date",
        "breakdown",
        "venue",
        "sector",
        "tickers",
        "market_cap",
        "members",
        "index_share",
    )


def momentum_portfolios(
    spark: SparkSession, data_dir: str, *, formation_months: int = 3
) -> DataFrame:
    """Backtest momentum portfolios as an alternative to selecting stocks by market cap.

    Each month, stocks are ranked into quintiles by growth over the prior ``formation_months``.

    Returns:
        One row per ``month`` and ``quintile`` (1 holds the past winners), with the number of
        ``tickers`` and their mean ``growth`` in that month.
    """
    return cross_section.compute_momentum_quintiles(
        Market(spark, data_dir).total_returns, formation_months
    )


def closest_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker list's nearest neighbour, to identify redundant lists.

    Returns:
        One row per ``url``: the ``closest_url``, the number of tickers ``shared`` and the exact
        Jaccard ``similarity``; null and zeros if it overlaps no other list.
    """
    return find_nearest_lists(Market(spark, data_dir).lists)


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stock's total returns, mirroring the index summary report.

    Returns:
        One row per ``ticker``: its ``latest_date``, best and worst day with their returns, the
        ``growth`` of one unit invested, and its lowest value-to-peak ratio.
    """
    return tickers.summarize_returns(Market(spark, data_dir).total_returns)


def rolling_ticker_stats(
    spark: SparkSession, data_dir: str, *, days: int = 30, min_observations: int = 10
) -> DataFrame:
    """Compute each stock's return statistics over a trailing window of ``days`` calendar days.

    Returns:
        One row per ``ticker`` and ``trade_date``: ``observations``, ``growth``, and the
        annualised ``volatility``, null with fewer than ``min_observations``.
    """
    return tickers.compute_trailing_stats(
        Market(spark, data_dir).total_returns, days, min_observations
    )


def ticker_betas(
    spark: SparkSession,
    data_dir: str,
    *,
    min_observations: int = 20,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Regress every stock's total return on the index's, regardless of index eligibility.

    Returns:
        One row per ``ticker`` with enough ``observations``: ``beta``, the daily ``alpha`` and the
        ``correlation``.
    """
    market = Market(spark, data_dir, scope, keep_closes=True)
    return tickers.compute_betas(
        market.total_returns, compute_index_returns(market.moves), min_observations
    )


def ewma_volatility(
    spark: SparkSession, data_dir: str, *, decay: float = 0.94
) -> DataFrame:
    """Compute each stock's exponentially weighted volatility, applying ``decay`` per return.

    Returns:
        One row per ``ticker`` and ``trade_date``, with the annualised ``volatility``.
    """
    return tickers.compute_ewma_volatility(Market(spark, data_dir).total_returns, decay)


def member_covariance(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = 20,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Estimate pairwise return covariances of the current members, for use in risk calculations.

    Returns:
        One row per ``ticker_a`` <= ``ticker_b`` with at least ``min_days`` common
        ``observations``, with the daily ``covariance`` and the ``correlation``.
    """
    market = Market(spark, data_dir, scope)
    return correlation.compute_covariances(
        market.total_returns_of(market.current_members), min_days
    )


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_correlation: float = 0.7,
    min_days: int = 60,
) -> DataFrame:
    """Group eligible stocks that represent the same exposure but would be weighted separately.

    Two stocks are linked if they share a list and are strongly correlated. Groups are the
    connected components of those links.

    Returns:
        One row per eligible ``ticker``, with its ``group_ticker`` and ``group_size``.
    """
    market = Market(spark, data_dir)
    returns = market.total_returns
    return correlation.find_correlated_groups(
        market.lists, returns, min_correlation, min_days
    )
