"""Jobs that detect invalid, late-arriving and missing market data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from equipoise.calendars import Calendar
from equipoise.operators.index.carry import carry_forward_audit
from equipoise.operators.index.members import (
    select_daily_members,
    filter_to_member_tickers,
)
from equipoise.operators.index.panel import coverage
from equipoise.operators.market import quality
from equipoise.operators.market.bars import BAR_KEY, filter_finite_closes
from equipoise.operators.market.requests import explode_request_dates
from equipoise.operators.market.shares import get_current_shares, get_daily_shares
from equipoise.operators.market.trades import get_closing_trades
from equipoise.plans.market import Market
from equipoise.scope import DEFAULT_RULES, DEFAULT_SCOPE, Scope
from equipoise.sources.outputs import Outputs
from equipoise.sources.scratch import materialize


def bar_validation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Classify every fetched bar, including superseded versions, as accepted or quarantined.

    A bar is quarantined if a price is missing or not positive, its high is below its low, its
    close is outside that range, or its volume is missing or negative. All bars are written to
    ``checked_bars``, partitioned by ``verdict``, and violation counts to ``fault_counts``.

    Returns:
        One row per quarantined ``trade_date``, ``ticker`` and ``fetched_at``, with its ``faults``.
    """
    outputs = Outputs(spark, out_dir)
    verdict = when(col("faults") == "", "accepted").otherwise("quarantined")
    checked_bars = quality.with_violations(Market(spark, data_dir).bars.distinct())
    stored_bars = outputs.write(
        "checked_bars", checked_bars.withColumn("verdict", verdict), "verdict"
    )
    quarantined_bars = stored_bars.filter(col("verdict") == "quarantined")
    outputs.write("fault_counts", quality.count_violations(quarantined_bars))
    return quarantined_bars.select(*BAR_KEY, "fetched_at", "faults")


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that arrived after their trade date or have multiple versions.

    The store is first-write-wins, so its values for these bars may be stale.

    Returns:
        One row per affected ``trade_date`` and ``ticker``: the number of ``versions``,
        ``days_late``, the first and last close, ``last_fetched_at`` and the number of
        ``close_changes``.
    """
    return quality.find_revised_bars(Market(spark, data_dir).bars)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading days on which a ticker has no close and so drops out of the index.

    Dates before a ticker's first close or after its last do not count as gaps.

    Returns:
        One row per ``ticker`` and gap, with ``gap_start``, ``gap_end`` and ``missing_days``,
        all in terms of days on which any bar exists.
    """
    market = Market(spark, data_dir)
    return quality.find_gaps(market.closes, market.market_days).drop("last_close")


def stale_prices(spark: SparkSession, data_dir: str, *, min_bars: int = 5) -> DataFrame:
    """Find closes unchanged for at least ``min_bars`` consecutive bars, a sign of a stale feed.

    Returns:
        One row per ``ticker`` and run, with ``first_date``, ``last_date``, ``bars`` and ``close``.
    """
    market = Market(spark, data_dir)
    return quality.find_stale_quotes(market.by_ticker(market.closes), min_bars)


def misspelled_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that match no universe list because of lowercase letters, dots or whitespace.

    Returns:
        One row per such ``ticker``: its ``standard_ticker``, the ``days`` with a bar, the
        ``recoverable_days`` on which only this spelling has a close, and whether the stock
        ``is_eligible``.
    """
    market = Market(spark, data_dir)
    return quality.find_nonstandard_tickers(market.closes, market.universe)


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    max_score: float = 12.0,
    min_returns: int = 20
) -> DataFrame:
    """Find outliers in each ticker's split- and dividend-adjusted returns.

    Returns are scored using the median absolute deviation (MAD), which is robust to outliers.

    Returns:
        One row per ``ticker`` and ``trade_date`` beyond ``max_score`` MADs, with its
        ``total_return`` and signed ``score``.
    """
    return quality.find_return_outliers(
        Market(spark, data_dir).total_returns, max_score, min_returns
    )


def split_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratio: float = 1.3,
    tolerance: float = 0.15
) -> DataFrame:
    """Reconcile split notices with prices and share counts, since a bad notice corrupts a return.

    The latest notice of each split is ``confirmed`` if both the price and the share count moved by
    its factor, ``contradicted`` if either did not, and ``unverified`` if a close or a lookup is
    missing before or after it. A notice without a date or a positive factor is ``void``. A split
    is ``unreported`` if, without a notice, the price jumps by ``min_ratio`` or more and the share
    count changes by roughly the inverse ratio.

    Returns:
        One row per ``ticker`` and ``ex_date``: the announced ``split_factor``, the observed
        ``price_ratio`` and ``share_ratio``, and the ``status``.
    """
    market = Market(spark, data_dir)
    notices = market.landed("corporate_actions")
    share_counts = get_daily_shares(market.lookups)
    return quality.reconcile_splits(
        notices, market.total_returns, share_counts, min_ratio, tolerance
    )


def close_reconciliation(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.02
) -> DataFrame:
    """Reconcile daily closes with a second source: each day's last trade in the live feed.

    Returns:
        One row per ``trade_date`` and ``ticker`` with trades: ``last_trade_at``, ``last_price``,
        the bar's ``close``, its relative ``deviation``, and a ``status`` of ``agrees``,
        ``differs`` or ``no_close``.
    """
    market = Market(spark, data_dir)
    trades = materialize(
        get_closing_trades(market.landed("trade_ticks")), "closing-trades"
    )
    closes = market.closes.filter(
        Calendar.of(trades, "trade_date").covers("trade_date")
    )
    return quality.reconcile_closes_with_trades(
        trades, filter_finite_closes(closes), tolerance
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible stocks loaded into the panel each trading day, and exclusions by reason.

    Returns:
        One row per ``trade_date``, with each stock counted in the first matching category:
        ``no_bar``, ``no_close``, ``no_shares`` or ``loaded``.
    """
    market = Market(spark, data_dir)
    return coverage(market.closes, materialize(market.stocks, "stocks"))


def holiday_carry_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_days: int = DEFAULT_RULES.max_age_days
) -> DataFrame:
    """Audit price carry-forward for each date in the request log to catch gaps before a run fails.

    Returns:
        One row per requested ``date``: the source ``trade_date`` and its ``age_days``, both
        null if there is none, and how many eligible ``tickers`` have a bar and are ``priced``.
    """
    market = Market(spark, data_dir)
    requested_dates = (
        explode_request_dates(market.landed("run_requests")).select("date").distinct()
    )
    return carry_forward_audit(
        requested_dates, market.in_universe(market.closes), max_age_days
    )


def missed_large_caps(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find stocks that qualify for the index by market cap but are not on any universe list.

    Returns:
        One row per ``date`` and excluded ``ticker``, with its market-wide ``rank`` and its
        ``market_cap``.
    """
    market = Market(spark, data_dir, scope)
    quotes = market.quotes_of(get_current_shares(market.lookups), whole_market=True)
    top_stocks = select_daily_members(quotes, scope)
    excluded_stocks = top_stocks.join(
        filter_to_member_tickers(market.universe, top_stocks), "ticker", "left_anti"
    )
    return excluded_stocks.select("date", "ticker", "rank", "market_cap")
