"""Jobs that build history tables from repeated fetches and corporate actions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from equipoise.calendars import Calendar, DateArgument
from equipoise.operators.common.skew import repartition_by_size
from equipoise.operators.market import actions, securities
from equipoise.operators.market.bars import aggregate_monthly_bars
from equipoise.operators.market.cleaning import (
    filter_invalid_closes,
    filter_valid_closes,
)
from equipoise.operators.market.shares import build_share_periods
from equipoise.operators.market.universe import compute_list_changes
from equipoise.plans.market import Market
from equipoise.sources.outputs import Outputs
from equipoise.sources.scratch import materialize, short_lived_scratch


def shares_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of share counts from valid lookups, for point-in-time queries.

    Returns:
        One row per ``ticker`` and period: ``valid_from``, ``valid_to`` (the next period's start,
        or null), ``shares_outstanding`` and the number of ``lookups`` that reported it.
    """
    return build_share_periods(Market(spark, data_dir).lookups)


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect eligibility changes by comparing consecutive valid snapshots of each list page.

    Returns:
        One row per ``page_id`` and ``ticker`` whose ``change`` is added or removed, with the
        page's ``url`` and ``fetched_at``. A list's first snapshot produces no rows.
    """
    return compute_list_changes(Market(spark, data_dir).landed("universe_pages"))


def point_in_time_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical market caps without look-ahead bias, for backtests.

    A stock is included on a date if it is in the latest snapshot of any list as of that date.
    Its market cap uses the latest valid share count fetched by then.

    Returns:
        One row per ``trade_date`` and ``ticker``, with ``close``, ``shares_outstanding`` and
        ``market_cap``.
    """
    return Market(spark, data_dir).caps_as_then_known


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's total return between consecutive positive closes.

    Returns:
        One row per ``ticker`` and ``trade_date`` after its first: the ``previous_date``, the
        ``split_factor`` and ``dividend`` that took effect in between, and the ``total_return``.
    """
    return Market(spark, data_dir).total_returns.drop("previous_close")


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-adjust historical closes and volumes to the current share basis.

    Returns:
        One row per ``ticker`` and ``trade_date`` with a finite close: the cumulative ``factor``
        of all later splits, ``adjusted_close`` and ``adjusted_volume``.
    """
    market = Market(spark, data_dir)
    return actions.adjust_for_splits(market.keyed_bars, market.actions)


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each company's symbols into a lineage by following renames transitively.

    Returns:
        One row per ``ticker`` in a rename: its ``lineage``, identified by the smallest symbol, the
        number of ``symbols`` in that lineage, and the ``current_ticker``.
    """
    return actions.build_symbol_lineages(
        actions.extract_renames(Market(spark, data_dir).landed("corporate_actions"))
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars with a positive close into monthly bars.

    Returns:
        One row per ``ticker`` and ``month``, with the OHLC prices, the ``volume`` and the number
        of daily ``bars``.
    """
    return aggregate_monthly_bars(Market(spark, data_dir).keyed_bars)


def security_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateArgument = date(2024, 1, 1),
    end: DateArgument = date(2024, 12, 31),
    out_dir: str | None = None,
) -> DataFrame:
    """Build a continuous, split-adjusted price history for each security.

    The history covers the trading days in ``exchange_calendar`` from ``start`` through ``end``. It
    follows renames, separates companies that used the same symbol, forward-fills the last close
    during halts and ends at delisting. It is written to ``security_prices``. Every bar whose
    latest fetch is rejected is reported in ``bars_set_aside`` with the reason.

    Returns:
        One row per ``security`` and ``date``: the ``ticker`` of its latest bar, whether it is
        ``halted``, and the ``adjusted_close``.
    """
    market = Market(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    trading_days = Calendar.of(
        market.landed("exchange_calendar").filter("is_open"), "calendar_date"
    )
    sessions = trading_days.since(start).through(end)
    bar_count = market.size
    with short_lived_scratch():
        spans = securities.build_symbol_spans(market.landed("corporate_actions"))
        closes = securities.map_closes_to_securities(
            market.closes, spans, market.listings, sessions, bar_count
        )
        closes = materialize(closes, "closes")
        outputs.report("bars_set_aside", filter_invalid_closes(closes))
        valid_closes = repartition_by_size(
            filter_valid_closes(closes), bar_count, "security"
        )
        histories = securities.build_price_histories(
            valid_closes, market.actions, spans, sessions
        )
        return outputs.write("security_prices", histories)
