"""Incremental updates to the stored continuous index."""

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from equipoise.calendars import Calendar
from equipoise.functions.dates import date_literal
from equipoise.operators.common.skew import repartition_by_size
from equipoise.operators.index import continuous
from equipoise.operators.index.members import filter_to_member_tickers
from equipoise.operators.market.actions import compute_total_returns
from equipoise.operators.market.bars import BAR_KEY
from equipoise.operators.market.cleaning import (
    validate_closes,
    filter_invalid_closes,
    filter_valid_closes,
)
from equipoise.operators.market.securities import build_symbol_spans
from equipoise.operators.market.shares import get_daily_shares
from equipoise.operators.market.universe import compute_daily_list_changes
from equipoise.plans.market import Market
from equipoise.sources.dated_table import DatedTable
from equipoise.sources.outputs import Outputs, run_concurrently
from equipoise.sources.scratch import materialize, short_lived_scratch

MEMBERS_SCHEMA = "date date, ticker string, symbol string, market_cap double, quoted_on date, halted boolean"
LEVELS_SCHEMA = "date date, value double, daily_return double, members bigint, halted_members bigint"


class ContinuousIndex:
    """Append-only tables of index members and levels in one output directory."""

    def __init__(self, outputs: Outputs):
        spark = outputs.spark
        self.members = DatedTable(
            spark, outputs.path("continuous_members"), MEMBERS_SCHEMA, "year"
        )
        self.levels = DatedTable(
            spark, outputs.path("continuous_levels"), LEVELS_SCHEMA, "year"
        )
        self.outputs = outputs

    def extend(self, market: Market) -> None:
        """Append all dates after the last stored one, through the scope's last date.

        An empty index starts at the scope's first date. Levels are written last, so an
        interrupted run can be completed by rerunning it.
        """
        scope = market.scope
        self.levels.check(asdict(scope.rules))
        latest_level = self.levels.read().orderBy(desc("date")).first()
        if scope.dates:
            start_date = (
                latest_level.date + timedelta(1) if latest_level else scope.dates.first
            )
            if dates := Calendar.between(start_date, scope.dates.last):
                with short_lived_scratch():
                    self._add(market, dates, latest_level)

    def _add(self, market: Market, dates: Calendar, latest_level: Row | None) -> None:
        spark, rules = market.spark, market.scope.rules
        previous_members, bars = self._carried_over(market.bars, dates)
        bar_count = bars.count()
        bars = repartition_by_size(bars, bar_count, *BAR_KEY)
        (spans, actions, list_changes, shares), (closes, sessions) = run_concurrently(
            spark,
            lambda: _load_security_inputs(market),
            lambda: validate_closes(bars, market.closed_days),
        )
        closes = continuous.join_closes_to_listings(
            closes, spans, market.listings, bar_count
        )
        closes = materialize(closes, "closes")
        quotes = continuous.build_security_quotes(
            repartition_by_size(filter_valid_closes(closes), bar_count, "security")
        )
        caps = continuous.compute_security_caps(
            quotes, list_changes, shares, actions, bar_count
        )
        previous_members = continuous.refresh_members(previous_members, quotes)
        selected_members = continuous.seats(
            caps, previous_members, sessions, dates, rules, bar_count
        )
        self.levels.record(asdict(rules))
        invalid_closes = filter_invalid_closes(closes).filter(
            dates.covers("trade_date")
        )
        run_concurrently(
            spark,
            lambda: self.members.replace(selected_members),
            lambda: self.outputs.report("closes_set_aside", invalid_closes),
        )

        members = self.members.read(dates)
        member_inputs = (
            filter_to_member_tickers(df, members) for df in (quotes, actions)
        )
        returns = compute_total_returns(*member_inputs)
        start_value = latest_level.value if latest_level else rules.base_value
        levels = continuous.compute_continuous_levels(
            dates, members, returns, start_value, is_new=latest_level is None
        )
        self.levels.fill(dates, lambda _: levels)

    def _carried_over(
        self, bars: DataFrame, dates: Calendar
    ) -> tuple[DataFrame, DataFrame]:
        """Return the members of the last stored session and the bars needed to resume from it."""
        trade_date = col("trade_date")
        start_date = date_literal(dates.first)
        bars = bars.filter(trade_date <= date_literal(dates.last))
        member_history = self.members.read().filter(col("date") < start_date)
        latest_row = (
            member_history.groupBy("date")
            .agg(F.min("quoted_on"))
            .orderBy(desc("date"))
            .first()
        )
        if latest_row is None:
            return member_history, bars
        last_session, oldest_quote_date = map(date_literal, latest_row)
        previous_members = member_history.filter(col("date") == last_session)
        # Stored dates after that session remain non-trading days, even if bars arrive late for them.
        bars = bars.filter(
            trade_date.between(oldest_quote_date, last_session)
            | (trade_date >= start_date)
        )
        return previous_members, continuous.exclude_late_halted_bars(
            bars, previous_members
        )


def _load_security_inputs(market: Market) -> tuple[DataFrame, ...]:
    """Load symbol spans and each security's corporate actions, list changes and share counts."""
    spans = build_symbol_spans(market.landed("corporate_actions"))
    share_counts = get_daily_shares(
        market.lookups.filter(col("shares_outstanding") > 0)
    )
    return (
        spans,
        materialize(
            continuous.map_actions_to_securities(market.actions, spans), "actions"
        ),
        continuous.map_list_changes_to_securities(
            compute_daily_list_changes(market.landed("universe_pages")), spans
        ),
        continuous.map_shares_to_securities(share_counts, spans),
    )
