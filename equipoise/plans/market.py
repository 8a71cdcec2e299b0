"""Tables derived from the landed data and shared across jobs."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from equipoise.calendars import Calendar
from equipoise.operators.common.days import filter_to_latest_date
from equipoise.operators.common.skew import repartition_by_size
from equipoise.operators.index.carry import on_calendar, filter_lookback_window
from equipoise.operators.index.levels import compute_daily_growth, compute_index_levels
from equipoise.operators.index.members import (
    get_member_bars,
    select_daily_members,
    compute_daily_moves,
    filter_to_member_tickers,
)
from equipoise.operators.index.panel import (
    with_point_in_time_caps,
    get_eligible_stocks,
    build_panel,
    build_stock_quotes,
    filter_valid_quotes,
)
from equipoise.operators.market.actions import (
    extract_splits_and_dividends,
    compute_total_returns,
)
from equipoise.operators.market.bars import (
    BAR_KEY,
    filter_finite_closes,
    get_latest_closes,
    filter_positive_closes,
)
from equipoise.operators.market.shares import get_daily_shares, parse_share_lookups
from equipoise.operators.market.universe import (
    parse_current_lists,
    compute_daily_list_changes,
    build_universe,
)
from equipoise.scope import DEFAULT_SCOPE, Scope
from equipoise.sources.files import glob
from equipoise.sources.landed import read_landed
from equipoise.sources.scratch import materialize


@dataclass
class Market:
    """A job's view of the landed tables in ``data_dir`` and the index defined by ``scope``.

    Derived tables are built lazily on first access. Those keyed by calendar date trigger Spark
    jobs at that point, and raise ``LookbackExhaustedError`` if a date has no trading day in its
    lookback window. Jobs that scan the whole market's closes more than once should set
    ``keep_closes`` to materialize them, so the bars are deduplicated only once.
    """

    spark: SparkSession
    data_dir: str
    scope: Scope = DEFAULT_SCOPE
    keep_closes: bool = False

    def landed(self, name: str) -> DataFrame:
        """Read a raw table, applying the scope's ``known_before`` cutoff."""
        return read_landed(self.spark, self.data_dir, name, self.scope.known_before)

    def within(self, scope: Scope) -> "Market":
        """Return a view of the same landed tables with a different scope."""
        return replace(self, scope=scope)

    @cached_property
    def bars(self) -> DataFrame:
        """The raw daily bars, including repeated fetches."""
        return self.landed("price_bars")

    @cached_property
    def size(self) -> int:
        """The bar count, an upper bound on the rows in any table keyed by quoted ticker and day."""
        return self.bars.count()

    @cached_property
    def keyed_bars(self) -> DataFrame:
        """The bars repartitioned by date and ticker, spreading hot tickers across partitions."""
        return repartition_by_size(self.bars, self.size, *BAR_KEY)

    def by_ticker(self, df: DataFrame) -> DataFrame:
        """Repartition market-wide daily data by ticker for per-ticker window functions."""
        return repartition_by_size(df, self.size, "ticker")

    @cached_property
    def closes(self) -> DataFrame:
        """The unvalidated close from each bar's latest fetch."""
        closes = get_latest_closes(self.keyed_bars)
        return materialize(closes, "closes") if self.keep_closes else closes

    @cached_property
    def market_days(self) -> DataFrame:
        """The distinct ``trade_date`` values in the bars."""
        return self.bars.select("trade_date").distinct()

    @cached_property
    def closed_days(self) -> Calendar:
        """The dates marked closed in the exchange calendar; empty if that table is missing."""
        if not glob(self.spark, f"{self.data_dir}/exchange_calendar.parquet"):
            return Calendar()
        grouped_by_date = self.landed("exchange_calendar").groupBy("calendar_date")
        closed_dates = grouped_by_date.agg(bool_or("is_open").alias("is_open")).filter(
            "not is_open"
        )
        return Calendar.of(closed_dates, "calendar_date")

    @cached_property
    def listings(self) -> DataFrame:
        """The symbol directory."""
        return self.landed("listings")

    @cached_property
    def lists(self) -> DataFrame:
        """The current tickers of every list."""
        return parse_current_lists(self.landed("universe_pages"))

    @cached_property
    def universe(self) -> DataFrame:
        """The distinct tickers across all lists."""
        return build_universe(self.lists)

    def in_universe(self, df: DataFrame) -> DataFrame:
        """Filter market-wide daily data to the tickers in the universe."""
        # Spark would push a semi join below the repartition and take the task count from a side
        # that is not repartitioned. Universe tickers are unique, so an inner join adds no rows.
        return self.by_ticker(df).join(self.by_ticker(self.universe), "ticker")

    @cached_property
    def lookups(self) -> DataFrame:
        """All parsed share count lookups, including failed ones."""
        return parse_share_lookups(self.landed("share_payloads"))

    @cached_property
    def stocks(self) -> DataFrame:
        """The current universe and share counts, which the index applies to all dates."""
        return get_eligible_stocks(self.lists, self.lookups)

    @cached_property
    def quotes(self) -> DataFrame:
        """Close, share count and market cap per trading day and stock, including invalid quotes."""
        return self.quotes_of(self.stocks)

    def quotes_of(self, stocks: DataFrame, whole_market: bool = False) -> DataFrame:
        """Build the quotes in scope for the given tickers and share counts."""
        return build_stock_quotes(
            filter_lookback_window(self.closes, self.scope), stocks, whole_market
        )

    @cached_property
    def panel(self) -> DataFrame:
        """Close, share count and market cap per calendar date and stock."""
        return build_panel(on_calendar(self.quotes, self.scope))

    @cached_property
    def members(self) -> DataFrame:
        """The quotes and ranks of each date's index members."""
        return select_daily_members(self.quotes, self.scope)

    @cached_property
    def current_members(self) -> DataFrame:
        """The index members on the latest date that has members.

        This is usually the scope's last date, in which case only its lookback window is read.
        """
        dates = self.scope.dates
        latest_members = self.within(
            self.scope.over(dates.since(max(dates, default=None)))
        ).members
        return (
            filter_to_latest_date(self.members)
            if latest_members.isEmpty()
            else latest_members
        )

    @cached_property
    def moves(self) -> DataFrame:
        """Each date's members with their day-over-day price move and next quote."""
        return compute_daily_moves(self.quotes, self.bars, self.scope)

    @cached_property
    def levels(self) -> DataFrame:
        """The index level for each date on which it can be computed."""
        return compute_index_levels(compute_daily_growth(self.moves), self.scope)

    @cached_property
    def actions(self) -> DataFrame:
        """The valid splits and dividends from the corporate actions."""
        return extract_splits_and_dividends(self.landed("corporate_actions"))

    @cached_property
    def total_returns(self) -> DataFrame:
        """Daily returns of every ticker in the market, adjusted for splits and dividends."""
        return compute_total_returns(
            self.by_ticker(filter_positive_closes(self.closes)), self.actions
        )

    def total_returns_of(self, members: DataFrame) -> DataFrame:
        """Compute total returns for the given members only, rather than the whole market."""
        closes = filter_positive_closes(get_member_bars(self.bars, members))
        return compute_total_returns(
            closes, filter_to_member_tickers(self.actions, members)
        )

    @cached_property
    def caps_as_then_known(self) -> DataFrame:
        """Point-in-time market caps, using the lists and share counts known on each trading day."""
        list_changes = compute_daily_list_changes(self.landed("universe_pages"))
        daily_shares = get_daily_shares(self.lookups)
        return filter_valid_quotes(
            with_point_in_time_caps(
                filter_finite_closes(self.closes), list_changes, daily_shares, self.size
            )
        )
