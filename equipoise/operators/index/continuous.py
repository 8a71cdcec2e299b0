"""An investable total-return index, continuous across corporate actions, halts and bad data.

- Spurious holiday bars create no session, and a close outside its bar's range counts as missing.
- A renamed stock is one security across all its symbols; a reused symbol is two securities.
- A company with several share classes is included once, represented by its largest class.
- A halted member stays in the index at its last price for the duration of the halt, and its full
  return is recognized when trading resumes. A delisted member is removed at its last price.
- The remaining members are selected at each session's close, from the stocks with a close in that
  session and using point-in-time data, and are held through the next session.
- If a bar was missing when its date was stored, its return is included with the next close.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    product,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from equipoise.calendars import Calendar
from equipoise.functions.arrays import let, scan
from equipoise.operators.common.days import date_ordered_window
from equipoise.operators.common.frames import create_local_dataframe, union_by_name
from equipoise.operators.common.skew import repartition_by_size
from equipoise.operators.index.members import top_n_by_market_cap
from equipoise.operators.index.panel import with_point_in_time_caps, filter_valid_quotes
from equipoise.operators.market.actions import with_split_factor
from equipoise.operators.market.securities import (
    is_duplicate_security_close,
    with_security,
)
from equipoise.scope import IndexRules

_MEMBER_COLUMNS = (
    "ticker",
    "symbol",
    "company",
    "market_cap",
    "quoted_on",
    "next_quote",
    "delisted_on",
)


def join_closes_to_listings(
    closes: DataFrame,
    symbol_spans: DataFrame,
    listings: DataFrame,
    estimated_rows: int = 0,
) -> DataFrame:
    """Add ``security``, ``company`` and ``delisted_on`` to validated closes.

    A close outside its listing period is flagged with a ``problem``, as is the greater of two
    symbols for the same security and day. Share classes belong to one company if both the company
    name and the symbol before the dash match, since names alone are not unique. A stock counts as
    delisted once its symbol is reassigned. ``estimated_rows`` is the approximate number of closes.
    """
    trade_date = col("trade_date")
    symbol = col("ticker")
    security = col("security")
    is_before_listing = (symbol == security) & (trade_date < col("listed_on"))
    listing_problem = when(
        is_before_listing | (trade_date >= col("delisted_on")), "not_listed"
    )
    company = concat(substring_index(security, "-", 1), lit(" "), "company_name")
    listing_cols = {
        "problem": coalesce("problem", listing_problem),
        "company": coalesce(company, security),
        "delisted_on": coalesce("delisted_on", "symbol_lost_on"),
    }
    return (
        repartition_by_size(
            _resolve_security(closes, symbol_spans, "trade_date"),
            estimated_rows,
            "security",
        )
        .join(listings.withColumnRenamed("ticker", "security"), "security", "left")
        .withColumns(listing_cols)
        .withColumn(
            "problem",
            coalesce("problem", when(is_duplicate_security_close(), "other_symbol")),
        )
        .select("trade_date", "ticker", "security", "close", *listing_cols)
    )


def build_security_quotes(closes: DataFrame) -> DataFrame:
    """Key closes by security, renamed to ``ticker``, and add the ``next_quote`` date.

    ``closes`` must be the valid rows from :func:`join_closes_to_listings`.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    quotes = closes.withColumnsRenamed({"ticker": "symbol", "security": "ticker"})
    return quotes.withColumn("next_quote", lead("trade_date").over(ticker_window))


def map_actions_to_securities(actions: DataFrame, symbol_spans: DataFrame) -> DataFrame:
    """Return splits and dividends per security, deduplicated across its symbols."""
    grouped = _resolve_security(actions, symbol_spans, "ex_date").groupBy(
        _security_as_ticker(), "ex_date"
    )
    return grouped.agg(
        F.max("split").alias("split"), F.max("dividend").alias("dividend")
    )


def map_shares_to_securities(shares: DataFrame, symbol_spans: DataFrame) -> DataFrame:
    """Return share counts per security and lookup ``date``."""
    grouped = _resolve_security(shares, symbol_spans, "date").groupBy(
        _security_as_ticker(), "date"
    )
    return grouped.agg(F.max("shares_outstanding").alias("shares_outstanding"))


def map_list_changes_to_securities(
    list_changes: DataFrame, symbol_spans: DataFrame
) -> DataFrame:
    """Return the net change in list memberships per security and ``date``.

    A symbol's memberships are attributed to the security it referred to when they last changed.
    A renamed stock thus stays eligible while lists use its old symbol, and a symbol swap nets to zero.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    membership_deltas = array(
        struct("security", "lists"),
        struct(col("before.security"), (-col("before.lists")).alias("lists")),
    )
    return (
        _resolve_security(list_changes, symbol_spans, "date")
        .withColumn("lists", F.sum("lists_joined").over(ticker_window))
        .withColumn("before", lag(struct("security", "lists")).over(ticker_window))
        .select("date", inline(membership_deltas))
        .dropna(subset="security")
        .groupBy(_security_as_ticker(), "date")
        .agg(F.sum("lists").alias("lists_joined"))
    )


def compute_security_caps(
    quotes: DataFrame,
    list_changes: DataFrame,
    shares: DataFrame,
    actions: DataFrame,
    estimated_rows: int = 0,
) -> DataFrame:
    """Return quotes with point-in-time market caps for securities on a list at the time.

    Closes and share counts are both split-adjusted to the current share basis, so a split between
    two lookups does not change the market cap. Later splits cancel out of the product.
    ``estimated_rows`` is the approximate number of quotes.
    """
    split_factor = col("factor")
    adjusted_quotes = with_split_factor(quotes, actions).withColumn(
        "close", col("close") / split_factor
    )
    adjusted_shares = with_split_factor(shares, actions, "date").withColumn(
        "shares_outstanding", col("shares_outstanding") * split_factor
    )
    return filter_valid_quotes(
        with_point_in_time_caps(
            adjusted_quotes.drop("factor"),
            list_changes,
            adjusted_shares.drop("factor"),
            estimated_rows,
        )
    )


def exclude_late_halted_bars(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Exclude late-arriving bars for one session's ``members`` that were stored as halted.

    The next close then captures the full return, none of which is in the stored levels.
    """
    halts = members.filter("halted").select("symbol", "quoted_on", "date")
    in_halt = (col("trade_date") > col("quoted_on")) & (
        col("trade_date") <= col("date")
    )
    is_late = (col("ticker") == col("symbol")) & in_halt
    return bars.join(broadcast(halts), is_late, "left_anti")


def refresh_members(members: DataFrame, quotes: DataFrame) -> DataFrame:
    """Update stored members with their current identifiers and any quotes received since."""
    reference_quotes = quotes.withColumnRenamed("trade_date", "quoted_on")
    return (
        members.drop("ticker")
        .join(reference_quotes, ["symbol", "quoted_on"])
        .select("date", *_MEMBER_COLUMNS)
    )


def seats(
    market_caps: DataFrame,
    initial_members: DataFrame,
    sessions: Calendar,
    dates: Calendar,
    rules: IndexRules,
    estimated_rows: int = 0,
) -> DataFrame:
    """Select the members held through each session in ``dates``, starting from ``initial_members``.

    Each member is based on its close on ``quoted_on``. Retaining halted members depends on prior
    membership, so sessions are folded in order, after each is reduced to its top candidates.
    ``estimated_rows`` is the approximate row count of ``market_caps``.
    """
    session_pairs = [
        (prev_day, day) for prev_day, day in pairwise(sessions) if day >= dates.first
    ]
    session_pairs = create_local_dataframe(
        market_caps.sparkSession, session_pairs, "eve date, date date"
    )
    share_class = struct(-col("market_cap"), *_MEMBER_COLUMNS)
    candidates = (
        market_caps.withColumnRenamed("trade_date", "quoted_on")
        .join(broadcast(session_pairs), col("quoted_on") == col("eve"))
        .filter(_is_later(col("delisted_on"), col("date")))
    )
    companies = (
        repartition_by_size(candidates, estimated_rows, "date", "company")
        .groupBy("date", "company")
        .agg(F.min(share_class).alias("largest"))
        .select("date", *(f"largest.{name}" for name in _MEMBER_COLUMNS))
    )
    ranked_member = when(
        isnotnull("ticker"), struct("rank", struct(*_MEMBER_COLUMNS).alias("seat"))
    )
    daily_candidates = (
        union_by_name(
            top_n_by_market_cap(companies, rules.top_n), initial_members, session_pairs
        )
        .groupBy("date")
        .agg(
            F.max("eve").alias("eve"),
            sort_array(collect_list(ranked_member))["seat"].alias("seats"),
        )
    )

    def rebalance(previous: Column, current: Column) -> Column:
        def is_halted(member: Column) -> Column:
            return _is_later(member.next_quote, current.eve) & _is_later(
                member.delisted_on, current.date
            )

        def fill_vacancies(halted: Column) -> Column:
            eligible = F.filter(
                current.seats,
                lambda candidate: ~array_contains(halted.company, candidate.company),
            )
            return F.slice(concat(halted, eligible), 1, rules.top_n)

        selected = coalesce(
            let(F.filter(previous.seats, is_halted), fill_vacancies), current.seats
        )
        return current.withField("seats", selected)

    return (
        daily_candidates.agg(
            sort_array(collect_list(struct(*daily_candidates.columns))).alias("days")
        )
        .filter(size("days") > 0)
        .select(
            inline(
                scan(col("days"), lit(None).cast(daily_candidates.schema), rebalance)
            )
        )
        .filter(dates.covers("date"))
        .select("date", inline("seats"))
        .withColumn("halted", _is_later(col("next_quote"), col("date")))
        .select("date", "ticker", "symbol", "market_cap", "quoted_on", "halted")
    )


def compute_continuous_levels(
    dates: Calendar,
    members: DataFrame,
    returns: DataFrame,
    start_level: float,
    is_new: bool,
) -> DataFrame:
    """Compute the unrounded index ``value`` for each of ``dates``.

    ``start_level`` is the level on the day before the first date, or on the first date itself if
    the index ``is_new``. A member without a return is treated as halted, with a zero return.
    Non-trading days have no members and carry the level forward.
    """
    session_stats = (
        members.join(
            returns.withColumnRenamed("trade_date", "date"), ["date", "ticker"], "left"
        )
        .groupBy("date")
        .agg(
            avg(zeroifnull("total_return")).alias("daily_return"),
            count("*").alias("members"),
            count_if(col("total_return").isNull()).alias("halted_members"),
        )
    )
    date_window = date_ordered_window()
    is_base_date = Calendar([dates.first] if is_new else []).covers("date")
    return (
        dates.frame(members.sparkSession)
        .join(broadcast(session_stats), "date", "left")
        .fillna(0)
        .withColumn(
            "daily_return", when(is_base_date, 0.0).otherwise(col("daily_return"))
        )
        .withColumn(
            "value", start_level * product(1 + col("daily_return")).over(date_window)
        )
        .select("date", "value", "daily_return", "members", "halted_members")
    )


def _resolve_security(
    df: DataFrame, symbol_spans: DataFrame, date_col: str
) -> DataFrame:
    """Add ``security``, using an ID like ABC@2020-01-02 if its symbol was reassigned."""
    security_id = coalesce("security", concat_ws("@", "ticker", "symbol_lost_on"))
    return with_security(df, symbol_spans, date_col).withColumn("security", security_id)


def _security_as_ticker() -> Column:
    return col("security").alias("ticker")


def _is_later(event_date: Column, reference_date: Column) -> Column:
    """Check whether ``event_date`` is after ``reference_date`` or null (never occurs)."""
    return event_date.isNull() | (event_date > reference_date)
