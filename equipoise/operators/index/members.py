"""Select index members and compute their daily price moves.

Members are selected by the current date's market cap and contribute their move from the previous
day, regardless of their previous rank. A member without a positive close on the previous calendar
day has a null ratio; it remains a member and is excluded from the average without replacement.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asinh,
    avg,
    broadcast,
    col,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lead,
    try_divide,
    when,
)

from equipoise.operators.common.days import date_ordered_window
from equipoise.operators.common.ranking import top_n_per_group
from equipoise.operators.index.carry import (
    carry_forward,
    on_calendar,
    resolve_trading_days,
    filter_lookback_window,
)
from equipoise.operators.index.panel import filter_valid_quotes
from equipoise.operators.market.bars import (
    BAR_KEY,
    filter_finite_closes,
    get_latest_bars,
    with_next_quote,
    with_previous_quote,
)
from equipoise.scope import Scope
from equipoise.sources.scratch import materialize


def market_cap_order() -> list[Column]:
    """Return the index sort order: market cap descending, with ties broken by ascending ticker."""
    return [desc_nulls_last("market_cap"), asc("ticker")]


def top_n_by_market_cap(
    df: DataFrame, n: int, partition_cols: Sequence[str] = ("date",)
) -> DataFrame:
    """Return the top ``n`` stocks by market cap in each group, with their ``rank``."""
    return top_n_per_group(df, partition_cols, market_cap_order(), n)


def prefilter_top_n_candidates(quotes: DataFrame, n: int) -> DataFrame:
    """Return a small superset of each trading day's top ``n`` quotes without sorting the quotes.

    A market cap histogram with buckets about 6% wide locates the cutoff, so ranking with a large
    ``n`` can skip the rest of the market. ``quotes`` is scanned twice.
    """
    cumulative_window = Window.partitionBy("trade_date").orderBy(desc("band"))
    thresholds = (
        filter_valid_quotes(quotes)
        .groupBy("trade_date", floor(16 * asinh("market_cap")).alias("band"))
        .agg(count("*").alias("stocks"), F.min("market_cap").alias("floor"))
        .withColumn("larger", F.sum("stocks").over(cumulative_window) - col("stocks"))
        .filter(col("larger") < n)
        .groupBy("trade_date")
        .agg(F.min("floor").alias("floor"))
    )
    joined = quotes.join(broadcast(thresholds), "trade_date")
    return joined.filter(col("market_cap") >= col("floor")).drop("floor")


def select_daily_members(quotes: DataFrame, scope: Scope) -> DataFrame:
    """Return the ranked member quotes for every date in ``scope``.

    Needs a single pass over the quotes, since only trading days are ranked and only their top N
    rows are kept. Invalid quotes rank last, so every trading day still has a row after ranking.
    """
    return filter_valid_quotes(
        on_calendar(
            top_n_by_market_cap(quotes, scope.rules.top_n, ["trade_date"]), scope
        )
    )


def compute_daily_moves(
    quotes: DataFrame, bars: DataFrame, scope: Scope, keys: Sequence[str] = ()
) -> DataFrame:
    """Materialize the members of each ``keys`` group with their price ratios and next quotes.

    Previous and next closes are looked up in ``bars`` after the members are selected. Rescanning
    the bars for those few tickers is much cheaper than sorting every ticker's history.
    """
    top_quotes = materialize(
        top_n_by_market_cap(quotes, scope.rules.top_n, [*keys, "trade_date"]), "leaders"
    )
    closes = filter_finite_closes(
        get_member_bars(filter_lookback_window(bars, scope), top_quotes)
    )
    adjacent_quotes = with_next_quote(
        with_previous_quote(closes.select(*BAR_KEY, "close"))
    )
    members = filter_valid_quotes(top_quotes).join(
        adjacent_quotes.drop("close"), BAR_KEY
    )
    moves = with_price_ratios(
        carry_forward(members, resolve_trading_days(top_quotes, scope))
    )
    return materialize(moves, "moves")


def filter_to_member_tickers(df: DataFrame, members: DataFrame) -> DataFrame:
    """Filter ``df`` to tickers in ``members``. Expects at most one row per ticker and date."""
    return df.join(members.select("ticker"), "ticker", "left_semi")


def get_member_bars(
    bars: DataFrame, members: DataFrame, max_broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Return the latest bars for every ticker in the materialized ``members``.

    If ``members`` has at most ``max_broadcast_rows`` rows, its tickers are broadcast so that only
    their bars are shuffled. Otherwise the bars are deduplicated first to avoid join skew from
    frequently polled tickers.
    """
    if members.count() <= max_broadcast_rows:
        tickers = broadcast(members.select("ticker").distinct())
        return get_latest_bars(bars.join(tickers, "ticker", "left_semi"))
    return filter_to_member_tickers(get_latest_bars(bars), members)


def with_price_ratios(filled_quotes: DataFrame) -> DataFrame:
    """Add ``close_yesterday`` and ``ratio`` to forward-filled :func:`with_previous_quote` rows."""
    yesterday = col("trade_date_yesterday")
    close_yesterday = when(yesterday == col("trade_date"), col("close")).when(
        yesterday == col("previous_date"), col("previous_close")
    )
    return _with_ratio(filled_quotes.withColumn("close_yesterday", close_yesterday))


def lookup_stored_moves(members: DataFrame, panel: DataFrame) -> DataFrame:
    """Return each member's ``close``, ``close_yesterday`` and ``ratio`` from a stored panel.

    Both closes come from one scan, and only the members' rows of the panel are shuffled.
    """
    is_today = col("quoted_on") == col("date")
    lookup_dates = array("date", date_sub("date", 1))
    closes = (
        members.select("date", "ticker", explode(lookup_dates).alias("quoted_on"))
        .join(panel.withColumnRenamed("date", "quoted_on"), ["quoted_on", "ticker"])
        .groupBy("date", "ticker")
        .agg(
            F.max(when(is_today, col("close"))).alias("close"),
            F.max(when(~is_today, col("close"))).alias("close_yesterday"),
        )
    )
    return _with_ratio(closes)


def hold_to_next_date(members: DataFrame) -> DataFrame:
    """Roll members from :func:`compute_daily_moves` forward to the next ``date`` with members.

    Returns the selection date (``chosen_on``), the close on that date (``close_before``) and the
    ``close`` on the next date, which is null if missing.
    """
    date_window = date_ordered_window()
    dates = members.select("date", "trade_date").distinct()
    next_dates = dates.select(
        "date",
        lead("date").over(date_window).alias("held_to"),
        lead("trade_date").over(date_window).alias("quoted_on"),
    )
    quote_date = col("quoted_on")
    end_close = when(quote_date == col("trade_date"), col("close")).when(
        quote_date == col("next_date"), col("next_close")
    )
    return members.join(broadcast(next_dates.dropna()), "date").select(
        col("held_to").alias("date"),
        "ticker",
        col("date").alias("chosen_on"),
        col("close").alias("close_before"),
        end_close.alias("close"),
    )


def compute_member_returns(moves: DataFrame) -> DataFrame:
    """Return both closes and the ``daily_return`` for members with a non-null price ratio."""
    return moves.filter(col("ratio").isNotNull()).select(
        "date",
        "ticker",
        col("close").alias("close_today"),
        "close_yesterday",
        (col("ratio") - 1).alias("daily_return"),
    )


def compute_index_returns(moves: DataFrame) -> DataFrame:
    """Compute the unrounded ``index_return`` per ``trade_date`` as the mean member return."""
    returns_by_date = compute_member_returns(moves).groupBy(
        col("date").alias("trade_date")
    )
    return returns_by_date.agg(avg("daily_return").alias("index_return"))


def _with_ratio(closes: DataFrame) -> DataFrame:
    close_yesterday = col("close_yesterday")
    ratio = when(close_yesterday > 0, try_divide("close", close_yesterday))
    return closes.withColumn("ratio", ratio)
