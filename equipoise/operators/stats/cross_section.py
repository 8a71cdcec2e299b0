"""Cross-sectional market statistics: breadth, cap totals, size deciles and momentum quintiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from equipoise.calendars import Calendar
from equipoise.functions.dates import truncate_to_month
from equipoise.functions.numbers import quantile_bucket
from equipoise.operators.common.days import build_date_index
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.common.ranking import rank_within_groups
from equipoise.operators.index.members import market_cap_order
from equipoise.sources.scratch import materialize

ALL = "All"

# Grouping sets for the daily market cap rollup. The order must match their grouping IDs.
BREAKDOWNS = {
    "venue_sector": ["venue", "sector"],
    "venue": ["venue"],
    "sector": ["sector"],
    "total": [],
}


def compute_market_breadth(closes: DataFrame, lookback_bars: int) -> DataFrame:
    """Count advancers, decliners, unchanged stocks, new highs and new lows per trading day."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    lookback_window = ticker_window.rowsBetween(-lookback_bars, -1)
    close = col("close")
    prev_close = lag("close").over(ticker_window)
    has_full_lookback = row_number().over(ticker_window) > lookback_bars
    signals = {
        "advancers": close > prev_close,
        "decliners": close < prev_close,
        "unchanged": close == prev_close,
        "new_highs": has_full_lookback & (close > F.max(close).over(lookback_window)),
        "new_lows": has_full_lookback & (close < F.min(close).over(lookback_window)),
    }
    by_date = closes.withColumns(signals).groupBy("trade_date")
    return by_date.agg(*[count_if(name).alias(name) for name in signals])


def aggregate_market_caps(quotes: DataFrame, members: DataFrame) -> DataFrame:
    """Sum positive market caps by trading day, ``venue`` and ``sector``, with the index's share.

    Quotes are pre-aggregated at the finest grain, so the grouping sets expand only those
    aggregates. A group without a positive market cap has zero ``tickers``.
    """
    group_cols = ["trade_date", "venue", "sector"]
    cap = when(col("market_cap") > 0, col("market_cap"))
    pre_aggregated = (
        union_by_name(
            quotes.select(*group_cols, cap.alias("cap")),
            members.select(*group_cols, cap.alias("held")),
        )
        .groupBy(*group_cols)
        .agg(
            count("cap").alias("tickers"),
            F.sum("cap").alias("market_cap"),
            count("held").alias("members"),
            F.sum("held").alias("member_cap"),
        )
    )
    grouping_sets = [["trade_date", *columns] for columns in BREAKDOWNS.values()]
    totals = pre_aggregated.groupingSets(grouping_sets, *group_cols).agg(
        get(lit(list(BREAKDOWNS)), grouping_id().cast("int")).alias("breakdown"),
        *[
            F.sum(name).alias(name)
            for name in ("tickers", "market_cap", "members", "member_cap")
        ],
    )
    index_share = least(try_divide(zeroifnull("member_cap"), "market_cap"), lit(1.0))
    return totals.fillna(ALL, ["venue", "sector"]).withColumn(
        "index_share", index_share
    )


def count_decile_transitions(panel: DataFrame) -> DataFrame:
    """Count size decile transitions between consecutive month ends. Decile 0 means absent."""
    month_ends = build_date_index(
        Calendar.of(panel).month_ends().frame(panel.sparkSession)
    )
    caps = panel.select("date", "ticker", "market_cap").join(
        broadcast(month_ends), "date"
    )
    ranked = rank_within_groups(caps, ["date"], market_cap_order())
    decile = quantile_bucket(col("rank"), col("group_size"), 10)
    from_deciles = ranked.filter(col("next_day").isNotNull()).select(
        col("next_day").alias("date"), "ticker", decile.alias("from_decile")
    )
    to_deciles = ranked.filter(col("previous_day").isNotNull()).select(
        "date", "ticker", decile.alias("to_decile")
    )
    return (
        union_by_name(from_deciles, to_deciles)
        .groupBy("date", "ticker")
        .agg(
            *[
                zeroifnull(F.max(name)).alias(name)
                for name in ("from_decile", "to_decile")
            ]
        )
        .groupBy("date", "from_decile", "to_decile")
        .agg(count("*").alias("tickers"))
    )


def compute_momentum_quintiles(returns: DataFrame, formation_months: int) -> DataFrame:
    """Compute mean monthly growth per quintile, ranking stocks by formation-period growth.

    Quintile 1 holds the past winners. A stock needs returns in every formation month, and
    is treated as flat if it has none in the holding month.
    """
    by_ticker_month = returns.groupBy(
        "ticker", truncate_to_month(col("trade_date")).alias("month")
    )
    growth = product(1 + col("total_return")).alias("growth")
    monthly = materialize(by_ticker_month.agg(growth), "months")

    ticker_window = Window.partitionBy("ticker").orderBy("month")
    lag_months = formation_months - 1
    next_month = add_months("month", 1)
    has_next_month = lead("month").over(ticker_window) == next_month
    scored = monthly.select(
        "ticker",
        next_month.alias("held_in"),
        (
            lag("month", lag_months).over(ticker_window)
            == add_months("month", -lag_months)
        ).alias("is_formed"),
        F.round(
            product("growth").over(ticker_window.rowsBetween(-lag_months, 0)), 8
        ).alias("score"),
        when(has_next_month, lead("growth").over(ticker_window))
        .otherwise(1.0)
        .alias("outcome"),
    )
    traded_months = broadcast(monthly.select(col("month").alias("held_in")).distinct())
    eligible = scored.filter("is_formed").join(traded_months, "held_in", "left_semi")
    quintile = quantile_bucket(col("rank"), col("group_size"), 5)
    return (
        rank_within_groups(eligible, ["held_in"], [desc("score"), asc("ticker")])
        .groupBy(col("held_in").alias("month"), quintile.alias("quintile"))
        .agg(count("*").alias("tickers"), avg("outcome").alias("growth"))
    )
