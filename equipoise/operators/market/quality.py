"""Data quality checks on bars: invalid values, revisions, gaps, stale quotes and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    max_by,
    median,
    min_by,
    split,
    trim,
    try_divide,
    upper,
    when,
)

from equipoise.functions.numbers import finite_or_null, is_finite, is_positive
from equipoise.operators.common.days import build_date_index
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.common.sequences import with_rank_and_lag
from equipoise.operators.market.actions import (
    extract_splits_and_dividends,
    with_actions_between,
)
from equipoise.operators.market.bars import (
    BAR_KEY,
    PRICE_COLUMNS,
    filter_finite_closes,
    replace_nan_with_null,
)
from equipoise.operators.market.universe import normalize_ticker


def with_violations(bars: DataFrame) -> DataFrame:
    """Add ``faults``, the comma-separated names of all rules a bar violates; empty if it is valid.

    A null, NaN or infinite price is treated as missing and does not violate any comparison rule.
    """
    open_, high, low, close = (finite_or_null(col(price)) for price in PRICE_COLUMNS)
    rules = {
        "no_close": close.isNull(),
        "no_range": open_.isNull() | high.isNull() | low.isNull(),
        "not_positive": least(open_, high, low, close) <= 0,
        "high_below_low": high < low,
        "close_outside": (close > high) | (close < low),
        "bad_volume": col("volume").isNull() | (col("volume") < 0),
    }
    violations = [when(condition, name) for name, condition in rules.items()]
    return bars.withColumn("faults", concat_ws(",", *violations))


def count_violations(invalid_bars: DataFrame) -> DataFrame:
    """Count the ``bars`` with each ``fault``."""
    violations = invalid_bars.select(explode(split("faults", ",")).alias("fault"))
    return violations.groupBy("fault").agg(count("*").alias("bars"))


def find_revised_bars(bars: DataFrame) -> DataFrame:
    """Return bars that arrived at least a day late or were refetched, with their close changes."""
    versions = (
        replace_nan_with_null(bars).select(*BAR_KEY, "fetched_at", "close").distinct()
    )
    close_changed = isnotnull("previous") & ~equal_null("previous.close", "close")
    return (
        with_rank_and_lag(versions, BAR_KEY, [asc("fetched_at")], ["close"])
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("versions"),
            datediff(F.min("fetched_at").cast("date"), "trade_date").alias("days_late"),
            min_by("close", "fetched_at").alias("first_close"),
            max_by("close", "fetched_at").alias("last_close"),
            F.max("fetched_at").alias("last_fetched_at"),
            count_if(close_changed).alias("close_changes"),
        )
        .filter((col("versions") > 1) | (col("days_late") > 0))
    )


def find_gaps(closes: DataFrame, market_days: DataFrame) -> DataFrame:
    """Find runs of ``market_days`` that are missing between two consecutive closes of a ticker.

    ``last_close`` is the close immediately before the gap.
    """
    date_index = broadcast(build_date_index(market_days, "trade_date"))
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    missing_days = col("day_number") - lag("day_number").over(ticker_window) - 1
    return (
        filter_finite_closes(closes)
        .join(date_index, "trade_date")
        .select(
            "ticker",
            lag("next_day").over(ticker_window).alias("gap_start"),
            col("previous_day").alias("gap_end"),
            missing_days.cast("long").alias("missing_days"),
            lag("close").over(ticker_window).alias("last_close"),
        )
        .filter(col("missing_days") > 0)
    )


def find_stale_quotes(closes: DataFrame, min_bars: int) -> DataFrame:
    """Find runs of at least ``min_bars`` equal closes. Days without a close do not break a run."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    return (
        filter_finite_closes(closes)
        .withColumn("has_moved", col("close") != lag("close").over(ticker_window))
        .withColumn("run", count_if("has_moved").over(ticker_window))
        .groupBy("ticker", "run")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("*").alias("bars"),
            F.min("close").alias("close"),
        )
        .filter(col("bars") >= min_bars)
        .drop("run")
    )


def find_nonstandard_tickers(closes: DataFrame, universe: DataFrame) -> DataFrame:
    """Return nonstandard tickers, with the number of days that normalizing each would recover.

    ``closes`` is read twice.
    """
    normalized_ticker = normalize_ticker(upper(trim("ticker")))
    join_key = col("ticker").alias("standard_ticker")
    priced_days = filter_finite_closes(closes).select(
        "trade_date", join_key, lit(True).alias("is_priced")
    )
    is_recoverable = is_finite(col("close")) & isnull("is_priced")
    eligible_tickers = universe.select(join_key, lit(True).alias("is_eligible"))
    return (
        closes.withColumn("standard_ticker", normalized_ticker)
        .filter(col("ticker") != col("standard_ticker"))
        .join(priced_days, ["trade_date", "standard_ticker"], "left")
        .groupBy("ticker", "standard_ticker")
        .agg(
            count("*").alias("days"), count_if(is_recoverable).alias("recoverable_days")
        )
        .join(eligible_tickers, "standard_ticker", "left")
        .fillna(False)
        .select("ticker", "standard_ticker", "days", "recoverable_days", "is_eligible")
    )


def find_return_outliers(
    returns: DataFrame, max_score: float, min_returns: int
) -> DataFrame:
    """Find returns more than ``max_score`` median absolute deviations from the ticker's median."""
    ticker_window = Window.partitionBy("ticker")
    deviation = col("total_return") - median("total_return").over(ticker_window)
    median_abs_deviation = median(F.abs("distance")).over(ticker_window)
    return (
        returns.withColumns(
            {"distance": deviation, "returns": count("*").over(ticker_window)}
        )
        .withColumn("score", try_divide("distance", median_abs_deviation))
        .filter((col("returns") >= min_returns) & (F.abs("score") > max_score))
        .select("ticker", "trade_date", "total_return", "score")
    )


def reconcile_splits(
    notices: DataFrame,
    returns: DataFrame,
    shares: DataFrame,
    min_ratio: float,
    tolerance: float,
) -> DataFrame:
    """Return all announced splits and any detected unreported splits, each with a ``status``.

    ``shares`` has one count per ticker and lookup ``date``. If several splits fall between the
    same two closes or lookups, the expected ratio is the product of their factors.
    """
    price_changes = returns.select(
        "ticker",
        col("previous_date").alias("after"),
        col("trade_date").alias("through"),
        try_divide("split_factor", 1 + col("total_return")).alias("price_ratio"),
        col("split_factor").alias("price_expected"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    share_count = col("shares_outstanding")
    share_changes = shares.select(
        "ticker",
        lag("date").over(ticker_window).alias("after"),
        col("date").alias("through"),
        try_divide(share_count, lag(share_count).over(ticker_window)).alias(
            "share_ratio"
        ),
    )
    share_changes = with_actions_between(
        share_changes, extract_splits_and_dividends(notices), "after", "through"
    )
    share_changes = share_changes.withColumnRenamed("split_factor", "share_expected")

    def is_within_tolerance(observed: str, expected: str) -> Column:
        return F.abs(try_divide(observed, expected) - 1) <= tolerance

    def confirms_split(metric: str) -> Column:
        """Check that the ratio matches, and fits no worse with this split; null if unobserved."""
        observed = f"{metric}_ratio"
        expected = f"{metric}_expected"
        log_error = log(try_divide(observed, expected))
        return is_within_tolerance(observed, expected) & (
            F.abs(log_error) <= F.abs(log_error + log("split_factor"))
        )

    confirmed_by_price = confirms_split("price")
    confirmed_by_shares = confirms_split("share")
    status = (
        when(isnull("ex_date") | isnull("split_factor"), "void")
        .when(confirmed_by_price & confirmed_by_shares, "confirmed")
        .when(~confirmed_by_price | ~confirmed_by_shares, "contradicted")
        .otherwise("unverified")
    )
    latest_amount = max_by("amount", "action_id")
    announced = notices.filter(col("kind") == "split").groupBy("ticker", "ex_date")
    announced = announced.agg(
        when(is_positive(latest_amount), latest_amount).alias("split_factor")
    )
    is_large_move = ~col("price_ratio").between(1 / min_ratio, min_ratio)
    unexplained_moves = price_changes.filter(
        (col("price_expected") == 1) & is_large_move
    ).select(
        "ticker",
        col("through").alias("ex_date"),
        "price_ratio",
        lit("unreported").alias("status"),
    )
    return union_by_name(
        _join_containing_interval(
            _join_containing_interval(announced, price_changes), share_changes
        ).withColumn("status", status),
        _join_containing_interval(unexplained_moves, share_changes).filter(
            is_within_tolerance("price_ratio", "share_ratio")
        ),
    ).select(
        "ticker", "ex_date", "split_factor", "price_ratio", "share_ratio", "status"
    )


def _join_containing_interval(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Left join each event to its ticker's ``(after, through]`` interval containing ``ex_date``."""
    ex_date = col("ex_date")
    join_condition = (
        (col("ticker") == col("own"))
        & (ex_date > col("after"))
        & (ex_date <= col("through"))
    )
    joined = events.join(
        intervals.withColumnRenamed("ticker", "own"), join_condition, "left"
    )
    return joined.drop("own", "after", "through")


def reconcile_closes_with_trades(
    last_trades: DataFrame, closes: DataFrame, tolerance: float
) -> DataFrame:
    """Compare each day's ``last_price`` with its ``close``, adding ``deviation`` and ``status``."""
    deviation = try_divide("close", "last_price") - 1
    status = (
        when(isnull("close"), "no_close")
        .when(F.abs(deviation) > tolerance, "differs")
        .otherwise("agrees")
    )
    joined = last_trades.join(closes, BAR_KEY, "left")
    return joined.withColumns({"deviation": deviation, "status": status})
