"""Approximate market statistics using fixed-size, mergeable sketches to avoid shuffling raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from equipoise.functions.dates import explode_periods

# Sketches keep up to 2 ** 14 hashes, for a standard error of 0.8 percent.
_LOG_SKETCH_SIZE = 14


def estimate_cap_quantiles(
    quotes: DataFrame, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate daily market cap percentiles with a relative rank error of at most ``rank_error``.

    A trading day without usable quotes keeps one row, with zero ``tickers``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    cap_quantiles = percentile_approx(
        "market_cap", fractions, math.ceil(1 / rank_error)
    )
    return (
        quotes.groupBy("trade_date")
        .agg(count("market_cap").alias("tickers"), cap_quantiles.alias("market_cap"))
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "trade_date", "tickers", inline_outer(arrays_zip("percent", "market_cap"))
        )
    )


def build_daily_ticker_sketches(bars: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the tickers with positive volume on each ``trade_date``.

    A theta sketch depends only on the set of values, not on row order or duplicates.
    """
    active_by_date = bars.filter(col("volume") > 0).groupBy("trade_date")
    return active_by_date.agg(
        theta_sketch_agg(xxhash64("ticker"), _LOG_SKETCH_SIZE).alias("sketch")
    )


def estimate_active_tickers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``tickers`` per day, month and year from the daily sketches."""
    daily = daily_sketches.select(
        lit("day").alias("period"), col("trade_date").alias("period_start"), "sketch"
    )
    rollups = (
        daily_sketches.select(
            explode_periods(col("trade_date"), ("month", "year")), "sketch"
        )
        .groupBy("period", "period_start")
        .agg(theta_union_agg("sketch", _LOG_SKETCH_SIZE).alias("sketch"))
    )
    ticker_count = F.round(theta_sketch_estimate("sketch")).cast("long")
    return daily.unionByName(rollups).select(
        "period", "period_start", ticker_count.alias("tickers")
    )


def find_heavy_hitters(ticks: DataFrame, min_share: float) -> DataFrame:
    """Return every ticker with at least ``min_share`` of a day's rows, and none below half that.

    The frequent-items sketch has an error of at most 3.5 / ``max_tracked`` of the rows, here
    under an eighth of ``min_share``, so a threshold midway between the two bounds is safe.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(30 / min_share)
    top_tickers = call_function("approx_top_k", "ticker", lit(top_k), lit(max_tracked))
    return (
        ticks.groupBy(col("traded_at").cast("date").alias("trade_date"))
        .agg(top_tickers.alias("leaders"), count("*").alias("day_rows"))
        .select(
            "trade_date",
            inline("leaders").alias("ticker", "estimated_rows"),
            "day_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("day_rows"))
    )
