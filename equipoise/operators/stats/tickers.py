"""Per-ticker risk and return metrics, computed from one ``total_return`` per ticker and day."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    product,
    regr_intercept,
    regr_slope,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from equipoise.functions.arrays import scan
from equipoise.functions.numbers import TRADING_DAYS_PER_YEAR


def summarize_returns(returns: DataFrame) -> DataFrame:
    """Return each ticker's best and worst day, cumulative growth and lowest value-to-peak ratio."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    daily_return = col("total_return")
    return (
        returns.withColumn("wealth", product(1 + daily_return).over(ticker_window))
        .withColumn("peak", greatest(F.max("wealth").over(ticker_window), lit(1.0)))
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("latest_date"),
            F.min(struct(-daily_return, "trade_date"))["trade_date"].alias("best_day"),
            F.max(daily_return).alias("best_return"),
            F.min(struct(daily_return, "trade_date"))["trade_date"].alias("worst_day"),
            F.min(daily_return).alias("worst_return"),
            max_by("wealth", "trade_date").alias("growth"),
            F.min(col("wealth") / col("peak")).alias("drawdown_ratio"),
        )
    )


def compute_trailing_stats(
    returns: DataFrame, window_days: int, min_observations: int
) -> DataFrame:
    """Compute growth and annualised volatility over the trailing ``window_days`` calendar days."""
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(1 - window_days, 0)
    )
    observations = count("*").over(trailing_window)
    volatility = stddev_samp("total_return").over(trailing_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return returns.select(
        "ticker",
        "trade_date",
        observations.alias("observations"),
        product(1 + col("total_return")).over(trailing_window).alias("growth"),
        when(observations >= min_observations, volatility).alias("volatility"),
    )


def compute_ewma_volatility(returns: DataFrame, decay: float) -> DataFrame:
    """Compute annualised EWMA volatility, weighting the previous variance by ``decay``."""

    def make_state(trade_date: Column, variance: Column) -> Column:
        return struct(trade_date.alias("trade_date"), variance.alias("variance"))

    def update_state(previous: Column, current: Column) -> Column:
        ewma_variance = decay * previous["variance"] + (1 - decay) * current["variance"]
        return make_state(
            current["trade_date"], coalesce(ewma_variance, current["variance"])
        )

    daily_return = col("total_return")
    squared_returns = sort_array(
        collect_list(make_state(col("trade_date"), daily_return * daily_return))
    )
    initial_state = make_state(lit(None).cast("date"), lit(None).cast("double"))
    volatility = sqrt(TRADING_DAYS_PER_YEAR * col("variance"))
    return (
        returns.groupBy("ticker")
        .agg(squared_returns.alias("days"))
        .select("ticker", inline(scan(col("days"), initial_state, update_state)))
        .select("ticker", "trade_date", volatility.alias("volatility"))
    )


def compute_betas(
    returns: DataFrame, index_returns: DataFrame, min_observations: int
) -> DataFrame:
    """Regress each ticker's returns on the index's, returning OLS beta, alpha and correlation.

    Constant series are detected by their range, since merged variances may not be exactly zero.
    """
    stock = col("total_return")
    index = col("index_return")
    index_varies = F.min(index) < F.max(index)
    stock_varies = F.min(stock) < F.max(stock)
    stddev_product = stddev_pop(stock) * stddev_pop(index)
    correlation = try_divide(covar_pop(stock, index), stddev_product)
    return (
        returns.join(broadcast(index_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            when(index_varies, regr_slope(stock, index)).alias("beta"),
            when(index_varies, regr_intercept(stock, index)).alias("alpha"),
            when(index_varies & stock_varies, correlation).alias("correlation"),
        )
        .filter(col("observations") >= min_observations)
    )


def compute_excess_returns(returns: DataFrame, index_returns: DataFrame) -> DataFrame:
    """Compute each ticker's ``excess_return`` over the index on days when both have a return."""
    excess_return = (col("total_return") - col("index_return")).alias("excess_return")
    joined = returns.join(broadcast(index_returns), "trade_date")
    return joined.select("ticker", "trade_date", excess_return)


def impute_missing_closes(
    gaps: DataFrame, betas: DataFrame, index_returns: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Impute closes in each gap by compounding the last close with beta-scaled index returns."""
    daily_returns = trading_days.join(index_returns, "trade_date", "left").fillna(
        0.0, ["index_return"]
    )
    gap_window = Window.partitionBy("ticker", "gap_start").orderBy("trade_date")
    growth = product(1 + col("beta") * col("index_return")).over(gap_window)
    return (
        gaps.filter(col("last_close") > 0)
        .join(betas.filter(col("beta").isNotNull()), "ticker")
        .withColumn("trade_date", explode(sequence("gap_start", "gap_end")))
        .join(broadcast(daily_returns), "trade_date")
        .withColumn("estimated_close", col("last_close") * growth)
        .select("ticker", "trade_date", "last_close", "estimated_close")
    )
