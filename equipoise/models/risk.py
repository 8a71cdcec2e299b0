"""A fundamental risk model with a market factor, one factor per sector and a size factor.

A daily cross-sectional regression fits stock returns on sector and the previous day's standardised
log market cap, with sector returns constrained to sum to zero across stocks. With one slope and
per-sector intercepts, least squares has a closed form in per-sector moments, so the whole fit is a
single aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    inline,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from equipoise.functions.numbers import TRADING_DAYS_PER_YEAR
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.market.actions import compute_total_returns, with_split_factor

FACTOR_KEY = ["kind", "factor"]


def compute_returns_with_log_cap(
    closes: DataFrame, actions: DataFrame, shares: DataFrame
) -> DataFrame:
    """Compute each total return as ``move``, with the ``log_cap`` at the previous close.

    ``shares`` must have at most one share count per ticker, positive and split-adjusted to today.
    ``log_cap`` is null for tickers without a share count.
    """
    split_adjustment = col("split_factor") * col("factor")
    market_cap = col("previous_close") / split_adjustment * col("shares_outstanding")
    total_return = col("total_return").alias("move")
    return (
        with_split_factor(compute_total_returns(closes, actions), actions)
        .join(shares, "ticker", "left")
        .select("ticker", "trade_date", total_return, log(market_cap).alias("log_cap"))
    )


def impute_missing_log_caps(observations: DataFrame) -> DataFrame:
    """Fill null ``log_cap`` values with the daily mean, giving a size exposure of zero."""
    daily_means = observations.groupBy("trade_date").agg(avg("log_cap").alias("usual"))
    joined = observations.join(broadcast(daily_means), "trade_date")
    return joined.withColumn("log_cap", coalesce("log_cap", "usual", lit(0.0))).drop(
        "usual"
    )


def fit_daily_regressions(observations: DataFrame) -> DataFrame:
    """Return the means per date and sector, with the date's slope, market return and size scale."""
    sector_moments = observations.groupBy("trade_date", "sector").agg(
        count("*").alias("stocks"),
        avg("move").alias("sector_move"),
        avg("log_cap").alias("sector_log_cap"),
        covar_pop("move", "log_cap").alias("covariance"),
        var_pop("log_cap").alias("variance"),
    )

    def daily_mean(value: Column) -> Column:
        date_window = Window.partitionBy("trade_date")
        return F.sum(value * col("stocks")).over(date_window) / F.sum("stocks").over(
            date_window
        )

    within_var = daily_mean(col("variance"))
    between_var = daily_mean((col("sector_log_cap") - col("mean_log_cap")) ** 2)
    slope = when(
        within_var > 1e-12, daily_mean(col("covariance")) / within_var
    ).otherwise(0.0)
    return sector_moments.withColumns(
        {
            "slope": slope,
            "market_move": daily_mean(col("sector_move")),
            "mean_log_cap": daily_mean(col("sector_log_cap")),
        }
    ).withColumn("size_scale", sqrt(within_var + between_var))


def factor_returns(regressions: DataFrame) -> DataFrame:
    """Compute the ``factor_return`` for each date and factor."""
    size_tilt = col("slope") * (col("sector_log_cap") - col("mean_log_cap"))
    returns = _explode_factors(
        "factor_return",
        market=col("market_move"),
        sector=col("sector_move") - col("market_move") - size_tilt,
        size=col("slope") * col("size_scale"),
    )
    return regressions.select("trade_date", returns).dropDuplicates(
        ["trade_date", *FACTOR_KEY]
    )


def stock_risks(observations: DataFrame, regressions: DataFrame) -> DataFrame:
    """Compute each stock's latest ``size`` exposure and annualised ``specific_variance``."""
    size_tilt = col("slope") * (col("log_cap") - col("sector_log_cap"))
    residual = col("move") - col("sector_move") - size_tilt
    size = try_divide(col("log_cap") - col("mean_log_cap"), "size_scale")
    return (
        observations.join(regressions, ["trade_date", "sector"])
        .groupBy("ticker")
        .agg(
            max_by(size, "trade_date").alias("size"),
            (TRADING_DAYS_PER_YEAR * avg(residual**2)).alias("specific_variance"),
        )
    )


def decompose_risk(
    holdings: DataFrame, stock_risks: DataFrame, factor_returns: DataFrame
) -> DataFrame:
    """Decompose the forecast annual variance of equal-weighted ``holdings``.

    ``holdings`` must have a ``sector`` column. A factor's ``variance`` is the covariance between
    its contribution to the portfolio return and the sum of all factor contributions. ``variance``
    therefore sums to the total, and ``volatility_contribution`` sums to the forecast volatility.
    Holdings without history are assigned the mean specific variance of the other holdings.
    """
    weight = 1 / holdings.agg(count("*")).scalar()
    positions = holdings.join(stock_risks, "ticker", "left").withColumn(
        "weight", weight
    )
    loadings = _explode_factors("loading", lit(1.0), lit(1.0), zeroifnull("size"))
    exposures = (
        positions.select("weight", loadings)
        .groupBy(*FACTOR_KEY)
        .agg(F.sum(col("weight") * col("loading")).alias("exposure"))
    )
    specific = positions.groupBy(
        lit("specific").alias("kind"), lit("Stocks").alias("factor")
    )
    contributions = union_by_name(
        _compute_factor_variances(exposures, factor_returns),
        specific.agg((avg("specific_variance") / count("*")).alias("variance")),
    ).fillna(0.0, ["variance"])
    total_variance = F.sum("variance").over(Window.partitionBy())
    return contributions.select(
        *FACTOR_KEY,
        "exposure",
        "variance",
        try_divide("variance", total_variance).alias("variance_share"),
        try_divide("variance", sqrt(total_variance)).alias("volatility_contribution"),
    )


def _compute_factor_variances(
    exposures: DataFrame, factor_returns: DataFrame
) -> DataFrame:
    """Compute each factor's annualised variance contribution.

    Uses uncentred second moments, as is usual for daily returns. Missing sector returns count as 0.
    """
    num_days = factor_returns.agg(count_distinct("trade_date")).scalar()
    contribution = col("exposure") * col("factor_return")
    daily_total = F.sum(contribution).over(Window.partitionBy("trade_date"))
    return (
        exposures.join(factor_returns, FACTOR_KEY, "left")
        .withColumn("product", contribution * daily_total)
        .groupBy(*FACTOR_KEY, "exposure")
        .agg(F.sum("product").alias("products"))
        .withColumn(
            "variance", TRADING_DAYS_PER_YEAR * try_divide("products", num_days)
        )
    )


def _explode_factors(
    value_col: str, market: Column, sector: Column, size: Column
) -> Column:
    """Return a generator column that explodes each row into market, ``sector`` and size rows."""
    factors = (
        ("market", lit("Market"), market),
        ("sector", col("sector"), sector),
        ("size", lit("Size"), size),
    )
    rows = [
        struct(lit(k).alias("kind"), f.alias("factor"), v.alias(value_col))
        for k, f, v in factors
    ]
    return inline(array(*rows))
