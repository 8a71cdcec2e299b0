"""Forecast each stock's monthly volatility from previous months."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    lag,
    log,
    percentile,
    percentile_approx,
    stddev_samp,
)

from equipoise.functions.dates import truncate_to_month
from equipoise.models.supervised import assemble_features

FEATURES = (
    "last_volatility",
    "last_typical_move",
    "usual_volatility",
    "usual_typical_move",
)

# Offset added before the log transform, because a stale price has zero volatility.
_EPSILON = 5e-4


def build_monthly_examples(returns: DataFrame, min_returns: int = 10) -> DataFrame:
    """Build one example per ticker and month with ``actual`` volatility for it and the prior month.

    The features include the median absolute return as well as the standard deviation, because a
    single bad close can greatly inflate the latter.
    """
    monthly_stats = (
        returns.groupBy("ticker", truncate_to_month(col("trade_date")).alias("month"))
        .agg(
            count("*").alias("returns"),
            stddev_samp("total_return").alias("actual"),
            F.median(F.abs("total_return")).alias("typical_move"),
        )
        .filter(col("returns") >= min_returns)
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    log_volatility = _log_transform("actual")
    log_median_abs_return = _log_transform("typical_move")
    examples = monthly_stats.select(
        "ticker",
        "month",
        "actual",
        (lag("month").over(ticker_window) == add_months("month", -1)).alias("follows"),
        lag(log_volatility).over(ticker_window).alias("last_volatility"),
        lag(log_median_abs_return).over(ticker_window).alias("last_typical_move"),
        percentile(log_volatility, 0.5)
        .over(preceding_window)
        .alias("usual_volatility"),
        avg(log_median_abs_return).over(preceding_window).alias("usual_typical_move"),
    )
    return examples.filter("follows").drop("follows")


def fit_and_forecast(examples: DataFrame, holdout_from: date) -> DataFrame:
    """Fit a ridge regression on months before ``holdout_from`` and forecast the remaining months.

    The target is the deviation of log volatility from the stock's historical median. Regularisation
    decreases as the training set grows. With no training data, the predicted deviation is zero.
    """
    deviation = _log_transform("actual") - col("usual_volatility")
    train_df = examples.filter(col("month") < holdout_from).withColumn(
        "label", deviation
    )
    holdout_df = examples.filter(col("month") >= holdout_from)
    log_forecast = col("usual_volatility")
    if num_examples := train_df.count():
        ridge = LinearRegression(regParam=1 / num_examples, solver="normal")
        model = ridge.fit(assemble_features(train_df, FEATURES))
        coefficients = zip(FEATURES, model.coefficients.toArray().tolist())
        log_forecast += sum(
            (col(name) * coef for name, coef in coefficients), model.intercept
        )
    return holdout_df.select(
        "ticker", "month", "actual", exp(log_forecast).alias("forecast")
    )


def evaluate_forecasts(
    forecasts: DataFrame, examples: DataFrame, holdout_from: date
) -> DataFrame:
    """Return one row comparing the forecast's mean absolute error to a training-median baseline."""
    train_df = examples.filter(col("month") < holdout_from)
    median = train_df.agg(percentile_approx("actual", 0.5)).scalar()
    return forecasts.withColumn("baseline", median).agg(
        count("*").alias("examples"),
        avg(F.abs(col("forecast") - col("actual"))).alias("mean_absolute_error"),
        avg(F.abs(col("baseline") - col("actual"))).alias("baseline_error"),
    )


def _log_transform(column: str) -> Column:
    return log(col(column) + _EPSILON)
