"""Training examples for predicting at ingestion whether a close will later be corrected."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    hour,
    least,
    lit,
    log,
    max_by,
    min_by,
    try_divide,
    when,
)

from equipoise.functions.numbers import is_positive
from equipoise.operators.common.skew import repartition_by_size
from equipoise.operators.market.bars import BAR_KEY, PRICE_COLUMNS

FEATURES = ("beyond_range", "from_open", "from_previous", "is_intraday")

# The first fetched close is labelled wrong if its ratio to the final close is outside this range.
ACCEPTED_RATIO = (0.9, 1.1)
CLOSING_HOUR = 16

# Clip log distances so that outliers, such as a misplaced decimal point, do not dominate the fit.
_MAX_DISTANCE = 0.25


def build_first_fetch_examples(bars: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Return the ``is_wrong`` label and point-in-time features for the first fetch of each bar.

    ``estimated_rows`` is the approximate number of bars and determines the partition count.
    """
    first_fetches = (
        repartition_by_size(bars, estimated_rows, *BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            *[
                min_by(name, "fetched_at").alias(name)
                for name in (*PRICE_COLUMNS, "fetched_at")
            ],
            max_by("close", "fetched_at").alias("final_close"),
        )
    )
    close = col("close")
    fetched_at = col("fetched_at")
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy(fetched_at, "trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_close_date = when(is_positive(close), col("trade_date"))
    previous_close = max_by(close, valid_close_date).over(preceding_window)
    high = greatest("high", "low")
    low = least("high", "low")
    nearest_in_range = when(close > high, high).when(close < low, low)
    is_intraday = (fetched_at.cast("date") == col("trade_date")) & (
        hour(fetched_at) < CLOSING_HOUR
    )
    return (
        repartition_by_size(first_fetches, estimated_rows, "ticker")
        .withColumn("previous_close", previous_close)
        .filter(is_positive(close) & is_positive(col("final_close")))
        .select(
            *BAR_KEY,
            (~try_divide(close, "final_close").between(*ACCEPTED_RATIO)).alias(
                "is_wrong"
            ),
            _log_distance(close, nearest_in_range).alias("beyond_range"),
            _log_distance(close, col("open")).alias("from_open"),
            _log_distance(close, col("previous_close")).alias("from_previous"),
            is_intraday.alias("is_intraday"),
        )
    )


def _log_distance(close: Column, price: Column) -> Column:
    """Return the clipped absolute log ratio of the two prices, or zero if ``price`` is invalid."""
    distance = least(F.abs(log(close) - log(price)), lit(_MAX_DISTANCE))
    return when(is_positive(price), distance).otherwise(0.0)
