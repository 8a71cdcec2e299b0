"""Training examples for predicting index membership at the next month end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    log,
    nanvl,
    tanh,
    when,
)

from equipoise.calendars import Calendar
from equipoise.operators.common.days import date_ordered_window
from equipoise.operators.index.members import top_n_by_market_cap
from equipoise.sources.scratch import materialize

FEATURES = ("headroom", "near_headroom", "is_member")

# Scales for the log market cap gap. One month's return can close a gap of _NEAR; beyond _FAR,
# size adds no predictive information.
_NEAR, _FAR = 0.15, 2.0


def build_month_end_examples(panel: DataFrame, top_n: int) -> DataFrame:
    """Return features and the ``is_member_next`` label per ticker for all month ends but the last.

    The features measure a stock's market cap relative to the smallest index member on that date.
    """
    market_caps = panel.filter(Calendar.of(panel).month_ends().covers("date"))
    members = materialize(top_n_by_market_cap(market_caps, top_n), "members")
    month_ends = (
        members.groupBy("date")
        .agg(F.min("market_cap").alias("cutoff"))
        .withColumn("next_date", lead("date").over(date_ordered_window()))
        .filter(col("next_date").isNotNull())
    )
    membership = members.select("date", "ticker", lit(True))
    cap, cutoff = col("market_cap"), col("cutoff")
    log_gap = when(cap <= 0, -_FAR).otherwise(nanvl(log(cap) - log(cutoff), lit(0.0)))
    log_gap = coalesce(log_gap, lit(_FAR))
    return (
        market_caps.join(broadcast(month_ends), "date")
        .join(
            membership.toDF("date", "ticker", "is_member"), ["date", "ticker"], "left"
        )
        .join(
            membership.toDF("next_date", "ticker", "is_member_next"),
            ["next_date", "ticker"],
            "left",
        )
        .fillna(False)
        .select(
            "date",
            "ticker",
            "is_member_next",
            tanh(log_gap / _FAR).alias("headroom"),
            tanh(log_gap / _NEAR).alias("near_headroom"),
            "is_member",
        )
    )
