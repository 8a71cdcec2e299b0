"""Reports for a single index, built from its levels (``date``, ``value``) and ranked members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    unix_date,
)

from equipoise.functions.dates import explode_periods
from equipoise.functions.numbers import percent_change
from equipoise.operators.common.days import date_ordered_window
from equipoise.operators.common.frames import union_by_name


def compute_level_returns(levels: DataFrame) -> DataFrame:
    """Add the unrounded percent return (``move``) and ``first_value``, dropping the first level.

    Each return is relative to the previous stored level, even across gaps and restarts.
    """
    date_window = date_ordered_window()
    return (
        levels.select(
            "date",
            "value",
            lag("value").over(date_window).alias("previous_value"),
            first("value").over(date_window).alias("first_value"),
        )
        .filter(col("previous_value").isNotNull())
        .withColumn("move", percent_change(col("value"), col("previous_value")))
    )


def performance(levels: DataFrame, from_first_level: bool = False) -> DataFrame:
    """Return index levels with daily and cumulative percent returns, ordered by date.

    The published report measures the cumulative return from its own first row, which is the
    second level. Set ``from_first_level`` to use the first level, as :func:`summary` does.
    """
    base_value = (
        col("first_value")
        if from_first_level
        else first("value").over(date_ordered_window())
    )
    report = compute_level_returns(levels).select(
        "date",
        "value",
        F.round("move", 4).alias("daily_pct_return"),
        F.round(percent_change(col("value"), base_value), 4).alias(
            "cumulative_pct_return"
        ),
    )
    return report.orderBy("date")


def summary(levels: DataFrame) -> DataFrame:
    """Return one row with the latest level, the best and worst days and the total return.

    Ties are broken by earliest date, and the undefined return after a zero level ranks as the
    worst. The result is empty if there are fewer than two levels.
    """
    date_tiebreaker = -unix_date("date")
    extremes = compute_level_returns(levels).agg(
        F.max(struct("date", "value", "first_value")).alias("latest"),
        F.max(struct("move", date_tiebreaker.alias("earliness"), "date")).alias("best"),
        F.min(struct("move", "date")).alias("worst"),
    )
    total_return = percent_change(col("latest.value"), col("latest.first_value"))
    return extremes.filter(col("latest").isNotNull()).select(
        col("latest.date").alias("latest_date"),
        F.round("latest.value", 2).alias("latest_value"),
        col("best.date").alias("best_day"),
        F.round("best.move", 2).alias("best_day_return"),
        col("worst.date").alias("worst_day"),
        F.round("worst.move", 2).alias("worst_day_return"),
        F.round(total_return, 2).alias("aggregate_return"),
    )


def composition(members: DataFrame) -> DataFrame:
    """Return each date's members as a comma-separated list, largest market cap first."""
    ranked_tickers = sort_array(collect_list(struct("rank", "ticker")))["ticker"]
    report = members.groupBy("date").agg(
        array_join(ranked_tickers, ",").alias("index_tickers")
    )
    return report.orderBy("date")


def compute_member_changes(members: DataFrame) -> DataFrame:
    """Return sorted arrays of the tickers ``added``, ``removed`` and ``retained`` on each date.

    Each date is compared with the previous date that has members, and the first with an empty set.
    """
    member_sets = members.groupBy("date").agg(
        sort_array(collect_set("ticker")).alias("now")
    )
    previous_members = coalesce(lag("now").over(date_ordered_window()), array())
    return member_sets.withColumn("before", previous_members).select(
        "date",
        array_except("now", "before").alias("added"),
        array_except("before", "now").alias("removed"),
        array_intersect("now", "before").alias("retained"),
    )


def composition_change(members: DataFrame) -> DataFrame:
    """Format :func:`compute_member_changes` as space-separated lists, ordered by date."""
    change_cols = [
        array_join(c, " ").alias(f"tickers_{c}")
        for c in ("added", "removed", "retained")
    ]
    return compute_member_changes(members).select("date", *change_cols).orderBy("date")


def compute_period_stats(levels: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the return, level range and addition count per week, month, quarter and year."""
    base_value = coalesce(lag("value").over(date_ordered_window()), "value")
    daily_stats = union_by_name(
        levels.select(
            "date", "value", base_value.alias("base"), col("date").alias("level_date")
        ),
        compute_member_changes(members).select(
            "date", size("added").alias("additions")
        ),
    )
    last_value = max_by("value", "level_date")
    return (
        daily_stats.select(
            "*", explode_periods(col("date"), ("week", "month", "quarter", "year"))
        )
        .groupBy("period", "period_start")
        .agg(
            last_value.alias("last_value"),
            F.max("value").alias("high_value"),
            F.min("value").alias("low_value"),
            percent_change(last_value, min_by("base", "level_date")).alias(
                "pct_return"
            ),
            coalesce(F.sum("additions"), lit(0)).alias("additions"),
        )
        .filter(col("last_value").isNotNull())
    )


def compute_drawdowns(levels: DataFrame) -> DataFrame:
    """Return each drawdown with its peak, trough and recovery dates and its percent depth."""
    date_window = date_ordered_window()
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdowns = (
        levels.withColumn("peak", F.max(struct("value", "date")).over(running_window))
        .withColumn("next_date", lead("date").over(date_window))
        .filter(col("value") < col("peak.value"))
        .groupBy("peak")
        .agg(
            F.min(struct("value", "date")).alias("trough"),
            max_by("next_date", "date").alias("recovery_date"),
        )
    )
    return drawdowns.select(
        col("peak.date").alias("peak_date"),
        col("trough.date").alias("trough_date"),
        "recovery_date",
        percent_change(col("trough.value"), col("peak.value")).alias("depth_pct"),
    )
