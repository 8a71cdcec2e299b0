"""Index levels, chain-linked from the members' daily price ratios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    inline,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from equipoise.calendars import Calendar
from equipoise.functions.arrays import scan
from equipoise.operators.common.days import date_ordered_window
from equipoise.operators.common.frames import union_by_name
from equipoise.scope import Scope


def compute_daily_growth(moves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``members`` count and ``growth`` (mean price ratio) per index and date.

    The unweighted daily mean implicitly rebalances to equal weights, so weights are never stored.
    """
    return moves.groupBy(*keys, "date").agg(
        count("*").alias("members"), avg("ratio").alias("growth")
    )


def compute_growth_with_member_counts(
    members: DataFrame, moves: DataFrame
) -> DataFrame:
    """Like :func:`compute_daily_growth`, but count ``members`` and average ratios from ``moves``."""
    member_flags = members.select("date", lit(True).alias("is_member"))
    grouped = union_by_name(member_flags, moves.select("date", "ratio")).groupBy("date")
    return grouped.agg(
        count("is_member").alias("members"), avg("ratio").alias("growth")
    )


def compute_index_levels(
    daily_growth: DataFrame,
    scope: Scope,
    stored: DataFrame | None = None,
    restart_dates: Calendar | None = None,
) -> DataFrame:
    """Return ``date`` and ``value`` of a single index for the dates in ``scope`` that have a level.

    ``daily_growth`` is chained from the ``stored`` levels, resetting to the base value on
    ``restart_dates``.
    """
    calendar = scope.dates.reaching_back(1).frame(daily_growth.sparkSession)
    daily_growth = calendar.join(broadcast(daily_growth), "date", "left")
    if stored is not None:
        daily_growth = daily_growth.join(broadcast(stored), "date", "left")
    levels = chain_levels(
        daily_growth,
        scope.rules.base_value,
        stored=None if stored is None else col("value"),
        restart=False if restart_dates is None else restart_dates.covers("date"),
    )
    return levels.filter(scope.dates.covers("date")).select("date", "value")


def explain_levels(moves: DataFrame, levels: DataFrame, dates: Calendar) -> DataFrame:
    """Return the inputs to each date's level, with the rule that applied in ``outcome``."""
    daily_stats = moves.groupBy("date").agg(
        count("*").alias("members"),
        count("ratio").alias("moves"),
        avg("ratio").alias("growth"),
    )
    is_consecutive = col("date") == date_add(lag("date").over(date_ordered_window()), 1)
    previous = when(
        is_consecutive, lag(struct("members", "value")).over(date_ordered_window())
    )
    outcome = (
        when(~col("has_prior"), "started")
        .when(isnull("growth"), "no_moves")
        .when(isnull("prior_value"), "resumed")
        .otherwise("chained")
    )
    return (
        dates.frame(moves.sparkSession)
        .join(broadcast(daily_stats), "date", "left")
        .join(broadcast(levels), "date", "left")
        .fillna(0, ["members", "moves"])
        .withColumn("has_prior", zeroifnull(previous["members"]) > 0)
        .withColumn("prior_value", previous["value"])
        .withColumn("outcome", outcome)
    )


def chain_levels(
    daily_growth: DataFrame,
    base_value: float | Column,
    keys: Sequence[str] = (),
    stored: Column | None = None,
    restart: Column | bool = False,
) -> DataFrame:
    """Chain daily ``growth`` into a ``value`` per index and date, omitting dates with no level.

    The first matching rule determines a date's level:

    1. A ``stored`` level is kept unchanged.
    2. If the previous day had no ``members``, or ``restart`` is true, the level is ``base_value``.
    3. If growth is null, there is no level.
    4. Otherwise the level is growth times the previous day's level (or ``base_value`` if that is
       missing), rounded to two decimal places.

    Each day depends on the previous rounded level, so this needs a sequential fold rather than a
    cumulative product. The input has one row per index and date, and indices fold in parallel.
    """

    def build_state(date: Column, members: Column, value: Column) -> Column:
        return struct(
            date.alias("date"), members.alias("members"), value.alias("value")
        )

    def update_state(previous: Column, current: Column) -> Column:
        has_prior = (previous["date"] == date_sub(current["date"], 1)) & (
            previous["members"] > 0
        )
        chained_value = F.round(
            current["growth"] * coalesce(previous["value"], current["base"]), 2
        )
        value = when(has_prior & ~current["restart"], chained_value).otherwise(
            current["base"]
        )
        return build_state(
            current["date"], current["members"], coalesce(current["stored"], value)
        )

    daily_record = struct(
        "date",
        "members",
        "growth",
        lit(base_value).cast("double").alias("base"),
        lit(stored).cast("double").alias("stored"),
        lit(restart).alias("restart"),
    )
    initial_state = lit(None).cast("struct<date: date, members: bigint, value: double>")
    return (
        daily_growth.groupBy(*keys)
        .agg(sort_array(collect_list(daily_record)).alias("days"))
        .filter(size("days") > 0)
        .select(*keys, inline(scan(col("days"), initial_state, update_state)))
        .filter(col("value").isNotNull())
        .select(*keys, "date", "value", "members")
    )
