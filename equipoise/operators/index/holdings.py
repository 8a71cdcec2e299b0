"""Index membership, holding periods and weights."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_union,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from equipoise.functions.arrays import scan
from equipoise.functions.dates import truncate_to_month
from equipoise.operators.common.days import build_date_index


def select_buffered_members(candidates: DataFrame, top_n: int) -> DataFrame:
    """Retain members while they remain in the ranked ``candidates``, and fill vacancies by rank.

    Each date depends on the previous one, but only through its candidates, which number slightly
    more than ``top_n``. Candidates are selected in parallel, leaving one small array per date to
    fold in order.
    """

    def build_state(date: Column, ranking: Column, retained: Column) -> Column:
        members = F.slice(array_union(retained, ranking), 1, top_n)
        fields = {
            "date": date,
            "ranking": ranking,
            "stayers": retained,
            "members": members,
        }
        return struct(*[field.alias(name) for name, field in fields.items()])

    def rebalance(previous: Column, current: Column) -> Column:
        retained = array_intersect(current["ranking"], previous["members"])
        return build_state(current["date"], current["ranking"], retained)

    empty_array = array().cast("array<string>")
    initial_state = build_state(lit(None).cast("date"), empty_array, empty_array)
    tickers_by_rank = sort_array(collect_list(struct("rank", "ticker")))["ticker"]
    ticker = col("ticker")
    return (
        candidates.groupBy("date")
        .agg(tickers_by_rank.alias("ranking"))
        .agg(sort_array(collect_list(struct("date", "ranking"))).alias("days"))
        .filter(size("days") > 0)
        .select(inline(scan(col("days"), initial_state, rebalance)))
        .withColumn("ticker", explode("members"))
        .select(
            "date",
            ticker,
            array_position("ranking", ticker).cast("int").alias("rank"),
            (~array_contains("stayers", ticker)).alias("is_new"),
        )
    )


def compute_capped_weights(members: DataFrame, max_weight: float) -> DataFrame:
    """Compute weights proportional to positive market caps, capped at ``max_weight``.

    If the k largest members are capped, the rest share 1 - k * max_weight. The correct k maximizes
    their weight per unit of market cap, so no iteration is needed. Falls back to equal weights
    when there are too few members to satisfy the limit.
    """
    date_window = Window.partitionBy("date")
    ascending_cap_window = date_window.orderBy(desc("rank"))
    num_members = count("*").over(date_window)
    num_larger = num_members - row_number().over(ascending_cap_window)
    scale = (1 - num_larger * max_weight) / F.sum("market_cap").over(
        ascending_cap_window
    )
    capped_weight = least(
        lit(max_weight), F.max("scale").over(date_window) * col("market_cap")
    )
    weight = when(num_members > math.floor(1 / max_weight), capped_weight).otherwise(
        1 / num_members
    )
    valid_members = members.filter(col("market_cap") > 0).withColumn("scale", scale)
    return valid_members.select("date", "ticker", weight.alias("weight"))


def spells(members: DataFrame) -> DataFrame:
    """Return each stock's contiguous membership periods, ignoring dates when the index is empty."""
    days_as_member = row_number().over(Window.partitionBy("ticker").orderBy("date"))
    return (
        members.join(broadcast(build_date_index(members)), "date")
        .withColumn("days_absent", col("day_number") - days_as_member)
        .groupBy("ticker", "days_absent")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            F.min("rank").alias("best_rank"),
            bool_or(col("next_day").isNull()).alias("is_current"),
        )
        .drop("days_absent")
    )


def compute_monthly_attribution(member_returns: DataFrame, group_col: str) -> DataFrame:
    """Break down each month's summed index returns by ``group_col`` of ``member_returns``."""
    contribution = col("daily_return") / count("*").over(Window.partitionBy("date"))
    return (
        member_returns.withColumn("contribution", contribution)
        .groupBy(truncate_to_month(col("date")).alias("month"), group_col)
        .agg(
            F.sum("contribution").alias("contribution"),
            count("*").alias("member_days"),
            count_distinct("ticker").alias("tickers"),
        )
    )
