"""Corporate actions (splits, dividends and symbol changes) and price history adjustments."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from equipoise.functions.numbers import is_positive
from equipoise.operators.common.components import connected_components
from equipoise.operators.common.skew import salted_join
from equipoise.operators.market.bars import (
    filter_finite_closes,
    get_latest_bars,
    with_previous_quote,
)


def extract_splits_and_dividends(notices: DataFrame) -> DataFrame:
    """Return the ``split`` ratio and cash ``dividend`` per ``ticker`` and ``ex_date``.

    Either is null if there is no such event. An event's latest notice supersedes earlier ones,
    and cancels the event unless its amount is a positive number.
    """
    kind = col("kind")

    def get_latest_amount(action_kind: str) -> Column:
        latest = max_by("amount", when(kind == action_kind, col("action_id")))
        return when(is_positive(latest), latest).alias(action_kind)

    return (
        notices.filter(kind.isin("split", "dividend") & col("ex_date").isNotNull())
        .groupBy("ticker", "ex_date")
        .agg(get_latest_amount("split"), get_latest_amount("dividend"))
        .dropna("all", subset=["split", "dividend"])
    )


def with_actions_between(
    df: DataFrame, actions: DataFrame, after: str, through: str | None = None
) -> DataFrame:
    """Add the cumulative ``split_factor`` and ``dividend`` between two date columns.

    ``after`` is exclusive and ``through`` is inclusive; without ``through``, all later actions
    apply. Both inputs have at most one row per ticker and date, so each ticker's actions fit in a
    small array and the join causes neither skew nor fan-out.
    """

    def is_in_range(action: Column) -> Column:
        is_after_start = action["ex_date"] > col(after)
        return (
            is_after_start & (action["ex_date"] <= col(through))
            if through
            else is_after_start
        )

    def aggregate_actions(
        amount_col: str, identity: float, combine: Callable[[Column, Column], Column]
    ) -> Column:
        def accumulate(acc: Column, action: Column) -> Column:
            return when(
                is_in_range(action), combine(acc, action[amount_col])
            ).otherwise(acc)

        return coalesce(
            aggregate(f"{amount_col}s", lit(identity), accumulate), lit(identity)
        )

    def collect_sorted(amount_col: str) -> Column:
        action = when(isnotnull(amount_col), struct("ex_date", amount_col))
        return sort_array(collect_list(action)).alias(f"{amount_col}s")

    actions_by_ticker = actions.groupBy("ticker").agg(
        collect_sorted("split"), collect_sorted("dividend")
    )
    return df.join(actions_by_ticker, "ticker", "left").select(
        *df.columns,
        aggregate_actions("split", 1.0, operator.mul).alias("split_factor"),
        aggregate_actions("dividend", 0.0, operator.add).alias("dividend"),
    )


def total_return_ratio(previous_close_col: str) -> Column:
    """Return the total return ratio to an earlier close. Requires :func:`with_actions_between`."""
    return try_divide(
        (col("close") + col("dividend")) * col("split_factor"), previous_close_col
    )


def compute_total_returns(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute ``total_return`` since each ticker's previous close, regardless of the date gap."""
    close_pairs = with_previous_quote(closes.select("ticker", "trade_date", "close"))
    close_pairs = close_pairs.filter(col("previous_date").isNotNull())
    return (
        with_actions_between(close_pairs, actions, "previous_date", "trade_date")
        .withColumn("total_return", total_return_ratio("previous_close") - 1)
        .drop("close")
    )


def with_split_factor(
    df: DataFrame, actions: DataFrame, date_col: str = "trade_date"
) -> DataFrame:
    """Add ``factor``, the cumulative ratio of all splits after ``date_col``."""
    with_later_actions = with_actions_between(df, actions, after=date_col)
    return with_later_actions.toDF(*df.columns, "factor", "later_dividends").drop(
        "later_dividends"
    )


def adjust_for_splits(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust closes and volumes for all subsequent splits."""
    return with_split_factor(
        filter_finite_closes(get_latest_bars(bars)), actions
    ).select(
        "ticker",
        "trade_date",
        "factor",
        try_divide("close", "factor").alias("adjusted_close"),
        (col("volume") * col("factor")).alias("adjusted_volume"),
    )


def extract_renames(notices: DataFrame) -> DataFrame:
    """Return the distinct rename notices that map a ``ticker`` to a ``new_ticker``."""
    renames = notices.filter((col("kind") == "rename") & col("new_ticker").isNotNull())
    return renames.select("action_id", "ticker", "new_ticker", "ex_date").distinct()


def build_symbol_lineages(renames: DataFrame) -> DataFrame:
    """Map each symbol in ``renames`` to its ``lineage``, lineage size and current ticker."""
    symbols = connected_components(renames, "ticker", "new_ticker").toDF(
        "ticker", "lineage"
    )
    latest_renames = renames.groupBy(col("new_ticker").alias("ticker")).agg(
        F.max(struct("ex_date", "action_id")).alias("adopted")
    )
    lineage_stats = (
        symbols.join(latest_renames, "ticker", "left")
        .groupBy("lineage")
        .agg(
            count("*").alias("symbols"),
            max_by("ticker", "adopted").alias("current_ticker"),
        )
    )
    enriched_symbols = salted_join(symbols, lineage_stats, ["lineage"], "ticker")
    return enriched_symbols.select("ticker", "lineage", "symbols", "current_ticker")
