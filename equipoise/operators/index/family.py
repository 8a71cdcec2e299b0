"""Batch computation of user-defined indices, each based on one ticker list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from equipoise.functions.numbers import is_positive
from equipoise.operators.common.ranking import top_n_per_group
from equipoise.operators.common.skew import ROWS_PER_TASK, find_hot_keys, salted_join
from equipoise.operators.index.carry import carry_forward, resolve_trading_days
from equipoise.operators.index.levels import chain_levels, compute_daily_growth
from equipoise.operators.index.members import market_cap_order, with_price_ratios
from equipoise.operators.index.panel import filter_valid_quotes
from equipoise.operators.market.bars import with_previous_quote
from equipoise.scope import IndexRules, Scope
from equipoise.sources.scratch import materialize

# These thresholds are low because of join fan-out: each list entry joins to a ticker's full
# history, and each spec to a list's full history.
_LISTS_PER_TASK = 5_000
_SPECS_PER_TASK = 100


def validate_specs(specs: DataFrame, defaults: IndexRules) -> DataFrame:
    """Apply defaults and flag each invalid spec with a ``problem``."""
    problem = (
        when(col("url").isNull(), "no_url")
        .when(col("top_n") < 1, "top_n_below_1")
        .when(~is_positive(col("base_value")), "bad_base_value")
    )
    return specs.withColumns(
        {
            "top_n": coalesce("top_n", lit(defaults.top_n)),
            "base_value": coalesce("base_value", lit(defaults.base_value)),
        }
    ).withColumn("problem", problem)


def select_family_members(
    specs: DataFrame,
    lists: DataFrame,
    quotes: DataFrame,
    scope: Scope,
    tickers_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return ``index_id``, ``date``, ``ticker``, ``rank`` and ``ratio`` for the valid ``specs``.

    Each list is ranked once per trading day, however many indices use it, and only up to their
    largest ``top_n``. Lists with more than ``tickers_per_task`` tickers are ranked across tasks.
    """
    quotes = materialize(
        with_previous_quote(quotes).drop("shares_outstanding"), "quotes"
    )
    valid_specs = specs.filter(col("problem").isNull())
    rank_limits = valid_specs.groupBy("url").agg(F.max("top_n").alias("depth"))
    list_entries = lists.select("url", "ticker").join(rank_limits, "url")
    top_quotes = _rank_quotes_per_list(
        list_entries, filter_valid_quotes(quotes), tickers_per_task
    ).filter("rank <= depth")
    candidates = salted_join(
        valid_specs, top_quotes, ["url"], "index_id", rows_per_task=_SPECS_PER_TASK
    )
    has_started = col("start_date").isNull() | (col("date") >= col("start_date"))
    return (
        with_price_ratios(
            carry_forward(candidates, resolve_trading_days(quotes, scope))
        )
        .filter((col("rank") <= col("top_n")) & has_started)
        .select("index_id", "date", "ticker", "rank", "ratio")
    )


def compute_family_levels(members: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the daily ``value`` and ``members`` count of each index from its own base value."""
    base_values = specs.select("index_id", "base_value")
    daily_growth = compute_daily_growth(members, ["index_id"]).join(
        base_values, "index_id"
    )
    return chain_levels(daily_growth, col("base_value"), ["index_id"])


def find_specs_without_levels(
    specs: DataFrame, lists: DataFrame, levels: DataFrame
) -> DataFrame:
    """Return the specs that produced no levels, with the reason in ``problem``."""
    known_urls = lists.select("url", lit(True).alias("is_known")).distinct()
    fallback_problem = when(col("is_known"), "no_priced_stock").otherwise("unknown_url")
    return (
        specs.join(levels.select("index_id").distinct(), "index_id", "left_anti")
        .join(known_urls, "url", "left")
        .select(
            "index_id",
            "index_name",
            "url",
            coalesce("problem", fallback_problem).alias("problem"),
        )
    )


def _rank_quotes_per_list(
    list_entries: DataFrame, quotes: DataFrame, tickers_per_task: int
) -> DataFrame:
    """Rank quotes by market cap per list and trading day, keeping at least the top ``depth``."""
    partition_cols = ["url", "trade_date"]
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*market_cap_order())
    )
    list_quotes = salted_join(
        list_entries, quotes, ["ticker"], "url", rows_per_task=_LISTS_PER_TASK
    )
    hot_keys = find_hot_keys(list_entries, ["url"], tickers_per_task)
    if hot_keys is None:
        return list_quotes.withColumn("rank", rank)

    max_depth = list_entries.join(hot_keys, "url").agg(F.max("depth")).first()[0]
    regular_quotes, hot_quotes = (
        list_quotes.join(hot_keys, "url", how) for how in ("left_anti", "left_semi")
    )
    top_hot_quotes = top_n_per_group(
        hot_quotes, partition_cols, market_cap_order(), max_depth
    )
    return regular_quotes.withColumn("rank", rank).unionByName(top_hot_quotes)
