"""Jobs that build variants of the published index.

Unless noted otherwise, levels follow the published index's rounding and restart rules.
"""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from equipoise.calendars import DateArgument
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.index import family, holdings, variants
from equipoise.operators.index.carry import on_calendar
from equipoise.operators.index.levels import compute_daily_growth, compute_index_levels
from equipoise.operators.index.members import (
    compute_daily_moves,
    top_n_by_market_cap,
    with_price_ratios,
)
from equipoise.operators.index.panel import with_listing_attributes, get_eligible_stocks
from equipoise.operators.market.bars import with_previous_quote
from equipoise.operators.market.shares import parse_free_float_lookups
from equipoise.plans import pipeline
from equipoise.plans.continuous import ContinuousIndex
from equipoise.plans.market import Market
from equipoise.scope import DEFAULT_SCOPE, Scope
from equipoise.sources.dated_table import RulesMismatchError
from equipoise.sources.outputs import Outputs, run_concurrently
from equipoise.sources.scratch import materialize, short_lived_scratch
from equipoise.sources.store import IndexStore, StoreLayout

log = logging.getLogger(__name__)


def index_family(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute every index in ``index_specs`` in one run, each over its own universe list.

    A spec may set the number of members, the base value and a start date; the scope's rules
    provide the defaults. Results are written to ``family_members`` and ``family_levels``. Specs
    that produce no levels are reported in ``specs_without_levels`` with the reason.

    Returns:
        One row per ``index_id`` and ``date`` with a ``value``, and its number of ``members``.
    """
    market = Market(spark, data_dir, scope)
    outputs = Outputs(spark, out_dir)
    specs = family.validate_specs(market.landed("index_specs"), scope.rules)
    with short_lived_scratch():
        lists = materialize(market.lists, "lists")
        quotes = market.quotes_of(get_eligible_stocks(lists, market.lookups))
        members = family.select_family_members(specs, lists, quotes, scope)
        members = outputs.write("family_members", members)
        levels = outputs.write(
            "family_levels", family.compute_family_levels(members, specs)
        )
        outputs.report(
            "specs_without_levels",
            family.find_specs_without_levels(specs, lists, levels),
        )
    return levels


def sector_indices(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute one index per sector, grouping stocks without a sector under 'Unknown'.

    Returns:
        One row per ``sector`` and ``date`` with a ``value``, and its number of ``members``.
    """
    market = Market(spark, data_dir, scope)
    quotes = with_listing_attributes(market.quotes, market.listings, "sector")
    return variants.compute_index_per_group(quotes, market.bars, "sector", scope)


def index_size_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: tuple[int, ...] = (10, 100, 500, 4000),
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute index levels for each member count in ``sizes`` and for all stocks.

    Returns:
        One row per ``index_size`` (a number or 'all') and ``date`` with a ``value``.
    """
    return variants.compute_index_per_size(
        Market(spark, data_dir, scope).quotes, sizes, scope
    )


def cap_weighted_index(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Weight the same members by previous-day market cap, as a benchmark for equal weighting.

    Returns:
        One row per ``date`` with a ``value``, alongside the published ``equal_value``.
    """
    market = Market(spark, data_dir, scope)
    return _compare_with_published(
        variants.compute_cap_weighted_growth(market.moves), market, "equal_value"
    )


def lookahead_bias(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the index with membership lagged by one day, as a fund would have to hold it.

    The published index includes the same-day gain that made a stock a member. The difference
    between the two series measures this look-ahead bias.

    Returns:
        One row per ``date`` with a ``value``, alongside the ``published_value``.
    """
    market = Market(spark, data_dir, scope)
    return _compare_with_published(
        variants.compute_lagged_member_growth(market.moves), market, "published_value"
    )


def total_return_index(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Reinvest dividends and adjust for splits, which the published index treats as price moves.

    Returns:
        One row per ``date`` with a ``value``, alongside the published ``price_value``.
    """
    market = Market(spark, data_dir, scope)
    moves = variants.with_actions_reinvested(market.moves, market.actions)
    return _compare_with_published(compute_daily_growth(moves), market, "price_value")


def free_float_index(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Select members by free-float market cap instead of total market cap.

    This excludes companies that have a large total market cap but are closely held.

    Returns:
        One row per ``date`` with a ``value``, alongside the ``published_value``.
    """
    market = Market(spark, data_dir, scope, keep_closes=True)
    stocks = get_eligible_stocks(
        market.lists, parse_free_float_lookups(market.landed("share_payloads"))
    )
    moves = compute_daily_moves(market.quotes_of(stocks), market.bars, scope)
    return _compare_with_published(
        compute_daily_growth(moves), market, "published_value"
    )


def point_in_time_index(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the index from the universe lists and share counts known as of each date.

    Using the current lists introduces survivorship bias. Dates before any data was available
    have no stocks.

    Returns:
        One row per ``date`` with a ``value``, and the number of candidate stocks in ``base_rows``.
    """
    market = Market(spark, data_dir, scope)
    quotes = materialize(market.caps_as_then_known, "quotes")
    quote_counts = quotes.groupBy("trade_date").agg(count("*").alias("base_rows"))
    quotes_with_previous = with_previous_quote(market.by_ticker(quotes))
    top_stocks = top_n_by_market_cap(
        quotes_with_previous, scope.rules.top_n, ["trade_date"]
    )
    top_stocks = top_stocks.join(broadcast(quote_counts), "trade_date", "left")
    moves = with_price_ratios(on_calendar(top_stocks, scope, allow_gaps=True))
    daily_counts = broadcast(moves.filter(col("rank") == 1).select("date", "base_rows"))
    levels = compute_index_levels(compute_daily_growth(moves), scope)
    return levels.join(daily_counts, "date", "left").fillna(0, ["base_rows"])


def monthly_rebalanced_index(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Select members and rebalance to equal weights once a month to reduce turnover.

    The level is neither rounded nor restarted.

    Returns:
        One row per ``date`` with prices: the ``rebalance_date`` of its holdings, and the ``value``.
    """
    return variants.compute_monthly_rebalanced_levels(
        Market(spark, data_dir, scope).panel, scope.rules
    )


def buffered_membership(
    spark: SparkSession,
    data_dir: str,
    *,
    buffer: int = 20,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Retain members that stay within ``buffer`` ranks below the cutoff to reduce turnover.

    Returns:
        One row per ``date`` and member ``ticker``, with its ``rank`` and whether it ``is_new``.
    """
    if buffer < 0:
        raise ValueError(f"buffer must not be negative: {buffer}")
    top_n = scope.rules.top_n
    buffered_scope = replace(scope, rules=replace(scope.rules, top_n=top_n + buffer))
    return holdings.select_buffered_members(
        Market(spark, data_dir, buffered_scope).members, top_n
    )


def capped_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: float = 0.05,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute market-cap weights, capped at ``limit`` to satisfy concentration rules.

    Excess weight is redistributed pro rata among the uncapped members.

    Returns:
        One row per ``date`` and member ``ticker`` with a positive market cap, with its ``weight``.
    """
    return holdings.compute_capped_weights(
        Market(spark, data_dir, scope).members, limit
    )


def continuous_index(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Maintain an investable total-return index that never restarts and never skips a date.

    Halts, renames, delistings, share classes and spurious holiday bars are handled as described in
    :mod:`equipoise.operators.index.continuous`. Each run extends ``continuous_members`` and
    ``continuous_levels`` from their last date to the end of the scope, and reports all unused
    closes for those dates in ``closes_set_aside``.

    Returns:
        One row per stored ``date`` in scope: the unrounded ``value``, the ``daily_return``, the
        number of ``members`` held through that session, and the number of ``halted_members``.
    """
    index = ContinuousIndex(Outputs(spark, out_dir))
    index.extend(Market(spark, data_dir, scope))
    return index.levels.read(scope.dates)


def shared_panel_indices(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: tuple[int, ...] = (100, 20),
    store_dir: str | None = None,
    out_dir: str | None = None,
    rehearse_from: DateArgument = date(2024, 6, 30),
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Maintain indices of several ``sizes`` that share one stored panel, the largest table.

    An index such as ``top20`` has its own ``top20_stocks`` and ``top20_values`` tables and
    recorded rules. Its four reports are written to its own folder in ``out_dir``, with cumulative
    returns measured from its first level. Without ``store_dir``, the job does a dry run on a
    scratch store: the last index is loaded through ``rehearse_from``, an update with ten more
    members is rejected, and loading resumes under the original rules.

    Returns:
        One row per ``index_name`` and ``date`` of its performance report, with that report's
        columns and the ``index_tickers`` of its composition report.
    """
    market = Market(spark, data_dir, scope)
    outputs = Outputs(spark, out_dir)
    shared_store = IndexStore(spark, store_dir)
    pipeline.load_index(shared_store, market, up_to="stocks_base")

    def update_index(size: int) -> DataFrame:
        name = f"top{size}"
        layout = StoreLayout(
            members_table=f"{name}_stocks",
            levels_table=f"{name}_values",
            report_dir=outputs.path(name),
            cumulative_base="first",
        )
        store = IndexStore(spark, shared_store.folder, layout=layout)
        index_scope = replace(scope, rules=replace(scope.rules, top_n=size))
        if store_dir is None and size == sizes[-1]:
            pipeline.load_from_panel(
                store, index_scope.over(index_scope.dates.through(rehearse_from))
            )
            try:
                mismatched_scope = replace(
                    index_scope, rules=replace(index_scope.rules, top_n=size + 10)
                )
                pipeline.load_from_panel(store, mismatched_scope)
            except RulesMismatchError as exc:
                log.info("refused, as it should be: %s", exc)
        pipeline.load_from_panel(store, index_scope)
        pipeline.publish_reports(store)
        performance, composition = map(
            store.reports.read, ("index_performance", "index_composition")
        )
        return performance.join(composition, "date", "left").select(
            lit(name).alias("index_name"), "*"
        )

    return union_by_name(
        *run_concurrently(spark, *[partial(update_index, size) for size in set(sizes)])
    )


def _compare_with_published(
    daily_growth: DataFrame, market: Market, published_col: str
) -> DataFrame:
    """Compute levels from ``daily_growth`` and join the published level as ``published_col``."""
    published_levels = broadcast(
        market.levels.withColumnRenamed("value", published_col)
    )
    return compute_index_levels(daily_growth, market.scope).join(
        published_levels, "date", "left"
    )
