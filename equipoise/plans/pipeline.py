"""Pipeline steps that incrementally load a stored index and publish its reports.

Each step finds the dates missing from its target table, reads its inputs from the store, and
processes all of those dates in one query plan. Runs are therefore idempotent, and a run
interrupted at any point can be resumed by running it again.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from equipoise.calendars import Calendar, DateArgument
from equipoise.operators.common.frames import create_local_dataframe, union_by_name
from equipoise.operators.index import reports
from equipoise.operators.index.carry import (
    carry_forward,
    resolve_trading_days,
    filter_lookback_window,
)
from equipoise.operators.index.levels import (
    compute_daily_growth,
    compute_growth_with_member_counts,
    compute_index_levels,
)
from equipoise.operators.index.members import top_n_by_market_cap, lookup_stored_moves
from equipoise.operators.index.panel import (
    get_eligible_stocks,
    build_panel,
    build_stock_quotes,
    filter_invalid_quotes,
)
from equipoise.operators.market.shares import (
    LOOKUP_KEY,
    LOOKUPS_SCHEMA,
    parse_share_lookups,
)
from equipoise.operators.market.universe import (
    PAGE_KEY,
    PAGE_LISTS_SCHEMA,
    get_latest_lists,
    parse_page_lists,
)
from equipoise.plans.market import Market
from equipoise.scope import Scope
from equipoise.sources.decoded_table import DecodedTable
from equipoise.sources.outputs import Outputs, run_concurrently
from equipoise.sources.scratch import materialize, short_lived_scratch
from equipoise.sources.store import IndexStore

log = logging.getLogger(__name__)

TableName = Literal["stocks_base", "index_stocks", "index_values"]


class Report(NamedTuple):
    """A report's source table and the transformation that builds it."""

    table: TableName
    build: Callable[[DataFrame], DataFrame]


REPORTS = {
    "index_performance": Report("index_values", reports.performance),
    "index_composition": Report("index_stocks", reports.composition),
    "index_summary": Report("index_values", reports.summary),
    "index_composition_change": Report("index_stocks", reports.composition_change),
}


def load_index(
    store: IndexStore, market: Market, up_to: TableName = "index_values"
) -> None:
    """Load the market's missing dates into each table in order, stopping after ``up_to``.

    Raises:
        RulesMismatchError: If a table was created with different rules. Nothing is written.
    """
    store.check_rules(market.scope.rules, up_to)
    with current_stocks(store, market) as stocks:
        load_panel(store, market.closes, stocks, market.scope)
    if up_to != "stocks_base":
        load_members(store, market.scope)
    if up_to == "index_values":
        load_levels(store, market.scope)


def load_from_panel(store: IndexStore, scope: Scope) -> None:
    """Load missing members and levels without modifying the panel; see :func:`load_index`."""
    store.check_rules(scope.rules)
    for name in ("index_stocks", "index_values"):
        store.record_rules(name, scope.rules)
    load_members(store, scope)
    load_levels(store, scope)


def get_or_build_store(
    store_dir: str | None, market: Market, up_to: TableName = "index_values"
) -> IndexStore:
    """Open the store at ``store_dir``, or build a scratch store from ``market`` if it is None."""
    store = IndexStore(market.spark, store_dir)
    if store_dir is None:
        load_index(store, market, up_to)
    return store


@contextmanager
def current_stocks(store: IndexStore, market: Market) -> Iterator[DataFrame]:
    """Yield the eligible stocks, parsing only the pages and lookups not cached in ``store``.

    Newly parsed rows are cached if the block exits without error. The cache is bypassed when no
    panel dates are missing, for scratch stores, which are never reused, and for point-in-time
    runs, which must not see data parsed later.
    """
    scope = market.scope
    if (
        store.is_scratch
        or scope.known_before
        or not store.stocks_base.missing(scope.dates)
    ):
        yield market.stocks
        return

    cache_dir = f"{store.folder}/decoded/{hashlib.sha256(market.data_dir.encode()).hexdigest()[:16]}"
    page_cache = DecodedTable(
        store.spark, f"{cache_dir}/lists", PAGE_LISTS_SCHEMA, PAGE_KEY
    )
    lookup_cache = DecodedTable(
        store.spark, f"{cache_dir}/lookups", LOOKUPS_SCHEMA, LOOKUP_KEY
    )
    with short_lived_scratch():
        lists = materialize(
            parse_page_lists(page_cache.unseen(market.landed("universe_pages"))),
            "lists",
        )
        lookups = parse_share_lookups(
            lookup_cache.unseen(market.landed("share_payloads"))
        )
        lookups = materialize(lookups, "lookups")
        all_lists = union_by_name(page_cache.read(), lists)
        all_lookups = union_by_name(lookup_cache.read(), lookups)
        yield get_eligible_stocks(get_latest_lists(all_lists), all_lookups)
        run_concurrently(
            store.spark,
            partial(page_cache.append, lists),
            partial(lookup_cache.append, lookups),
        )


def load_panel(
    store: IndexStore, closes: DataFrame, stocks: DataFrame, scope: Scope
) -> None:
    """Append the missing dates to ``stocks_base``, reading only the bars in their lookback window.

    Bars in that window that yield no market cap are written to ``unusable_quotes``.

    Raises:
        LookbackExhausted: If a date has no trading day in its lookback window. Nothing is written.
    """

    def compute_panel(dates: Calendar) -> DataFrame:
        load_scope = scope.over(dates)
        quotes = materialize(
            build_stock_quotes(filter_lookback_window(closes, load_scope), stocks),
            "quotes",
        )
        trading_days = resolve_trading_days(quotes, load_scope)
        store.problems.write("unusable_quotes", filter_invalid_quotes(quotes))
        store.record_rules("stocks_base", scope.rules)
        return build_panel(carry_forward(quotes, trading_days))

    with short_lived_scratch():
        missing_dates = store.stocks_base.fill(scope.dates, compute_panel)
    log.info("stocks_base: processed %s", missing_dates)


def load_members(store: IndexStore, scope: Scope) -> None:
    """Append the missing dates to ``index_stocks`` by ranking the stored panel."""

    def compute_members(dates: Calendar) -> DataFrame:
        store.record_rules("index_stocks", scope.rules)
        return _to_stored_schema(
            top_n_by_market_cap(store.stocks_base.read(dates), scope.rules.top_n)
        )

    missing_dates = store.index_stocks.fill(scope.dates, compute_members)
    log.info("index_stocks: processed %s", missing_dates)


def load_levels(
    store: IndexStore, scope: Scope, restarts: Calendar | None = None
) -> None:
    """Append the missing dates to ``index_values`` and report those left without a level.

    The previous day's closes and level are read from the store, so the index continues from
    the published values even if the inputs have since been corrected.
    """

    def compute_levels(dates: Calendar) -> DataFrame:
        store.record_rules("index_values", scope.rules)
        dates_with_lookback = dates.reaching_back(1)
        panel = store.stocks_base.read(dates_with_lookback)
        daily_growth = compute_growth_with_member_counts(
            panel, lookup_stored_moves(store.members(dates), panel)
        )
        return compute_index_levels(
            daily_growth, scope.over(dates), store.levels(dates_with_lookback), restarts
        )

    missing_dates = store.index_values.fill(scope.dates, compute_levels)
    dates_without_level = store.index_values.missing(missing_dates)
    log.info("index_values: processed %s", missing_dates)
    store.problems.write("dates_without_level", dates_without_level.frame(store.spark))
    if dates_without_level:
        log.warning(
            "no member has a move, and so the index no level, on %s",
            dates_without_level,
        )


def restate(store: IndexStore, market: Market, start: DateArgument) -> Calendar:
    """Recompute the index from ``start`` onward and return the dates whose level was written.

    Closes and members are recomputed from ``market``. Only the level of the day before
    ``start`` is read from the store, to chain the restated series to the existing one. Panel rows
    and members are also overwritten for every restated date, so later runs continue from them.
    """
    store.check_rules(market.scope.rules)
    scope = market.scope.over(market.scope.dates.since(start))
    anchor_dates = scope.dates.yesterdays() - scope.dates
    pre_inception_dates = store.index_values.missing(anchor_dates - market.scope.dates)
    restated_market = market.within(
        scope.over(scope.dates.reaching_back(1) - pre_inception_dates)
    )
    is_restated = scope.dates.covers("date")
    with short_lived_scratch():
        levels = compute_index_levels(
            compute_daily_growth(restated_market.moves),
            scope,
            store.levels(anchor_dates),
        )
        levels = materialize(levels, "restated")
        for name, df in zip(
            store.tables,
            (restated_market.panel, _to_stored_schema(restated_market.moves), levels),
        ):
            store.record_rules(name, scope.rules)
            store.tables[name].replace(df.filter(is_restated))
        return Calendar.of(levels)


def compact(store: IndexStore) -> DataFrame:
    """Compact the three tables and write per-table statistics to ``compaction``.

    Returns one row per ``dataset``, with the active file counts ``files_before`` and
    ``files_after``, and the ``replaced_folders`` of earlier runs, which are safe to delete.
    """

    def compact_table(name: str) -> tuple:
        table = store.tables[name]
        files_before = len(table.read().inputFiles())
        table.compact()
        return (
            name,
            files_before,
            len(table.read().inputFiles()),
            table.replaced_folders(),
        )

    stats = run_concurrently(
        store.spark, *[partial(compact_table, name) for name in store.tables]
    )
    for name, files_before, files_after, _ in stats:
        log.info("%s: compacted from %d to %d files", name, files_before, files_after)
    schema = "dataset string, files_before int, files_after int, replaced_folders array<string>"
    report = create_local_dataframe(store.spark, stats, schema)
    return Outputs(store.spark, store.folder).write("compaction", report)


def publish_reports(
    store: IndexStore,
    names: Iterable[str] = tuple(REPORTS),
    dates: Calendar | None = None,
) -> None:
    """Fully overwrite the named reports, using all stored dates or only ``dates``."""
    names = set(names)
    if unknown := names.difference(REPORTS):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {sorted(REPORTS)}"
        )

    def publish(name: str) -> None:
        table, build = REPORTS[name]
        source_df = (
            store.levels(dates) if table == "index_values" else store.members(dates)
        )
        if name == "index_performance":
            build = partial(
                build, from_first_level=store.layout.cumulative_base == "first"
            )
        store.reports.replace(name, build(source_df))

    run_concurrently(store.spark, *[partial(publish, name) for name in names])


def summarize_store(store: IndexStore, dates: Calendar) -> DataFrame:
    """Return ``base_rows``, ``total_market_cap``, ``members`` and ``value`` for each date."""
    table_dfs = [table.read(dates) for table in store.tables.values()]
    return (
        union_by_name(dates.frame(store.spark), *table_dfs)
        .groupBy("date")
        .agg(
            count("market_cap").alias("base_rows"),
            zeroifnull(F.sum("market_cap")).alias("total_market_cap"),
            count("rank").alias("members"),
            F.max("value").alias("value"),
        )
    )


def _to_stored_schema(members: DataFrame) -> DataFrame:
    return members.select("date", col("ticker").alias("tickers"), "rank")
