"""Jobs that extend, repair, audit, restate, compact and republish a stored index.

Jobs operate on the store at ``store_dir``. If it is omitted, they do a dry run on a scratch store,
seeded with the state that an end-of-day run on ``rehearse_from`` would have produced.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from equipoise.calendars import Calendar, DateArgument
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.index.carry import carry_forward, with_trading_day
from equipoise.operators.index.panel import diff_panels, build_panel, build_stock_quotes
from equipoise.operators.market import requests
from equipoise.plans import pipeline
from equipoise.plans.market import Market
from equipoise.scope import (
    DEFAULT_DATES,
    DEFAULT_RULES,
    DEFAULT_SCOPE,
    IndexRules,
    Scope,
)
from equipoise.sources.outputs import run_concurrently
from equipoise.sources.scratch import materialize
from equipoise.sources.store import DEFAULT_LAYOUT, IndexStore, StoreLayout

HALF_YEAR_END = date(2024, 6, 30)


def incremental_update(
    spark: SparkSession,
    data_dir: str,
    start: DateArgument = DEFAULT_DATES.first,
    end: DateArgument = DEFAULT_DATES.last,
    store_dir: str | None = None,
    *,
    rehearse_from: DateArgument = HALF_YEAR_END,
    rules: IndexRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the dates in a range that are not yet stored; ``None`` for either bound means today.

    Published rows are not changed by late-arriving data or corrections. New dates continue
    from the previous day's stored closes and level.

    Returns:
        One row per ``date`` in the range with a ``value``, with the number of its stored
        ``base_rows`` and their ``total_market_cap``.
    """
    scope = Scope(Calendar.between(start, end), rules)
    market = Market(spark, data_dir, scope)
    store = pipeline.get_or_build_store(
        store_dir, market.within(scope.as_known_on(rehearse_from))
    )
    pipeline.load_index(store, market)
    summary = pipeline.summarize_store(store, scope.dates).filter(
        col("value").isNotNull()
    )
    return summary.select("date", "value", "base_rows", "total_market_cap")


def restart_repair(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    scope: Scope = DEFAULT_SCOPE,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Repair a store after a run was interrupted between or during writes.

    Each table is backfilled independently, so a date that has a level but no members still
    gets its members. Files from incomplete writes are never read. There is no dry-run mode.

    Returns:
        One row per ``date``, with its ``base_rows`` and ``members`` counts and its ``value``.
    """
    store = IndexStore(spark, store_dir, layout=layout)
    pipeline.load_index(store, Market(spark, data_dir, scope))
    return pipeline.summarize_store(store, scope.dates).drop("total_market_cap")


def store_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rehearse_from: DateArgument = HALF_YEAR_END,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Diff the stored panel against one built from current inputs, to decide whether to restate.

    The store is not modified.

    Returns:
        One row per stored ``date`` in scope: the number of ``stored_rows``, of ``missing_rows``
        and ``surplus_rows``, and of rows with ``changed_closes`` and ``changed_shares``.
    """
    market = Market(spark, data_dir, scope)
    as_of_market = market.within(scope.as_known_on(rehearse_from))
    panel_table = pipeline.get_or_build_store(
        store_dir, as_of_market, "stocks_base"
    ).stocks_base
    stored_dates = scope.dates - panel_table.missing(scope.dates)
    return diff_panels(
        panel_table.read(stored_dates), market.within(scope.over(stored_dates)).panel
    )


def upsert_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    restate_from: DateArgument = date(2024, 4, 1),
    store_dir: str | None = None,
    rehearse_from: DateArgument = HALF_YEAR_END,
    scope: Scope = DEFAULT_SCOPE,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Recompute and upsert the levels from ``restate_from`` onward using the latest inputs.

    This is the only job that overwrites published levels. None are deleted, and restated levels
    chain from the previous day's stored level. Reports are unchanged until refreshed.

    Returns:
        One row per stored ``date``, with its ``value``, its ``old_value`` and the ``action``
        taken: ``inserted``, ``replaced`` or ``kept``.
    """
    market = Market(spark, data_dir, scope)
    store = IndexStore(spark, store_dir, layout=layout)
    if store_dir is None:
        store.index_values.replace(
            market.within(scope.as_known_on(rehearse_from)).levels
        )
    old_levels = store.levels().withColumnRenamed("value", "old_value")
    restated_dates = pipeline.restate(store, market, restate_from)
    action = (
        when(~restated_dates.covers("date"), "kept")
        .when(col("old_value").isNull(), "inserted")
        .otherwise("replaced")
    )
    return store.levels().join(old_levels, "date", "left").withColumn("action", action)


def report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    reports: tuple[str, ...] = ("index_performance", "index_summary"),
    store_dir: str | None = None,
    report_format: str = "parquet",
    rehearse_from: DateArgument = HALF_YEAR_END,
    scope: Scope = DEFAULT_SCOPE,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Rebuild the selected ``reports`` from the stored tables, leaving the others unchanged.

    A dry run starts from fully loaded tables, with reports that end on ``rehearse_from``.

    Returns:
        One row per ``report``, refreshed or not, with its ``row_count`` and ``last_date``.
    """
    store = IndexStore(spark, store_dir, report_format, layout)
    if store_dir is None:
        pipeline.load_index(store, Market(spark, data_dir, scope))
        pipeline.publish_reports(store, dates=scope.dates.through(rehearse_from))
    pipeline.publish_reports(store, reports)

    def summarize_report(name: str) -> DataFrame:
        report = store.reports.read(name).withColumnRenamed("latest_date", "date")
        return report.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            F.max("date").alias("last_date"),
        )

    return union_by_name(*map(summarize_report, pipeline.REPORTS))


def run_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: IndexRules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the logged run requests into an empty store as if they ran sequentially.

    The first write of a date wins, so the result depends only on which request loads each date
    first, and all dates can be loaded in one pass. A date loaded before its predecessor
    permanently restarts from the base value. A request stops at its first date with no trading
    day in the lookback window, and is reported in ``exhausted_requests``.

    Returns:
        One row per ``date`` with a ``value``, and the ``run_id`` that stored it.
    """
    market = Market(spark, data_dir)
    store = IndexStore(spark, store_dir)
    quotes = materialize(build_stock_quotes(market.closes, market.stocks), "quotes")
    requested_dates = requests.explode_request_dates(market.landed("run_requests"))
    resolved_dates = with_trading_day(requested_dates, quotes, rules.max_age_days)
    store.problems.report(
        "exhausted_requests", requests.exhausted_requests(resolved_dates)
    )

    loads = materialize(requests.get_first_load_per_date(resolved_dates), "loads")
    scope = Scope(Calendar.of(loads), rules)
    store.check_rules(rules)
    store.record_rules("stocks_base", rules)
    store.stocks_base.fill(
        scope.dates, lambda _: build_panel(carry_forward(quotes, loads))
    )
    pipeline.load_members(store, scope)
    pipeline.load_levels(
        store, scope, restarts=Calendar.of(loads.filter("out_of_order"))
    )
    return store.levels().join(loads.select("date", "run_id"), "date")


def pending_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """List the dates in the request log that are missing from each stored table.

    An existing store is not modified, and a missing table is treated as empty. Without
    ``store_dir``, a scratch store is first loaded for the whole scope.

    Returns:
        One row per ``dataset`` and ``date``, with the number of ``requests`` for that date.
    """
    market = Market(spark, data_dir, scope)
    store = pipeline.get_or_build_store(store_dir, market)
    requested_dates = requests.explode_request_dates(market.landed("run_requests"))

    def find_pending_dates(table_name: str) -> DataFrame:
        missing_dates = requests.find_missing_dates(
            requested_dates, store.tables[table_name].read()
        )
        return missing_dates.select(
            lit(table_name).alias("dataset"), "date", "requests"
        )

    return union_by_name(*map(find_pending_dates, store.tables))


def store_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rehearse_from: DateArgument = date(2024, 12, 25),
    scope: Scope = DEFAULT_SCOPE,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compact the small files from nightly loads, then load the scope's last two dates if missing.

    Compaction changes no rows and is atomic: readers see either the old loads or the complete new
    one. File counts are written to ``compaction`` in the store, along with the replaced folders of
    earlier runs, which are then safe to delete. A dry run starts from one backfill through
    ``rehearse_from`` and one load for each later date except the last.

    Returns:
        One row per ``dataset`` and stored ``date``: its ``row_count``, and the ``total`` of its
        market caps, ranks or levels.
    """
    market = Market(spark, data_dir, scope)
    store = IndexStore(spark, store_dir, layout=layout)
    dates = list(scope.dates)
    if store_dir is None:
        _simulate_nightly_loads(
            store, market.within(scope.over(Calendar(dates[:-1]))), rehearse_from
        )
    pipeline.compact(store)
    pipeline.load_index(store, market.within(scope.over(Calendar(dates[-2:]))))

    def compute_daily_totals(table_name: str, value_col: str) -> DataFrame:
        grouped = (
            store.tables[table_name]
            .read()
            .groupBy(lit(table_name).alias("dataset"), "date")
        )
        total = F.sum(value_col).cast("double")
        return grouped.agg(count("*").alias("row_count"), total.alias("total"))

    return union_by_name(
        *map(compute_daily_totals, store.tables, ("market_cap", "rank", "value"))
    )


def _simulate_nightly_loads(
    store: IndexStore, market: Market, backfill_end: DateArgument
) -> None:
    """Write one backfill followed by a load for each later date, computing the rows only once."""
    source_store = pipeline.get_or_build_store(None, market)
    dates = market.scope.dates
    backfill_dates = dates.through(backfill_end)

    def load_table(name: str) -> None:
        store.record_rules(name, market.scope.rules)
        for batch_dates in [
            backfill_dates,
            *(Calendar([day]) for day in dates - backfill_dates),
        ]:
            store.tables[name].fill(batch_dates, source_store.tables[name].read)

    run_concurrently(store.spark, *[partial(load_table, name) for name in store.tables])
