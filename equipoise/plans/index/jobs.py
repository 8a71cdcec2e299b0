"""Jobs that build the index, publish its reports and query it.

Jobs that write to the store first bring their upstream tables up to date, so each can run
independently against a new or existing store.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from equipoise.calendars import Calendar, DateArgument, parse_date
from equipoise.operators.index.carry import on_calendar
from equipoise.operators.index.levels import explain_levels
from equipoise.operators.index.members import compute_member_returns
from equipoise.operators.index.panel import filter_valid_quotes
from equipoise.plans import pipeline
from equipoise.plans.market import Market
from equipoise.scope import (
    DEFAULT_DATES,
    DEFAULT_RULES,
    DEFAULT_SCOPE,
    IndexRules,
    Scope,
)
from equipoise.sources.csv_files import read_csv, write_csv
from equipoise.sources.outputs import Outputs
from equipoise.sources.scratch import short_lived_scratch
from equipoise.sources.store import DEFAULT_LAYOUT, IndexStore, StoreLayout

HOLDINGS_SQL = """
    SELECT m.date, m.tickers AS ticker, m.rank, l.company_name, l.sector, b.close, b.market_cap,
           1 / count(*) OVER (PARTITION BY m.date) AS weight, v.value
    FROM index_stocks m
    JOIN stocks_base b ON b.date = m.date AND b.ticker = m.tickers
    LEFT JOIN index_values v ON v.date = m.date
    LEFT JOIN (
        SELECT * FROM listings
        WHERE ticker IN (SELECT tickers FROM index_stocks WHERE date = :day)
    ) l ON l.ticker = m.tickers
    WHERE m.date = :day
"""


def backfill(
    spark: SparkSession,
    data_dir: str,
    start: DateArgument = DEFAULT_DATES.first,
    end: DateArgument = DEFAULT_DATES.last,
    store_dir: str | None = None,
    *,
    rules: IndexRules = DEFAULT_RULES,
    report_format: str = "parquet",
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run the full pipeline: load a date range into the store and overwrite the four reports.

    Both dates are inclusive, and ``None`` means today. Only missing dates are loaded into each
    table, so the same call handles an initial load, a nightly update and a rerun after a crash.
    ``layout`` sets the table names, the report destination and the base for cumulative returns.

    Returns:
        One row per ``date`` in the range, read back from the store: the ``base_rows`` and
        ``members`` counts, the ``value``, and ``daily_pct_return``, ``index_tickers`` and
        ``tickers_added`` from the reports.

    Raises:
        ValueError: If a date is invalid.
        LookbackExhaustedError: If a missing date has no trading day in its lookback window.
        RulesMismatch: If the tables were created with different rules.
    """
    scope = Scope(Calendar.between(start, end), rules)
    store = IndexStore(spark, store_dir, report_format, layout)
    pipeline.load_index(store, Market(spark, data_dir, scope))
    pipeline.publish_reports(store)

    summary = pipeline.summarize_store(store, scope.dates).drop("total_market_cap")
    for report_name, column in (
        ("index_performance", "daily_pct_return"),
        ("index_composition", "index_tickers"),
        ("index_composition_change", "tickers_added"),
    ):
        summary = summary.join(
            store.reports.read(report_name).select("date", column), "date", "left"
        )
    return summary


def stocks_base(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Load the panel table: the market cap of every eligible stock on every calendar date.

    Non-trading days are forward-filled from the last trading day. Current lists and share counts
    apply to all dates. Stocks without a finite close or a share count are excluded.

    Returns:
        One row per ``date`` and ``ticker``, with ``close``, ``shares_outstanding`` and
        ``market_cap``.
    """
    store = IndexStore(spark, store_dir)
    pipeline.load_index(store, Market(spark, data_dir, scope), up_to="stocks_base")
    return store.stocks_base.read()


def index_stocks(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Load the members table: each date's largest stocks by market cap, ties broken by ticker.

    Returns:
        One row per ``date`` and member, with its symbol in ``tickers`` and its ``rank``.
    """
    store = IndexStore(spark, store_dir)
    pipeline.load_index(store, Market(spark, data_dir, scope), up_to="index_stocks")
    return store.index_stocks.read()


def index_values(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Load the levels table by compounding the mean member return, rounding to cents each day.

    The level starts at the base value and resets to it after a date without panel rows. Dates on
    which no member has a return get no level and are reported in ``dates_without_level``.

    Returns:
        One row per ``date`` that has a ``value``.
    """
    store = IndexStore(spark, store_dir)
    pipeline.load_index(store, Market(spark, data_dir, scope))
    return store.index_values.read()


def index_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish the index's daily returns and its cumulative return since the report's first row.

    Returns:
        One row per ``date`` with a level, except the first: ``value``, ``daily_pct_return`` and
        ``cumulative_pct_return``, rounded to four decimal places.
    """
    return _build_and_publish_report(
        "index_performance", Market(spark, data_dir, scope), store_dir
    )


def index_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish a summary of the index with human-readable column names.

    Returns:
        One row with the latest date and level, the best and worst days with their returns,
        and the ``aggregate_return`` since the first level, in percent. Empty if there are fewer
        than two levels.
    """
    return _build_and_publish_report(
        "index_summary", Market(spark, data_dir, scope), store_dir
    )


def index_composition(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish the index members for each date.

    Returns:
        One row per ``date`` with members: ``index_tickers``, comma-separated and largest first.
    """
    return _build_and_publish_report(
        "index_composition", Market(spark, data_dir, scope), store_dir
    )


def index_composition_change(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish membership changes relative to the previous date that had members.

    Returns:
        One row per ``date`` with members: ``tickers_added``, ``tickers_removed`` and
        ``tickers_retained``, each sorted and space-separated.
    """
    return _build_and_publish_report(
        "index_composition_change", Market(spark, data_dir, scope), store_dir
    )


def constituent_returns(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the member returns that are averaged into each daily index return.

    Returns:
        One row per ``date`` and member ``ticker`` that had a positive close the day before,
        with ``close_today``, ``close_yesterday`` and ``daily_return``.
    """
    return compute_member_returns(Market(spark, data_dir, scope).moves)


def chain_inputs(
    spark: SparkSession, data_dir: str, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the inputs to each date's index level, to diagnose missing or reset levels.

    Returns:
        One row per ``date``: the ``members`` and ``moves`` counts, the ``growth``,
        the ``value``, whether it ``has_prior`` panel rows, the ``prior_value``, and the
        ``outcome``: started, chained, no_moves, or resumed from the base value.
    """
    market = Market(spark, data_dir, scope)
    return explain_levels(market.moves, market.levels, scope.dates)


def date_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | str | None = None,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the index holdings on ``day``, which defaults to the latest date with members.

    If ``store_dir`` is given, the store is only read; otherwise a scratch store is loaded first.
    Its tables and the listings remain registered as temporary views for ``spark.sql``.

    Returns:
        One row per member ``ticker``, with its rank, name, sector, close, market cap and
        ``weight``, and the day's index level as ``value``.
    """
    market = Market(spark, data_dir, scope)
    store = pipeline.get_or_build_store(store_dir, market)
    store.create_views()
    market.listings.createOrReplaceTempView("listings")
    day = parse_date(day) if day else store.members().agg(F.max("date")).first()[0]
    return spark.sql(HOLDINGS_SQL, args={"day": day})


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Export the panel with company names to ``market_caps_csv``, for use outside Spark.

    The files have a header and standard quoting, preserve text and numeric precision exactly,
    and overwrite any previous export.

    Returns:
        The export read back, one row per ``date`` and ``ticker``.
    """
    market = Market(spark, data_dir, scope)
    company_name = nullif(col("company_name"), lit("")).alias("company_name")
    enriched_quotes = market.quotes.join(
        market.listings.select("ticker", company_name), "ticker", "left"
    )
    path = Outputs(spark, out_dir).path("market_caps_csv")
    with short_lived_scratch():
        export = filter_valid_quotes(on_calendar(enriched_quotes, scope)).select(
            "date",
            "ticker",
            "company_name",
            "close",
            "shares_outstanding",
            "market_cap",
        )
        write_csv(export, path)
    return read_csv(spark, path, export.schema)


def _build_and_publish_report(
    report_name: str, market: Market, store_dir: str | None
) -> DataFrame:
    """Bring a report's source table up to date, overwrite the report and read it back."""
    store = IndexStore(market.spark, store_dir)
    pipeline.load_index(store, market, up_to=pipeline.REPORTS[report_name].table)
    pipeline.publish_reports(store, [report_name])
    return store.reports.read(report_name)
