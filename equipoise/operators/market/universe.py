"""The universe of eligible tickers, parsed from raw HTML list pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    asc,
    coalesce,
    col,
    create_map,
    explode,
    get,
    lag,
    lit,
    max_by,
    pmod,
    size,
    struct,
    transform,
    translate,
    when,
)

from equipoise.functions import html
from equipoise.functions.arrays import evaluate_once
from equipoise.operators.common.sequences import with_rank_and_lag

SYMBOL_HEADER = "Symbol"
HTTP_OK = 200

PAGE_KEY = ["page_id", "fetched_at"]
PAGE_LISTS_SCHEMA = (
    "page_id bigint, fetched_at timestamp_ntz, url string, tickers array<string>"
)

_SLICES_PER_LIST = 16


def normalize_ticker(symbol: Column) -> Column:
    """Convert share classes from the list format (``ABC.B``) to the price source's (``ABC-B``)."""
    return translate(symbol, ".", "-")


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add each page's first ``table``, its ``symbol_column`` and any validation ``problem``."""
    headers = transform(
        html.cells(html.extract_first_row(col("table"))), html.cell_text
    )
    problem = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(col("table") == "", "no_table")
        .when(col("symbol_column") == 0, "no_symbol_column")
    )
    return (
        pages.withColumn(
            "table", evaluate_once(html.extract_first_table(coalesce("html", lit(""))))
        )
        .withColumn("symbol_column", array_position(headers, SYMBOL_HEADER).cast("int"))
        .withColumn("problem", problem)
        .drop("html")
    )


def find_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return pages that cannot be parsed into a ticker list, each with its ``problem``."""
    invalid_pages = inspect_pages(pages).filter(col("problem").isNotNull())
    return invalid_pages.select(
        "page_id", "url", "fetched_at", "http_status", "problem"
    )


def parse_current_lists(pages: DataFrame) -> DataFrame:
    """Return the tickers on each URL's latest valid page, with ``page_id`` and list ``size``."""
    latest_pages = _get_latest_pages(_filter_valid_pages(pages), "url").withColumn(
        "tickers", evaluate_once(_extract_tickers())
    )
    pages_with_size = latest_pages.withColumn("size", size("tickers"))
    return pages_with_size.select(
        "url", explode("tickers").alias("ticker"), "page_id", "size"
    )


def parse_page_lists(pages: DataFrame) -> DataFrame:
    """Return one row per page, with ``tickers`` set only for the latest valid page per ``url``."""
    latest_pages = _get_latest_pages(_filter_valid_pages(pages), "url").select(
        "page_id", _extract_tickers().alias("tickers")
    )
    return pages.select(*PAGE_KEY, "url").join(latest_pages, "page_id", "left")


def get_latest_lists(page_lists: DataFrame) -> DataFrame:
    """Return the tickers on each URL's latest page, from the output of :func:`parse_page_lists`."""
    latest_tickers = max_by("tickers", struct("fetched_at", "page_id")).alias("tickers")
    latest_lists = (
        page_lists.dropna(subset="tickers").groupBy("url").agg(latest_tickers)
    )
    return latest_lists.select("url", explode("tickers").alias("ticker"))


def build_universe(lists: DataFrame) -> DataFrame:
    """Return the distinct tickers across all lists."""
    return lists.select("ticker").distinct()


def compute_list_changes(pages: DataFrame) -> DataFrame:
    """Return the tickers ``added`` and ``removed`` between consecutive valid pages of each list."""
    versions = _filter_valid_pages(pages).select(
        "page_id", "url", "fetched_at", _extract_tickers().alias("tickers")
    )
    with_previous = with_rank_and_lag(
        versions, ["url"], [asc("fetched_at"), asc("page_id")], ["tickers"]
    )
    tickers_by_change = create_map(
        lit("added"),
        array_except("tickers", "previous.tickers"),
        lit("removed"),
        array_except("previous.tickers", "tickers"),
    )
    return with_previous.select(
        "page_id",
        "url",
        "fetched_at",
        explode(tickers_by_change).alias("change", "tickers"),
    ).select(
        "page_id", explode("tickers").alias("ticker"), "url", "fetched_at", "change"
    )


def compute_daily_list_changes(pages: DataFrame) -> DataFrame:
    """Compute the net ``lists_joined`` per ``ticker`` and ``date`` from each day's latest pages.

    A running sum gives the number of lists known to contain the ticker on any day. Lists are
    compared in buckets by ticker hash so that no single task processes a list's full history.
    """
    valid_pages = _filter_valid_pages(pages).withColumn(
        "date", col("fetched_at").cast("date")
    )
    versions = _get_latest_pages(valid_pages, "url", "date").select(
        "url", "date", _extract_tickers().alias("now")
    )
    bucket_tickers = F.filter(
        "now", lambda ticker: pmod(F.hash(ticker), _SLICES_PER_LIST) == col("slice")
    )
    previous_tickers = lag("now").over(
        Window.partitionBy("url", "slice").orderBy("date")
    )
    tickers_by_delta = create_map(
        lit(1), array_except("now", "before"), lit(-1), array_except("before", "now")
    )
    return (
        versions.withColumn("slice", explode(lit(list(range(_SLICES_PER_LIST)))))
        .withColumn("now", bucket_tickers)
        .withColumn("before", coalesce(previous_tickers, array()))
        .select("date", explode(tickers_by_delta).alias("move", "tickers"))
        .select("date", "move", explode("tickers").alias("ticker"))
        .groupBy("ticker", "date")
        .agg(F.sum("move").alias("lists_joined"))
    )


def _filter_valid_pages(pages: DataFrame) -> DataFrame:
    return inspect_pages(pages).filter(col("problem").isNull())


def _get_latest_pages(valid_pages: DataFrame, *group_cols: str) -> DataFrame:
    """Select the latest page per group up front, to avoid parsing the rows of older pages."""
    page = struct("page_id", "table", "symbol_column")
    latest_page = max_by(page, struct("fetched_at", "page_id"))
    return (
        valid_pages.groupBy(*group_cols)
        .agg(latest_page.alias("page"))
        .select(*group_cols, "page.*")
    )


def _extract_tickers() -> Column:
    """Extract the distinct tickers from the ``symbol_column`` of a page's ``table``."""

    def parse_ticker(row: Column) -> Column:
        cell = get(html.cells(row), col("symbol_column") - 1)
        return normalize_ticker(html.cell_text(cell))

    tickers = transform(html.extract_data_rows(col("table")), parse_ticker)
    return array_distinct(F.filter(tickers, lambda ticker: ticker != ""))
