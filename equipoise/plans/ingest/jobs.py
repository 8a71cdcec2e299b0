"""Jobs that parse landed data and quarantine invalid records."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when

from equipoise.calendars import Calendar, DateArgument, parse_date
from equipoise.functions.dates import date_literal, truncate_to_month
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.market import downloads, requests, shares, universe
from equipoise.operators.market.bars import (
    BAR_KEY,
    PRICE_COLUMNS,
    get_latest_bars,
    replace_nan_with_null,
)
from equipoise.plans.market import Market
from equipoise.sources.csv_files import read_csv, write_csv
from equipoise.sources.decoded_table import DecodedTable
from equipoise.sources.landed import read_landed
from equipoise.sources.outputs import Outputs, run_concurrently
from equipoise.sources.partitioned_table import PartitionedTable, ticker_bucket
from equipoise.sources.schemas import LANDED_SCHEMAS
from equipoise.sources.scratch import materialize, short_lived_scratch

COMPANIES_SCHEMA = (
    "ticker string, fetched_at timestamp_ntz, long_name string, city string,"
    " shares_outstanding double, employees double, month date"
)
QUARANTINED_PAYLOADS_SCHEMA = (
    "ticker string, fetched_at timestamp_ntz, status string, http_status int, payload string,"
    " month date"
)
SHARES_CACHE_SCHEMA = (
    "ticker string, shares_outstanding double, fetched_at timestamp_ntz, failures_since bigint,"
    " bucket int"
)
CLOSES_SCHEMA = "trade_date date, ticker string, close double, fetched_at timestamp_ntz"


def universe_from_html(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the universe of index-eligible stocks from the landed list pages.

    A page is valid if it has HTTP status 200 and its first table has a ``Symbol`` column. Each
    list is read from its latest valid page, so a failed fetch does not empty it. Invalid pages
    are written to ``unusable_pages`` with the reason.

    Returns:
        One row per ``url`` and ``ticker``, with the source ``page_id``.
    """
    pages = read_landed(spark, data_dir, "universe_pages")
    Outputs(spark, out_dir).report("unusable_pages", universe.find_invalid_pages(pages))
    return universe.parse_current_lists(pages).drop("size")


def shares_from_json(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Extract each ticker's share count from its latest lookup.

    A lookup is valid if it has HTTP status 200 and is a well-formed JSON object whose
    ``sharesOutstanding`` is a nonzero number. Tickers whose latest lookup is invalid are
    excluded and written to ``tickers_without_shares`` with the reason.

    Returns:
        One row per ``ticker``, with ``shares_outstanding`` and the lookup's ``fetched_at``.
    """
    latest_lookups = materialize(
        shares.latest_lookups(Market(spark, data_dir).lookups), "lookups"
    )
    Outputs(spark, out_dir).report(
        "tickers_without_shares", shares.filter_failed_lookups(latest_lookups)
    )
    return shares.filter_valid_lookups(latest_lookups)


def payload_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load every lookup into a typed table, so downstream jobs do not have to parse JSON.

    Valid responses are appended to ``companies``. Failed and malformed ones go to
    ``quarantined_payloads`` with their raw payload. A field with the wrong JSON type becomes null
    without affecting the other fields. Previously ingested responses are skipped.

    Returns:
        One row per ``ticker`` and ``fetched_at`` in either table, with its ``status`` (ok,
        http_error or malformed), ``long_name``, ``city``, ``shares_outstanding`` and ``employees``.
    """
    outputs = Outputs(spark, out_dir)
    companies = PartitionedTable(
        spark, outputs.path("companies"), COMPANIES_SCHEMA, "month"
    )
    quarantine = PartitionedTable(
        spark,
        outputs.path("quarantined_payloads"),
        QUARANTINED_PAYLOADS_SCHEMA,
        "month",
    )
    is_ok = col("status") == "ok"
    responses = shares.parse_company_facts(
        read_landed(spark, data_dir, "share_payloads")
    ).withColumns(
        {
            "payload": when(~is_ok, col("payload")),
            "month": truncate_to_month(col("fetched_at")),
        }
    )
    key_cols = shares.LOOKUP_KEY
    with short_lived_scratch():
        responses = materialize(responses.distinct(), "answers")
        run_concurrently(
            spark,
            partial(companies.append_new, responses.filter(is_ok), key_cols),
            partial(quarantine.append_new, responses.filter(~is_ok), key_cols),
        )
    ingested = union_by_name(
        companies.read().withColumn("status", lit("ok")), quarantine.read()
    )
    return ingested.select(
        *key_cols, "status", "long_name", "city", "shares_outstanding", "employees"
    )


def shares_cache_merge(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, buckets: int = 4
) -> DataFrame:
    """Cache each ticker's latest valid share count, so a failed lookup does not drop the ticker.

    Only lookups that are not in ``seen_lookups`` are parsed. They are upserted into
    ``shares_cache`` in monthly batches, oldest first, rewriting the affected buckets. The result
    does not depend on the order in which lookups arrive. The number of hash ``buckets`` must not
    change after the cache is created.

    Returns:
        One row per ``ticker`` that ever had a valid lookup, with the ``shares_outstanding`` and
        ``fetched_at`` of the latest one and the number of ``failures_since``.
    """
    outputs = Outputs(spark, out_dir)
    cache = PartitionedTable(
        spark, outputs.path("shares_cache"), SHARES_CACHE_SCHEMA, "bucket"
    )
    seen_lookups = DecodedTable(
        spark, outputs.path("seen_lookups"), shares.LOOKUPS_SCHEMA, shares.LOOKUP_KEY
    )
    with short_lived_scratch():
        new_payloads = seen_lookups.unseen(
            read_landed(spark, data_dir, "share_payloads")
        )
        new_lookups = materialize(
            shares.parse_share_lookups(new_payloads).distinct(), "lookups"
        )
        states = shares.build_monthly_cache_states(
            seen_lookups.read(), new_lookups
        ).withColumn("bucket", ticker_bucket(buckets))
        states = materialize(states, "states", partition_by="month")
        buckets_by_month = states.groupBy("month").agg(collect_set("bucket"))
        for month, affected_buckets in sorted(buckets_by_month.collect()):
            batch = states.filter(col("month") == date_literal(month))
            unchanged = cache.read(affected_buckets).join(batch, "ticker", "left_anti")
            cache.overwrite_partitions(union_by_name(unchanged, batch))
        seen_lookups.append(new_lookups)
    return cache.read().select(
        "ticker", "shares_outstanding", "fetched_at", "failures_since"
    )


def price_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateArgument = date(2024, 4, 1),
    end: DateArgument = date(2024, 7, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Write bars as CSV partitioned by month, then read the universe's bars in ``[start, end)``.

    Partition pruning limits the scan to the months in the range. Prices are unchanged except
    that NaN becomes null, and non-trading days are not forward-filled.

    Returns:
        One row per ``trade_date`` and ``ticker``, with the OHLC prices and the ``volume``.
    """
    market = Market(spark, data_dir)
    trade_date = col("trade_date")
    start_date = parse_date(start)
    end_date = parse_date(end)
    csv_path = Outputs(spark, out_dir).path("price_bars_csv")
    write_csv(
        market.bars.withColumn("month", truncate_to_month(trade_date)),
        csv_path,
        "month",
    )

    bars = read_csv(spark, csv_path, f"{LANDED_SCHEMAS['price_bars']}, month date")
    partition_filter = (col("month") >= start_date.replace(day=1)) & (
        col("month") < end_date
    )
    latest_bars = get_latest_bars(
        bars.filter(
            partition_filter & (trade_date >= start_date) & (trade_date < end_date)
        )
    )
    eligible_bars = market.in_universe(latest_bars)
    return replace_nan_with_null(eligible_bars).select(
        *BAR_KEY, *PRICE_COLUMNS, "volume"
    )


def price_unpivot(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Unpivot closes from wide-format bulk downloads, which have one column per field and ticker.

    The closes are written to ``downloaded_closes``. Downloads with no closes, such as empty bodies
    and error messages, are reported in ``files_without_closes``.

    Returns:
        One row per ``file_id``, ``trade_date`` and ``ticker``, with the ``close``.
    """
    outputs = Outputs(spark, out_dir)
    files = read_landed(spark, data_dir, "price_files")
    closes = outputs.write("downloaded_closes", downloads.unpivot_closes(files))
    files_without_closes = files.join(
        closes.select("file_id").distinct(), "file_id", "left_anti"
    )
    outputs.report(
        "files_without_closes", files_without_closes.select("file_id", "fetched_at")
    )
    return closes.drop("fetched_at")


def price_merge(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the bulk downloads into the ``closes`` table, keeping the latest fetch per key.

    Missing dates are first backfilled from the daily bars, which also recovers from a run that
    failed mid-write. The merge then reads and rewrites only the date partitions present in the
    downloads, and is idempotent.

    Returns:
        One row per ``trade_date`` and ``ticker`` of the merged table, with ``close``,
        ``fetched_at`` and this run's ``action``: inserted, updated or kept.
    """
    table = PartitionedTable(
        spark, Outputs(spark, out_dir).path("closes"), CLOSES_SCHEMA, "trade_date"
    )
    bars = Market(spark, data_dir).bars
    stored_dates = map(parse_date, table.stored_partitions())
    if missing_dates := Calendar.of(bars, "trade_date") - stored_dates:
        latest_bars = replace_nan_with_null(get_latest_bars(bars))
        table.overwrite_partitions(
            latest_bars.filter(missing_dates.covers("trade_date"))
        )

    closes = downloads.unpivot_closes(read_landed(spark, data_dir, "price_files"))
    incoming = materialize(downloads.deduplicate_closes(closes), "incoming")
    affected_dates = Calendar.of(incoming, "trade_date")
    merged = materialize(
        downloads.merge_closes(table.read(affected_dates), incoming), "merged"
    )
    table.overwrite_partitions(merged)

    unchanged = table.read().filter(~affected_dates.covers("trade_date"))
    return unchanged.withColumn("action", lit("kept")).unionByName(merged)


def calendar_days(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Explode each run request's date range into calendar dates, including non-trading days.

    A missing date defaults to the submission date. Requests with a date that is not a valid
    YYYY-MM-DD, or that end before they start, are written to ``rejected_requests``.

    Returns:
        One row per ``run_id`` and ``date``.
    """
    run_requests = read_landed(spark, data_dir, "run_requests")
    Outputs(spark, out_dir).report(
        "rejected_requests", requests.find_invalid_requests(run_requests)
    )
    return requests.explode_request_dates(run_requests).select("run_id", "date")
