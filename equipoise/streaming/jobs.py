"""Entry points for the streaming jobs. Each processes all available input and then stops.

Given a ``landing`` folder, a job processes the files that have arrived there since the checkpoint
in its ``out_dir``: all at once, or ``files_per_batch`` at a time. Without one it replays the landed
history in several ``deliveries``, stopping after each and resuming from the checkpoint. To run a
job continuously, call ``start`` on its class.
"""

from pyspark.sql import DataFrame, SparkSession

from equipoise.calendars import Calendar, DateArgument, parse_date
from equipoise.plans.market import Market
from equipoise.plans.pipeline import get_or_build_store, summarize_store
from equipoise.scope import (
    DEFAULT_DATES,
    DEFAULT_RULES,
    DEFAULT_SCOPE,
    IndexRules,
    Scope,
)
from equipoise.sources.landed import read_landed
from equipoise.sources.outputs import Outputs
from equipoise.sources.scratch import materialize, short_lived_scratch
from equipoise.sources.store import IndexStore
from equipoise.streaming.base import StreamJob
from equipoise.streaming.current_bars import CurrentBars
from equipoise.streaming.daily_index import DailyIndex
from equipoise.streaming.feed_health import FeedHealth
from equipoise.streaming.intraday_index import IntradayIndex
from equipoise.streaming.price_alerts import PriceAlerts
from equipoise.streaming.replay import process_available_files, replay, split_by_time
from equipoise.streaming.share_changes import ShareChanges
from equipoise.streaming.tick_bars import TickBarAggregator
from equipoise.streaming.trading_spells import TradeSessionizer


def stream_update(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out_dir: str | None = None,
    deliveries: int = 3,
    files_per_batch: int = 0,
    start: DateArgument = DEFAULT_DATES.first,
    end: DateArgument = None,
    rules: IndexRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the index in ``store`` and republish its reports as daily bars arrive.

    Files must contain complete trade dates and arrive in date order. The result matches a single
    backfill from ``start``, regardless of batch boundaries. If ``end`` is omitted, a ``landing``
    folder is processed with no end date, and a replay covers the default date range.

    Returns:
        One row per ``date`` with a ``value``, and its counts of ``base_rows`` and ``members``.
    """
    outputs = Outputs(spark, out_dir)
    store = IndexStore(spark, outputs.path("store"))
    default_end = None if landing else DEFAULT_DATES.last
    end_date = parse_date(end) if end else default_end
    with short_lived_scratch():
        stocks = materialize(Market(spark, data_dir).stocks, "stocks")
        job = DailyIndex(store, stocks, parse_date(start), end_date, rules)
        _run(job, data_dir, landing, outputs, deliveries, files_per_batch)
        if landing is None:
            job.fill_through(end_date)
    summary = summarize_store(store, Calendar.of(store.levels()))
    return summary.select("date", "value", "base_rows", "members")


def stream_current_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out_dir: str | None = None,
    deliveries: int = 3,
    files_per_batch: int = 0,
    merge_every: int = 30,
) -> DataFrame:
    """Maintain ``current_bars``, the latest fetch of every bar, regardless of arrival order.

    Each batch is written to ``bar_deltas`` and is visible immediately. The deltas are compacted
    into the table every ``merge_every`` batches, and at the end of a replay.

    Returns:
        One row per ``trade_date`` and ``ticker``, with its prices, ``volume`` and ``fetched_at``.
    """
    outputs = Outputs(spark, out_dir)
    job = CurrentBars(spark, outputs.folder, merge_every if landing else deliveries)
    _run(job, data_dir, landing, outputs, deliveries, files_per_batch)
    return job.bars()


def stream_share_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out_dir: str | None = None,
    deliveries: int = 3,
    files_per_batch: int = 0,
) -> DataFrame:
    """Append share count changes of over five percent, such as splits, to ``share_changes``.

    A lookup that arrives after a newer one for the same ticker goes to ``late_lookups`` instead.

    Returns:
        One row per ``ticker`` and ``fetched_at``, with ``previous_shares`` and the new
        ``shares_outstanding``.
    """
    outputs = Outputs(spark, out_dir)
    job = ShareChanges(spark, outputs.folder)
    _run(job, data_dir, landing, outputs, deliveries, files_per_batch)
    return job.signals.read().drop("month")


def stream_tick_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out_dir: str | None = None,
    deliveries: int = 3,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain five-minute ``tick_bars`` from the deduplicated trade feed.

    Trades without a positive price and quantity, or reported over ten minutes late, go to
    ``quarantine`` instead.

    Returns:
        One row per ``ticker`` and ``window_start``, with OHLC prices, ``volume``, ``vwap``
        and the number of ``trades``.
    """
    outputs = Outputs(spark, out_dir)
    job = TickBarAggregator(spark, outputs.folder)
    _run(job, data_dir, landing, outputs, deliveries, files_per_batch)
    return job.bars()


def stream_intraday_index(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out_dir: str | None = None,
    deliveries: int = 3,
    files_per_batch: int = 0,
    store_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Maintain ``intraday_levels``: the index at live prices every half hour from 10:00 to 16:00.

    Each day is initialized from the daily store at ``store_dir``, or a scratch store if omitted.

    Returns:
        One row per ``mark``, with its ``value`` and the number of ``traded_members``.
    """
    outputs = Outputs(spark, out_dir)
    store = get_or_build_store(store_dir, Market(spark, data_dir, scope))
    job = IntradayIndex(store, outputs.folder, scope.rules)
    _run(job, data_dir, landing, outputs, deliveries, files_per_batch)
    return job.marks.read().drop("date", "mark_number")


def stream_trading_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out_dir: str | None = None,
    deliveries: int = 3,
    files_per_batch: int = 0,
) -> DataFrame:
    """Sessionize each ticker's trades into ``spells``, so halts appear as gaps between sessions.

    An inactivity gap of over fifteen minutes ends a session.

    Returns:
        One row per ``ticker`` and session, with its first and last trade time, ``trades`` and
        ``volume``.
    """
    outputs = Outputs(spark, out_dir)
    job = TradeSessionizer(spark, outputs.folder)
    _run(job, data_dir, landing, outputs, deliveries, files_per_batch)
    return job.spells()


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out_dir: str | None = None,
    deliveries: int = 3,
    files_per_batch: int = 0,
) -> DataFrame:
    """Append trades that deviate from the previous daily close by over five percent to ``alerts``.

    Returns:
        One row per ``trade_id``, with the trade, the ``previous_close`` and the ``direction``.
    """
    outputs = Outputs(spark, out_dir)
    job = PriceAlerts(spark, outputs.folder, data_dir)
    _run(job, data_dir, landing, outputs, deliveries, files_per_batch)
    return job.alerts.read().drop("trade_date")


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    out_dir: str | None = None,
    deliveries: int = 3,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain ``feed_health``, to detect when intraday results rely on a sparse or lagging feed.

    Returns:
        One row per five-minute arrival window starting at ``window_start``: the rows ``received``,
        how many were ``late`` or ``faulty``, and the ``max_delay_seconds``.
    """
    outputs = Outputs(spark, out_dir)
    job = FeedHealth(spark, outputs.folder)
    _run(job, data_dir, landing, outputs, deliveries, files_per_batch)
    return job.windows.read().drop("date")


def _run(
    job: StreamJob,
    data_dir: str,
    landing: str | None,
    outputs: Outputs,
    deliveries: int,
    files_per_batch: int,
) -> None:
    spark = outputs.spark
    checkpoint_dir = outputs.path(f"checkpoints/{type(job).__name__}")
    if landing is not None:
        process_available_files(spark, job, landing, checkpoint_dir, files_per_batch)
    else:
        history = read_landed(spark, data_dir, job.source)
        slices = split_by_time(history, job.arrival_order, deliveries)
        replay(job, slices, outputs.path(f"landing/{job.source}"), checkpoint_dir)
