"""Test that streaming results are unaffected by micro-batch boundaries or a crash after a write."""

import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from equipoise.sources.landed import read_landed_stream
from equipoise.sources.store import IndexStore
from equipoise.streaming import jobs
from equipoise.streaming.current_bars import CurrentBars
from equipoise.streaming.daily_index import DailyIndex
from equipoise.streaming.feed_health import FeedHealth
from equipoise.streaming.intraday_index import IntradayIndex
from equipoise.streaming.price_alerts import PriceAlerts
from equipoise.streaming.replay import replay
from equipoise.streaming.share_changes import ShareChanges
from equipoise.streaming.tick_bars import TickBarAggregator
from equipoise.streaming.trading_spells import TradeSessionizer
from tests.support import (
    make_bar,
    day,
    frame,
    make_share_payload,
    parse_timestamp,
    collect_sorted_rows,
    write_landed_tables,
    write_market,
)


def make_trade(
    trade_id, trade_time, price=10.0, quantity=1, ticker="A", minutes_late=0
):
    traded_at = parse_timestamp(f"03-05 {trade_time}")
    received_at = traded_at + timedelta(minutes=minutes_late)
    return (trade_id, ticker, traded_at, received_at, price, quantity)


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def apply_batch(job, spark, batch_id, rows):
    job.process(job.prepare(frame(spark, rows, job.source)), batch_id)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a runner that streams batches into a job, failing and restarting it once.

    The failure is injected after the second batch is written but before it is committed.
    """

    def run_with_restart(job, *batches):
        original_process = job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the batch was acknowledged")

        batch_dfs = [frame(spark, rows, job.source) for rows in batches]
        stream_dirs = (f"{tmp_path}/landing", f"{tmp_path}/checkpoint")
        job.process = process_then_fail
        with pytest.raises(StreamingQueryException, match="acknowledged"):
            replay(job, batch_dfs, *stream_dirs)
        job.process = original_process
        replay(job, batch_dfs, *stream_dirs)
        return job

    return run_with_restart


def test_daily_index_forward_fills_prices_and_level_across_batches(spark, feed):
    store = IndexStore(spark)
    stocks_df = frame(spark, [("A", 1)], "ticker string, shares_outstanding double")
    job = DailyIndex(store, stocks_df, day("03-01"))
    feed(
        job,
        [make_bar("03-01", "A", 10), make_bar("03-02", "UNLISTED", 1)],
        [make_bar("03-04", "A", 12)],
    )
    job.fill_through(day("03-05"))
    assert [value for _, value in collect_sorted_rows(store.levels())] == [
        100,
        100,
        100,
        120,
        120,
    ]
    assert store.stocks_base.read().count() == store.members().count() == 5
    assert collect_sorted_rows(store.reports.read("index_summary"), "latest_date") == [
        (day("03-05"),)
    ]


def test_live_stream_has_no_end_date_and_skips_processed_files(spark, tmp_path):
    data_dir = write_market(tmp_path / "data", [], {"A": 1})
    landing_dir = tmp_path / "landing"
    for trade_date, close in [(day("12-31"), 10), (day("12-31") + timedelta(2), 12)]:
        for processed_file in list_parquet_files(landing_dir):
            processed_file.write_text("spoiled on purpose")
        frame(spark, [make_bar(trade_date, "A", close)], "price_bars").write.parquet(
            str(landing_dir), mode="append"
        )
        levels_df = jobs.stream_update(
            spark,
            data_dir,
            landing=str(landing_dir),
            out_dir=str(tmp_path),
            start="2024-12-31",
        )
    actual = [
        (str(level_date), value)
        for level_date, value in collect_sorted_rows(levels_df, "date", "value")
    ]
    assert actual == [("2024-12-31", 100), ("2025-01-01", 100), ("2025-01-02", 120)]


def test_current_bars_keep_latest_fetch_regardless_of_arrival_order(
    spark, tmp_path, feed
):
    job = feed(
        CurrentBars(spark, str(tmp_path), merge_every=2),
        [
            make_bar("03-01", "A", 10),
            make_bar("03-01", "B", 20),
            make_bar("03-04", "A", 30),
        ],
        [
            make_bar("03-01", "A", 9, "03-01 10:00"),
            make_bar("03-01", "B", None, "03-09 10:00"),
        ],
    )
    assert [row[5] for row in collect_sorted_rows(job.table.read())] == [10, None, 30]

    merged_files = list_parquet_files(tmp_path / "current_bars")
    apply_batch(job, spark, 2, [make_bar("03-04", "A", 31, "03-09 10:00")])
    assert [row[5] for row in collect_sorted_rows(job.bars())] == [10, None, 31]
    assert list_parquet_files(tmp_path / "current_bars") == merged_files


def test_merged_deltas_are_not_merged_again(spark, tmp_path):
    job = CurrentBars(spark, str(tmp_path), merge_every=2)
    apply_batch(job, spark, 0, [make_bar("03-01", "A", 10)])
    apply_batch(job, spark, 1, [make_bar("03-04", "A", 20)])
    merged_files = list_parquet_files(tmp_path / "current_bars")

    restarted_job = CurrentBars(spark, str(tmp_path), merge_every=1)
    apply_batch(restarted_job, spark, 2, [make_bar("03-05", "A", 30)])
    assert merged_files < list_parquet_files(tmp_path / "current_bars")
    assert collect_sorted_rows(restarted_job.bars(), "close") == [(10,), (20,), (30,)]


def test_current_bars_include_delta_without_batch_id(spark, tmp_path):
    delta_df = frame(spark, [make_bar("03-01", "A", 10)], "price_bars")
    delta_df.write.parquet(str(tmp_path / "bar_deltas" / "slot=0"))
    assert collect_sorted_rows(CurrentBars(spark, str(tmp_path)).bars(), "close") == [
        (10,)
    ]


def test_crash_during_partition_overwrite_loses_no_data(spark, tmp_path):
    def delete_partition_then_fail(df):
        shutil.rmtree(tmp_path / "current_bars" / "trade_date=2024-03-01")
        raise InterruptedError

    job, restarted_job = (
        CurrentBars(spark, str(tmp_path), merge_every=1) for _ in range(2)
    )
    apply_batch(job, spark, 0, [make_bar("03-01", "A", 10)])
    job.table.overwrite_partitions = delete_partition_then_fail
    with pytest.raises(InterruptedError):
        apply_batch(job, spark, 1, [make_bar("03-01", "B", 20)])

    apply_batch(restarted_job, spark, 1, [make_bar("03-01", "B", 20)])
    assert collect_sorted_rows(restarted_job.bars(), "ticker", "close") == [
        ("A", 10),
        ("B", 20),
    ]


def test_share_changes_are_emitted_once_against_last_valid_count(spark, tmp_path, feed):
    late_payload = make_share_payload("A", 50, "02-15 04:00")
    job = feed(
        ShareChanges(spark, str(tmp_path)),
        [
            make_share_payload("A", 100, "01-01 04:00"),
            make_share_payload("A", 105, "02-01 04:00"),
        ],
        [
            make_share_payload("A", 0, "03-01 04:00"),
            make_share_payload("A", 210, "04-01 04:00"),
        ],
        [
            make_share_payload("A", 100, "01-01 04:00"),
            make_share_payload("A", 211, "05-01 04:00"),
            late_payload,
        ],
    )
    assert collect_sorted_rows(job.late_lookups.read().drop("month")) == [
        ("A", 50, parse_timestamp("02-15 04:00"))
    ]
    assert collect_sorted_rows(job.signals.read().drop("month")) == [
        ("A", parse_timestamp("04-01 04:00"), 105, 210)
    ]


def test_tick_bars_span_batches_and_exclude_duplicate_late_and_invalid_trades(
    spark, tmp_path, feed
):
    job = feed(
        TickBarAggregator(spark, str(tmp_path)),
        [make_trade(2, "10:01", 12), make_trade(3, "10:02", 0)],
        [
            make_trade(2, "10:01", 12),
            make_trade(3, "10:02", 0),
            make_trade(4, "10:05", 20),
        ],
        [
            make_trade(1, "10:01", 9, quantity=2, minutes_late=10),
            make_trade(5, "10:01", 99, minutes_late=11),
            make_trade(6, "10:12", quantity=None),
        ],
    )
    assert collect_sorted_rows(job.bars()) == [
        ("A", parse_timestamp("03-05 10:00"), 9, 12, 9, 12, 3, 10, 2),
        ("A", parse_timestamp("03-05 10:05"), 20, 20, 20, 20, 1, 20, 1),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "trade_id", "problem") == [
        (3, "bad_price"),
        (5, "late"),
        (6, "bad_quantity"),
    ]


def test_small_batch_writes_single_file_not_one_per_shuffle_partition(spark, tmp_path):
    ticks = [
        make_trade(trade_id, "10:00", ticker=f"T{trade_id}") for trade_id in range(100)
    ]
    job = TickBarAggregator(spark, str(tmp_path))
    replay(
        job,
        [frame(spark, ticks, job.source)],
        f"{tmp_path}/landing",
        f"{tmp_path}/checkpoint",
    )
    assert len(list(tmp_path.glob("bar_trades/*/*/*.parquet"))) == 1


def test_late_trade_merges_two_sessions(spark, tmp_path, feed):
    job = feed(
        TradeSessionizer(spark, str(tmp_path), buckets=1000),
        [make_trade(1, "10:00"), make_trade(2, "10:30")],
        [
            make_trade(2, "10:30"),
            make_trade(3, "10:45:00.000001"),
            make_trade(4, "15:00"),
        ],
        [make_trade(5, "10:15", price=None, quantity=-1, minutes_late=1200)],
    )
    assert [row[3:] for row in collect_sorted_rows(job.spells())] == [
        (3, 2),
        (1, 1),
        (1, 1),
    ]

    first_bucket_files = list_parquet_files(tmp_path / "spells")
    apply_batch(job, spark, 3, [make_trade(6, "10:00", ticker="B")])
    assert list_parquet_files(tmp_path / "spells") > first_bucket_files


@pytest.mark.parametrize(
    ("kind", "counts", "expected"),
    [
        (TickBarAggregator, lambda job: job.bars().select("trades"), [1, 2]),
        (TradeSessionizer, lambda job: job.spells().select("trades"), [1, 2]),
        (FeedHealth, lambda job: job.windows.read().select("received"), [2, 2]),
    ],
)
def test_file_five_hours_out_of_order_is_counted_once(
    spark, tmp_path, feed, kind, counts, expected
):
    out_of_order_trade = make_trade(3, "10:00")
    job = feed(
        kind(spark, str(tmp_path)),
        [make_trade(1, "15:00")],
        [out_of_order_trade],
        [make_trade(2, "15:01"), out_of_order_trade],
    )
    assert [count for (count,) in collect_sorted_rows(counts(job))] == expected


def test_feed_health_window_accumulates_across_batches(spark, tmp_path, feed):
    job = feed(
        FeedHealth(spark, str(tmp_path)),
        [make_trade(1, "10:00"), make_trade(2, "10:01", price=0)],
        [
            make_trade(2, "10:01", price=0),
            make_trade(3, "09:50", minutes_late=12),
            make_trade(4, "10:05"),
        ],
    )
    assert collect_sorted_rows(job.windows.read().drop("date")) == [
        (parse_timestamp("03-05 10:00"), 4, 1, 2, 720),
        (parse_timestamp("03-05 10:05"), 1, 0, 0, 0),
    ]


def test_price_alerts_are_deduplicated_and_require_recent_close(spark, tmp_path, feed):
    bars = [
        make_bar("02-24", "A", 100),
        make_bar("03-05", "A", 200),
        make_bar("02-23", "STALE", 100),
    ]
    job = feed(
        PriceAlerts(
            spark,
            str(tmp_path),
            write_landed_tables(tmp_path / "data", price_bars=bars),
        ),
        [
            make_trade(1, "10:00", 106),
            make_trade(2, "10:00", 105),
            make_trade(3, "10:00", 1, ticker="STALE"),
        ],
        [
            make_trade(1, "10:00", 106),
            make_trade(4, "11:00", 94),
            make_trade(4, "11:00", 94),
        ],
    )
    assert collect_sorted_rows(job.alerts.read(), "trade_id", "direction") == [
        (1, "up"),
        (4, "down"),
    ]


def test_late_trade_updates_published_intraday_levels(spark, tmp_path, feed):
    store = IndexStore(spark)
    previous_date = day("03-04")
    panel_df = frame(
        spark,
        [(previous_date, "A", 10, 1, 10), (previous_date, "B", 10, 1, 10)],
        store.stocks_base.schema,
    )
    store.stocks_base.replace(panel_df)
    store.index_values.replace(
        frame(spark, [(previous_date, 200)], store.index_values.schema)
    )
    job = feed(
        IntradayIndex(store, str(tmp_path)),
        [make_trade(1, "10:30", 11), make_trade(2, "16:00:01", 99)],
        [make_trade(3, "10:30:01", 12, ticker="B", minutes_late=900)],
    )
    intraday_levels = [row[1:3] for row in collect_sorted_rows(job.marks.read())]
    assert intraday_levels == [(200, 0), (210, 1)] + [(230, 2)] * 11

    files_before = list_parquet_files(
        tmp_path / "intraday_levels"
    ) | list_parquet_files(tmp_path / "last_trades")
    apply_batch(job, spark, 2, [make_trade(4, "15:45", 13)])
    assert [file.parent.name for file in files_before if not file.exists()] == [
        "mark_number=12"
    ]
    assert collect_sorted_rows(job.marks.read())[-1][1] == 250


def test_running_query_picks_up_new_files(spark, tmp_path):
    job = TickBarAggregator(spark, str(tmp_path))
    landing_dir = f"{tmp_path}/landing"
    frame(spark, [make_trade(1, "10:00")], job.source).write.parquet(landing_dir)
    stream_df = read_landed_stream(spark, landing_dir, job.source)
    query = job.start(stream_df, f"{tmp_path}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
        frame(spark, [make_trade(2, "10:01")], job.source).write.parquet(
            landing_dir, mode="append"
        )
        # Wait twice: the first call may return after a trigger that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.bars(), "trades") == [(2,)]


def test_job_ingests_custom_landing_dir_across_runs(spark, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    for rows in ([make_bar("03-01", "A", 10)], [make_bar("03-04", "A", 11)]):
        frame(spark, rows, "price_bars").write.mode("append").parquet(landing_dir)
        bars_df = jobs.stream_current_bars(
            spark, "unused", landing=landing_dir, out_dir=str(tmp_path)
        )
    assert collect_sorted_rows(bars_df, "close") == [(10,), (11,)]


def test_backlog_processing_respects_files_per_batch(spark, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    for trade_date in ("03-01", "03-04"):
        frame(spark, [make_bar(trade_date, "A", 10)], "price_bars").write.mode(
            "append"
        ).parquet(landing_dir)
    jobs.stream_current_bars(
        spark, "", landing=landing_dir, out_dir=str(tmp_path), files_per_batch=1
    )
    assert len(list(tmp_path.glob("bar_deltas/slot=*"))) == 2
