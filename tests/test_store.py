"""Tests for loading, incrementally updating, repairing and restating a stored index."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from equipoise.calendars import Calendar
from equipoise.operators.index.carry import LookbackExhaustedError
from equipoise.plans import pipeline
from equipoise.plans.index.jobs import backfill, date_slice
from equipoise.plans.market import Market
from equipoise.plans.upkeep import jobs
from equipoise.plans.variants.jobs import shared_panel_indices
from equipoise.scope import IndexRules, Scope
from equipoise.sources.dated_table import RulesMismatchError
from equipoise.sources.files import MARK_SUCCESS
from equipoise.sources.store import IndexStore, StoreLayout
from tests.support import (
    EARLY_TIMESTAMP,
    make_bar,
    day,
    make_universe_page,
    make_share_payload,
    parse_timestamp,
    collect_sorted_rows,
    write_landed_tables,
    write_market,
)

START, END = "2024-01-30", "2024-02-05"
SCOPE = Scope(Calendar.between(START, END))
CLOSES = {"01-30": 10, "01-31": 11, "02-01": 12, "02-02": 15, "02-05": 18}
BARS = [
    make_bar(trade_date, ticker, close)
    for trade_date, close in CLOSES.items()
    for ticker in "AB"
]
EXPECTED_LEVELS = [100, 110, 120, 150, 150, 150, 180]


@pytest.fixture
def data_dir(spark, tmp_path):
    request_log = [(1, parse_timestamp("02-05 18:00"), "2024-02-04", None)]
    return write_market(
        tmp_path / "data", BARS, {"A": 1, "B": 2}, run_requests=request_log
    )


@pytest.fixture
def corrected_dir(spark, tmp_path):
    """The same market data with the 1 February closes corrected from 12 to 10."""
    corrections = [make_bar("02-01", ticker, 10, "02-03 09:00") for ticker in "AB"]
    return write_market(tmp_path / "corrected", BARS + corrections, {"A": 1, "B": 2})


@pytest.fixture
def store(spark, tmp_path):
    return IndexStore(spark, str(tmp_path / "store"))


def read_stored_levels(store):
    return [value for _, value in collect_sorted_rows(store.levels())]


def read_table_files(store):
    return {
        path: path.read_bytes()
        for path in Path(store.folder).glob("*/load=*/*/*.parquet")
    }


def test_consecutive_backfills_match_single_run_and_rerun_is_idempotent(
    spark, data_dir, store
):
    expected = collect_sorted_rows(backfill(spark, data_dir, START, END))
    backfill(spark, data_dir, START, "2024-02-03", store.folder)
    backfill(spark, data_dir, "2024-02-04", END, store.folder)
    files_before = read_table_files(store)
    assert (
        collect_sorted_rows(backfill(spark, data_dir, START, END, store.folder))
        == expected
    )
    assert read_table_files(store) == files_before
    assert read_stored_levels(store) == EXPECTED_LEVELS


def test_backfill_loads_nothing_when_start_is_after_end(spark, data_dir, store):
    assert backfill(spark, data_dir, END, START, store.folder).isEmpty()
    assert not read_table_files(store)


def test_backfill_writes_nothing_on_invalid_date_or_exhausted_lookback(
    spark, data_dir, store
):
    with pytest.raises(ValueError, match="not a real date"):
        backfill(spark, data_dir, START, "2024-02-30", store.folder)
    with pytest.raises(LookbackExhaustedError):
        backfill(spark, data_dir, START, "2024-02-15", store.folder)
    assert not Path(store.folder).exists()


def test_incremental_update_defaults_to_today(spark, tmp_path, store):
    today = date.today()
    data_dir = write_market(
        tmp_path / "data", [make_bar(today - timedelta(1), "A", 10)], {"A": 3}
    )
    [(loaded_date, *metrics)] = collect_sorted_rows(
        jobs.incremental_update(spark, data_dir, None, None, store.folder)
    )
    assert today <= loaded_date <= date.today()
    assert metrics == [100, 1, 30]


def test_date_loaded_before_previous_day_keeps_base_value(spark, data_dir, store):
    for load_date in ("2024-01-31", "2024-01-30"):
        jobs.incremental_update(spark, data_dir, load_date, load_date, store.folder)
    assert read_stored_levels(store) == [100, 100]


def test_single_pass_replay_matches_sequential_requests(spark, tmp_path, store):
    date_ranges = [
        ("02-02", "02-03"),
        ("01-30", "02-04"),
        ("02-14", "02-16"),
        ("02-13", "02-14"),
    ]
    request_log = [
        (n, parse_timestamp("03-01 18:00"), *map(str, map(day, bounds)))
        for n, bounds in enumerate(date_ranges)
    ]
    data_dir = write_market(
        tmp_path / "data", BARS, {"A": 1, "B": 2}, run_requests=request_log
    )
    last_date_within_lookback = day("02-14")
    for start, end in date_ranges:
        capped_end = min(day(end), last_date_within_lookback)
        jobs.incremental_update(spark, data_dir, day(start), capped_end, store.folder)

    replay_store = IndexStore(spark)
    levels_df = jobs.run_replay(spark, data_dir, store_dir=replay_store.folder)
    assert [run_id for *_, run_id in collect_sorted_rows(levels_df)] == [
        1,
        1,
        1,
        0,
        0,
        1,
        3,
        2,
    ]
    for name, table in store.tables.items():
        assert collect_sorted_rows(
            replay_store.tables[name].read()
        ) == collect_sorted_rows(table.read())
    exhausted_df = spark.read.parquet(replay_store.problems.path("exhausted_requests"))
    assert collect_sorted_rows(exhausted_df) == [(2, day("02-15"))]


def test_corrections_are_ignored_until_audited_and_restated(
    spark, data_dir, corrected_dir, store
):
    jobs.incremental_update(spark, data_dir, START, "2024-02-01", store.folder)
    jobs.incremental_update(spark, corrected_dir, START, "2024-02-04", store.folder)
    assert read_stored_levels(store) == EXPECTED_LEVELS[:-1]

    def audit():
        diff_df = jobs.store_audit(
            spark, corrected_dir, store_dir=store.folder, scope=SCOPE
        )
        return collect_sorted_rows(diff_df.filter("changed_closes > 0"))

    def restate(scope):
        return jobs.upsert_by_date(
            spark,
            corrected_dir,
            restate_from="2024-02-01",
            store_dir=store.folder,
            scope=scope,
        )

    assert audit() == [(day("02-01"), 2, 0, 0, 2, 0)]
    actions = [
        action for _, action in collect_sorted_rows(restate(SCOPE), "date", "action")
    ]
    assert actions == ["kept"] * 2 + ["replaced"] * 4 + ["inserted"]
    assert read_stored_levels(store) == [100, 110, 100, 150, 150, 150, 180]
    assert audit() == []

    restated_scope = SCOPE.over(SCOPE.dates.since("2024-02-01"))
    assert restate(restated_scope).filter("value <> old_value").isEmpty()


def test_repair_fills_missing_dates_and_ignores_uncommitted_write(
    spark, data_dir, store
):
    market = Market(spark, data_dir, SCOPE)
    table = store.stocks_base
    table.fill(SCOPE.dates.through("2024-02-01"), lambda _: market.panel)
    store.index_values.fill(SCOPE.dates.through("2024-01-31"), lambda _: market.levels)
    partial_df = market.panel.filter("date = '2024-02-02' and ticker = 'A'")
    table.writer(partial_df).option(MARK_SUCCESS, "false").parquet(
        table.next_load("append")
    )
    files_before = read_table_files(store)

    repaired_df = jobs.restart_repair(spark, data_dir, store.folder, scope=SCOPE)
    assert [row[1:] for row in collect_sorted_rows(repaired_df)] == [
        (2, 2, value) for value in EXPECTED_LEVELS
    ]
    assert files_before.items() <= read_table_files(store).items()


def test_failed_write_commits_no_dates(spark, store):
    failing_expr = when(col("date") == day("02-02"), raise_error("lost")).otherwise(1.0)
    with pytest.raises(PySparkException):
        store.index_values.fill(
            SCOPE.dates,
            lambda dates: dates.frame(spark).withColumn("value", failing_expr),
        )
    assert store.index_values.missing(SCOPE.dates) == SCOPE.dates


def test_all_requested_dates_are_pending_when_store_is_missing(spark, data_dir, store):
    pending_df = jobs.pending_dates(spark, data_dir, store_dir=store.folder)
    assert collect_sorted_rows(pending_df) == [
        (name, day(pending_date), 1)
        for name in sorted(store.tables)
        for pending_date in ("02-04", "02-05")
    ]


def test_csv_reports_use_display_labels_and_refresh_independently(
    spark, data_dir, store
):
    backfill(spark, data_dir, START, "2024-01-31", store.folder, report_format="csv")
    jobs.incremental_update(spark, data_dir, START, END, store.folder)
    report_stats_df = jobs.report_refresh(
        spark,
        data_dir,
        reports=("index_summary",),
        store_dir=store.folder,
        report_format="csv",
    )
    assert collect_sorted_rows(report_stats_df) == [
        ("index_composition", 2, day("01-31")),
        ("index_composition_change", 2, day("01-31")),
        ("index_performance", 1, day("01-31")),
        ("index_summary", 1, day("02-05")),
    ]
    [summary_path] = Path(store.reports.folder).glob("index_summary/*.csv")
    assert summary_path.read_text().splitlines() == [
        "Latest Date,Latest Index Value,Best Day,Best Day Return (%),"
        "Worst Day,Worst Day Return (%),Aggregate Return (%)",
        "2024-02-05,180.0,2024-02-02,25.0,2024-02-03,0.0,80.0",
    ]


def test_publish_rejects_unknown_report(store):
    with pytest.raises(ValueError, match="unknown reports"):
        pipeline.publish_reports(store, ["index_summary", "nonsense"])


def test_date_slice_handles_non_trading_day_and_exposes_tables_to_sql(
    spark, data_dir, store
):
    jobs.incremental_update(spark, data_dir, START, END, store.folder)
    holdings_df = date_slice(spark, data_dir, day="2024-02-03", store_dir=store.folder)
    assert collect_sorted_rows(
        holdings_df, "rank", "ticker", "close", "weight", "value"
    ) == [
        (1, "B", 15, 0.5, 150),
        (2, "A", 15, 0.5, 150),
    ]
    assert spark.sql("SELECT max(value) FROM index_values").first()[0] == 180


def test_incremental_update_chains_from_dates_inserted_by_restatement(
    spark, data_dir, store
):
    jobs.incremental_update(spark, data_dir, START, "2024-01-31", store.folder)
    jobs.upsert_by_date(
        spark, data_dir, restate_from="2024-01-31", store_dir=store.folder, scope=SCOPE
    )
    jobs.incremental_update(spark, data_dir, "2024-02-06", "2024-02-06", store.folder)
    assert read_stored_levels(store) == [*EXPECTED_LEVELS, 180]
    assert store.stocks_base.read().count() == store.members().count() == 2 * 8


def test_update_with_mismatched_rules_raises_and_writes_nothing(spark, data_dir, store):
    jobs.incremental_update(spark, data_dir, START, START, store.folder)
    files_before = read_table_files(store)
    for rules in (
        IndexRules(top_n=1),
        IndexRules(base_value=10),
        IndexRules(max_age_days=5),
    ):
        with pytest.raises(RulesMismatchError):
            backfill(spark, data_dir, START, END, store.folder, rules=rules)
        with pytest.raises(RulesMismatchError):
            jobs.upsert_by_date(
                spark, data_dir, store_dir=store.folder, scope=Scope(rules=rules)
            )
    assert read_table_files(store) == files_before


def test_incremental_update_parses_only_new_pages_and_share_payloads(
    spark, data_dir, store
):
    jobs.incremental_update(spark, data_dir, START, START, store.folder)
    # Deliberately corrupt the processed rows: reparsing them would drop both stocks.
    pages = [
        (1, "list", EARLY_TIMESTAMP, 200, "spoiled"),
        (2, "other", EARLY_TIMESTAMP, 200, make_universe_page("C")),
    ]
    payloads = [
        make_share_payload("A", "spoiled"),
        make_share_payload("B", "spoiled"),
        make_share_payload("B", 5, "01-31 04:00"),
    ]
    write_landed_tables(
        Path(data_dir), price_bars=BARS, universe_pages=pages, share_payloads=payloads
    )
    loaded_df = jobs.incremental_update(
        spark, data_dir, "2024-01-31", "2024-01-31", store.folder
    )
    assert collect_sorted_rows(loaded_df) == [(day("01-31"), 110, 2, 11 * (1 + 5))]


def test_indices_share_one_panel_and_publish_outside_the_store(
    spark, data_dir, store, tmp_path
):
    dir_kwargs = {"store_dir": store.folder, "out_dir": f"{tmp_path}/out"}
    published_df = shared_panel_indices(
        spark, data_dir, sizes=(1, 2), scope=SCOPE, **dir_kwargs
    )
    latest_df = published_df.filter(col("date") == day("02-05"))
    assert collect_sorted_rows(
        latest_df, "index_name", "cumulative_pct_return", "index_tickers"
    ) == [
        ("top1", 80, "B"),
        ("top2", 80, "B,A"),
    ]
    assert len(list(Path(store.folder).glob("stocks_base/load=*"))) == 1
    assert len(list(tmp_path.glob("out/*/index_*"))) == 8
    layout = StoreLayout(members_table="top1_stocks", levels_table="top1_values")
    assert (
        read_stored_levels(IndexStore(spark, store.folder, layout=layout))
        == EXPECTED_LEVELS
    )
    with pytest.raises(RulesMismatchError):
        backfill(spark, data_dir, START, END, store.folder, layout=layout)


@pytest.mark.parametrize("same_run", [True, False])
def test_compaction_preserves_rows_and_deletes_only_files_from_same_run(
    spark, store, same_run
):
    def make_levels(dates, value=1.0):
        return dates.frame(spark).withColumn("value", lit(value))

    table = store.index_values
    for end in ("2024-02-01", END):
        table.fill(SCOPE.dates.through(end), make_levels)
    table.replace(make_levels(Calendar([day("02-01")]), 2.0))
    table.writer(make_levels(SCOPE.dates, 9.0)).option(MARK_SUCCESS, "false").parquet(
        table.next_load("compact")
    )
    assert read_stored_levels(store) == [1, 1, 2, 1, 1, 1, 1]

    compaction_store = store if same_run else IndexStore(spark, store.folder)
    report = (
        pipeline.compact(compaction_store).filter("dataset = 'index_values'").first()
    )
    assert (report.files_before, report.files_after) == (3, 1)
    files = read_table_files(store)
    assert (len(report.replaced_folders), len(files)) == (
        (0, 2) if same_run else (3, 5)
    )
    compaction_store.index_values.compact()
    assert read_table_files(store) == files

    table.fill(Calendar.between(START, "2024-02-06"), make_levels)
    table.replace(make_levels(Calendar([day("01-30")]), 3.0))
    assert read_stored_levels(store) == [3, 1, 2, 1, 1, 1, 1, 1]
