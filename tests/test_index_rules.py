"""Tests for index rules and reports, using small cases that can be verified by hand."""

import math
from datetime import timedelta

import pytest

from equipoise.calendars import Calendar
from equipoise.operators.index import reports
from equipoise.operators.index.carry import LookbackExhaustedError
from equipoise.operators.index.holdings import (
    select_buffered_members,
    compute_capped_weights,
)
from equipoise.operators.index.levels import chain_levels
from equipoise.operators.index.members import prefilter_top_n_candidates
from equipoise.plans import pipeline
from equipoise.plans.index import jobs
from equipoise.plans.market import Market
from equipoise.scope import IndexRules, Scope
from equipoise.sources.store import IndexStore
from tests.support import make_bar, day, frame, collect_sorted_rows, write_market

TOP_TWO_RULES = IndexRules(top_n=2)


def levels(spark, *values):
    rows = [
        (day("01-01") + timedelta(offset), value) for offset, value in enumerate(values)
    ]
    return frame(spark, rows, "date date, value double")


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    """Backfill Thursday to Tuesday, with a missing price on Monday and a new listing on Tuesday."""
    closes = {
        "AAA": [10, 11, 9.9, 10.89],
        "BBB": [4, 4.2, math.nan, 4],
        "CC-C": [10, 12, 12.6, 12.6],
        "DDD": [None, None, None, 200],
        "EEE": [5, 5, 5, 5],
        "UNLISTED": [999, 999, 999, 999],
    }
    dates = ["01-04", "01-05", "01-08", "01-09"]
    bars = [
        make_bar(date, ticker, close)
        for ticker in closes
        for date, close in zip(dates, closes[ticker])
    ]
    shares = {"AAA": 100, "BBB": 200, "CC-C": 50, "DDD": 10, "EEE": 0}
    data_dir = write_market(tmp_path_factory.mktemp("week"), bars, shares)
    store = IndexStore(spark)
    jobs.backfill(
        spark, data_dir, "2024-01-04", "2024-01-09", store.folder, rules=TOP_TWO_RULES
    )
    return store


def test_forward_fills_weekends_but_not_individual_missing_prices(week):
    counts = week.stocks_base.read().groupBy("date").count()
    assert [count for _, count in collect_sorted_rows(counts)] == [3, 3, 3, 3, 2, 4]


def test_quotes_excluded_from_panel_are_reported_with_reason(spark, week):
    excluded_df = spark.read.parquet(week.problems.path("unusable_quotes"))
    assert collect_sorted_rows(excluded_df.groupBy("ticker", "problem").count()) == [
        ("BBB", "no_close", 1),
        ("DDD", "no_close", 3),
        ("EEE", "no_shares", 4),
    ]


def test_new_member_contributes_immediately_unless_previous_close_is_missing(week):
    values = [value for _, value in collect_sorted_rows(week.levels())]
    assert values == [100, 107.5, 107.5, 107.5, 104.81, 115.29]


def test_cumulative_return_starts_from_first_report_row(week):
    assert [
        row[2:] for row in collect_sorted_rows(week.reports.read("index_performance"))
    ] == [
        (7.5, 0),
        (0, 0),
        (0, 0),
        (-2.5023, -2.5023),
        (9.999, 7.2465),
    ]


def test_cumulative_return_from_first_level_matches_summary(week):
    report = reports.performance(week.levels(), from_first_level=True)
    assert collect_sorted_rows(report)[-1] == (day("01-09"), 115.29, 9.999, 15.29)
    assert collect_sorted_rows(week.reports.read("index_summary")) == [
        (day("01-09"), 115.29, day("01-09"), 10, day("01-08"), -2.5, 15.29)
    ]


def test_composition_is_ordered_by_rank(week):
    compositions = [
        tickers
        for _, tickers in collect_sorted_rows(week.reports.read("index_composition"))
    ]
    assert compositions == ["AAA,BBB"] * 4 + ["AAA,CC-C", "DDD,AAA"]


def test_all_members_are_reported_as_added_on_first_date(week):
    changes = [
        row[1:]
        for row in collect_sorted_rows(week.reports.read("index_composition_change"))
    ]
    unchanged = [("", "", "AAA BBB")] * 3
    replacements = [("CC-C", "BBB", "AAA"), ("DDD", "CC-C", "AAA")]
    assert changes == [("AAA BBB", "", ""), *unchanged, *replacements]


@pytest.mark.parametrize("name", sorted(set(pipeline.REPORTS) - {"index_summary"}))
def test_reports_are_written_in_date_order(week, name):
    dates = [row.date for row in week.reports.read(name).collect()]
    assert dates == sorted(dates)


def test_panel_gaps_restart_level_chaining(spark):
    closes = [
        ("02-01", "A", 10),
        ("02-02", "A", 12),
        ("02-03", "B", 5),
        ("02-04", "B", 5.5),
        ("02-06", "B", 0),
        ("02-07", "B", 3),
        ("02-08", "B", 6),
    ]
    store = IndexStore(spark)
    scope = Scope(Calendar.between("2024-02-01", "2024-02-10"))
    rows = [(day(date), ticker, close, 1, close) for date, ticker, close in closes]
    store.stocks_base.fill(
        scope.dates, lambda _: frame(spark, rows, store.stocks_base.schema)
    )
    pipeline.load_members(store, scope)
    pipeline.load_levels(store, scope)
    assert {date.day: value for date, value in collect_sorted_rows(store.levels())} == {
        1: 100,
        2: 120,
        4: 110,
        6: 100,
        8: 200,
        10: 100,
    }
    missing_dates_df = spark.read.parquet(store.problems.path("dates_without_level"))
    assert [date.day for (date,) in collect_sorted_rows(missing_dates_df)] == [
        3,
        5,
        7,
        9,
    ]


def test_chaining_uses_rounded_previous_level(spark):
    rows = [(date, 1, 1.00004) for date in Calendar.between("2024-01-01", "2024-12-31")]
    levels_df = chain_levels(
        frame(spark, rows, "date date, members long, growth double"), 100.0
    )
    assert collect_sorted_rows(levels_df.select("value").distinct()) == [(100,)]


def test_prices_are_forward_filled_for_at_most_nine_days(spark, tmp_path):
    data_dir = write_market(
        tmp_path, [make_bar("03-01", "A", 10), make_bar("03-11", "OTHER", 1)], {"A": 1}
    )
    market = Market(
        spark, data_dir, Scope(Calendar.between("2024-03-10", "2024-03-10"))
    )
    assert collect_sorted_rows(market.panel) == [(day("03-10"), "A", 10, 1, 10)]
    with pytest.raises(LookbackExhaustedError) as exc_info:
        collect_sorted_rows(
            market.within(Scope(Calendar.between("2024-03-10", "2024-03-11"))).panel
        )
    assert list(exc_info.value.dates) == [day("03-11")]


def test_null_correction_invalidates_earlier_close(spark, tmp_path):
    bars = [
        make_bar("03-01", "A", 10),
        make_bar("03-01", "A", None, "03-05 08:00"),
        make_bar("03-01", "B", 1),
    ]
    scope = Scope(Calendar([day("03-01")]))
    market = Market(spark, write_market(tmp_path, bars, {"A": 1, "B": 1}), scope)
    assert collect_sorted_rows(market.panel, "ticker") == [("B",)]
    assert (
        len(collect_sorted_rows(market.within(scope.as_known_on("2024-03-04")).panel))
        == 2
    )


def test_market_cap_ties_are_broken_by_ascending_ticker(spark, tmp_path):
    shares = dict.fromkeys(["b", "C", "B"], 1)
    data_dir = write_market(
        tmp_path, [make_bar("03-01", ticker, 10) for ticker in shares], shares
    )
    members = Market(
        spark, data_dir, Scope(Calendar([day("03-01")]), TOP_TWO_RULES)
    ).members
    assert collect_sorted_rows(members, "rank", "ticker") == [(1, "B"), (2, "C")]


def test_prefilter_retains_top_n_with_few_extra_rows(spark):
    caps = [None, -1e12, 0, *[1.01**power for power in range(200, 1200)]]
    rows = [(day("01-02"), cap) for cap in caps] + [
        (day("01-03"), cap) for cap in caps[:4]
    ]
    candidates = collect_sorted_rows(
        prefilter_top_n_candidates(
            frame(spark, rows, "trade_date date, market_cap double"), 50
        )
    )
    assert set(rows[-54:-4] + rows[-3:]) <= set(candidates)
    assert len(candidates) <= 60


def test_single_level_produces_empty_reports(spark):
    assert reports.performance(levels(spark, 100)).isEmpty()
    assert reports.summary(levels(spark, 100)).isEmpty()


def test_return_ties_are_broken_by_earliest_date(spark):
    summary = reports.summary(levels(spark, 100, 200, 100, 200, 100))
    assert collect_sorted_rows(summary, "best_day", "worst_day") == [
        (day("01-02"), day("01-03"))
    ]


def test_null_return_after_zero_level_ranks_worst(spark):
    summary = reports.summary(levels(spark, 100, 0, 0))
    assert collect_sorted_rows(summary) == [
        (day("01-03"), 0, day("01-02"), -100, day("01-03"), None, -100)
    ]


def test_member_is_retained_until_it_leaves_rank_buffer(spark):
    rankings = {"01-01": "ABC", "01-02": "ACB", "01-05": "ADC"}
    rows = [
        (day(date), t, rank)
        for date in rankings
        for rank, t in enumerate(rankings[date], start=1)
    ]
    members = select_buffered_members(
        frame(spark, rows, "date date, ticker string, rank int"), 2
    )
    assert [row[1:] for row in collect_sorted_rows(members)] == [
        ("A", 1, True),
        ("B", 2, True),
        ("A", 1, False),
        ("B", 3, False),
        ("A", 1, False),
        ("D", 2, True),
    ]


def test_caps_weights_that_exceed_limit_after_redistribution(spark):
    rows = [
        (day("01-01"), str(rank), rank, cap)
        for rank, cap in enumerate([70, 20, 6, 4, -1], 1)
    ]
    members = frame(
        spark, rows, "date date, ticker string, rank int, market_cap double"
    )
    weights = [
        weight
        for *_, weight in collect_sorted_rows(compute_capped_weights(members, 0.35))
    ]
    assert weights == pytest.approx([0.35, 0.35, 0.18, 0.12])
