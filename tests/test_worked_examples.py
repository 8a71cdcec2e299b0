"""Tests for the audit and fund jobs on a dataset small enough to verify by hand.

The index has two constituents: A and B on the 2nd and 3rd. B has no bar on the 4th, so C
replaces it. The levels are 100, 100 * (1.2 + 0.8) / 2 = 100, and 100 * (1 + 1.2) / 2 = 110.
"""

from datetime import timedelta

import pytest

from equipoise.calendars import Calendar
from equipoise.plans.analytics import jobs as analytics
from equipoise.plans.index.jobs import chain_inputs
from equipoise.plans.quality import jobs as quality
from equipoise.plans.variants.jobs import free_float_index
from equipoise.scope import IndexRules, Scope
from tests.support import (
    make_bar,
    day,
    make_share_payload,
    parse_timestamp,
    collect_sorted_rows,
    write_landed_tables,
    write_market,
)

SCOPE = Scope(Calendar.between("2024-01-02", "2024-01-04"), IndexRules(top_n=2))
CLOSES = {"A": [10, 12, 12], "B": [10, 8, None], "C": [5, 5, 6], "b ": [None, 8, 9]}


def make_bars(closes: dict) -> list[tuple]:
    return [
        make_bar(trade_date, ticker, close)
        for ticker in closes
        for trade_date, close in zip(SCOPE.dates, closes[ticker])
        if close
    ]


def assert_rows_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    traded_at = parse_timestamp("01-04 15:59")
    off_book_at = traded_at + timedelta(seconds=1)
    ticks = [
        (1, "A", traded_at, traded_at, 12.1, 1),
        (2, "A", off_book_at, off_book_at, 50, 1, ["off_book"]),
        (3, "B", traded_at, traded_at, 8, 1),
        (4, "C", traded_at, traded_at, 5, 1),
    ]
    shares = {"A": 100, "B": '100, "floatPercent": 10', "C": 100}
    market_dir = tmp_path_factory.mktemp("worked")
    return write_market(market_dir, make_bars(CLOSES), shares, trade_ticks=ticks)


def test_chain_inputs_returns_breakdown_of_each_level(spark, data_dir):
    breakdown_df = chain_inputs(spark, data_dir, scope=SCOPE)
    assert_rows_approx_equal(
        collect_sorted_rows(
            breakdown_df, "moves", "growth", "prior_value", "value", "outcome"
        ),
        [
            (0, None, None, 100, "started"),
            (2, 1, 100, 100, "chained"),
            (2, 1.1, 100, 110, "chained"),
        ],
    )


def test_low_free_float_excludes_stock_from_index(spark, data_dir):
    levels_df = free_float_index(spark, data_dir, scope=SCOPE)
    assert collect_sorted_rows(levels_df, "value") == [(100,), (110,), (121,)]


def test_transaction_costs_apply_to_total_turnover(spark, data_dir):
    costs_df = analytics.turnover_costs(spark, data_dir, cost_rate=0.01, scope=SCOPE)
    assert_rows_approx_equal(
        [
            row[1:]
            for row in collect_sorted_rows(
                costs_df, "date", "entries", "traded", "net_value"
            )
        ],
        [(2, 1, 99), (0, 0.2, 99 * 0.998), (1, 1, 110 * 0.99 * 0.998 * 0.99)],
    )


def test_fund_capacity_includes_trade_in_stock_with_missing_bar(spark, data_dir):
    assert_rows_approx_equal(
        [
            row[1:]
            for row in collect_sorted_rows(
                analytics.fund_capacity(spark, data_dir, scope=SCOPE)
            )
        ],
        [
            (2, 0, 0.1 * 10_000 / 0.5, "A", "enter"),
            (2, 0, 0.1 * 9_000 / 0.1, "B", "stay"),
            (2, 1, 0.1 * 16_000 / 3 / 0.5, "C", "enter"),
        ],
    )


def test_trade_in_stock_with_missing_bar_can_limit_fund_capacity(spark, tmp_path):
    closes = {"A": [10, 10, 10], "B": [1, 1, None], "C": [5, 5, 5]}
    data_dir = write_market(tmp_path, make_bars(closes), {"A": 1, "B": 100, "C": 1})
    last_row = collect_sorted_rows(
        analytics.fund_capacity(spark, data_dir, scope=SCOPE)
    )[-1]
    assert last_row == (day("01-04"), 2, 1, 200, "B", "exit")


def test_entry_and_exit_returns_are_relative_to_index(spark, data_dir):
    assert_rows_approx_equal(
        collect_sorted_rows(
            analytics.entry_exit_returns(spark, data_dir, reach=1, scope=SCOPE)
        ),
        [("enter", -1, 1, 0), ("enter", 0, 1, 0.2 - 0.1), ("exit", -1, 1, -0.2)],
    )


def test_misspelled_tickers_reports_recoverable_close(spark, data_dir):
    assert collect_sorted_rows(quality.misspelled_tickers(spark, data_dir)) == [
        ("b ", "B", 2, 1, True)
    ]


def test_closes_are_reconciled_against_last_on_book_trade(spark, data_dir):
    assert_rows_approx_equal(
        collect_sorted_rows(
            quality.close_reconciliation(spark, data_dir),
            "ticker",
            "deviation",
            "status",
        ),
        [
            ("A", 12 / 12.1 - 1, "agrees"),
            ("B", None, "no_close"),
            ("C", 0.2, "differs"),
        ],
    )


def test_splits_are_reconciled_against_price_and_share_count(spark, tmp_path):
    # Values are (announced factor, new close, new share count), from a close of 100 and 10 shares.
    cases = {
        ("GOOD", "confirmed"): (2, 51, 20),
        ("SMALL", "confirmed"): (1.1, 91, 11),
        ("SAME_COUNT", "contradicted"): (2, 50, 10),
        ("NO_MOVE", "contradicted"): (1.1, 100, 10),
        ("NO_CLOSE", "unverified"): (2, None, 20),
        ("NO_COUNT", "unverified"): (2, 50, 0),
        ("CANCELLED", "void"): (0, 100, 10),
        ("SILENT", "unreported"): (None, 50, 20),
        ("CRASH", None): (None, 50, 10),
    }
    actions, closes, payloads = [], {}, []
    for action_id, ((ticker, _), (factor, close, share_count)) in enumerate(
        cases.items()
    ):
        actions += (
            []
            if factor is None
            else [(action_id, ticker, "split", day("01-03"), factor)]
        )
        closes[ticker] = [100, close]
        payloads += [
            make_share_payload(ticker, 10),
            make_share_payload(ticker, share_count, "02-01 04:00"),
        ]
    data_dir = write_landed_tables(
        tmp_path,
        price_bars=make_bars(closes),
        corporate_actions=actions,
        share_payloads=payloads,
    )
    actual = collect_sorted_rows(
        quality.split_reconciliation(spark, data_dir), "ticker", "status"
    )
    assert actual == sorted(case for case in cases if case[1])
