"""Test the continuous index on the market events and data errors that break the published index."""

import pytest

from equipoise.calendars import Calendar
from equipoise.plans.history.jobs import security_prices
from equipoise.plans.variants.jobs import continuous_index
from equipoise.scope import IndexRules, Scope
from tests.support import make_bar, day, collect_sorted_rows, write_market

SESSIONS = ["01-02", "01-03", "01-04", "01-05", "01-09", "01-10"]
CLOSES = {
    "HALT": [10, 10, None, None, 15, 15],
    "OLD": [10, 10, None, None, None, None],
    "NEW": [None, None, 16, 16, 16, 16],
    "GONE": [10, 10, 10, None, None, None],
    "SPLIT": [10, 5, 5, 5, 5, 5],
    "TWO": [10, 10, 10, 10, 10, 10],
    "TWO-B": [5, 9, 5, 9, 5, 9],
    "TYPO": [10, 10, 10, None, 10, 10],
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Return the index levels and member symbols, each keyed by day of January."""
    tmp_dir = tmp_path_factory.mktemp("continuous")
    bars = [
        make_bar(session, t, close)
        for t in CLOSES
        for session, close in zip(SESSIONS, CLOSES[t])
        if close
    ]
    invalid_bar = list(make_bar("01-05", "TYPO", 10))
    invalid_bar[5] = 1000
    data_dir = write_market(
        tmp_dir / "data",
        [
            *bars,
            tuple(invalid_bar),
            make_bar("01-08", "SPLIT", 50),
            make_bar("01-07", "OFFER", 5),
        ],
        {ticker: 100 for ticker in CLOSES if ticker != "NEW"},
        exchange_calendar=[(1, day("01-08"), False)],
        corporate_actions=[
            (1, "OLD", "rename", day("01-04"), None, "NEW"),
            (2, "SPLIT", "split", day("01-03"), 2),
        ],
        listings=[
            ("TWO", "Two Inc."),
            ("TWO-B", "Two Inc."),
            ("OLD", "Renamed Inc.", None, None, None, day("01-04")),
            ("GONE", "Gone Inc.", None, None, None, day("01-05")),
        ],
    )
    scope = Scope(Calendar.between("2024-01-02", "2024-01-10"))
    levels = continuous_index(spark, data_dir, out_dir=str(tmp_dir), scope=scope)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_dir}/closes_set_aside"), "ticker", "problem"
    ) == [
        ("OFFER", "offer_price"),
        ("SPLIT", "closed_day"),
        ("TYPO", "outside_range"),
    ]
    members = spark.read.parquet(f"{tmp_dir}/continuous_members")
    members_by_day = {}
    for date, symbol in collect_sorted_rows(members, "date", "symbol"):
        members_by_day.setdefault(date.day, set()).add(symbol)
    return {row.date.day: row for row in levels.collect()}, members_by_day


def test_selects_one_share_class_per_company_and_adjusts_for_splits(index):
    levels, members_by_day = index
    assert members_by_day[3] == {"HALT", "OLD", "GONE", "SPLIT", "TWO", "TYPO"}
    assert levels[3].value == 100


def test_renamed_stock_retains_membership_and_return(index):
    levels, members_by_day = index
    assert levels[4].daily_return == pytest.approx(0.6 / 6)
    assert "NEW" in members_by_day[5]


def test_delisted_stock_is_removed_and_invalid_close_counts_as_halt(index):
    levels, members_by_day = index
    assert "GONE" not in members_by_day[5]
    assert (levels[5].daily_return, levels[5].members, levels[5].halted_members) == (
        0,
        5,
        2,
    )


def test_holiday_bar_does_not_create_trading_session(index):
    levels, members_by_day = index
    assert not members_by_day.keys() & {6, 7, 8}
    assert [levels[closed_day].value for closed_day in (6, 7, 8)] == pytest.approx(
        [110] * 3
    )


def test_halted_stock_contributes_full_return_when_trading_resumes(index):
    levels, _ = index
    assert levels[9].daily_return == pytest.approx(0.5 / 5)
    assert levels[10].value == pytest.approx(121)


def test_full_year_has_no_missing_dates_or_level_jumps(spark, sample_market):
    levels = (
        continuous_index(spark, sample_market).toArrow().to_pandas().sort_values("date")
    )
    assert list(levels["date"]) == list(Scope().dates)
    assert levels["value"].pct_change().abs().max() < 0.05
    assert set(levels["members"]) == {0, 100}


def test_only_existing_members_are_retained_through_long_halt_across_runs(
    spark, tmp_path
):
    first, second, *halt_dates, last = days = Calendar.between(
        "2024-01-01", "2024-01-24"
    )
    bars = [make_bar(session, ticker, 10) for session in days for ticker in "ABC"]
    bars += [
        make_bar(first, "HALT", 10),
        make_bar(second, "HALT", 10),
        make_bar(last, "HALT", 1),
    ]
    # Many small stocks stop quoting. One would be large enough to replace C when it is delisted.
    bars += [
        make_bar(session, f"OUT{n}", 5) for session in (first, second) for n in range(9)
    ]
    bars += [make_bar(session, "TINY", 1) for session in days]
    data_dir = write_market(
        tmp_path / "data",
        bars,
        {ticker: 1 for _, ticker, *_ in bars},
        listings=[("C", None, None, None, None, day("01-08"))],
    )
    for dates in (days.through(halt_dates[9]), Calendar([last])):
        scope = Scope(dates, IndexRules(top_n=4))
        continuous_index(spark, data_dir, out_dir=str(tmp_path), scope=scope)

    levels = continuous_index(
        spark, data_dir, out_dir=str(tmp_path), scope=scope.over(days)
    )
    assert len(halt_dates) == 21
    assert [row[1] for row in collect_sorted_rows(levels)] == pytest.approx(
        [100] * 23 + [77.5]
    )
    members = spark.read.parquet(f"{tmp_path}/continuous_members")
    assert {symbol for (symbol,) in collect_sorted_rows(members, "symbol")} == {
        "A",
        "B",
        "C",
        "HALT",
        "TINY",
    }


def test_returns_from_late_arriving_bars_are_applied_in_next_run(spark, tmp_path):
    on_time_bars = [
        make_bar("01-02", "A", 10),
        make_bar("01-02", "B", 10),
        make_bar("01-03", "B", 10),
    ]
    late_bars = [make_bar("01-03", "A", 12), make_bar("01-04", "B", 14)]
    new_bars = [make_bar("01-05", "A", 12), make_bar("01-05", "B", 14)]
    for end, bars in [
        ("2024-01-04", on_time_bars),
        ("2024-01-05", on_time_bars + late_bars + new_bars),
    ]:
        data_dir = write_market(tmp_path / end, bars, {"A": 1, "B": 1})
        scope = Scope(Calendar.between("2024-01-02", end))
        levels = continuous_index(spark, data_dir, out_dir=str(tmp_path), scope=scope)
    assert [row[1] for row in collect_sorted_rows(levels)] == pytest.approx(
        [100, 100, 100, 130]
    )


@pytest.fixture
def reused_symbol(spark, tmp_path):
    """Write a market where A was renamed to B, another company reuses A, and C becomes D on Jan 4."""
    days = Calendar.between("2024-01-02", "2024-01-05")
    closes = {"A": [10, None, 10, 10], "B": [40] * 4, "E": [1] * 4}
    closes |= {"C": [8, 8], "D": [None, None, 4, 4]}
    return write_market(
        tmp_path / "data",
        [
            make_bar(session, t, close)
            for t in closes
            for session, close in zip(days, closes[t])
            if close
        ],
        dict.fromkeys("ABCE", 1),
        corporate_actions=[
            (1, "A", "rename", day("06-01").replace(2015), None, "B"),
            (2, "C", "rename", day("01-04"), None, "D"),
            (3, "D", "split", day("01-04"), 2),
        ],
        listings=[("A", "Newer Inc.", None, None, day("06-01").replace(2020))],
        exchange_calendar=[
            (row_id, session, True) for row_id, session in enumerate(days)
        ],
    )


def test_reused_symbol_does_not_merge_two_companies(spark, reused_symbol):
    scope = Scope(Calendar.between("2024-01-03", "2024-01-05"))
    levels = continuous_index(spark, reused_symbol, scope=scope)
    assert collect_sorted_rows(levels, "value", "members") == [(100, 4)] * 3


def test_price_history_tracks_security_across_symbol_changes(
    spark, reused_symbol, tmp_path
):
    prices = security_prices(
        spark, reused_symbol, end="2024-01-04", out_dir=str(tmp_path)
    )
    assert [
        row[:1] + row[2:]
        for row in collect_sorted_rows(prices.where("security in ('A', 'D')"))
    ] == [
        ("A", "A", False, 10),
        ("A", "A", True, 10),
        ("A", "A", False, 10),
        ("D", "C", False, 4),
        ("D", "C", False, 4),
        ("D", "D", False, 4),
    ]
    rejected_bars = spark.read.parquet(f"{tmp_path}/bars_set_aside")
    assert (
        collect_sorted_rows(rejected_bars, "trade_date", "problem")
        == [(day("01-05"), "no_session")] * 4
    )
