"""Tests for run date parsing, calendars and scopes."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from equipoise.calendars import Calendar, parse_date
from equipoise.scope import IndexRules, Scope
from tests.support import day

DATE_LIST_STRATEGY = st.lists(st.dates(date(2024, 1, 1), date(2024, 4, 1)), max_size=20)


@pytest.mark.parametrize(
    "text", ["", "2024-1-02", "20240102", "2024-02-30", "2024-01-02\n", "now"]
)
def test_parse_date_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_parse_date_defaults_to_today():
    before = date.today()
    assert before <= parse_date(None) <= date.today()


def test_date_range_is_inclusive_and_empty_when_reversed():
    assert list(Calendar.between("2024-02-28", "2024-03-01")) == [
        day("02-28"),
        day("02-29"),
        day("03-01"),
    ]
    assert not Calendar.between("2024-03-01", "2024-02-28")


def test_month_boundaries_use_available_dates():
    dates = Calendar(map(day, ["01-03", "01-20", "03-15"]))
    assert dates.month_starts() == Calendar(map(day, ["01-03", "03-15"]))
    assert dates.month_ends() == Calendar(map(day, ["01-20", "03-15"]))


@given(DATE_LIST_STRATEGY, st.integers(0, 9))
def test_as_of_date_is_latest_within_lookback(days, max_age):
    as_of_dates = Calendar(days).stand_ins(max_age)
    for target_date in Calendar.between("2023-12-25", "2024-04-20"):
        candidates = [
            d for d in days if timedelta(0) <= target_date - d <= timedelta(max_age)
        ]
        assert as_of_dates.get(target_date) == max(candidates, default=None)


def test_as_of_dates_do_not_overflow_max_date():
    assert Calendar([date.max]).stand_ins(9) == {date.max: date.max}


@pytest.mark.parametrize(
    "chosen", [[], ["01-05"], ["01-01", "01-02", "01-04", "01-30", "01-31"]]
)
def test_filter_matches_calendar_dates_exactly(spark, chosen):
    dates = Calendar(map(day, chosen))
    january = Calendar.between("2024-01-01", "2024-01-31")
    assert Calendar.of(january.frame(spark).filter(dates.covers("date"))) == dates


def test_point_in_time_scope_truncates_dates_and_sets_cutoff():
    scope = Scope().as_known_on("2024-06-30")
    assert (scope.dates.last, scope.known_before) == (
        day("06-30"),
        datetime(2024, 7, 1),
    )


@pytest.mark.parametrize(
    "rule", [{"top_n": 0}, {"base_value": float("nan")}, {"max_age_days": -1}]
)
def test_invalid_index_rules_are_rejected(rule):
    with pytest.raises(ValueError):
        IndexRules(**rule)
