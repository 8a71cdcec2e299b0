"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from equipoise.calendars import Calendar
from equipoise.catalog import JOBS
from equipoise.operators.index.members import get_member_bars, top_n_by_market_cap
from equipoise.plans.market import Market
from equipoise.scope import Scope
from equipoise.sources.store import IndexStore
from tests.support import day

# These jobs build a single lazy plan, so explaining the result shows all of their work.
SINGLE_PLAN_JOBS = [
    "adjusted_closes",
    "ewma_volatility",
    "market_breadth",
    "point_in_time_caps",
    "price_gaps",
    "rolling_ticker_stats",
    "split_reconciliation",
    "stale_prices",
]


@pytest.fixture
def plan_of(capsys, with_settings):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_bars_shuffle_input(plan: str) -> str:
    """Return the plan node that feeds the first shuffle above the price_bars scan."""
    above_scan = plan[: plan.index("price_bars")]
    return above_scan[above_scan.rindex("Exchange hashpartitioning") :].splitlines()[1]


def test_nightly_run_prunes_columns_and_pushes_down_date_filter(
    spark, sample_market, plan_of
):
    plan = plan_of(Market(spark, sample_market, Scope(Calendar([day("06-20")]))).quotes)
    [scan] = [line for line in plan.splitlines() if "price_bars" in line]
    assert "GreaterThanOrEqual(trade_date,2024-06-11)" in scan
    assert "LessThanOrEqual(trade_date,2024-06-20)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == ["trade_date", "ticker", "close", "fetched_at"]


def test_top_n_limits_each_partition_before_shuffle(spark, sample_market, plan_of):
    plan = plan_of(
        top_n_by_market_cap(Market(spark, sample_market).quotes, 100, ["trade_date"])
    )
    assert len(re.findall(r"WindowGroupLimit .*100, Partial", plan)) == 2


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_member_bars_are_partially_aggregated_before_shuffle(
    spark, sample_market, plan_of, with_settings, max_broadcast_rows
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    market = Market(spark, sample_market, Scope(Calendar([day("06-20")])))
    bars = get_member_bars(market.bars, market.members, max_broadcast_rows)
    plan = plan_of(bars)
    shuffle_input = find_bars_shuffle_input(plan)
    assert "partial_max_by" in shuffle_input
    is_filtered_first = (
        "LeftSemi" in plan[plan.index(shuffle_input) : plan.index("price_bars")]
    )
    assert is_filtered_first == (max_broadcast_rows > 0)
    assert bars.select("ticker").distinct().count() == 100


@pytest.mark.parametrize("job", SINGLE_PLAN_JOBS)
def test_job_uses_only_equi_joins_and_no_python_udfs(
    spark, sample_market, plan_of, job
):
    plan = plan_of(JOBS[job](spark, sample_market))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_single_date_read_scans_only_its_month_partition(spark, sample_market):
    market = Market(
        spark, sample_market, Scope(Calendar.between("2024-01-30", "2024-03-02"))
    )
    table = IndexStore(spark).stocks_base
    table.fill(market.scope.dates, lambda _: market.panel)
    [file] = table.read(Calendar([day("02-10")])).inputFiles()
    assert "period=2024-02-01" in file
