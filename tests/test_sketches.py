"""Tests that sketch estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from equipoise.operators.stats import sketches
from equipoise.plans.estimates import jobs
from tests.support import day, collect_sorted_rows, run_sql

ACTIVE_TICKERS_SQL = """
    SELECT period, date_trunc(period, trade_date)::DATE AS start, count(DISTINCT ticker) AS tickers
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS period FROM price_bars WHERE volume > 0)
    GROUP BY 1, 2
"""
FEED_SHARES_SQL = """
    SELECT traded_at::DATE AS day, ticker, count(*) AS own_rows,
           sum(count(*)) OVER (PARTITION BY day)::BIGINT AS day_rows
    FROM trade_ticks
    GROUP BY 1, 2
"""


def test_cap_quantiles_are_observed_values_within_rank_error(spark, either_market):
    sql = "SELECT date, list(market_cap ORDER BY market_cap) AS caps FROM ($stocks_base) GROUP BY 1"
    caps_by_date = {
        row["date"]: np.array(row["caps"])
        for row in run_sql(either_market, sql).to_pylist()
    }
    quantiles = collect_sorted_rows(jobs.approx_cap_quantiles(spark, either_market))
    assert len(quantiles) == 6 * len(caps_by_date)
    for date, percentile, num_tickers, cap in quantiles:
        assert num_tickers == len(caps_by_date[date])
        ranks = np.flatnonzero(caps_by_date[date] == cap) + 1
        assert (
            np.abs(ranks - num_tickers * percentile / 100).min()
            <= 0.001 * num_tickers + 1
        )


def test_active_ticker_estimates_are_within_tolerance(spark, either_market):
    exact_counts = run_sql(either_market, ACTIVE_TICKERS_SQL).to_pylist()
    estimates = collect_sorted_rows(jobs.approx_active_tickers(spark, either_market))
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        {(row["period"], row["start"]): row["tickers"] for row in exact_counts},
        rel=0.03,
    )


def test_high_cardinality_sketches_merge_and_ignore_duplicates(spark):
    bars = spark.range(400_000).select(
        date_add(lit(day("01-02")), (col("id") / 200_000).cast("int")).alias(
            "trade_date"
        ),
        (col("id") % 300_000).cast("string").alias("ticker"),
        lit(1).alias("volume"),
    )
    estimates = collect_sorted_rows(
        sketches.estimate_active_tickers(sketches.build_daily_ticker_sketches(bars))
    )
    estimates_with_duplicates = sketches.estimate_active_tickers(
        sketches.build_daily_ticker_sketches(bars.union(bars.repartition(3)))
    )
    assert collect_sorted_rows(estimates_with_duplicates) == estimates
    assert [row[2] for row in estimates] == pytest.approx(
        [200_000] * 2 + [300_000] * 2, rel=0.03
    )


def test_reports_all_heavy_hitters_and_no_infrequent_tickers(spark, either_market):
    heavy_hitters = collect_sorted_rows(jobs.approx_heavy_tickers(spark, either_market))
    reported = {row[:2]: row[2:] for row in heavy_hitters}
    assert reported
    for expected in run_sql(either_market, FEED_SHARES_SQL).to_pylist():
        share = expected["own_rows"] / expected["day_rows"]
        key = (expected["day"], expected["ticker"])
        assert share >= 0.005 if key in reported else share < 0.01
        if key in reported:
            estimate, day_rows = reported[key]
            assert day_rows == expected["day_rows"]
            assert abs(estimate - expected["own_rows"]) <= 0.005 * day_rows


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    ticker = (
        when(bucket < 10, "HEAVY").when(bucket < 14, "LIGHT").otherwise(F.hex("id"))
    )
    traded_at = lit(day("01-02")).cast("timestamp_ntz")
    ticks = spark.range(500_000).withColumns({"ticker": ticker, "traded_at": traded_at})
    [(_, heavy_hitter, estimate, _)] = collect_sorted_rows(
        sketches.find_heavy_hitters(ticks, 0.01)
    )
    assert (heavy_hitter, estimate) == ("HEAVY", pytest.approx(5000, abs=1250))
