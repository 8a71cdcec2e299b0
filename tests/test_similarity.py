"""Tests that check list and stock similarity searches against brute-force pairwise results."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from equipoise.operators.common.tiles import merge_overlapping_groups
from equipoise.operators.stats import correlation
from equipoise.operators.stats.overlap import find_nearest_lists
from equipoise.operators.stats.vectors import build_unit_vectors
from equipoise.plans.estimates.jobs import approx_correlated_pairs
from tests.support import day, frame, build_return_matrix, collect_sorted_rows


def make_returns_df(spark, returns_pdf: pd.DataFrame):
    """Unpivot one column per ticker into a total returns DataFrame, dropping NaN as missing."""
    rows = [
        (t, day("01-01") + timedelta(n), r)
        for (n, t), r in returns_pdf.stack().dropna().items()
    ]
    return frame(spark, rows, "ticker string, trade_date date, total_return double")


def compute_exact_pairs(returns_pdf: pd.DataFrame, threshold: float) -> dict:
    correlated_pairs = returns_pdf.corr().stack().loc[lambda value: value >= threshold]
    return {(a, b): value for (a, b), value in correlated_pairs.items() if a < b}


def assert_high_recall(pairs_df, expected: dict):
    actual = {(a, b): value for a, b, value in collect_sorted_rows(pairs_df)}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.95 * len(expected) > 0


@pytest.mark.parametrize(("tier_base", "max_champions"), [(2, 1000), (4, 1000), (4, 8)])
def test_nearest_list_is_exact_with_skewed_ticker_frequencies(
    spark, tier_base, max_champions
):
    rng = random.Random(tier_base)
    tickers = range(120)
    weights = [1 / rank for rank in range(1, 121)]
    lists = {
        f"list{i:03d}": set(rng.choices(tickers, weights, k=rng.randrange(1, 12)))
        for i in range(200)
    }
    lists |= {"alone": {-1}, "copy": lists["list000"]}

    def find_best_match(url):
        members = lists[url]
        matches = [
            (o, len(members & t), len(members & t) / len(members | t))
            for o, t in sorted(lists.items())
        ]
        overlapping = [match for match in matches if match[0] != url and match[1]]
        return max(overlapping, key=lambda match: match[2], default=(None, 0, 0))

    rows = [
        (url, len(members), str(ticker))
        for url, members in lists.items()
        for ticker in members
    ]
    entries = frame(spark, rows, "url string, size int, ticker string")
    nearest = find_nearest_lists(entries, tier_base, max_champions, block_size=10)
    assert collect_sorted_rows(nearest) == [
        (url, *find_best_match(url)) for url in sorted(lists)
    ]


def test_covariances_across_blocks_use_pairwise_complete_observations(spark):
    rng = np.random.default_rng(0)
    returns_pdf = pd.DataFrame(rng.normal(size=(40, 9)), columns=list("ABCDEFGHI"))
    returns_pdf = returns_pdf.mask(rng.random(returns_pdf.shape) < 0.2).assign(
        FLAT=0.25
    )
    returns_pdf.loc[15:, "I"] = np.nan
    matrix = collect_sorted_rows(
        correlation.compute_covariances(
            make_returns_df(spark, returns_pdf), 20, block_size=3
        )
    )

    covariance = returns_pdf.cov(min_periods=20)
    pearson = returns_pdf.corr()
    assert [row[:2] for row in matrix] == sorted(
        (a, b) for a, b in covariance.stack().dropna().index if a <= b
    )
    for a, b, observations, *moments in matrix:
        assert observations == (returns_pdf[a] + returns_pdf[b]).count()
        expected = [covariance.at[a, b], None if "FLAT" in (a, b) else pearson.at[a, b]]
        assert moments == pytest.approx(expected)


def test_correlated_groups_are_transitive_but_pairs_require_shared_list(spark):
    signal, noise = np.random.default_rng(1).normal(size=(2, 80))
    returns_pdf = pd.DataFrame(
        dict.fromkeys("ABCDEF", signal) | {"G": noise, "FLAT": 0.0}
    )
    returns_pdf.loc[30:, "F"] = np.nan
    lists = {"one": ["A", "B", "G", "FLAT", "NOBARS"], "two": "BCDF", "three": "EG"}
    entries = frame(
        spark, [(u, t) for u in lists for t in lists[u]], "url string, ticker string"
    )
    groups = correlation.find_correlated_groups(
        entries, make_returns_df(spark, returns_pdf), 0.7, 60, 2
    )
    singletons = [(ticker, ticker, 1) for ticker in ("E", "F", "FLAT", "G", "NOBARS")]
    assert (
        collect_sorted_rows(groups)
        == [(ticker, "A", 4) for ticker in "ABCD"] + singletons
    )


def test_merges_near_duplicate_and_subset_lists_but_not_dissimilar_lists(spark):
    lists = {f"near{n}": set(range(50)) - {n} | {100 + n % 3} for n in range(40)}
    lists |= {"inside": {1, 2, 3}} | {f"far{n}": {-1, 200 + n} for n in range(20)}
    rows = [(url, ticker) for url, members in lists.items() for ticker in members]
    merged_rows = merge_overlapping_groups(
        frame(spark, rows, "url string, ticker int"), "url", "ticker"
    ).collect()
    assert sum(len(row.groups) for row in merged_rows) == len(rows)
    sizes = pd.Series([str(row.family) for row in merged_rows]).value_counts()
    assert sorted(sizes) == [2] * 20 + [53]


def test_pairs_in_merged_lists_still_require_shared_source_list(spark):
    signal, *noise = np.random.default_rng(3).normal(size=(11, 80))
    returns_pdf = pd.DataFrame(
        dict.fromkeys("XYZ", signal) | dict(zip("0123456789", noise))
    )
    lists = dict.fromkeys("abcdefg", "0123456789") | {
        "x": "0123456789XY",
        "z": "0123456789Z",
    }
    entries = frame(
        spark, [(u, t) for u in lists for t in lists[u]], "url string, ticker string"
    )
    groups = correlation.find_correlated_groups(
        entries, make_returns_df(spark, returns_pdf), 0.7, 60, 5
    )
    assert collect_sorted_rows(groups.where("ticker > '9'")) == [
        ("X", "X", 2),
        ("Y", "X", 2),
        ("Z", "Z", 1),
    ]


def test_lsh_finds_correlated_market_pairs_with_high_recall(spark, either_market):
    expected = compute_exact_pairs(build_return_matrix(either_market).T, 0.8)
    assert_high_recall(approx_correlated_pairs(spark, either_market), expected)


def test_lsh_finds_pairs_near_threshold_with_small_buckets(spark):
    signal, noise = np.random.default_rng(2).normal(size=(2, 100, 400))
    returns_pdf = pd.DataFrame(np.hstack([signal, signal + 0.72 * noise])).add_prefix(
        "T"
    )
    vectors, dates = build_unit_vectors(
        make_returns_df(spark, returns_pdf), 60, centred=True
    )
    pairs_df = correlation.find_similar_pairs(vectors, len(dates), 0.8, bucket_size=25)
    assert_high_recall(pairs_df, compute_exact_pairs(returns_pdf, 0.8))
