"""Tests that validate fitted models against dense linear algebra and held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from equipoise.calendars import Calendar
from equipoise.functions.dates import timestamp_ntz_literal
from equipoise.models import bad_closes, risk, structure, supervised, volatility
from equipoise.operators.common.kernels import on_calendar
from equipoise.operators.stats.vectors import compute_gram_matrix, build_unit_vectors
from equipoise.plans.estimates import jobs
from equipoise.plans.market import Market
from equipoise.scope import Scope
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    frame,
    parse_timestamp,
    build_return_matrix,
    collect_sorted_rows,
    run_sql,
    write_market,
)

RETURNS_SCHEMA = "ticker string, trade_date date, total_return double"
NEXT_MEMBERSHIP_SQL = """
    WITH ends AS (
        SELECT max(date) AS date, lead(max(date)) OVER (ORDER BY max(date)) AS next_date
        FROM ($stocks_base) GROUP BY date_trunc('month', date)
    )
    SELECT ends.date, ticker, seat.rank IS NOT NULL AS is_member_next
    FROM ($stocks_base) JOIN ends USING (date)
    LEFT JOIN ($index_stocks) seat ON seat.date = next_date AND tickers = ticker
    WHERE ends.date >= DATE '2024-09-01' AND next_date IS NOT NULL
"""
WRONG_CLOSES_SQL = """
    SELECT trade_date, ticker, early / late NOT BETWEEN 0.9 AND 1.1 AS is_wrong
    FROM (SELECT trade_date, ticker, arg_min_null(close, fetched_at) AS early,
                 arg_max_null(close, fetched_at) AS late
          FROM price_bars WHERE trade_date >= DATE '2024-09-01' GROUP BY ALL)
    WHERE isfinite(early) AND isfinite(late) AND early > 0 AND late > 0
"""
VOLATILITIES_SQL = """
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month, stddev(total_return) AS actual
    FROM ($total_returns)
    GROUP BY 1, 2
    HAVING count(*) >= 10
    QUALIFY lag(month) OVER (PARTITION BY ticker ORDER BY month) = month - INTERVAL 1 MONTH
"""
LATE_MONTHS_SQL = f"FROM ({VOLATILITIES_SQL}) WHERE month >= DATE '2024-10-01'"


def build_normalized_returns(data_dir: str) -> pd.DataFrame:
    matrix = build_return_matrix(data_dir).loc[lambda pdf: pdf.any(axis=1)]
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def area_under_roc(scored_df, label_col: str) -> float:
    pdf = scored_df.toArrow().to_pandas()
    assert pdf["probability"].between(0, 1).all()
    positive_ranks = pdf["probability"].rank()[pdf[label_col]]
    num_negatives = (~pdf[label_col]).sum()
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / num_negatives


def test_clusters_are_compact_with_correct_centroid_distances(spark, either_market):
    vectors = build_normalized_returns(either_market)
    assignments = (
        jobs.return_clusters(spark, either_market)
        .toArrow()
        .to_pandas()
        .set_index("ticker")
    )
    assert sorted(assignments.index) == sorted(vectors.index)
    assignments = assignments.loc[vectors.index]
    centroids = vectors.groupby(assignments["cluster"]).mean()
    assert list(centroids.index) == list(range(len(centroids))) and len(centroids) <= 11

    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        assignments["distance"],
        distances[np.arange(len(assignments)), assignments["cluster"]],
        atol=1e-9,
    )
    assert (assignments["distance"] <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assignments["distance"].sum()
        <= 0.9 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_converges_on_random_noise(spark):
    noise = np.random.default_rng(0).normal(size=(600, 40))
    rows = [
        (f"T{s:03d}", day("01-01") + timedelta(d), r)
        for (s, d), r in np.ndenumerate(noise)
    ]
    assignments = structure.cluster_tickers(
        *build_unit_vectors(frame(spark, rows, RETURNS_SCHEMA), 1), clusters=4
    )
    labels = np.array([cluster for _, cluster, _ in collect_sorted_rows(assignments)])
    vectors = noise / np.linalg.norm(noise, axis=1, keepdims=True)
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99


def test_factors_match_leading_singular_vectors(spark, either_market):
    vectors = build_normalized_returns(either_market)
    _, singular_values, components = np.linalg.svd(vectors, full_matrices=False)
    factors = jobs.return_factors(spark, either_market).toArrow().to_pandas()
    assert set(factors["factor"]) == {1, 2, 3, 4, 5}
    for factor, factor_pdf in factors.sort_values("trade_date").groupby("factor"):
        component = components[factor - 1]
        sign = np.sign(component[np.abs(component).argmax()])
        np.testing.assert_allclose(factor_pdf["score"], sign * component, atol=1e-8)
        variance_share = singular_values[factor - 1] ** 2 / len(vectors)
        np.testing.assert_allclose(factor_pdf["variance_share"], variance_share)


def test_identical_returns_produce_one_cluster_and_one_factor(spark):
    rows = [
        (t, day("01-01") + timedelta(n), (-1) ** n / 100)
        for t in "ABC"
        for n in range(4)
    ]
    vectors, dates = build_unit_vectors(
        frame(spark, [*rows, ("FLAT", day("01-01"), 0)], RETURNS_SCHEMA), 1
    )
    assert (
        collect_sorted_rows(structure.cluster_tickers(vectors, dates, 11), "cluster")
        == [(0,)] * 3
    )
    assert (
        collect_sorted_rows(
            structure.compute_principal_factors(vectors, dates, 5), "factor"
        )
        == [(1,)] * 4
    )


def test_membership_forecast_meets_auc_threshold(spark, either_market, tmp_path):
    scored_df = jobs.membership_forecast(spark, either_market, out_dir=str(tmp_path))
    expected_labels = run_sql(either_market, NEXT_MEMBERSHIP_SQL)
    assert_same_rows(scored_df.drop("probability").toArrow(), expected_labels)
    auc = area_under_roc(scored_df, "is_member_next")
    assert auc >= 0.9
    metrics = spark.read.parquet(f"{tmp_path}/held_out_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_bad_close_model_meets_auc_threshold(spark, large_market):
    scored_df = jobs.bad_close_model(spark, large_market)
    assert_same_rows(
        scored_df.drop("probability").toArrow(), run_sql(large_market, WRONG_CLOSES_SQL)
    )
    assert area_under_roc(scored_df, "is_wrong") >= 0.9


def test_edge_case_rows_get_valid_predictions(spark, awkward_market):
    scores = jobs.bad_close_model(spark, awkward_market).toArrow()
    assert_same_rows(
        scores.drop_columns("probability"), run_sql(awkward_market, WRONG_CLOSES_SQL)
    )
    assert scores["probability"].to_pandas().between(0, 1).all()

    predictions = jobs.volatility_forecast(spark, awkward_market).toArrow()
    assert_same_rows(
        predictions.drop_columns("forecast"), run_sql(awkward_market, LATE_MONTHS_SQL)
    )
    assert predictions["forecast"].to_pandas().between(0, 1).all()


def test_bad_close_features_have_no_lookahead(spark, awkward_market):
    bars = Market(spark, awkward_market).bars
    as_of_bars = bars.where(
        col("fetched_at") < timestamp_ntz_literal(parse_timestamp("07-10 00:00"))
    )
    as_of_features, latest_features = (
        bad_closes.build_first_fetch_examples(df).drop("is_wrong")
        for df in (as_of_bars, bars)
    )
    matched_df = as_of_features.join(
        latest_features, ["trade_date", "ticker"], "left_semi"
    )
    assert not matched_df.isEmpty()
    assert matched_df.exceptAll(latest_features).isEmpty()


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([True, True], 0.75)])
def test_classifier_falls_back_to_base_rate_without_both_classes(
    spark, labels, expected
):
    train_df = frame(spark, [(1, label) for label in labels], "x double, y boolean")
    test_df = frame(spark, [(2, False)], "x double, y boolean")
    assert collect_sorted_rows(
        supervised.fit_predict_probability(train_df, test_df, ["x"], "y")
    ) == [(2, False, expected)]


def test_volatility_forecast_outperforms_median_baseline(spark, sample_market):
    predictions = jobs.volatility_forecast(spark, sample_market).toArrow()
    assert_same_rows(
        predictions.drop_columns("forecast"), run_sql(sample_market, LATE_MONTHS_SQL)
    )
    training = run_sql(
        sample_market, f"FROM ({VOLATILITIES_SQL}) WHERE month < DATE '2024-10-01'"
    )
    actual = predictions["actual"].to_numpy()
    forecast = predictions["forecast"].to_numpy()
    baseline_error = np.abs(actual - np.median(training["actual"])).mean()
    assert np.abs(actual - forecast).mean() <= 0.85 * baseline_error


def test_volatility_features_exclude_target_and_later_months(spark, awkward_market):
    returns = Market(spark, awkward_market).total_returns
    multiplier = when(col("trade_date") >= day("07-01"), 3).otherwise(1)
    scaled_returns = returns.withColumn(
        "total_return", col("total_return") * multiplier
    )
    original_features, perturbed_features = (
        volatility.build_monthly_examples(df)
        .where("month = '2024-07-01'")
        .drop("actual")
        .toArrow()
        for df in (returns, scaled_returns)
    )
    assert_same_rows(original_features, perturbed_features)


def test_portfolio_has_lower_tracking_error_than_equal_weighted_top_members(
    spark, either_market
):
    returns = build_return_matrix(either_market, min_returns=1).T
    index_returns = (
        run_sql(either_market, "$index_returns").to_pandas().set_index("trade_date")
    )
    returns, index_returns = returns.align(
        index_returns["index_return"], join="inner", axis=0
    )
    ranking = run_sql(either_market, "FROM ($current_members) ORDER BY rank")[
        "ticker"
    ].to_pylist()

    def compute_tracking_error(weights: pd.Series) -> float:
        holding_returns = returns.reindex(columns=weights.index, fill_value=0)
        return np.sqrt(((holding_returns @ weights - index_returns) ** 2).mean())

    portfolio = (
        jobs.tracking_portfolio(spark, either_market)
        .toArrow()
        .to_pandas()
        .set_index("ticker")
    )
    assert len(portfolio) <= 20 and set(portfolio.index) <= set(ranking)
    assert portfolio["weight"].min() > 0 and portfolio["weight"].sum() == pytest.approx(
        1
    )
    np.testing.assert_allclose(
        portfolio["tracking_error"], compute_tracking_error(portfolio["weight"])
    )
    assert compute_tracking_error(portfolio["weight"]) <= 0.9 * compute_tracking_error(
        pd.Series(0.05, ranking[:20])
    )


def test_risk_model_matches_dense_least_squares(spark):
    rng = np.random.default_rng(0)
    sectors = np.array(list("AAAAAABBBBCC"))
    num_days = 30
    returns = rng.normal(0, 0.02, (num_days, 12))
    log_caps = rng.normal(20, 2, (num_days, 12))
    rows = [
        (
            f"T{s}",
            day("01-01") + timedelta(d),
            returns[d, s],
            log_caps[d, s],
            sectors[s],
        )
        for d, s in np.ndindex(returns.shape)
    ]
    schema = (
        "ticker string, trade_date date, move double, log_cap double, sector string"
    )
    observations = frame(spark, rows, schema)
    holding_indices = [0, 1, 6]
    holdings = frame(
        spark,
        [(f"T{s}", sectors[s]) for s in holding_indices],
        "ticker string, sector string",
    )

    fits = risk.fit_daily_regressions(observations)
    stock_risks = risk.stock_risks(observations, fits)
    factor_returns = risk.factor_returns(fits)
    components = (
        risk.decompose_risk(holdings, stock_risks, factor_returns).toArrow().to_pandas()
    )

    size_exposures = (log_caps - log_caps.mean(axis=1, keepdims=True)) / log_caps.std(
        axis=1, keepdims=True
    )
    design_matrices = np.array(
        [np.column_stack([pd.get_dummies(sectors), size]) for size in size_exposures]
    )
    coefficients = np.array(
        [np.linalg.lstsq(x, y)[0] for x, y in zip(design_matrices, returns)]
    )
    residuals = returns - np.einsum("dsf,df->ds", design_matrices, coefficients)
    factor_variance = (
        252
        * (
            (coefficients @ design_matrices[-1][holding_indices].mean(axis=0)) ** 2
        ).mean()
    )
    specific_variance = (
        252 * (residuals[:, holding_indices] ** 2).mean() / len(holding_indices)
    )
    totals = components.groupby(components["kind"] == "specific")["variance"].sum()
    assert list(totals) == pytest.approx([factor_variance, specific_variance])
    assert components["volatility_contribution"].sum() == pytest.approx(
        np.sqrt(totals.sum())
    )


def test_market_factor_dominates_broad_index_risk(spark, sample_market):
    components = (
        jobs.factor_risk_model(spark, sample_market)
        .toArrow()
        .to_pandas()
        .groupby("kind")
        .sum()
    )
    assert components["variance_share"].sum() == pytest.approx(1)
    assert list(components.loc[["market", "sector"], "exposure"]) == pytest.approx(
        [1, 1]
    )
    assert components.at["market", "variance_share"] > 0.8
    assert 0 < components.at["specific", "variance_share"] < 0.1


def test_risk_model_includes_all_stocks_and_returns_through_as_of_date(spark, tmp_path):
    closes = {"A": [10, 20, 1], "B": [10, 10, 99], "NOSHARES": [10, 10, 5]}
    bars = [
        make_bar(f"01-0{n + 2}", t, close)
        for t in closes
        for n, close in enumerate(closes[t])
    ]
    data_dir = write_market(tmp_path / "data", bars, {"A": 1, "B": 2})
    scope = Scope(Calendar([day("01-03")]))
    jobs.factor_risk_model(spark, data_dir, out_dir=str(tmp_path), scope=scope)

    stock_risks, factor_returns, suspect_returns = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("stock_risks", "factor_returns", "suspect_returns")
    )
    size_exposures = dict(collect_sorted_rows(stock_risks, "ticker", "size"))
    assert size_exposures == pytest.approx(
        {"A": -(1.5**0.5), "B": 1.5**0.5, "NOSHARES": 0}
    )
    market_returns = collect_sorted_rows(
        factor_returns.where("kind = 'market'"), "trade_date", "factor_return"
    )
    assert market_returns == [(day("01-03"), pytest.approx(1 / 3))]
    assert collect_sorted_rows(suspect_returns, "ticker", "move") == [("A", 1)]


@pytest.mark.parametrize(("training", "expected"), [(0, 2), (1, 4)])
def test_volatility_model_fits_single_example_and_does_not_cap_forecast(
    spark, training, expected
):
    rows = [("A", day("01-01"), 2, 0, 0, 0, 0)] * training
    rows.append(("A", day("02-01"), 0, 0, 0, np.log(2), 0))
    feature_schema = ", ".join(f"{name} double" for name in volatility.FEATURES)
    examples = frame(
        spark, rows, f"ticker string, month date, actual double, {feature_schema}"
    )
    [(forecast,)] = collect_sorted_rows(
        volatility.fit_and_forecast(examples, day("02-01")), "forecast"
    )
    assert forecast == pytest.approx(expected, rel=1e-3)


def test_large_partition_is_vectorized_in_bounded_batches(spark, monkeypatch):
    def align_with_size_limit(batch, calendar):
        if len(batch) > 1000:
            raise MemoryError(f"{len(batch)} tickers at once")
        return on_calendar(batch, calendar)

    monkeypatch.setattr(
        "equipoise.operators.stats.vectors.on_calendar", align_with_size_limit
    )
    returns = spark.range(0, 1200 * 250, 1, 1).selectExpr(
        "string(id div 250) AS ticker",
        "date_add(date'2024-01-01', int(id % 250)) AS trade_date",
        "double(id % 7 - 3) AS total_return",
    )
    vectors, dates = build_unit_vectors(returns, 60)
    matrix = (np.arange(1200 * 250) % 7 - 3.0).reshape(1200, 250)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    np.testing.assert_allclose(
        compute_gram_matrix(vectors, len(dates)), matrix.T @ matrix, atol=1e-9
    )
