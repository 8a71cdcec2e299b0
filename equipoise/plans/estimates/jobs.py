"""Jobs that compute approximate market statistics and fit models.

The forecasting jobs train on examples before ``holdout_from``, predict on the holdout set, and
write evaluation metrics to ``held_out_quality``.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from equipoise.calendars import DateArgument, parse_date
from equipoise.functions.dates import date_literal
from equipoise.models import (
    bad_closes,
    membership,
    risk,
    structure,
    supervised,
    volatility,
)
from equipoise.models.tracking import fit_tracking_weights
from equipoise.operators.common.days import filter_to_latest_date
from equipoise.operators.index.carry import on_calendar
from equipoise.operators.index.members import (
    compute_index_returns,
    filter_to_member_tickers,
)
from equipoise.operators.index.panel import with_listing_attributes
from equipoise.operators.market.cleaning import (
    validate_closes,
    filter_invalid_closes,
    filter_valid_closes,
)
from equipoise.operators.market.quality import find_gaps
from equipoise.operators.market.shares import latest_lookups
from equipoise.operators.stats import sketches, tickers
from equipoise.operators.stats.correlation import find_similar_pairs
from equipoise.operators.stats.vectors import build_unit_vectors
from equipoise.plans.market import Market
from equipoise.scope import DEFAULT_SCOPE, Scope
from equipoise.sources.outputs import Outputs
from equipoise.sources.scratch import materialize

log = logging.getLogger(__name__)


def approx_cap_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.001,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Estimate daily market cap quantiles (small, mid and large cap cutoffs) without a full sort.

    Returns:
        One row per ``date`` and ``percent``: the exact number of ``tickers``, and a
        ``market_cap`` whose relative rank error is at most ``rank_error``.
    """
    quantiles = sketches.estimate_cap_quantiles(
        Market(spark, data_dir, scope).quotes, percents, rank_error
    )
    daily_quantiles = on_calendar(quantiles, scope).filter(col("tickers") > 0)
    return daily_quantiles.select("date", "percent", "tickers", "market_cap")


def approx_active_tickers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct tickers with volume per day, month and year.

    Daily sketches are written to ``daily_ticker_sketches`` and merged for longer periods, which
    avoids rescanning the bars.

    Returns:
        One row per ``period`` and ``period_start``, with ``tickers`` accurate to about 1%.
    """
    daily_sketches = sketches.build_daily_ticker_sketches(Market(spark, data_dir).bars)
    return sketches.estimate_active_tickers(
        Outputs(spark, out_dir).write("daily_ticker_sketches", daily_sketches)
    )


def approx_heavy_tickers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find tickers that account for at least ``share`` of a day's ticks, including duplicates.

    These are the hot keys that would skew a job that groups the feed by ticker.

    Returns:
        One row per ``trade_date`` and heavy-hitter ``ticker``, with its ``estimated_rows`` and the
        exact ``day_rows``. Tickers below half the threshold are never reported.
    """
    return sketches.find_heavy_hitters(
        Market(spark, data_dir).landed("trade_ticks"), share
    )


def approx_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_correlation: float = 0.8,
    min_returns: int = 60,
) -> DataFrame:
    """Find pairs of stocks with highly correlated returns across the whole market.

    Locality-sensitive hashing avoids an all-pairs comparison and misses fewer than 1% of matches.

    Returns:
        One row per ``ticker_a`` < ``ticker_b``, with their exact ``correlation``.
    """
    vectors, dates = build_unit_vectors(
        Market(spark, data_dir).total_returns, min_returns, centred=True
    )
    return find_similar_pairs(vectors, len(dates), min_correlation)


def return_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 11, min_returns: int = 60
) -> DataFrame:
    """Cluster stocks by their returns, to cross-check the sectors in the symbol directory.

    Returns:
        One row per ``ticker``, with its ``cluster`` and squared ``distance`` from the cluster
        centroid.
    """
    vectors, dates = build_unit_vectors(
        Market(spark, data_dir).total_returns, min_returns
    )
    return structure.cluster_tickers(vectors, dates, clusters)


def return_factors(
    spark: SparkSession, data_dir: str, *, factors: int = 5, min_returns: int = 60
) -> DataFrame:
    """Compute the leading principal factors of daily returns across all stocks.

    Returns:
        One row per ``factor`` (ranked by explained variance) and ``trade_date``, with that day's
        ``score`` and the factor's ``variance_share``.
    """
    vectors, dates = build_unit_vectors(
        Market(spark, data_dir).total_returns, min_returns
    )
    return structure.compute_principal_factors(vectors, dates, factors)


def membership_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_from: DateArgument = date(2024, 9, 1),
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Predict at each month end the probability that a stock is an index member at the next.

    Returns:
        One row per holdout ``date`` and ``ticker``: the label ``is_member_next`` and its
        predicted ``probability``.
    """
    panel = Market(spark, data_dir, scope).panel
    outputs = Outputs(spark, out_dir)
    examples = membership.build_month_end_examples(panel, scope.rules.top_n)
    return _train_and_score_classifier(
        examples, "date", membership.FEATURES, "is_member_next", holdout_from, outputs
    )


def bad_close_model(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_from: DateArgument = date(2024, 9, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Predict from its first fetch whether a close will later be corrected by more than 10%.

    Stored dates are never reloaded, so suspect closes should be withheld from the load.

    Returns:
        One row per holdout ``trade_date`` and ``ticker``: the label ``is_wrong`` and its
        predicted ``probability``.
    """
    market = Market(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    examples = bad_closes.build_first_fetch_examples(market.bars, market.size)
    return _train_and_score_classifier(
        examples, "trade_date", bad_closes.FEATURES, "is_wrong", holdout_from, outputs
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_from: DateArgument = date(2024, 10, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast the standard deviation of each stock's daily returns one month ahead.

    Returns:
        One row per ``ticker`` and holdout ``month``, with the ``actual`` and its ``forecast``.
    """
    returns = Market(spark, data_dir).total_returns
    holdout_start = parse_date(holdout_from)
    examples = materialize(volatility.build_monthly_examples(returns), "examples")
    predictions = volatility.fit_and_forecast(examples, holdout_start)
    metrics = volatility.evaluate_forecasts(predictions, examples, holdout_start)
    _report_quality(Outputs(spark, out_dir), metrics)
    return predictions


def missing_close_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_observations: int = 20,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Impute missing closes by applying the beta-scaled index return to the last known close.

    Returns:
        One row per ``ticker`` and ``trade_date`` inside a gap, with the ``last_close`` before it
        and the ``estimated_close``.
    """
    market = Market(spark, data_dir, scope, keep_closes=True)
    index_returns = compute_index_returns(market.moves)
    betas = tickers.compute_betas(market.total_returns, index_returns, min_observations)
    gaps = find_gaps(market.closes, market.market_days)
    return tickers.impute_missing_closes(gaps, betas, index_returns, market.market_days)


def tracking_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    max_stocks: int = 20,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Select and weight up to ``max_stocks`` current members to track the index.

    Returns:
        One row per selected ``ticker``, with its ``weight`` and the portfolio's historical daily
        ``tracking_error``.
    """
    market = Market(spark, data_dir, scope, keep_closes=True)
    candidates = filter_to_latest_date(market.moves)
    index_returns = compute_index_returns(market.moves)
    # Pass the whole market's returns so that dates on which no candidate has a return still count.
    return fit_tracking_weights(
        candidates, market.total_returns, index_returns, max_stocks
    )


def factor_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    suspect_move: float = 0.3,
    out_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Decompose index risk into market, sector, size and stock-specific components.

    The model in :mod:`equipoise.models.risk` is fitted on all stocks' returns through the scope's
    last date, and written to ``factor_returns`` and ``stock_risks``. Returns whose magnitude
    exceeds ``suspect_move`` are used unclipped, but are reported in ``suspect_returns`` because
    they may be unreported splits. Invalid closes are reported in ``closes_set_aside``.

    Returns:
        One row per ``kind`` and ``factor``, and one for stock-specific risk: the current members'
        ``exposure``, and that row's contribution to their annual variance and volatility.
    """
    market = Market(spark, data_dir, scope)
    outputs = Outputs(spark, out_dir)
    in_fit_period = col("trade_date") <= date_literal(
        max(scope.dates, default=date.min)
    )
    closes, _ = validate_closes(
        market.keyed_bars.filter(in_fit_period), market.closed_days
    )
    outputs.report("closes_set_aside", filter_invalid_closes(closes))
    last_known_shares = latest_lookups(
        market.lookups.filter(col("shares_outstanding") > 0)
    )
    returns = risk.compute_returns_with_log_cap(
        filter_valid_closes(closes), market.actions, last_known_shares
    )
    returns = materialize(
        with_listing_attributes(returns, market.listings, "sector"), "observations"
    )
    outputs.report(
        "suspect_returns", returns.filter(F.abs("move") > suspect_move).drop("log_cap")
    )

    observations = risk.impute_missing_log_caps(returns)
    daily_fits = materialize(risk.fit_daily_regressions(observations), "fits")
    factor_returns = outputs.write("factor_returns", risk.factor_returns(daily_fits))
    stock_risks = outputs.write(
        "stock_risks", risk.stock_risks(observations, daily_fits)
    )

    members = market.current_members
    holdings = with_listing_attributes(
        members, filter_to_member_tickers(market.listings, members), "sector"
    )
    return risk.decompose_risk(
        holdings, filter_to_member_tickers(stock_risks, members), factor_returns
    )


def _train_and_score_classifier(
    examples: DataFrame,
    day: str,
    feature_cols: Sequence[str],
    label_col: str,
    holdout_from: DateArgument,
    outputs: Outputs,
) -> DataFrame:
    """Train on the examples dated before ``holdout_from`` and score the holdout set."""
    examples = materialize(examples, "examples")
    is_training = col(day) < parse_date(holdout_from)
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)
    predictions = supervised.fit_predict_probability(
        training, holdout, feature_cols, label_col
    )
    predictions = materialize(
        predictions.select(day, "ticker", label_col, "probability"), "scored"
    )
    _report_quality(outputs, supervised.evaluate_classifier(predictions, label_col))
    return predictions


def _report_quality(outputs: Outputs, metrics: DataFrame) -> None:
    metrics_row = outputs.write("held_out_quality", metrics).first()
    log.info("held-out quality: %s", metrics_row.asDict())
