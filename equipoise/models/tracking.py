"""Index tracking with a sparse long-only portfolio."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from equipoise.operators.common.frames import create_local_dataframe
from equipoise.operators.stats.vectors import compute_gram_matrix
from equipoise.sources.scratch import materialize

_MIN_WEIGHT = 1e-6


def fit_tracking_weights(
    candidates: DataFrame, returns: DataFrame, index_returns: DataFrame, max_stocks: int
) -> DataFrame:
    """Select up to ``max_stocks`` of one day's ranked index members and assign each a ``weight``.

    Because the weights sum to 1, the squared ``tracking_error`` is a quadratic form defined by the
    Gram matrix of the candidates' excess returns over the index. Spark aggregates the history into
    that matrix, whose size depends only on the number of members.
    """
    tickers = [
        row.ticker for row in candidates.orderBy("rank").select("ticker").collect()
    ]
    excess_returns = materialize(
        _compute_excess_returns(tickers, returns, index_returns), "excess"
    )
    gram = compute_gram_matrix(excess_returns, len(tickers))
    num_days = excess_returns.count()
    weights = solve_sparse_weights(gram, max_stocks)
    error = (
        math.sqrt(max(weights @ gram @ weights, 0.0) / num_days) if num_days else None
    )
    rows = [
        (ticker, weight, error)
        for ticker, weight in zip(tickers, weights)
        if weight > 0
    ]
    schema = "ticker string, weight double, tracking_error double"
    return create_local_dataframe(candidates.sparkSession, rows, schema)


def solve_sparse_weights(gram: np.ndarray, max_stocks: int) -> np.ndarray:
    """Find sparse non-negative weights that sum to 1 and approximately minimise ``w @ gram @ w``.

    Stocks are added greedily, refitting all weights each time. The result is never worse than
    equal weights on the first ``max_stocks``.
    """

    def cost(weights: np.ndarray) -> float:
        return weights @ gram @ weights

    equal_weights = (np.arange(len(gram)) < max_stocks) / max(
        min(max_stocks, len(gram)), 1
    )
    if not gram.any():
        return equal_weights
    best_weights = _fit_long_only(gram, [int(np.argmin(np.diag(gram)))])
    while np.count_nonzero(best_weights) < min(max_stocks, len(gram)):
        active_set = list(np.flatnonzero(best_weights))
        trials = (
            _fit_long_only(gram, [*active_set, i])
            for i in np.flatnonzero(best_weights == 0)
        )
        best_trial = min(trials, key=cost)
        if cost(best_trial) >= cost(best_weights):
            break
        best_weights = best_trial
    return min(best_weights, equal_weights, key=cost)


def _fit_long_only(gram: np.ndarray, active_set: list[int]) -> np.ndarray:
    """Fit minimum-cost weights on ``active_set``, dropping stocks until no position is short."""
    ridge = 1e-10 * np.median(np.diag(gram)[np.diag(gram) > 0])
    while True:
        submatrix = gram[np.ix_(active_set, active_set)]
        submatrix = submatrix + np.diag(ridge + 1e-12 * np.diag(submatrix))
        solution = np.linalg.solve(submatrix, np.ones(len(active_set)))
        solution /= solution.sum()
        if solution.min() >= _MIN_WEIGHT:
            weights = np.zeros(len(gram))
            weights[active_set] = solution
            return weights
        active_set = list(np.delete(active_set, np.argmin(solution)))


def _compute_excess_returns(
    tickers: list[str], returns: DataFrame, index_returns: DataFrame
) -> DataFrame:
    """Build a ``vector`` of ticker returns minus the index return for each date in both inputs."""
    entry = when(col("ticker").isin(tickers), struct("ticker", "total_return"))
    daily_returns = returns.groupBy("trade_date").agg(
        map_from_entries(collect_list(entry)).alias("of")
    )
    vector = transform(
        lit(tickers).cast("array<string>"),
        lambda ticker: coalesce(col("of")[ticker], lit(0.0)) - col("index_return"),
    )
    return daily_returns.join(broadcast(index_returns), "trade_date").select(
        vector.alias("vector")
    )
