"""Test that task count, rather than task size, scales with input size without changing results."""

import pytest
from pyspark.ml.classification import LogisticRegression

from equipoise.catalog import JOBS
from equipoise.operators.common import skew
from equipoise.sources.landed import read_landed
from tests.support import assert_same_rows, collect_sorted_rows, stage_widths

NUM_TASKS = 23

# Number of stages in each job that sort or group the full market dataset.
WHOLE_MARKET_STAGES = {
    "stale_prices": 2,
    "market_breadth": 2,
    "adjusted_closes": 1,
    "monthly_bars": 1,
    "continuous_index": 5,
    "security_prices": 3,
    "holiday_carry_forward": 1,
    "point_in_time_index": 3,
    "bad_close_model": 2,
    "ticker_summary": 2,
}


@pytest.fixture(autouse=True)
def one_fit_for_equal_examples(monkeypatch):
    """Reuse one fitted model and assert that every fit receives identical training rows.

    Spark's optimiser sums task results in nondeterministic order, so refitting can vary.
    """
    original_fit = LogisticRegression.fit
    model_cache = {}

    def fit_once(estimator, training_df):
        cache_key = tuple(collect_sorted_rows(training_df.drop("features")))
        if cache_key not in model_cache:
            model_cache[cache_key] = original_fit(estimator, training_df)
        assert len(model_cache) == 1
        return model_cache[cache_key]

    monkeypatch.setattr(LogisticRegression, "fit", fit_once)


@pytest.mark.parametrize("job", WHOLE_MARKET_STAGES)
def test_task_count_scales_with_bar_count(spark, awkward_market, monkeypatch, job):
    expected = JOBS[job](spark, awkward_market).toArrow()
    bar_count = read_landed(spark, awkward_market, "price_bars").count()
    monkeypatch.setattr(skew, "HELD_ROWS", bar_count / (NUM_TASKS - 0.1), raising=False)
    with stage_widths(spark) as task_counts:
        actual = JOBS[job](spark, awkward_market).toArrow()
    assert (
        sum(task_count >= NUM_TASKS for task_count in task_counts)
        >= WHOLE_MARKET_STAGES[job]
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job, stages", [("holiday_carry_forward", 2), ("price_scan", 1)]
)
def test_join_task_count_scales_when_universe_is_too_large_to_broadcast(
    spark, awkward_market, monkeypatch, with_settings, job, stages
):
    expected = JOBS[job](spark, awkward_market).toArrow()
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bar_count = read_landed(spark, awkward_market, "price_bars").count()
    monkeypatch.setattr(skew, "HELD_ROWS", bar_count / (NUM_TASKS - 0.1))
    with stage_widths(spark) as task_counts:
        actual = JOBS[job](spark, awkward_market).toArrow()
    assert task_counts.count(NUM_TASKS) >= stages
    assert_same_rows(actual, expected)
