"""Tests that every job with a SQL definition matches it on both sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from equipoise.catalog import JOBS
from equipoise.definitions import has_sql_definition
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case, running four at once since each leaves most cores idle."""

    def run_job(job: str, data_dir: str):
        return JOBS[job](spark, data_dir).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["job"], item.callspec.params["market"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (job, market): pool.submit(run_job, job, request.getfixturevalue(market))
        for job, market in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if has_sql_definition(name)])
@pytest.mark.parametrize("market", ["sample_market", "awkward_market"])
def test_job_output_matches_sql_definition(request, results, market, job):
    expected = run_sql(request.getfixturevalue(market), f"${job}")
    assert expected.num_rows > 0
    assert_same_rows(results[job, market].result(), expected)
