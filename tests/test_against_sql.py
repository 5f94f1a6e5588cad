"""Test that every job with a SQL equivalent matches DuckDB's result for that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dispatchlens.catalog import JOBS
from dispatchlens.operators.skew import HOT_KEY_ROWS_SETTING
from dispatchlens.plain_sql import load_job_sql
from tests.compare import assert_matches_sql
from tests.made_up import HOT_KEY_ROWS

SAMPLE = "sample tables"
ODD = "odd rows with a hot device"
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected test. Comparisons run concurrently, as none saturates the CPU."""
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_KEY_ROWS_SETTING, HOT_KEY_ROWS)
    inputs = {SAMPLE: (spark, small_dir), ODD: (skew_session, odd_dir)}

    def compare(name: str, data: str) -> None:
        session, folder = inputs[data]
        assert_matches_sql(
            JOBS[name](session, folder), load_job_sql(JOBS[name]), folder
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            test.name: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_job_sql(job)]
)
@pytest.mark.parametrize("data", [SAMPLE, ODD])
def test_job_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()
