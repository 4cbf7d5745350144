"""Every job with a SQL equivalent must match DuckDB's column names, types and values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from placetally.jobs import JOBS, equivalent_sql, rehearsals
from tests.helpers import assert_matches_sql


@pytest.fixture(scope="module")
def results(request, spark, any_dir):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)

    def run_job(name: str):
        return getattr(rehearsals, name, JOBS[name])(spark, any_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if equivalent_sql(name)])
def test_job_matches_equivalent_sql(results, any_dir, job):
    assert_matches_sql(results[job].result(), job, any_dir)
