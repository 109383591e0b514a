"""Test that every job with a reference SQL query returns the same result as that query."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from firstsight.jobs import JOBS
from firstsight.session import CONCURRENT_JOBS
from firstsight.specs import LIBRARY_ROOT, load_specs
from tests.compare import assert_matches_sql

SPECS = load_specs(LIBRARY_ROOT)
SITE_FIXTURES = ("sample_dir", "odd_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, because a job on small tables leaves most cores idle."""

    def assert_job_matches_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), SPECS[name], data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    available_fixtures = (
        SITE_FIXTURES if "TEST_DATA_DIR" in os.environ else ("odd_dir",)
    )
    cases = [
        (params["name"], params["tables"])
        for params in selected_params
        if params["tables"] in available_fixtures
    ]
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        (name, fixture_name): pool.submit(
            assert_job_matches_sql, name, request.getfixturevalue(fixture_name)
        )
        for name, fixture_name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SITE_FIXTURES)
@pytest.mark.parametrize("name", SPECS)
def test_job_matches_reference_sql(request, comparisons, name, tables):
    request.getfixturevalue(tables)
    comparisons[name, tables].result()


def test_only_approximate_and_model_jobs_lack_reference_sql():
    inexact_jobs = {
        name
        for name, job in JOBS.items()
        if name.startswith("approx_") or ".models." in job.__module__
    }
    # The reference queries read a single rule file, so rule_change_impact is checked against a diff of two query results.
    assert JOBS.keys() - SPECS.keys() == inexact_jobs | {"rule_change_impact"}
