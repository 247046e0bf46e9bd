"""Compare every job that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module
from importlib.util import find_spec

import pytest
from tillmark.cli import discover_jobs

JOBS = discover_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Return a function that gets a job's result for an input directory.

    Small jobs spend most of their time waiting, so the selected jobs run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in reversed(tests))

    @cache
    def run_jobs(data_dir):
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(
                    lambda job: job(spark, data_dir).toArrow(), JOBS[name]
                )
                for name in job_names
            }

    return lambda name, data_dir: run_jobs(data_dir)[name].result()


def test_most_jobs_have_reference_sql():
    assert len(JOBS_WITH_SQL) >= 58
