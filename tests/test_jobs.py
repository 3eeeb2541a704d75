"""Test each job against its reference SQL on realistic, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from dinelens.cli import jobs
from tests import awkward
from tests.helpers import assert_tables_equal, run_sql, write_tables

JOBS = jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


MAIN_JOBS = [name for name, job in JOBS.items() if not job.__doc__.startswith("Step:")]
CASES = [
    *(("realistic", name) for name in JOBS if get_reference_sql(name)),
    *(("awkward", name) for name in MAIN_JOBS),
    *(("empty", name) for name in MAIN_JOBS),
]


@pytest.fixture(scope="module")
def folders(test_data, tmp_path_factory):
    return {
        "realistic": str(test_data / "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected jobs, run concurrently because tables this small leave cores idle."""

    def run_job(tables, name):
        return JOBS[name](spark.newSession(), folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_job(results, folders, tables, name):
    result = results[tables, name].result()
    if tables != "empty":
        assert result.num_rows > 0
    if statement := get_reference_sql(name):
        assert_tables_equal(result, run_sql(folders[tables], statement))
