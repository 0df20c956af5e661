"""Compare every job with an exact result against its reference SQL on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from fraudsieve.cli import JOB_MODULES, discover_jobs
from fraudsieve.plans import inputs
from fraudsieve.streaming import final_tables_sql
from tests.comparing import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    physical_plan,
    run_sql,
)

UNSCALABLE_NODES = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    sql_module = (
        importlib.import_module(module_name)
        if importlib.util.find_spec(module_name)
        else final_tables_sql
    )
    return getattr(sql_module, job.__name__.upper(), None)


EXACT_JOBS = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def runs(request, spark):
    """Run the selected jobs concurrently, since each is too small to use all cores.

    The jobs share one feature table. The edge-case tables exercise the code paths for large inputs.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in (
        LARGE_TABLE_SETTINGS.items() if request.param == "awkward_data" else ()
    ):
        session.conf.set(name, value)

    def run_job(job):
        result_df = job(session, data_dir)
        return result_df.toArrow(), physical_plan(result_df)

    tests = [item for item in request.session.items if "runs" in item.fixturenames]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    cached_feature_rows = cache(inputs.feature_rows)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for module in JOB_MODULES:
            if hasattr(module, "feature_rows"):
                patch.setattr(module, "feature_rows", cached_feature_rows)
        yield data_dir, {job: pool.submit(run_job, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


def test_discovers_all_reference_queries():
    assert len(EXACT_JOBS) == 73


@pytest.mark.parametrize("job", EXACT_JOBS.values(), ids=EXACT_JOBS)
def test_job_matches_reference_sql(runs, job):
    data_dir, futures = runs
    actual, plan = futures[job].result()
    assert_same_rows(actual, run_sql(get_reference_sql(job), data_dir))
    assert not [node for node in UNSCALABLE_NODES if node in plan]
