"""Check that every job with a SQL spec returns exactly the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from cardmill.plans.ledger.cleaning import clean_transactions
from cardmill.registry import discover_jobs
from cardmill.specs import get_sql_spec
from tests.compare import assert_same_rows, run_sql

JOBS_WITH_SPEC = {
    name: job for name, job in discover_jobs().items() if get_sql_spec(job)
}
TOP_LEVEL_JOBS = [
    name for name, job in JOBS_WITH_SPEC.items() if ".steps." not in job.__module__
]
JOBS_BY_SCENARIO = {
    "sample_tables": TOP_LEVEL_JOBS,
    "messy_rows_by_the_routes_for_huge_tables": list(JOBS_WITH_SPEC),
    "messy_rows_from_a_stored_ledger": [
        name
        for name, job in JOBS_WITH_SPEC.items()
        if "ledger" in signature(job).parameters
    ],
    "empty_tables": TOP_LEVEL_JOBS,
}
CASES = [
    (scenario, name) for scenario, names in JOBS_BY_SCENARIO.items() for name in names
]


def compare(job, session, data_dir, options):
    assert_same_rows(
        job(session, data_dir, **options), run_sql(get_sql_spec(job), data_dir)
    )


@pytest.fixture(scope="module")
def scenes(spark, strained_spark, small_dir, messy_dir, empty_dir, tmp_path_factory):
    ledger_dir = str(tmp_path_factory.mktemp("ledger"))
    clean_transactions(spark, messy_dir, target=ledger_dir)
    return {
        "sample_tables": (spark, small_dir, {}),
        "messy_rows_by_the_routes_for_huge_tables": (strained_spark, messy_dir, {}),
        "messy_rows_from_a_stored_ledger": (spark, messy_dir, {"ledger": ledger_dir}),
        "empty_tables": (spark.newSession(), empty_dir, {}),
    }


@pytest.fixture(scope="module")
def comparisons(request, scenes):
    """Yield a future per selected case. Cases run concurrently because one small job leaves most cores idle."""
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (scenario, name): pool.submit(
                compare, JOBS_WITH_SPEC[name], *scenes[scenario]
            )
            for scenario, name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_spec(case, comparisons):
    comparisons[case].result()
