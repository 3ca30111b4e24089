"""Check that every job with a SQL spec returns exactly the same rows as its spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql_spec
from valuesieve.jobs import all_jobs
from valuesieve.sql_specs import has_sql_spec

JOBS = all_jobs()
SPARK_CONF_BY_MARKET = {
    "sample_market": {},
    # The edge-case dataset also runs with many partitions, shuffle joins and a different time zone.
    "odd_market": {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty_market": {},
}
CASES = [
    (market_name, job_name)
    for market_name in SPARK_CONF_BY_MARKET
    for job_name in sorted(JOBS)
    if has_sql_spec(job_name) or market_name == "empty_market"
]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def run_job(data_dir, market_name, job_name):
        session = spark.newSession()
        for key, value in SPARK_CONF_BY_MARKET[market_name].items():
            session.conf.set(key, value)
        return collect_rows(JOBS[job_name](session, data_dir))

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, request.getfixturevalue(case[0]), *case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_output_matches_sql_spec(request, runs, case):
    market_name, job_name = case
    expected = (
        run_sql_spec(request.getfixturevalue(market_name), job_name)
        if has_sql_spec(job_name)
        else []
    )
    assert (
        expected or market_name == "empty_market"
    ), "the market gives this job nothing to return"
    assert_same_rows(runs.pop(case).result(), expected)
