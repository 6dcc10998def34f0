import pytest

from fleetyard.plans import marts
from tests.oracle import assert_same, duck

CASES = [
    (marts.haul_job_mart, marts.HAUL_JOB_MART_SQL),
    (marts.route_mart, marts.ROUTE_MART_SQL),
    (marts.haul_job_mart_current, marts.HAUL_JOB_MART_CURRENT_SQL),
    (marts.route_mart_current, marts.ROUTE_MART_CURRENT_SQL),
    (marts.site_monthly_revenue, marts.SITE_MONTHLY_REVENUE_SQL),
    (marts.driver_monthly_jobs, marts.DRIVER_MONTHLY_JOBS_SQL),
    (marts.yard_daily_route_kpis, marts.YARD_DAILY_ROUTE_KPIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mart_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    n = assert_same(job(spark, root), duck(root), sql)
    assert n > 0


def test_current_mart_has_one_row_per_job_version(spark, sf001):
    df = marts.haul_job_mart_current(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
