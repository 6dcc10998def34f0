import pytest

from fleetyard.plans import routes
from tests.oracle import assert_same, duck

CASES = [
    (routes.route_lift_punctuality, routes.ROUTE_LIFT_PUNCTUALITY_SQL),
    (routes.route_plan_adherence, routes.ROUTE_PLAN_ADHERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_route_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), duck(root), sql, places=5) > 0
