"""Plan shape: no cartesian products, no Python in the lake jobs, pruned scans, partition independence."""

import pytest

from fleetyard.plans import accounts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scan_reads_only_needed_columns(spark, sf0001):
    from fleetyard.operators import marts as ops
    from fleetyard.sources.lake import read_table

    df = ops.haul_job_mart(read_table(spark, sf0001, "job_facts"), read_table(spark, sf0001, "job_details"),
                           read_table(spark, sf0001, "fleet_vehicles"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<vehiclekey:bigint,registrationno:string>" in plan


def test_changed_since_pushes_filter_to_scan(spark, sf0001):
    plan = _plan(accounts.account_changed_since(spark, sf0001))
    assert "PushedFilters: [IsNotNull(modified_at), GreaterThan(modified_at" in plan


def test_kth_smallest_is_exact(spark):
    from fleetyard.operators.records import kth_smallest, lower_median

    values = [((i * 7919) % 1009) for i in range(1009)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(v for v in values if v is not None)
    for k in (0, 1, 500, 1007, 1008):
        assert kth_smallest(df, "v", k, accuracy=20) == ordered[k]
    dup = spark.createDataFrame([(v % 10,) for v in range(100)], "v long")
    assert lower_median(dup, "v") == 4


def test_upsert_replaces_null_keys_too(spark):
    from fleetyard.operators.versions import upsert_by_key

    target = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v long")
    updates = spark.createDataFrame([(None, 20), ("c", 40)], "k string, v long")
    got = sorted(upsert_by_key(target, updates, ["k"]).collect(), key=lambda r: (r.k or "", r.v))
    assert [(r.k, r.v) for r in got] == [(None, 20), ("a", 1), ("b", 3), ("c", 40)]


def test_payload_is_parsed_once(spark, sf0001):
    from fleetyard.plans import telemetry as tp

    plan = tp.telemetry_flatten(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    # The plan prints from the root down: the parse sits above the round-robin exchange.
    assert "Exchange" not in plan or plan.index("Generate") < plan.index("Exchange")
