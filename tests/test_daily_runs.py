"""Jobs that work day by day: lake ingestion, mart changes and alarm incidents. Rows written here are made up for the tests."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetyard.operators import quality, versions
from fleetyard.operators import marts as mart_ops
from fleetyard.plans import lake_ingest, marts
from fleetyard.sources.lake import read_table
from fleetyard.streaming import incidents
from tests.oracle import  rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lake_ingestion_lands_each_fingerprint_on_its_first_day(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    got = lake_ingest.ingest_lake_sources(spark, root, scratch)
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    totals = defaultdict(int)
    for schema, table, day, source in [*(("ops", t, "load_date", t) for t in lake_ingest.LAKE_TABLES),
                                       ("crm", "account_snapshots", "snapshot_date", "account_snapshots"), ("live", "jobs", "day", "job_changes")]:
        df = read_table(spark, root, source)
        if schema == "live":
            df = df.where("new_image IS NOT NULL").select("new_image", F.to_date("approx_creation_time").alias("day"))
        seen, extracted, landed = {}, Counter(), Counter()
        for d, h in sorted(map(tuple, quality.with_row_hash(df, exclude=[day]).select(day, "row_hash").collect())):
            extracted[d] += 1
            landed[d] += seen.setdefault(h, d) == d
        for d in extracted:
            assert rows[d, schema, table][:2] == (extracted[d], landed[d])
            totals[d, schema] += landed[d]
    assert all(r[2] == totals[k[:2]] for k, r in rows.items())
    before = spark.read.parquet(f"{scratch}/ops/job_facts/rows").count()
    assert rows_of_spark(lake_ingest.ingest_lake_sources(spark, root, scratch)) == rows_of_spark(got)
    assert spark.read.parquet(f"{scratch}/ops/job_facts/rows").count() == before


def test_stop_before_the_count_record_lands_nothing_twice(spark, scratch):
    day = lambda n, *values: spark.createDataFrame([(v,) for v in values], "v string").withColumn("load_date", F.lit(f"2026-03-0{n}").cast("date"))
    count = lambda df: [tuple(r)[1:] for r in df.orderBy("load_date").collect()]
    first = day(1, "a", "b", "b").union(day(2, "a", "c"))
    assert count(lake_ingest.land_days(spark, first, scratch)) == count(lake_ingest.land_days(spark, first, scratch)) == [(3, 3), (2, 1)]
    assert count(lake_ingest.land_days(spark, day(3, "c", "d", None), scratch)) == [(3, 2)]
    assert sorted(str(r["v"]) for r in spark.read.parquet(f"{scratch}/rows").collect()) == ["None", "a", "b", "b", "c", "d"]
    plan = spark.table(lake_ingest.ledger_table(spark, f"{scratch}/ledger")).groupBy("row_hash").count()
    assert "Exchange" not in plan._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mart_changes_add_up_to_the_mart_of_any_day(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    changes = marts.haul_mart_changes(spark, root, scratch)
    assert rows_of_spark(spark.read.parquet(f"{scratch}/mart")) == rows_of_spark(marts.haul_job_mart_current(spark, root))
    rows = changes.collect()
    days = sorted({r["load_date"] for r in rows})
    for day in (days[0], days[len(days) // 2]):
        tables = [versions.current_rows(read_table(spark, root, t).where(F.col("load_date") <= day), [k])
                  for t, k in (("job_facts", "jobid"), ("job_details", "jobid"), ("fleet_vehicles", "vehiclekey"))]
        want, got = Counter(map(tuple, mart_ops.haul_job_mart(*tables, keep_jobid=True).collect())), Counter()
        for r in rows:
            if r["load_date"] <= day:
                got[tuple(r)[1:-1]] += r["copies_change"]
        assert +got == want and not -got
    assert all(r["copies_change"] for r in rows)


def test_silence_and_late_samples(spark, scratch):
    table, out = f"{scratch}/cluster_metrics.parquet", f"{scratch}/out"

    def send(metric, minute, value):
        spark.sql(f"SELECT timestamp_seconds({minute * 60}) ts, 'c' cluster_name, '{metric}' metric_name, 'n' dimension, "
                  f"CAST({value} AS double) value").write.mode("append").parquet(table)
        incidents.run(spark, str(scratch), out)
        told = incidents.notifications(spark, out).select("alarm", F.unix_seconds("opened_at")).collect()
        return sorted((r[0], r[1] // 60) for r in told)

    assert send("node_cpu_utilization", 0, 10) == []
    silent = send("pod_cpu_utilization", 12, 10)  # the node metric has sent nothing since
    assert silent == [("node_cpu_utilization", 5)]
    assert send("node_cpu_utilization", 21, 10) == [("node_cpu_utilization", 5), ("pod_cpu_utilization", 15)]
    send("node_cpu_utilization", 6, 10)  # late: the silence was shorter
    found = {r["alarm"]: r for r in incidents.incidents(spark, out).collect()}
    assert found.keys() == {"node_cpu_utilization"}
    assert (found["node_cpu_utilization"]["periods"], found["node_cpu_utilization"]["silent_periods"]) == (2, 2)


def test_history_of_a_busy_record_is_cut_at_its_adds(spark):
    import random

    from fleetyard.operators import mutations
    rng = random.Random(4)
    log = [(rng.choice("aaab"), i, rng.choice(["add", "vote", "vote", "update", "delete"]), {"title": f"t{i}"}, rng.randint(1, 3), "UP")
           for i in range(600)] + [("a", 600, "add", {}, None, None), ("a", 601, "delete", {}, None, None)]
    want, rejected = {}, 0
    for id_, _, op, fields, expected, direction in log:
        given = {k: fields.get(k) for k in (mutations.FIELDS if op == "add" else fields)}
        want[id_], reason = mutations.apply_command(want.get(id_), op, given, expected, direction)
        rejected += reason is not None
    schema = "id string, seq long, op string, fields map<string,string>, expected_version long, direction string"
    state, refused = mutations.apply_mutations(spark.createDataFrame(log, schema))
    assert {r["id"]: (r["title"], r["ups"], r["version"]) for r in state.collect()} == {
        k: (v["title"], v["ups"], v["version"]) for k, v in want.items() if v}
    assert refused.count() == rejected > 0 and want["a"] is None
