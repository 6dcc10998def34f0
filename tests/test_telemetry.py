import pytest
from pyspark.sql import functions as F

from fleetyard.functions import telemetry as tm
from fleetyard.operators import telemetry as tel
from fleetyard.plans import telemetry as tp
from tests.oracle import assert_same, duck

CASES = [
    (tp.telemetry_flatten, tp.TELEMETRY_FLATTEN_SQL),
    (tp.telemetry_rejects, tp.TELEMETRY_REJECTS_SQL),
    (tp.telemetry_positions, tp.TELEMETRY_POSITIONS_SQL),
    (tp.vehicle_latest_status, tp.VEHICLE_LATEST_STATUS_SQL),
    (tp.telemetry_dedup, tp.TELEMETRY_DEDUP_SQL),
    (tp.vehicle_headings, tp.VEHICLE_HEADINGS_SQL),
    (tp.vehicle_daily_distance, tp.VEHICLE_DAILY_DISTANCE_SQL),
    (tp.telemetry_arrival_lag, tp.TELEMETRY_ARRIVAL_LAG_SQL),
    (tp.vehicle_hourly_rollup_batch, tp.VEHICLE_HOURLY_ROLLUP_SQL),
    (tp.diagnostic_code_counts, tp.DIAGNOSTIC_CODE_COUNTS_SQL),
    (tp.alert_latest_by_event, tp.ALERT_LATEST_BY_EVENT_SQL),
    (tp.telemetry_topic_routing, tp.TELEMETRY_TOPIC_ROUTING_SQL),
    (tp.vehicle_live_view, tp.VEHICLE_LIVE_VIEW_SQL),
    (tp.route_distance_vs_telemetry, tp.ROUTE_DISTANCE_VS_TELEMETRY_SQL),
    (tp.vehicle_trip_segments, tp.VEHICLE_TRIP_SEGMENTS_SQL),
    (tp.depot_daily_activity, tp.DEPOT_DAILY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_telemetry_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, places=5)


def _exact(con, sql):
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_speed_quantiles_within_rank_tolerance(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["VIN"]: r for r in tp.speed_quantiles_approx(spark, root).collect()}
    rows = _exact(duck(root), f"SELECT VIN, list(CAST(speed AS DOUBLE) ORDER BY speed) FROM ({tp.DEDUP_SQL}) GROUP BY VIN")
    assert set(got) == {v for v, _ in rows}
    for vin, speeds in rows:
        n = len(speeds)
        assert got[vin]["readings"] == n
        for q, col in ((0.5, "p50_speed"), (0.95, "p95_speed")):
            value = got[vin][col]
            ranks = [i + 1 for i, s in enumerate(speeds) if abs(s - value) < 1e-9]
            assert ranks, (vin, value)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (vin, q, value)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_active_vehicles_within_five_percent(spark, request, which):
    import math
    root = request.getfixturevalue(which)
    got = {r["hour"]: (r["readings"], r["vehicles"]) for r in tp.active_vehicles_approx(spark, root).collect()}
    rows = _exact(duck(root), f"""SELECT date_trunc('hour', "timestamp") AT TIME ZONE 'UTC', count(*), count(DISTINCT VIN)
                                  FROM ({tp.READINGS_SQL}) GROUP BY 1""")
    assert len(got) == len(rows)
    for hour, n, d in rows:
        readings, vehicles = got[hour]
        assert readings == n
        assert abs(vehicles - d) <= math.ceil(0.05 * d)


def _walk(points):
    """Brute-force jitter filter over one vehicle's (ts, lat, lon, acc) points in time order."""
    import math
    kept, last = [], None
    for ts, lat, lon, acc in points:
        if last is None:
            kept.append((ts, None))
            last = (lat, lon, acc)
            continue
        p1, p2 = math.radians(last[0]), math.radians(lat)
        a = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon) - math.radians(last[1])) / 2) ** 2)
        d = 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))
        if d >= last[2] + acc:
            kept.append((ts, d))
            last = (lat, lon, acc)
    return kept


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jitter_filter_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    rows = _exact(duck(root), f"""SELECT VIN, list(("timestamp" AT TIME ZONE 'UTC', CAST(latitude AS DOUBLE),
                                  CAST(longitude AS DOUBLE), CAST(accuracy AS DOUBLE)) ORDER BY "timestamp")
                                  FROM ({tp.DEDUP_SQL}) GROUP BY VIN""")
    want = {}
    for vin, pts in rows:
        for ts, d in _walk([tuple(p) for p in pts]):
            want[(vin, ts)] = d
    got = {(r["VIN"], r["timestamp"]): r["distance_m"] for r in tp.position_jitter_filter(spark, root).collect()}
    assert set(got) == set(want)
    for k, d in want.items():
        assert (d is None and got[k] is None) or abs(got[k] - d) < 1e-6 * max(1.0, d)


def test_first_copy_of_a_reading_is_kept_and_shuffled_without_its_order_beside_it(spark):
    """Made-up copies: received later, at the same time, at an unknown time, and the same row twice."""
    names = [n for n, _ in tm.NUMERIC_OUTPUTS]
    rows = [("A", 1, 7, "2026-03-02 10:00:05"), ("A", 1, 9, "2026-03-02 10:00:01"), ("A", 1, 8, "2026-03-02 10:00:01"),
            ("B", 1, 5, "2026-03-02 10:00:01"), ("B", 1, 6, None), ("B", 2, 4, None), ("B", 2, 4, None)]
    readings = spark.createDataFrame(rows, "VIN string, timestamp int, msg_id long, received_at string").select(
        "VIN", "timestamp", "msg_id", F.col("received_at").cast("timestamp").alias("received_at"), *[F.col("msg_id").cast("double").alias(n) for n in names])
    found = tel.dedup_readings(readings)
    assert sorted((r.VIN, r.timestamp, r.msg_id, r.copies, r.speed) for r in found.collect()) == [
        ("A", 1, 8, 3, 8.0), ("B", 1, 6, 2, 6.0), ("B", 2, 4, 2, 4.0)]
    assert "extremumOrdering" not in found._jdf.queryExecution().executedPlan().toString()
