import math
import random

import pytest

from fleetyard.operators import grid
from fleetyard.operators.telemetry import EARTH_RADIUS_M, _haversine_m
from fleetyard.operators.visits import yard_visits
from fleetyard.plans import yards
from tests.oracle import assert_same, duck

READING = "VIN string, timestamp timestamp, latitude double, longitude double"
ZONE = "yard string, latitude double, longitude double, radius_m double"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_yard_visits_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(yards.yard_visits(spark, root), duck(root), yards.YARD_VISITS_SQL) > 0


def test_grid_finds_the_pairs_that_comparing_all_finds(spark):
    rng = random.Random(5)
    spots = [(90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -180.0), (89.9999, -120.0), (95.0, 10.0), (51.5, 0.0)]
    places = spots + [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(400)]
    places += [(51.5 + rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for _ in range(200)]
    areas = [(i, *rng.choice(places), rng.choice([0.0, 50.0, 900.0, 2e5, 4e6, 1.1e7, 3e7, -1.0])) for i in range(300)]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, lat double, lon double")
    found = grid.within(points, spark.createDataFrame(areas, "area int, latitude double, longitude double, radius_m double"))
    got = [(r.id, r.area) for r in found.collect()]
    want = {(i, a) for i, (lat, lon) in enumerate(places) for a, alat, alon, r in areas if _haversine_m(lat, lon, alat, alon) <= r}
    assert len(got) == len(set(got)) and set(got) == want


def test_points_outside_all_areas_stay_and_are_not_repeated_for_each_size_of_area(spark):
    areas = spark.createDataFrame([(i, 10.0, 10.0, 2.0 ** i) for i in range(20)], "area int, latitude double, longitude double, radius_m double")
    points = spark.createDataFrame([("far", -60.0, 10.0), ("near", 10.0, 10.0), ("nowhere", None, None)], "id string, lat double, lon double")
    found = [(r.id, r.area) for r in grid.within(points, areas, how="left").collect()]
    assert found.count(("far", None)) == 1 and found.count(("near", None)) <= 1 and ("nowhere", None) in found
    assert sorted(area for _, area in found if area is not None) == list(range(20))
    assert grid._placed(areas).select("__level").distinct().count() <= 11


def test_zones_of_a_yard_act_as_one_and_the_next_reading_outside_ends_a_visit(spark):
    step = math.degrees(100 / EARTH_RADIUS_M)
    at = lambda minute, metres: ("V", f"2026-03-02 10:{minute:02d}:00", metres / 100 * step, 0.0)
    rows = [at(0, 0), at(1, 100), at(2, 5000), at(40, 100), at(41, 0)]
    readings = spark.createDataFrame(rows, "VIN string, timestamp string, latitude double, longitude double").selectExpr(
        "VIN", "CAST(timestamp AS TIMESTAMP) AS timestamp", "latitude", "longitude")
    zones = [("Dock", 0.0, 0.0, 60.0), ("Dock", step, 0.0, 60.0), ("Dock", step, 0.0, 60.0), ("Dock", None, 0.0, 1e7), ("Gate", step, 0.0, 10.0)]
    found = yard_visits(readings, spark.createDataFrame(zones, ZONE)).orderBy("yard", "entered_at").collect()
    clock = lambda t: t and t.strftime("%H:%M")
    assert [(r.yard, clock(r.entered_at), clock(r.last_seen_at), clock(r.left_at), r.readings, r.minutes) for r in found] == [
        ("Dock", "10:00", "10:01", "10:02", 2, 1.0), ("Dock", "10:40", "10:41", None, 2, 1.0),
        ("Gate", "10:01", "10:01", "10:02", 1, 0.0), ("Gate", "10:40", "10:40", "10:41", 1, 0.0)]


def test_no_zones_or_no_readings_give_no_visits(spark):
    one = spark.createDataFrame([("V", 1.0, 1.0)], "VIN string, latitude double, longitude double").selectExpr("*", "TIMESTAMP '2026-03-02' AS timestamp")
    zone = spark.createDataFrame([("Dock", 1.0, 1.0, 5.0)], ZONE)
    assert yard_visits(one, zone.limit(0)).count() == 0
    assert yard_visits(spark.createDataFrame([], READING), zone).count() == 0
