import random

from fleetyard.operators import jitter
from fleetyard.operators.telemetry import _haversine_m

START = 1_772_445_600


def walked_in_one_go(rows):
    last, kept = {}, []
    for vin, second, lat, lon, within in sorted(rows):
        before = last.get(vin)
        distance = before and _haversine_m(before[0], before[1], lat, lon)
        if before is None or distance >= before[2] + within:
            last[vin] = (lat, lon, within)
            kept.append((vin, second, distance and round(distance, 6)))
    return kept


def readings(spark, rows):
    return spark.createDataFrame(rows, "VIN string, s long, latitude double, longitude double, accuracy double").selectExpr(
        "VIN", "timestamp_seconds(s) AS timestamp", *[f"CAST({c} AS DECIMAL(18, 8)) AS {c}" for c in jitter.POINT])


def test_pieces_of_a_vehicle_give_the_walk_in_one_go(spark):
    rng, rows = random.Random(11), []
    for vin, speed in (("moving", 4e-4), ("crawling", 3e-5), ("parked", 0.0)):
        lat = lon = 50.0
        for i in range(1500):
            # The parked one drives off once, in the middle.
            step = 4e-4 if vin == "parked" and 700 < i < 720 else speed
            lat, lon = lat + rng.uniform(-step, 2 * step), lon + rng.gauss(0, step)
            rows.append((vin, START + 60 * i, round(lat + rng.gauss(0, 1e-5), 8), round(lon + rng.gauss(0, 1e-5), 8), float(rng.choice([3, 5, 12, 400]))))
    for seconds in (3600, 20_000):
        found = jitter.filter_jitter(readings(spark, rows), seconds).selectExpr("VIN", "unix_seconds(timestamp) AS s", "distance_m").collect()
        assert sorted((r.VIN, r.s, r.distance_m and round(r.distance_m, 6)) for r in found) == walked_in_one_go(rows)


def test_no_readings(spark):
    assert jitter.filter_jitter(readings(spark, [])).count() == 0
