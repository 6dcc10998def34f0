"""Route jobs: how each route's truck drove, against its lift times, its yard and its planned geometry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators import grid
from fleetyard.operators import telemetry as tel
from fleetyard.operators.versions import current_rows
from fleetyard.plans import telemetry as tp
from fleetyard.sources.lake import read_table

LIFTS = ["routekey", "vin", "first_lift", "last_lift"]


def drives(spark: SparkSession, root: str) -> DataFrame:
    """(routekey, vin, yard, first_lift, last_lift) of current routes with both lift times and a known truck."""
    facts = current_rows(read_table(spark, root, "route_facts").select(
        "routekey", "load_date", F.col("firstliftdatetime").alias("first_lift"), F.col("lastliftdatetime").alias("last_lift")), ["routekey"])
    details = current_rows(read_table(spark, root, "route_details").select(
        "routekey", "load_date", "vehicleregistration", F.col("companyoutlet").alias("yard")), ["routekey"])
    trucks = current_rows(read_table(spark, root, "fleet_vehicles").select("vehiclekey", "load_date", "registrationno", "vin"), ["vehiclekey"])
    routes = (facts.filter("first_lift IS NOT NULL AND last_lift IS NOT NULL").drop("load_date").join(details, "routekey")
              .withColumn("reg", tel.normalised_registration(F.col("vehicleregistration"))))
    known = trucks.filter("vin IS NOT NULL").select(tel.normalised_registration(F.col("registrationno")).alias("reg"), "vin").distinct()
    return routes.join(known, "reg").select("routekey", "vin", "yard", "first_lift", "last_lift").distinct()


def _by_day(rows: DataFrame, start: Column, end: Column) -> DataFrame:
    """Each row once per UTC day from start to end, to meet readings on (vin, day) instead of all of a vehicle's."""
    return rows.filter(start <= end).withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))


def _positions(readings: DataFrame) -> DataFrame:
    return readings.select(F.col("VIN").alias("vin"), F.to_date("timestamp").alias("day"), "timestamp",
                           F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))


def route_lift_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from the first and last lift of each route to its truck's arrival at the yard.

    The truck arrives with its first reading inside a zone of the yard, less than
    24 hours after the last lift. Routes without an arrival stay, with NULLs.
    """
    routes, until = drives(spark, root), F.col("last_lift") + F.expr("INTERVAL 24 HOURS")
    zones = read_table(spark, root, "yard_zones").select("yard", "latitude", "longitude", "radius_m").dropna().distinct()
    after = (_positions(tp.readings(spark, root)).join(_by_day(routes, F.col("last_lift"), until), ["vin", "day"])
             .filter((F.col("timestamp") >= F.col("last_lift")) & (F.col("timestamp") < until)))
    arrivals = grid.within(after, zones, on=["yard"]).groupBy(*LIFTS, "yard").agg(F.min("timestamp").alias("arrived_at"))

    def minutes(since: str) -> Column:
        return (F.unix_micros("arrived_at") - F.unix_micros(since)) / 60_000_000

    return routes.join(arrivals, [*LIFTS, "yard"], "left").select(
        "routekey", "vin", "yard", "first_lift", "last_lift", "arrived_at", minutes("first_lift").alias("minutes_after_first"),
        minutes("last_lift").alias("minutes_after_last"))


def route_plan_adherence(spark: SparkSession, root: str) -> DataFrame:
    """How far each route's truck was from the planned geometry between first and last lift.

    A reading's deviation is its distance to the nearest planned point. It is taken
    within the reading's row, so readings and points never become joined pairs.
    """
    lines = F.transform("legs", lambda leg: F.coalesce(leg["geometry"]["linestring"], F.array().cast("array<array<double>>")))
    whole = F.filter(F.flatten(F.filter(lines, lambda line: line.isNotNull())),
                     lambda p: F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1)).isNotNull())
    plans = read_table(spark, root, "planned_routes").select("planid", "routekey", F.array_distinct(whole).alias("points")).filter("size(points) > 0")
    driven = _by_day(drives(spark, root).select(*LIFTS).distinct(), F.col("first_lift"), F.col("last_lift"))
    during = (_positions(tp.deduped(spark, root)).join(driven, ["vin", "day"])
              .filter(F.col("timestamp").between(F.col("first_lift"), F.col("last_lift"))))
    nearest = F.array_min(F.transform("points", lambda p: tel.haversine(F.col("lat"), F.col("lon"), p[1], p[0], tel.EARTH_RADIUS_KM)))
    off = during.join(plans, "routekey").select("planid", *LIFTS, "timestamp", nearest.alias("km"))
    return off.groupBy("planid", *LIFTS).agg(
        F.count("*").alias("readings"), F.avg("km").alias("mean_km"), F.max("km").alias("max_km"),
        F.min_by("timestamp", F.struct(-F.col("km"), "timestamp")).alias("farthest_at"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_REGISTRATION = "upper(" + tp._STRIP + ")"
DRIVES_SQL = f"""
SELECT DISTINCT f.routekey, v.vin, r.companyoutlet AS yard, f.firstliftdatetime AS first_lift, f.lastliftdatetime AS last_lift
FROM ({tp.CURRENT_ROUTE_FACTS}) f JOIN ({tp.CURRENT_ROUTE_DETAILS}) r ON f.routekey = r.routekey
JOIN ({tp.CURRENT_FLEET}) v ON {_REGISTRATION.format(c='r.vehicleregistration')} = {_REGISTRATION.format(c='v.registrationno')}
WHERE v.vin IS NOT NULL AND f.firstliftdatetime IS NOT NULL AND f.lastliftdatetime IS NOT NULL
"""

ROUTE_LIFT_PUNCTUALITY_SQL = f"""
WITH d AS ({DRIVES_SQL}),
p AS (SELECT VIN AS vin, "timestamp" AS ts, CAST(latitude AS DOUBLE) AS lat1, CAST(longitude AS DOUBLE) AS lon1
      FROM ({tp.TELEMETRY_FLATTEN_SQL})),
z AS (SELECT yard, latitude AS lat2, longitude AS lon2, radius_m FROM yard_zones),
a AS (SELECT d.*, min(ts) AS arrived_at FROM d JOIN p ON p.vin = d.vin AND ts >= last_lift AND ts < last_lift + INTERVAL 24 HOURS
      JOIN z ON z.yard = d.yard AND {tp._HAVERSINE.format(r=tel.EARTH_RADIUS_M)} <= radius_m GROUP BY ALL)
SELECT d.*, arrived_at, (epoch_us(arrived_at) - epoch_us(d.first_lift)) / 60000000 AS minutes_after_first,
       (epoch_us(arrived_at) - epoch_us(d.last_lift)) / 60000000 AS minutes_after_last
FROM d LEFT JOIN a USING (routekey, vin, yard, first_lift, last_lift)
"""

ROUTE_PLAN_ADHERENCE_SQL = f"""
WITH d AS (SELECT DISTINCT routekey, vin, first_lift, last_lift FROM ({DRIVES_SQL})),
p AS (SELECT VIN AS vin, "timestamp" AS ts, CAST(latitude AS DOUBLE) AS lat1, CAST(longitude AS DOUBLE) AS lon1 FROM ({tp.DEDUP_SQL})),
lines AS (SELECT planid, routekey, unnest(legs).geometry.linestring AS line FROM planned_routes),
pairs AS (SELECT planid, routekey, unnest(line) AS pair FROM lines),
points AS (SELECT DISTINCT planid, routekey, pair[2] AS lat2, pair[1] AS lon2 FROM pairs WHERE pair[1] IS NOT NULL AND pair[2] IS NOT NULL),
off AS (SELECT planid, d.*, ts, min({tp._HAVERSINE.format(r=tel.EARTH_RADIUS_KM)}) AS km
        FROM d JOIN p ON p.vin = d.vin AND ts BETWEEN first_lift AND last_lift JOIN points USING (routekey) GROUP BY ALL)
SELECT planid, routekey, vin, first_lift, last_lift, count(*) AS readings, avg(km) AS mean_km, max(km) AS max_km,
       arg_min(ts, (-km, ts)) AS farthest_at
FROM off GROUP BY ALL
"""
