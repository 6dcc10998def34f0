"""Yard jobs: how long trucks stand in each yard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetyard.operators import telemetry as tel
from fleetyard.operators import visits
from fleetyard.plans import telemetry as tp
from fleetyard.sources.lake import read_table


def yard_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of vehicles to yards, with arrival, last reading inside, departure and minutes."""
    return visits.yard_visits(tp.deduped(spark, root), read_table(spark, root, "yard_zones"))


# Reference SQL (DuckDB dialect) stating what the job above returns.

YARD_VISITS_SQL = f"""
WITH p AS (SELECT VIN, "timestamp" AS ts, CAST(latitude AS DOUBLE) AS lat1, CAST(longitude AS DOUBLE) AS lon1,
                  row_number() OVER w AS n, lead("timestamp") OVER w AS following
           FROM ({tp.DEDUP_SQL}) WINDOW w AS (PARTITION BY VIN ORDER BY "timestamp")),
z AS (SELECT yard, latitude AS lat2, longitude AS lon2, radius_m FROM yard_zones),
inside AS (SELECT DISTINCT VIN, yard, n, ts, following FROM p JOIN z ON {tp._HAVERSINE.format(r=tel.EARTH_RADIUS_M)} <= radius_m
           WHERE yard IS NOT NULL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY VIN, yard ORDER BY n) AS run FROM inside)
SELECT VIN, yard, min(ts) AS entered_at, max(ts) AS last_seen_at, last(following ORDER BY n) AS left_at, count(*) AS readings,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000 AS minutes
FROM runs GROUP BY VIN, yard, run
"""
