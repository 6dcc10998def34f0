"""Telemetry jobs over the broker message table and the vehicle dimension.

Each job reads ``telemetry_messages`` (and ``fleet_vehicles`` where it needs
registrations) from a lake root and returns its result. Readings are parsed
once per job; de-duplication and sequence work is keyed by vehicle and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators import sequence
from fleetyard.operators import telemetry as tel
from fleetyard.operators.jitter import filter_jitter
from fleetyard.operators.versions import current_rows, one_current_row
from fleetyard.session import run_dir
from fleetyard.sources.lake import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_messages")


def readings(spark: SparkSession, root: str) -> DataFrame:
    return tel.valid_readings(messages(spark, root))


def deduped(spark: SparkSession, root: str) -> DataFrame:
    return tel.dedup_readings(readings(spark, root))


def telemetry_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Flat typed readings, one per valid telemetry message row."""
    return readings(spark, root).select(*tel.READING_COLUMNS)


def telemetry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry message rows that are not complete readings, with the first missing field."""
    return tel.rejected_readings(messages(spark, root))


def telemetry_positions(spark: SparkSession, root: str) -> DataFrame:
    """Tracker position updates for every valid reading."""
    return tel.positions(readings(spark, root))


def vehicle_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid reading per vehicle by event time."""
    return tel.latest_status(readings(spark, root))


def telemetry_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One reading per (VIN, timestamp), the first received, with its copy count."""
    return deduped(spark, root).select("VIN", "timestamp", "msg_id", "received_at", "copies")


def vehicle_headings(spark: SparkSession, root: str) -> DataFrame:
    """Heading from each reading to the vehicle's next reading."""
    return tel.headings(deduped(spark, root))


def vehicle_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry kilometres per vehicle and day."""
    return tel.daily_distance(deduped(spark, root))


def telemetry_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lag and out-of-order arrivals per vehicle and day."""
    return tel.arrival_lag(readings(spark, root))


def vehicle_trip_segments(spark: SparkSession, root: str) -> DataFrame:
    """Trips per vehicle: readings split at gaps of more than 15 minutes, with duration and distance."""
    return tel.trip_segments(deduped(spark, root))


def depot_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per depot and day: vehicles on the books, vehicles that sent readings, and their kilometres.

    Vehicles are the current fleet rows with a VIN; a vehicle counts as active
    on a day when it has at least one reading that day. Every depot has a row for
    each day from the first reading to the last, also where all its vehicles idle.
    """
    fleet = (current_vehicles(spark, root).filter(F.col("vin").isNotNull())
             .select(F.col("vin").alias("__vin"), "depot"))
    daily = tel.daily_distance(deduped(spark, root))
    active = (daily.join(fleet, daily["VIN"] == fleet["__vin"], "inner")
              .groupBy(F.col("depot").alias("__depot"), F.col("day").alias("__day"))
              .agg(F.count_distinct("VIN").alias("active"), F.sum("km").alias("__km")))
    days = daily.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    booked = fleet.groupBy("depot").agg(F.count_distinct("__vin").alias("vehicles")).withColumn("day", F.explode(days))
    active_vehicles = F.coalesce("active", F.lit(0))
    return (booked.join(active, booked["depot"].eqNullSafe(F.col("__depot")) & (F.col("day") == F.col("__day")), "left")
            .select("depot", "day", "vehicles", active_vehicles.alias("active_vehicles"),
                    F.coalesce("__km", F.lit(0.0)).alias("km"), (active_vehicles / F.col("vehicles")).alias("active_share")))


def speed_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile speed per vehicle."""
    return tel.speed_quantiles(deduped(spark, root))


def active_vehicles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vehicles sending valid readings per hour."""
    return tel.active_vehicles(readings(spark, root))


def vehicle_hourly_rollup_batch(spark: SparkSession, root: str) -> DataFrame:
    """Hourly summary per vehicle, computed over the whole table at once."""
    return tel.hourly_rollup(deduped(spark, root))


def current_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """One current row per vehicle key (any one of the rows of its newest day)."""
    return one_current_row(read_table(spark, root, "fleet_vehicles"), ["vehiclekey"])


def vehicle_live_view(spark: SparkSession, root: str) -> DataFrame:
    """Live fleet board: current status with current registration, type and depot."""
    return tel.live_view(vehicle_latest_status(spark, root), current_vehicles(spark, root))


def diagnostic_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fault codes: messages and vehicles reporting each, first and last seen."""
    return tel.diagnostic_codes(messages(spark, root))


def alert_latest_by_event(spark: SparkSession, root: str) -> DataFrame:
    """The alert table: the latest received version of each alert."""
    return tel.latest_alerts(tel.alerts(messages(spark, root)))


def telemetry_topic_routing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Messages fanned out by topic, written partitioned by destination and read back."""
    out = out or run_dir(spark, "telemetry_topic_routing")
    routed = tel.route_topics(messages(spark, root))
    routed.write.mode("overwrite").partitionBy("destination").parquet(f"{out}/routed")
    tel.latest_alerts(tel.alerts(messages(spark, root))).write.mode("overwrite").parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/routed").select("destination", "msg_id", "topic", "received_at", "payload")


def position_jitter_filter(spark: SparkSession, root: str) -> DataFrame:
    """Readings kept by the accuracy-based jitter filter."""
    return filter_jitter(deduped(spark, root))


def route_distance_vs_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Reported route distance against the truck's telemetry distance between first and last lift.

    Routes and readings meet on (VIN, UTC day): each route is listed under
    every day its lift window touches, so the join never pairs a vehicle's
    readings with all of its routes.
    """
    facts = current_rows(read_table(spark, root, "route_facts"), ["routekey"]).filter(
        F.col("firstliftdatetime").isNotNull() & F.col("lastliftdatetime").isNotNull())
    details = current_rows(read_table(spark, root, "route_details"), ["routekey"])
    fleet = current_rows(read_table(spark, root, "fleet_vehicles"), ["vehiclekey"]).filter(F.col("vin").isNotNull())
    routes = (facts.alias("f").join(details.alias("r"), "routekey")
              .select("routekey", F.col("f.firstliftdatetime").alias("start"),
                      F.col("f.lastliftdatetime").alias("end"), F.col("f.totaldistance").alias("reported_km"),
                      tel.normalised_registration(F.col("r.vehicleregistration")).alias("reg")))
    trucks = fleet.select(tel.normalised_registration(F.col("registrationno")).alias("reg"), "vin").distinct()
    route_vins = routes.join(trucks, "reg").drop("reg").distinct()
    route_days = route_vins.withColumn(
        "day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    pts = deduped(spark, root).select(F.col("VIN").alias("vin"), F.to_date("timestamp").alias("day"), "timestamp",
                                      F.col("latitude").cast("double").alias("lat"),
                                      F.col("longitude").cast("double").alias("lon"))
    inside = (pts.join(route_days, ["vin", "day"])
              .filter((F.col("timestamp") >= F.col("start")) & (F.col("timestamp") <= F.col("end")))
              .select("routekey", "vin", "reported_km", "timestamp", "lat", "lon"))
    nxt = sequence.with_next(inside, ["routekey", "vin"], ["timestamp"],
                             sequence.time_bucket(F.col("timestamp"), tel.SEQUENCE_BUCKET_SECONDS), ["lat", "lon"])
    step = tel.haversine(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"), tel.EARTH_RADIUS_KM)
    per_route = (nxt.groupBy("routekey", "vin")
                 .agg(F.count(F.lit(1)).alias("readings"), F.first("reported_km").alias("reported_km"),
                      F.coalesce(F.sum(step), F.lit(0.0)).alias("telemetry_km"))
                 .filter(F.col("readings") >= 2))
    ratio = F.when(F.col("reported_km").isNull() | (F.col("reported_km") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("telemetry_km") / F.col("reported_km").cast("double"))
    return per_route.select("routekey", "vin", "readings", "reported_km", "telemetry_km", ratio.alias("ratio"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_STRIP = "regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+$', '', 'g')"
_CURRENT = """SELECT DISTINCT * FROM {t} a WHERE {k} IS NOT NULL
  AND load_date = (SELECT max(load_date) FROM {t} b WHERE b.{k} = a.{k})"""
CURRENT_ROUTE_FACTS = _CURRENT.format(t="route_facts", k="routekey")
CURRENT_ROUTE_DETAILS = _CURRENT.format(t="route_details", k="routekey")
CURRENT_FLEET = _CURRENT.format(t="fleet_vehicles", k="vehiclekey")

_NUM = "TRY_CAST(p->>'{p}' AS DECIMAL(18,8))"
_FIELDS = [
    ("VIN", "p->>'$.VIN'"),
    ("timestamp", "CASE WHEN regexp_full_match(p->>'$.timestamp', "
                  "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})') "
                  "THEN TRY_CAST(p->>'$.timestamp' AS TIMESTAMPTZ) END"),
    ("location.lat", _NUM.format(p="$.location.lat")),
    ("location.long", _NUM.format(p="$.location.long")),
    ("accuracy.Horizontal", _NUM.format(p="$.accuracy.Horizontal")),
    ("heading", _NUM.format(p="$.heading")),
    ("speed", _NUM.format(p="$.speed")),
    ("batteryVoltage", _NUM.format(p="$.batteryVoltage")),
    ("batterySOC", _NUM.format(p="$.batterySOC")),
]
_OUT = ["VIN", "ts", "latitude", "longitude", "accuracy", "heading", "speed", "batteryVoltage", "batterySOC"]

PARSED_READINGS_SQL = f"""
SELECT msg_id, received_at, payload, p IS NOT NULL AS is_obj,
       {', '.join(f'{expr} AS "{name}"' for (_, expr), name in zip(_FIELDS, _OUT))}
FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
      FROM telemetry_messages WHERE topic = 'vehicles/telemetry')
"""

_MISSING = ("CASE WHEN NOT coalesce(is_obj, false) THEN 'payload' "
            + " ".join(f"WHEN \"{name}\" IS NULL THEN '{path}'" for (path, _), name in zip(_FIELDS, _OUT))
            + " END")

CLASSIFIED_SQL = f"SELECT *, {_MISSING} AS missing_field FROM ({PARSED_READINGS_SQL})"

READINGS_SQL = f"""
SELECT msg_id, VIN, ts AS "timestamp", latitude, longitude, accuracy, heading, speed, batteryVoltage,
       batterySOC, received_at
FROM ({CLASSIFIED_SQL}) WHERE missing_field IS NULL
"""

TELEMETRY_FLATTEN_SQL = f"SELECT * EXCLUDE (received_at) FROM ({READINGS_SQL})"

TELEMETRY_REJECTS_SQL = f"""
SELECT msg_id, received_at, missing_field FROM ({CLASSIFIED_SQL}) WHERE missing_field IS NOT NULL
"""

TELEMETRY_POSITIONS_SQL = f"""
SELECT VIN AS device_id, [CAST(longitude AS DOUBLE), CAST(latitude AS DOUBLE)] AS position,
       "timestamp" AS sample_time
FROM ({READINGS_SQL})
"""

VEHICLE_LATEST_STATUS_SQL = f"""
SELECT VIN, "timestamp", latitude, longitude, accuracy, heading, speed, batteryVoltage, batterySOC, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY VIN ORDER BY "timestamp" DESC, received_at DESC,
                                   msg_id DESC) AS rn
      FROM ({READINGS_SQL})) WHERE rn = 1
"""

DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY VIN, "timestamp" ORDER BY received_at, msg_id) AS rn,
         count(*) OVER (PARTITION BY VIN, "timestamp") AS copies
  FROM ({READINGS_SQL})) WHERE rn = 1
"""

TELEMETRY_DEDUP_SQL = f'SELECT VIN, "timestamp", msg_id, received_at, copies FROM ({DEDUP_SQL})'

VEHICLE_HEADINGS_SQL = f"""
SELECT VIN, "timestamp", next_ts AS next_timestamp,
       round((degrees(atan2(next_lon - lon, next_lat - lat)) + 360) % 360, 2) AS heading
FROM (SELECT VIN, "timestamp", CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
             lead("timestamp") OVER w AS next_ts, lead(CAST(latitude AS DOUBLE)) OVER w AS next_lat,
             lead(CAST(longitude AS DOUBLE)) OVER w AS next_lon
      FROM ({DEDUP_SQL}) WINDOW w AS (PARTITION BY VIN ORDER BY "timestamp"))
WHERE next_ts IS NOT NULL
"""

_HAVERSINE = ("2 * {r} * asin(least(1, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * "
              "cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))")

VEHICLE_DAILY_DISTANCE_SQL = f"""
SELECT VIN, day, count(*) AS readings, coalesce(sum({_HAVERSINE.format(r=tel.EARTH_RADIUS_KM)}), 0) AS km,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT VIN, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, "timestamp",
             CAST(latitude AS DOUBLE) AS lat1, CAST(longitude AS DOUBLE) AS lon1,
             lead(CAST(latitude AS DOUBLE)) OVER w AS lat2, lead(CAST(longitude AS DOUBLE)) OVER w AS lon2
      FROM ({DEDUP_SQL})
      WINDOW w AS (PARTITION BY VIN, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) ORDER BY "timestamp"))
GROUP BY VIN, day
"""

TELEMETRY_ARRIVAL_LAG_SQL = f"""
SELECT VIN, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       max((epoch_us(received_at) - epoch_us("timestamp")) / 1e6) AS max_lag_s,
       count(*) FILTER (WHERE before > "timestamp") AS out_of_order
FROM (SELECT *, max("timestamp") OVER (PARTITION BY VIN ORDER BY received_at, msg_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM ({READINGS_SQL}))
GROUP BY 1, 2
"""

VEHICLE_HOURLY_ROLLUP_SQL = f"""
SELECT VIN, date_trunc('hour', "timestamp") AS window_start, count(*) AS readings,
       avg(CAST(speed AS DOUBLE)) AS avg_speed, max(speed) AS max_speed, min(batterySOC) AS min_soc,
       arg_max(latitude, "timestamp") AS last_lat, arg_max(longitude, "timestamp") AS last_lon
FROM ({DEDUP_SQL}) GROUP BY 1, 2
"""

DIAGNOSTIC_CODE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id,
                  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
           FROM telemetry_messages WHERE topic = 'vehicles/diagnostics'),
ok AS (SELECT msg_id, p->>'$.VIN' AS vin, TRY_CAST(p->>'$.timestamp' AS TIMESTAMPTZ) AS ts,
              TRY_CAST(p->'$.dtc' AS VARCHAR[]) AS dtc
       FROM m WHERE p IS NOT NULL AND p->>'$.VIN' IS NOT NULL AND json_type(p, '$.dtc') = 'ARRAY'),
codes AS (SELECT DISTINCT msg_id, vin, ts, unnest(dtc) AS code FROM ok)
SELECT code, count(*) AS messages, count(DISTINCT vin) AS vehicles, min(ts) AS first_seen, max(ts) AS last_seen
FROM codes WHERE code IS NOT NULL GROUP BY code
"""

ALERT_LATEST_BY_EVENT_SQL = """
SELECT event_id, vin AS VIN, type, score, ts AS "timestamp", msg_id, received_at FROM (
  SELECT p->>'$.event_id' AS event_id, p->>'$.VIN' AS vin, p->>'$.type' AS type,
         TRY_CAST(p->>'$.score' AS DOUBLE) AS score,
         TRY_CAST(p->>'$.timestamp' AS TIMESTAMPTZ) AS ts, msg_id, received_at,
         row_number() OVER (PARTITION BY p->>'$.event_id' ORDER BY received_at DESC, msg_id DESC) AS rn
  FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
        FROM telemetry_messages WHERE topic = 'vehicles/alerts')
  WHERE p IS NOT NULL AND p->>'$.event_id' IS NOT NULL) WHERE rn = 1
"""

TELEMETRY_TOPIC_ROUTING_SQL = """
SELECT d.destination, m.msg_id, m.topic, m.received_at, m.payload
FROM telemetry_messages m JOIN (VALUES ('vehicles/telemetry', 'status'), ('vehicles/telemetry', 'log'),
  ('vehicles/telemetry', 'archive'), ('vehicles/alerts', 'alerts')) d(topic, destination) ON m.topic = d.topic
"""

VEHICLE_LIVE_VIEW_SQL = f"""
WITH s AS ({VEHICLE_LATEST_STATUS_SQL}),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehiclekey ORDER BY load_date DESC) AS rn
                     FROM fleet_vehicles WHERE vehiclekey IS NOT NULL) WHERE rn = 1 AND vin IS NOT NULL)
SELECT s.VIN, s."timestamp", s.latitude, s.longitude, s.speed, s.batterySOC, v.vehiclekey,
       upper({_STRIP.format(c='v.registrationno')}) AS registrationno,
       v.vehicletype, v.depot
FROM s LEFT JOIN v ON s.VIN = v.vin
"""

ROUTE_DISTANCE_VS_TELEMETRY_SQL = f"""
WITH f AS ({CURRENT_ROUTE_FACTS}),
r AS ({CURRENT_ROUTE_DETAILS}),
v AS ({CURRENT_FLEET}),
rt AS (SELECT f.routekey, f.firstliftdatetime AS s, f.lastliftdatetime AS e, f.totaldistance AS rep,
              upper({_STRIP.format(c='r.vehicleregistration')}) AS reg
       FROM f JOIN r ON f.routekey = r.routekey
       WHERE f.firstliftdatetime IS NOT NULL AND f.lastliftdatetime IS NOT NULL),
tv AS (SELECT DISTINCT upper({_STRIP.format(c='registrationno')}) AS reg, vin FROM v WHERE vin IS NOT NULL),
rv AS (SELECT DISTINCT rt.routekey, rt.s, rt.e, rt.rep, tv.vin FROM rt JOIN tv ON rt.reg = tv.reg),
pts AS ({DEDUP_SQL}),
ins AS (SELECT rv.routekey, rv.vin, rv.rep, p."timestamp" AS ts, CAST(p.latitude AS DOUBLE) AS lat1,
               CAST(p.longitude AS DOUBLE) AS lon1
        FROM rv JOIN pts p ON p.VIN = rv.vin AND p."timestamp" BETWEEN rv.s AND rv.e),
sq AS (SELECT *, lead(lat1) OVER w AS lat2, lead(lon1) OVER w AS lon2 FROM ins
       WINDOW w AS (PARTITION BY routekey, vin ORDER BY ts))
SELECT routekey, vin, count(*) AS readings, any_value(rep) AS reported_km,
       coalesce(sum({_HAVERSINE.format(r=tel.EARTH_RADIUS_KM)}), 0) AS telemetry_km,
       CASE WHEN any_value(rep) IS NULL OR any_value(rep) = 0 THEN NULL
            ELSE coalesce(sum({_HAVERSINE.format(r=tel.EARTH_RADIUS_KM)}), 0) / CAST(any_value(rep) AS DOUBLE) END
         AS ratio
FROM sq GROUP BY routekey, vin HAVING count(*) >= 2
"""

VEHICLE_TRIP_SEGMENTS_SQL = f"""
WITH d AS (SELECT VIN, "timestamp", CAST(latitude AS DOUBLE) AS lat1, CAST(longitude AS DOUBLE) AS lon1,
                  lag("timestamp") OVER (PARTITION BY VIN ORDER BY "timestamp") AS prev
           FROM ({DEDUP_SQL})),
t AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY VIN ORDER BY "timestamp") AS trip FROM d),
s AS (SELECT *, lead(lat1) OVER w AS lat2, lead(lon1) OVER w AS lon2 FROM t
      WINDOW w AS (PARTITION BY VIN, trip ORDER BY "timestamp"))
SELECT VIN, CAST(trip AS BIGINT) AS trip, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
       count(*) AS readings, (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 60000000.0 AS minutes,
       coalesce(sum({_HAVERSINE.format(r=tel.EARTH_RADIUS_KM)}), 0) AS km
FROM s GROUP BY VIN, trip
"""

DEPOT_DAILY_ACTIVITY_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehiclekey ORDER BY load_date DESC) AS rn
                          FROM fleet_vehicles WHERE vehiclekey IS NOT NULL) WHERE rn = 1 AND vin IS NOT NULL),
size AS (SELECT depot, count(DISTINCT vin) AS vehicles FROM v GROUP BY depot),
d AS ({VEHICLE_DAILY_DISTANCE_SQL}),
a AS (SELECT v.depot, d.day, count(DISTINCT d.VIN) AS active_vehicles, sum(d.km) AS km
      FROM d JOIN v ON d.VIN = v.vin GROUP BY v.depot, d.day),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT size.depot, days.day, size.vehicles, coalesce(a.active_vehicles, 0) AS active_vehicles, coalesce(a.km, 0) AS km,
       coalesce(a.active_vehicles, 0) / size.vehicles AS active_share
FROM size CROSS JOIN days LEFT JOIN a ON a.depot IS NOT DISTINCT FROM size.depot AND a.day = days.day
"""

VEHICLE_STATUS_STREAM_SQL = f"SELECT * EXCLUDE (received_at) FROM ({VEHICLE_LATEST_STATUS_SQL})"
