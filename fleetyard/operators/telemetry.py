"""Vehicle telemetry: validation, flat readings, live status, tracks and rollups.

Messages arrive at least once and out of order. Everything here is a
DataFrame transform over a message table (msg_id, topic, received_at,
payload) or over the readings derived from it, so the same code runs on a
batch table and inside a streaming micro-batch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetyard.functions import telemetry as tm
from fleetyard.functions.values import trim_unicode
from fleetyard.operators import sequence
from fleetyard.operators.versions import latest_by_key

# Mean Earth radius used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = 6371008.8

# Width of the time buckets that split a vehicle's sequence across tasks.
SEQUENCE_BUCKET_SECONDS = 600

READING_COLUMNS = ["msg_id", "VIN", "timestamp"] + [n for n, _ in tm.NUMERIC_OUTPUTS]


def classify_readings(messages: DataFrame) -> DataFrame:
    """Telemetry-topic rows with their parsed fields and ``missing_field``.

    ``missing_field`` is NULL for a valid reading, ``payload`` when the
    payload is not a JSON object, else the first required field that is
    absent, NULL, not a number, or not an ISO-8601 time with zone.
    """
    rows = messages.filter(F.col("topic") == tm.TELEMETRY_TOPIC)
    parsed = tm.with_parsed(rows, "payload", tm.READING_SCHEMA, "__j")
    j = F.col("__j")
    values = {path: tm.field_value(j, path) for path in tm.REQUIRED_FIELDS}
    missing = F.when(~tm.is_object(F.col("payload"), j), F.lit("payload"))
    for path in tm.REQUIRED_FIELDS:
        missing = missing.when(values[path].isNull(), F.lit(path))
    return parsed.select(
        "msg_id", "topic", "received_at", "payload",
        values["VIN"].alias("VIN"), values["timestamp"].alias("timestamp"),
        *[values[path].alias(name) for name, path in tm.NUMERIC_OUTPUTS],
        missing.alias("missing_field"))


def valid_readings(messages: DataFrame) -> DataFrame:
    """One flat reading per valid telemetry message row, with ``received_at``."""
    return (classify_readings(messages).filter(F.col("missing_field").isNull())
            .select(*READING_COLUMNS, "received_at"))


def rejected_readings(messages: DataFrame) -> DataFrame:
    """Telemetry message rows that are not complete readings, naming the first missing field."""
    return (classify_readings(messages).filter(F.col("missing_field").isNotNull())
            .select("msg_id", "received_at", "missing_field"))


def positions(readings: DataFrame) -> DataFrame:
    """Position feed: device, [longitude, latitude] and sample time per reading."""
    return readings.select(
        F.col("VIN").alias("device_id"),
        F.array(F.col("longitude").cast("double"), F.col("latitude").cast("double")).alias("position"),
        F.col("timestamp").alias("sample_time"))


def latest_status(readings: DataFrame) -> DataFrame:
    """Newest reading per vehicle by event time; ties by arrival, then message id.

    Ordering by event time means a late-arriving older reading never
    replaces a newer one. The grouped ``max_by`` reduces each task's rows
    before the shuffle, so a vehicle that sends most messages stays cheap.
    """
    return latest_by_key(readings.select(*READING_COLUMNS[1:], "received_at", "msg_id"), ["VIN"],
                         ["timestamp", "received_at", "msg_id"]).drop("msg_id")


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One reading per (VIN, timestamp): the first received (then smallest msg_id), with copies."""
    value_cols = [n for n, _ in tm.NUMERIC_OUTPUTS]
    first = F.min(F.struct("received_at", "msg_id", *value_cols))
    return (readings.groupBy("VIN", "timestamp")
            .agg(first.alias("__r"), F.count(F.lit(1)).alias("copies"))
            .select("VIN", "timestamp", "__r.msg_id", "__r.received_at", "copies",
                    *[F.col("__r")[c].alias(c) for c in value_cols]))


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _bucket(column: str = "timestamp") -> Column:
    return sequence.time_bucket(F.col(column), SEQUENCE_BUCKET_SECONDS)


def headings(deduped: DataFrame) -> DataFrame:
    """Planar heading from each reading to the vehicle's next one, in degrees [0, 360)."""
    pts = deduped.select("VIN", "timestamp", F.col("latitude").cast("double").alias("lat"),
                         F.col("longitude").cast("double").alias("lon"))
    nxt = sequence.with_next(pts, ["VIN"], ["timestamp"], _bucket(), ["lat", "lon"])
    dlat = F.col("next_lat") - F.col("lat")
    dlon = F.col("next_lon") - F.col("lon")
    heading = F.round(F.pmod(F.degrees(F.atan2(dlon, dlat)) + F.lit(360.0), F.lit(360.0)), 2)
    return (nxt.filter(F.col("next_timestamp").isNotNull())
            .select("VIN", "timestamp", "next_timestamp", heading.alias("heading")))


def daily_distance(deduped: DataFrame) -> DataFrame:
    """Kilometres travelled per vehicle and UTC day, from consecutive readings of that day."""
    pts = deduped.select("VIN", F.to_date("timestamp").alias("day"), "timestamp",
                         F.col("latitude").cast("double").alias("lat"),
                         F.col("longitude").cast("double").alias("lon"))
    nxt = sequence.with_next(pts, ["VIN", "day"], ["timestamp"], _bucket(), ["lat", "lon"])
    step = haversine(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"), EARTH_RADIUS_KM)
    return (nxt.groupBy("VIN", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.coalesce(F.sum(step), F.lit(0.0)).alias("km"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


TRIP_GAP_SECONDS = 15 * 60


def trip_segments(deduped: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Split each vehicle's readings into trips at gaps longer than ``gap_seconds``.

    A reading starts a trip when it is the vehicle's first or follows the
    previous reading by more than the gap. Trips are numbered by a running
    count of starts and measured from consecutive readings of the same trip;
    both steps work per (vehicle, time bucket), so a busy vehicle is spread
    over many tasks.
    """
    pts = deduped.select("VIN", "timestamp", F.col("latitude").cast("double").alias("lat"),
                         F.col("longitude").cast("double").alias("lon"))
    prev = sequence.with_max_before(pts, ["VIN"], ["timestamp"], _bucket(), "timestamp", "__prev")
    gap = F.unix_micros("timestamp") - F.unix_micros("__prev")
    starts = F.col("__prev").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    numbered = sequence.with_running_count(prev, ["VIN"], ["timestamp"], _bucket(), starts, "trip")
    nxt = sequence.with_next(numbered.drop("__prev"), ["VIN", "trip"], ["timestamp"], _bucket(), ["lat", "lon"])
    step = haversine(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"), EARTH_RADIUS_KM)
    return (nxt.groupBy("VIN", "trip")
            .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                 F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum(step), F.lit(0.0)).alias("km"))
            .select("VIN", F.col("trip").cast("long").alias("trip"), "start_ts", "end_ts", "readings",
                    ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(60_000_000.0)).alias("minutes"),
                    "km"))


def arrival_lag(readings: DataFrame) -> DataFrame:
    """Delivery delay and out-of-order arrivals per vehicle and UTC day of the reading.

    A row is out of order when a row of its vehicle received earlier (by
    received_at, then msg_id) carries a later event time.
    """
    lag_s = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    before = sequence.with_max_before(
        readings.select("VIN", "timestamp", "received_at", "msg_id"), ["VIN"], ["received_at", "msg_id"],
        _bucket("received_at"), "timestamp", "__max_before")
    return (before.groupBy("VIN", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.max(lag_s).alias("max_lag_s"),
                 F.count_if(F.col("__max_before") > F.col("timestamp")).alias("out_of_order")))


def speed_quantiles(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of speed per vehicle.

    ``percentile_approx`` merges per-task sketches, so no vehicle's speeds are
    gathered in one place; its rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(F.col("speed").cast("double"), [0.5, 0.95], accuracy)
    return (deduped.groupBy("VIN").agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
            .select("VIN", "readings", F.col("__q")[0].alias("p50_speed"), F.col("__q")[1].alias("p95_speed")))


def active_vehicles(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and approximate distinct vehicles per UTC hour (HyperLogLog++ sketches)."""
    return (readings.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("VIN", rsd).alias("vehicles")))


def hourly_rollup(deduped: DataFrame) -> DataFrame:
    """Per vehicle and hour: readings, mean and top speed, lowest charge, last position."""
    last = F.max_by(F.struct("latitude", "longitude"), "timestamp")
    return (deduped.groupBy("VIN", F.date_trunc("hour", "timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(F.col("speed").cast("double")).alias("avg_speed"),
                 F.max("speed").alias("max_speed"), F.min("batterySOC").alias("min_soc"),
                 last.alias("__last"))
            .select("VIN", "window_start", "readings", "avg_speed", "max_speed", "min_soc",
                    F.col("__last.latitude").alias("last_lat"), F.col("__last.longitude").alias("last_lon")))


def normalised_registration(c: Column) -> Column:
    """Registration compared across sources: edge white space (Unicode) removed, upper case."""
    return F.upper(trim_unicode(c))


def live_view(status: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Current status joined to the vehicle's current registration, type and depot."""
    v = vehicles.filter(F.col("vin").isNotNull()).select(
        F.col("vin").alias("__vin"), "vehiclekey",
        normalised_registration(F.col("registrationno")).alias("registrationno"), "vehicletype", "depot")
    return (status.join(v, status["VIN"] == v["__vin"], "left")
            .select("VIN", "timestamp", "latitude", "longitude", "speed", "batterySOC", "vehiclekey",
                    "registrationno", "vehicletype", "depot"))


def diagnostic_codes(messages: DataFrame) -> DataFrame:
    """Per fault code: messages listing it, distinct vehicles, first and last report time."""
    rows = tm.with_parsed(messages.filter(F.col("topic") == tm.DIAGNOSTICS_TOPIC).dropDuplicates(["msg_id"]),
                          "payload", tm.DIAGNOSTIC_SCHEMA, "__j")
    j = F.col("__j")
    ok = (tm.is_object(F.col("payload"), j) & j["VIN"].isNotNull() & j["dtc"].isNotNull()
          & tm.is_text(F.col("payload"), "VIN") & tm.is_text_list(F.col("payload"), "dtc"))
    codes = (rows.filter(ok)
             .select("msg_id", j["VIN"].alias("VIN"), F.try_to_timestamp(j["timestamp"]).alias("ts"),
                     F.explode(F.array_distinct(j["dtc"])).alias("code"))
             .filter(F.col("code").isNotNull()))
    return (codes.groupBy("code")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("VIN").alias("vehicles"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def alerts(messages: DataFrame) -> DataFrame:
    """Alert messages with a text event id, parsed (one row per message row)."""
    rows = tm.with_parsed(messages.filter(F.col("topic") == tm.ALERTS_TOPIC), "payload", tm.ALERT_SCHEMA, "__j")
    j = F.col("__j")
    return (rows.filter(tm.is_object(F.col("payload"), j) & j["event_id"].isNotNull() & tm.is_text(F.col("payload"), "event_id"))
            .select(j["event_id"].alias("event_id"), j["VIN"].alias("VIN"), j["type"].alias("type"),
                    j["score"].try_cast("double").alias("score"),
                    F.try_to_timestamp(j["timestamp"]).alias("timestamp"), "msg_id", "received_at"))


def latest_alerts(alert_rows: DataFrame) -> DataFrame:
    """The most recently received version of each alert, keyed by event id."""
    return latest_by_key(alert_rows, ["event_id"], ["received_at", "msg_id"]).select(
        "event_id", "VIN", "type", "score", "timestamp", "msg_id", "received_at")


# Destinations of each broker topic.
TOPIC_ROUTES = [
    ("vehicles/telemetry", "status"),
    ("vehicles/telemetry", "log"),
    ("vehicles/telemetry", "archive"),
    ("vehicles/alerts", "alerts"),
]


def route_topics(messages: DataFrame) -> DataFrame:
    """One row per (message row, destination of its topic); other topics go nowhere.

    The routing table is four fixed rows, so broadcasting it is always safe;
    the messages are never shuffled.
    """
    routes = messages.sparkSession.createDataFrame(TOPIC_ROUTES, "topic string, destination string")
    return (messages.join(F.broadcast(routes), "topic", "inner")
            .select("destination", "msg_id", "topic", "received_at", "payload"))


def _haversine_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi, dlmb = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlmb / 2) ** 2
    return 2.0 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def route_waypoints(routes: DataFrame) -> DataFrame:
    """One row per point of each route's first leg: (route_id, seq, latitude, longitude).

    Points are ``[lon, lat]`` pairs; routes without legs give no rows.
    """
    first_leg = F.get(F.col("Legs"), 0)["Geometry"]["LineString"]
    return (routes.select("route_id", F.posexplode(first_leg).alias("seq", "pt"))
            .select("route_id", F.col("seq").cast("int").alias("seq"),
                    F.round(F.get(F.col("pt"), 1), 8).alias("latitude"),
                    F.round(F.get(F.col("pt"), 0), 8).alias("longitude")))
