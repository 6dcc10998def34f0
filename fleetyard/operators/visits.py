"""Stays of vehicles inside the zones of yards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetyard.operators import grid, sequence
from fleetyard.operators.telemetry import SEQUENCE_BUCKET_SECONDS

READINGS_PER_BUCKET = 1 << 16


def yard_visits(deduped: DataFrame, zones: DataFrame) -> DataFrame:
    """Unbroken runs of a vehicle's readings in one yard, with arrival, departure and minutes.

    A yard's zones count as one area. Each reading gets the set of yards that
    hold it. Comparing it with the vehicle's next reading shows which yards are
    entered and left between the two, so only these turning points are paired
    up, however long a vehicle stands still. ``left_at`` is the first reading
    outside, NULL if there is none. Zones that lack a value are ignored.
    """
    points = deduped.select("VIN", "timestamp", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    areas = zones.select("yard", "latitude", "longitude", "radius_m").dropna().distinct()
    located = grid.within(points, areas, how="left").groupBy("VIN", "timestamp").agg(F.collect_set("yard").alias("yards"))
    steps = sequence.with_next(located, ["VIN"], ["timestamp"], sequence.time_bucket(F.col("timestamp"), SEQUENCE_BUCKET_SECONDS),
                               ["yards"], position="n")
    following = F.coalesce("next_yards", F.array().cast("array<string>"))

    def turns(yards: Column, n: Column, leaves: bool, at: Column, left_at: Column) -> Column:
        return F.transform(yards, lambda yard: F.struct(
            yard.alias("yard"), n.alias("n"), F.lit(leaves).alias("leaves"), at.alias("at"), left_at.alias("left_at")))

    never = F.lit(None).cast("timestamp")
    at_first = F.when(F.col("n") == 1, F.col("yards")).otherwise(F.array().cast("array<string>"))
    turning = steps.select("VIN", F.inline(F.concat(
        turns(at_first, F.col("n"), False, F.col("timestamp"), never),
        turns(F.array_except(following, "yards"), F.col("n") + 1, False, F.col("next_timestamp"), never),
        turns(F.array_except("yards", following), F.col("n"), True, F.col("timestamp"), F.col("next_timestamp")))))
    # Entering and leaving take turns, so the turning point after an entry ends its visit.
    paired = sequence.with_next(turning, ["VIN", "yard"], ["n", "leaves"], sequence.offset_bucket(F.col("n"), READINGS_PER_BUCKET), ["at", "left_at"])
    stay = (F.unix_micros("next_at") - F.unix_micros("at")) / 60_000_000
    return paired.filter(~F.col("leaves")).select(
        "VIN", "yard", F.col("at").alias("entered_at"), F.col("next_at").alias("last_seen_at"), F.col("next_left_at").alias("left_at"),
        (F.col("next_n") - F.col("n") + 1).alias("readings"), stay.alias("minutes"))
