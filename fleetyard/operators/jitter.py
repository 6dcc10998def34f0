"""Jitter filter: keeps readings that moved at least the combined accuracy from the last kept one.

Each decision depends on the one before, yet one vehicle is walked by many tasks.
Its readings are cut into pieces of time. Every piece is first walked as if its first
reading were kept. Then the pieces are lined up: where the last kept reading of
the piece before isn't the one a piece was walked from, the piece is walked again.
Walks from different readings soon keep the same reading and agree from there on, so
this ends after a round or two. Pieces in which a vehicle stood too still to leave the
last kept reading's circle are recognised by their extent and need no walk.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetyard.operators.sequence import time_bucket
from fleetyard.operators.telemetry import EARTH_RADIUS_M, _haversine_m
from fleetyard.session import run_dir, ship_package

PIECE_SECONDS = 86_400
POINT = ["latitude", "longitude", "accuracy"]
SPOT = ["lat", "lon", "within"]
GIVEN = ["from_lat", "from_lon", "from_within"]
LAST = ["last_lat", "last_lon", "last_within"]
KEPT_SCHEMA = ("VIN string, piece long, timestamp timestamp, latitude decimal(18,8), longitude decimal(18,8), accuracy decimal(18,8), "
               "lat double, lon double, within double, distance_m double")
EXTENT = ["middle_lat", "middle_lon", "reach", "least_within"]
PIECE_SCHEMA = "VIN string, piece long, walked int, action string, " + ", ".join(f"{c} double" for c in (*GIVEN, *EXTENT))


def filter_jitter(deduped: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """Kept readings with ``distance_m`` from the one kept before (NULL for a vehicle's first)."""
    spark = deduped.sparkSession
    ship_package(spark)
    folder, tasks = run_dir(spark, "jitter"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    deduped.select("VIN", time_bucket(F.col("timestamp"), piece_seconds).alias("piece"), "timestamp", *POINT,
                   *[F.col(c).cast("double").alias(name) for c, name in zip(POINT, SPOT)]).write.parquet(f"{folder}/readings")
    readings = spark.read.parquet(f"{folder}/readings")
    nowhere = {c: F.lit(None).cast("double") for c in GIVEN}
    # From the middle of its extent, no reading is farther than half the height plus half the width.
    span = F.max("lat") - F.min("lat") + F.max("lon") - F.min("lon")
    pieces = readings.groupBy("VIN", "piece").agg(
        ((F.min("lat") + F.max("lat")) / 2).alias("middle_lat"), ((F.min("lon") + F.max("lon")) / 2).alias("middle_lon"),
        (F.radians(span) / 2 * EARTH_RADIUS_M).alias("reach"), F.min("within").alias("least_within")).withColumns(nowhere).withColumn("walked", F.lit(0))
    unwalked, turn = readings.withColumns(nowhere), 0
    while True:
        (unwalked.repartition(tasks, "VIN", "piece").sortWithinPartitions("VIN", "piece", "timestamp")
         .mapInArrow(_walk, KEPT_SCHEMA).write.parquet(f"{folder}/kept/walked={turn}"))
        kept = spark.read.parquet(f"{folder}/kept")
        ends = kept.groupBy("VIN", "piece", "walked").agg(F.max_by(F.struct(*[F.col(a).alias(b) for a, b in zip(SPOT, LAST)]), "timestamp").alias("last"))
        (pieces.join(ends, ["VIN", "piece", "walked"], "left").select("VIN", "piece", "walked", *GIVEN, *EXTENT, "last.*")
         .repartition(tasks, "VIN").sortWithinPartitions("VIN", "piece").mapInArrow(_line_up, PIECE_SCHEMA).write.parquet(f"{folder}/pieces/{turn}"))
        pieces = spark.read.parquet(f"{folder}/pieces/{turn}")
        again = pieces.where("action = 'walk'").select("VIN", "piece", *GIVEN)
        if again.isEmpty():
            return kept.join(pieces.where("action = 'right'").select("VIN", "piece", "walked"), ["VIN", "piece", "walked"]).select(
                "VIN", "timestamp", *POINT, "distance_m")
        turn += 1
        unwalked = readings.join(again, ["VIN", "piece"])
        pieces = pieces.withColumn("walked", F.when(F.col("action") == "walk", turn).otherwise(F.col("walked")))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept readings of each piece, walked in order from the reading given with it."""
    piece = last = None
    for batch in batches:
        keep, moved = [], []
        for vin, number, lat, lon, within, *given in zip(*[batch.column(c).to_pylist() for c in ("VIN", "piece", *SPOT, *GIVEN)]):
            if (vin, number) != piece:
                piece, last = (vin, number), None if given[0] is None else given
            distance = None if last is None else _haversine_m(last[0], last[1], lat, lon)
            keep.append(last is None or distance >= last[2] + within)
            moved.append(distance)
            if keep[-1]:
                last = (lat, lon, within)
        rows = pa.Table.from_batches([batch]).select(["VIN", "piece", "timestamp", *POINT, *SPOT])
        yield from rows.append_column("distance_m", pa.array(moved, pa.float64())).filter(pa.array(keep, pa.bool_())).to_batches()


def _line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to do with each piece: its walk is right, it needs a walk from another reading, or it keeps nothing (still)."""
    vin = last = None
    for batch in batches:
        found = []
        for r in batch.to_pylist():
            if r["VIN"] != vin:
                vin, last = r["VIN"], None
            given = None if r["from_lat"] is None else tuple(r[c] for c in GIVEN)
            end = last if r["last_lat"] is None else tuple(r[c] for c in LAST)
            action = "right" if given == last else "walk"
            # A centimetre covers rounding.
            if last and _haversine_m(last[0], last[1], r["middle_lat"], r["middle_lon"]) + r["reach"] + 0.01 < last[2] + r["least_within"]:
                action, end = "still", last
            start = last if action == "walk" else given
            found.append((vin, r["piece"], r["walked"], action, *(start or (None, None, None)), *[r[c] for c in EXTENT]))
            last = end
        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        types = [pa.string(), pa.int64(), pa.int32(), pa.string(), *[pa.float64()] * (len(GIVEN) + len(EXTENT))]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], t) for i, t in enumerate(types)], names=names)
