"""Streaming jitter filter: per vehicle, the last settled point and the readings after it.

A vehicle's readings stay in state until they are older than its newest reading
by the allowed delay. New readings are placed among them by event time and the
walk is repeated from there, so readings that arrive out of order, but within
the delay, give the batch result. One that is older than a reading already let
go can't be placed any more and is written to ``dropped``. Of several verdicts on one reading the newest counts.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetyard.operators import telemetry as tel
from fleetyard.session import ship_package
from fleetyard.streaming.runner import read_stream, run_batches, write_batch

DELAY = "1 day"
POINT = ["latitude", "longitude", "accuracy"]
OUTPUT_SCHEMA = ("VIN string, timestamp timestamp, latitude decimal(18,8), longitude decimal(18,8), "
                 "accuracy decimal(18,8), distance_m double, verdict string")


def walker(delay: pd.Timedelta) -> Callable:
    def walk(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # settled: the last kept point before the held readings; closed: time of the newest reading let go.
        settled, closed, held = pickle.loads(state.get[0]) if state.exists else (None, None, {})
        out, since = [], None
        for batch in batches:
            for r in batch.itertuples(index=False):
                if closed is not None and r.timestamp <= closed:
                    out.append((key[0], r.timestamp, r.latitude, r.longitude, r.accuracy, None, "dropped"))
                    continue
                received = (pd.isna(r.received_at), r.received_at, r.msg_id)
                if r.timestamp not in held or received < held[r.timestamp][0]:
                    held[r.timestamp] = (received, (r.latitude, r.longitude, r.accuracy))
                    since = r.timestamp if since is None else min(since, r.timestamp)
        last, limit = settled, max(held) - delay if held else None
        for at in sorted(held):
            point = held[at][1]
            lat, lon, accuracy = map(float, point)
            distance = None if last is None else tel._haversine_m(last[0], last[1], lat, lon)
            kept = last is None or distance >= last[2] + accuracy
            if kept:
                last = (lat, lon, accuracy)
            if since is not None and at >= since:
                out.append((key[0], at, *point, distance, "kept" if kept else "jitter"))
            if at <= limit:
                settled, closed = last, at
                del held[at]
        state.update((pickle.dumps((settled, closed, held)),))
        yield pd.DataFrame(out, columns=["VIN", "timestamp", *POINT, "distance_m", "verdict"])
    return walk


def verdicts(messages: DataFrame, delay: str = DELAY) -> DataFrame:
    """Readings of a message stream with their verdict: kept, jitter or dropped."""
    ship_package(messages.sparkSession)
    readings = tel.valid_readings(messages).select("VIN", "timestamp", *POINT, "received_at", "msg_id")
    return readings.groupBy("VIN").applyInPandasWithState(
        walker(pd.Timedelta(delay)), OUTPUT_SCHEMA, "held binary", "append", GroupStateTimeout.NoTimeout)


def handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where("verdict != 'dropped'"), f"{out}/verdicts", batch_id)
            write_batch(batch.where("verdict = 'dropped'").select("VIN", "timestamp"), f"{out}/dropped", batch_id)
        finally:
            batch.unpersist()
    return handle


def run(spark: SparkSession, root: str, out: str, max_files: int | None = None, delay: str = DELAY):
    stream = read_stream(spark, root, "telemetry_messages", max_files)
    return run_batches(verdicts(stream, delay), handler(out), f"{out}/_checkpoint")


def kept(spark: SparkSession, out: str) -> DataFrame:
    newest = spark.read.parquet(f"{out}/verdicts").groupBy("VIN", "timestamp").agg(
        F.max_by(F.struct(*POINT, "distance_m", "verdict"), "batch_id").alias("r"))
    return newest.where("r.verdict = 'kept'").select("VIN", "timestamp", *[f"r.{c}" for c in (*POINT, "distance_m")])
