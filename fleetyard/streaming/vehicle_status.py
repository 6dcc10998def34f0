"""Streaming vehicle status: validate readings, reject incomplete ones, feed positions,
and keep one live status row per vehicle.

Every micro-batch writes its rejects and position updates under its batch id
and a new version of the status table: the previous version merged with the
batch's newest reading per vehicle, the newer event time winning. A replayed
batch rewrites the same folders, and redelivered messages never change the
result because the merge keeps the greatest (timestamp, received_at, msg_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators import telemetry as tel
from fleetyard.operators.versions import latest_by_key
from fleetyard.streaming.runner import committed_batches, read_stream, run_batches, write_batch

STATUS_COLUMNS = ["VIN", "timestamp", "latitude", "longitude", "accuracy", "heading", "speed",
                  "batteryVoltage", "batterySOC", "received_at", "msg_id"]


def merge_status(previous: DataFrame | None, readings: DataFrame) -> DataFrame:
    """Status rows after applying ``readings``: per VIN the greatest (timestamp, received_at, msg_id)."""
    rows = readings.select(*STATUS_COLUMNS)
    if previous is not None:
        rows = previous.select(*STATUS_COLUMNS).unionByName(rows)
    return latest_by_key(rows, ["VIN"], ["timestamp", "received_at", "msg_id"]).select(*STATUS_COLUMNS)


def status_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = tel.classify_readings(batch).persist()
        try:
            rejects = classified.filter(F.col("missing_field").isNotNull()).select(
                "msg_id", "received_at", "missing_field")
            write_batch(rejects, f"{out}/rejects", batch_id)
            valid = classified.filter(F.col("missing_field").isNull())
            write_batch(tel.positions(valid), f"{out}/positions", batch_id)
            earlier = [b for b in committed_batches(spark, f"{out}/status") if b < batch_id]
            previous = (spark.read.parquet(f"{out}/status/batch_id={earlier[-1]}") if earlier else None)
            write_batch(merge_status(previous, valid), f"{out}/status", batch_id)
        finally:
            classified.unpersist()
    return handle


def run(spark: SparkSession, root: str, out: str, max_files: int | None = None):
    """Process all available messages under ``root`` into ``out`` (restartable from ``out/_checkpoint``)."""
    stream = read_stream(spark, root, "telemetry_messages", max_files)
    return run_batches(stream, status_handler(out), f"{out}/_checkpoint", name=None)


def current_status(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed version of the status table."""
    batches = committed_batches(spark, f"{out}/status")
    if not batches:
        raise ValueError("no status version has been written yet")
    return spark.read.parquet(f"{out}/status/batch_id={batches[-1]}").select(*STATUS_COLUMNS[:-2])
