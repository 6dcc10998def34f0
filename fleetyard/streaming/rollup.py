"""Streaming hourly rollup per vehicle over event time, late readings included.

Each micro-batch recomputes exactly the (vehicle, hour) windows it touches,
from its own readings and those that earlier batches left in a store
partitioned by event hour (de-duplicated by vehicle and event time), and
replaces those windows in a new version of the rollup table. Only then are its
readings appended to the store, so they are never read back by their own batch.
State therefore lives in the lake, not in executor memory, and a reading hours
late still lands in its own window. A replayed batch may find or append copies
in the store, which the de-duplication removes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators import telemetry as tel
from fleetyard.streaming.runner import committed_batches, read_stream, run_batches, write_batch

ROLLUP_COLUMNS = ["VIN", "window_start", "readings", "avg_speed", "max_speed", "min_soc", "last_lat", "last_lon"]


def _windows(readings: DataFrame) -> DataFrame:
    return tel.hourly_rollup(tel.dedup_readings(readings.drop("hour"))).select(*ROLLUP_COLUMNS)


def handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = tel.valid_readings(batch).withColumn("hour", F.date_trunc("hour", "timestamp"))
        readings = readings.persist()
        try:
            earlier = [b for b in committed_batches(spark, f"{out}/rollup") if b < batch_id]
            if earlier:
                previous = spark.read.parquet(f"{out}/rollup/batch_id={earlier[-1]}").select(*ROLLUP_COLUMNS)
                touched = readings.select("VIN", "hour").distinct().persist()
                hours = [r[0] for r in touched.select("hour").distinct().collect()]
                stored = (spark.read.parquet(f"{out}/readings").filter(F.col("hour").isin(hours))
                          .join(touched, ["VIN", "hour"], "left_semi"))
                kept = previous.join(touched.withColumnRenamed("hour", "window_start"), ["VIN", "window_start"], "left_anti")
                write_batch(kept.unionByName(_windows(readings.unionByName(stored))), f"{out}/rollup", batch_id)
                touched.unpersist()
            else:
                write_batch(_windows(readings), f"{out}/rollup", batch_id)
            readings.write.mode("append").partitionBy("hour").parquet(f"{out}/readings")
        finally:
            readings.unpersist()
    return handle


def run(spark: SparkSession, root: str, out: str, max_files: int | None = None):
    return run_batches(read_stream(spark, root, "telemetry_messages", max_files), handler(out),
                       f"{out}/_checkpoint")


def current_rollup(spark: SparkSession, out: str) -> DataFrame:
    batches = committed_batches(spark, f"{out}/rollup")
    if not batches:
        raise ValueError("no rollup version has been written yet")
    return spark.read.parquet(f"{out}/rollup/batch_id={batches[-1]}").select(*ROLLUP_COLUMNS)
