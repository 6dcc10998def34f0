"""Streaming topic fan-out: messages to their destinations, alerts into a keyed table.

Each micro-batch writes its routed rows under its batch id, partitioned by
destination, and a new version of the alert table: the previous version
merged with the batch's alerts, the latest received version of each event
id winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators import telemetry as tel
from fleetyard.streaming.runner import committed_batches, read_stream, run_batches

ALERT_COLUMNS = ["event_id", "VIN", "type", "score", "timestamp", "msg_id", "received_at"]


def handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (tel.route_topics(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "destination").parquet(f"{out}/routed"))
        earlier = [b for b in committed_batches(spark, f"{out}/alerts") if b < batch_id]
        rows = tel.alerts(batch).select(*ALERT_COLUMNS)
        if earlier:
            rows = spark.read.parquet(f"{out}/alerts/batch_id={earlier[-1]}").select(*ALERT_COLUMNS).unionByName(rows)
        merged = tel.latest_alerts(rows)
        (merged.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out}/alerts"))
    return handle


def run(spark: SparkSession, root: str, out: str, max_files: int | None = None):
    return run_batches(read_stream(spark, root, "telemetry_messages", max_files), handler(out),
                       f"{out}/_checkpoint")


def routed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/routed").select("destination", "msg_id", "topic", "received_at", "payload")


def alert_table(spark: SparkSession, out: str) -> DataFrame:
    batches = committed_batches(spark, f"{out}/alerts")
    if not batches:
        raise ValueError("no alert version has been written yet")
    return spark.read.parquet(f"{out}/alerts/batch_id={batches[-1]}").select(*ALERT_COLUMNS)
