"""Streaming job-change notifications into an outbox table, with per-batch counts.

Each micro-batch appends its notifications under its batch id (replacing that
batch's folder on a replay) and records how many change records it processed
and how many notifications it produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetyard.operators import changes as ch
from fleetyard.streaming.runner import read_stream, run_batches, write_batch


def handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(ch.notifications(batch), f"{out}/outbox", batch_id)
        try:
            produced = spark.read.parquet(f"{out}/outbox/batch_id={batch_id}").count()
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            produced = 0
        counts = spark.createDataFrame([(batch_id, batch.count(), produced)],
                                       "batch long, records_processed long, notifications long")
        write_batch(counts, f"{out}/counts", batch_id)
    return handle


def run(spark: SparkSession, root: str, out: str, max_files: int | None = None):
    return run_batches(read_stream(spark, root, "job_changes", max_files), handler(out), f"{out}/_checkpoint")


def outbox(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/outbox").select("event_id", "event_name", "job_id", "payload")


def batch_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/counts").select("batch", "records_processed", "notifications")
