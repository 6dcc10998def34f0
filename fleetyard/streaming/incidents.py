"""Alarm incidents from a stream of cluster metrics.

Each micro-batch adds its counts and sums per five-minute period to those stored
before, so the order of arrival doesn't matter, and judges all periods up to the
newest one that any metric has reached. A metric that fell silent thus raises its
alarm without a sample of its own. An incident that no earlier batch told of is
written as a notification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators import alarms
from fleetyard.streaming.runner import committed_batches, read_stream, run_batches, write_batch

INCIDENT = ["cluster_name", "alarm", "opened_at"]


def _sums(spark: SparkSession, out: str) -> DataFrame:
    stored = spark.read.parquet(f"{out}/sums")
    return stored.groupBy("cluster_name", "metric_name", "period").agg(F.sum("samples").alias("samples"), F.sum("total").alias("total"))


def handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(alarms.period_sums(batch), f"{out}/sums", batch_id)
        sums = _sums(spark, out)
        newest = sums.agg(F.max("period")).first()[0]
        found = alarms.incidents(sums, newest).select(*INCIDENT)
        told = notifications(spark, out).where(F.col("batch_id") < batch_id)
        write_batch(found.join(told, INCIDENT, "left_anti"), f"{out}/notifications", batch_id)
    return handle


def run(spark: SparkSession, root: str, out: str, max_files: int | None = None):
    return run_batches(read_stream(spark, root, "cluster_metrics", max_files), handler(out), f"{out}/_checkpoint")


def notifications(spark: SparkSession, out: str) -> DataFrame:
    """Incidents in the order in which the batches told of them; none is withdrawn when late samples end it."""
    schema = "cluster_name string, alarm string, opened_at timestamp, batch_id long"
    if not committed_batches(spark, f"{out}/notifications"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/notifications")


def incidents(spark: SparkSession, out: str) -> DataFrame:
    """All incidents of the samples so far; each metric is judged up to its own last sample."""
    if not committed_batches(spark, f"{out}/sums"):
        return alarms.incidents(spark.createDataFrame([], "cluster_name string, metric_name string, period bigint, samples bigint, total double"))
    return alarms.incidents(_sums(spark, out))
