"""Streaming sliding-window rate flags, the same as the batch form whatever the order of arrival.

Each micro-batch stores its requests, then counts again in the periods that its
requests can reach: their own, the next one, whose trailing windows begin here,
and the one before, which those windows look back into. A request that arrives
late thus raises the counts of requests already judged. Counts only grow, so
the greatest one written for a request is the right one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators.requests import RATE_LIMIT, RATE_WINDOW_SECONDS, flag_rate_excess
from fleetyard.streaming.runner import committed_batches, read_stream, run_batches, write_batch

REQUEST = ["request_id", "client_ip", "ts"]


def handler(out: str, limit: int = RATE_LIMIT, seconds: int = RATE_WINDOW_SECONDS):
    period = F.floor(F.unix_micros("ts") / (seconds * 1_000_000))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*REQUEST, F.to_date("ts").alias("day"), F.lit(batch_id).alias("batch_id"))
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(f"{out}/requests"))
        stored = batch.sparkSession.read.schema(new.schema).parquet(f"{out}/requests")
        arrived = stored.where(F.col("batch_id") == batch_id)
        first, last = arrived.agg(F.min("day"), F.max("day")).first()
        near_days = F.col("day").isNull() | F.col("day").between(F.date_sub(F.lit(first), 1), F.date_add(F.lit(last), 1))
        reached = arrived.select(F.col("client_ip").alias("ip"), F.explode(F.array(period - 1, period, period + 1)).alias("p")).distinct()
        again = stored.where(near_days).join(
            reached, F.col("client_ip").eqNullSafe(F.col("ip")) & period.eqNullSafe(F.col("p")), "left_semi")
        write_batch(flag_rate_excess(again.select(*REQUEST), limit, seconds=seconds), f"{out}/flags", batch_id)
    return handle


def run(spark: SparkSession, root: str, out: str, limit: int = RATE_LIMIT, max_files: int | None = None):
    stream = read_stream(spark, root, "web_requests", max_files)
    return run_batches(stream, handler(out, limit), f"{out}/_checkpoint")


def flagged(spark: SparkSession, out: str) -> DataFrame:
    """Every request found over the limit so far, with its newest count; repeated requests stay repeated."""
    if not committed_batches(spark, f"{out}/flags"):
        return spark.createDataFrame([], "request_id string, client_ip string, ts timestamp, window_count long")
    written = spark.read.parquet(f"{out}/flags").groupBy(*REQUEST, "window_count", "batch_id").agg(F.count("*").alias("copies"))
    newest = written.groupBy(*REQUEST).agg(F.max(F.struct("window_count", "batch_id", "copies")).alias("m"))
    return (newest.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("m.copies"))))
            .select(*REQUEST, F.col("m.window_count").alias("window_count")))
