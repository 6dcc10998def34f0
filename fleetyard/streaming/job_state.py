"""Streaming jobs table from its change stream, resumable from a checkpoint.

Each micro-batch merges its applied events into a keyed state table: per
(job_id, created_date) the event with the greatest sequence number is kept,
removals included as tombstones, so a removal followed by a late, older
modify stays removed. A new version of the state is written per batch id,
replaced on replay; the current jobs table is the newest version without
tombstones, decoded like the batch form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.functions import tagged as tg
from fleetyard.operators import changes as ch
from fleetyard.operators.versions import latest_by_key
from fleetyard.streaming.runner import committed_batches, read_stream, run_batches, write_batch

STATE_COLUMNS = ["job_id", "created_date", "event_name", "new_image", "approx_creation_time", "seq"]


def applied_events(batch: DataFrame) -> DataFrame:
    keyed = ch.with_key(batch.filter(F.col("event_name").isin(*ch.APPLIED_KINDS)))
    return (keyed.filter(F.col("job_id").isNotNull() & F.col("created_date").isNotNull())
            .select("job_id", "created_date", "event_name", "new_image", "approx_creation_time",
                    ch.sequence_value("sequence_number").alias("seq")))


def handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [b for b in committed_batches(spark, f"{out}/state") if b < batch_id]
        rows = applied_events(batch)
        if earlier:
            rows = spark.read.parquet(f"{out}/state/batch_id={earlier[-1]}").select(*STATE_COLUMNS).unionByName(rows)
        merged = latest_by_key(rows, ["job_id", "created_date"], ["seq"]).select(*STATE_COLUMNS)
        write_batch(merged, f"{out}/state", batch_id)
    return handle


def run(spark: SparkSession, root: str, out: str, max_files: int | None = None):
    return run_batches(read_stream(spark, root, "job_changes", max_files), handler(out), f"{out}/_checkpoint")


def current_jobs(spark: SparkSession, out: str) -> DataFrame:
    """The jobs table after the last committed batch."""
    batches = committed_batches(spark, f"{out}/state")
    if not batches:
        raise ValueError("no state version has been written yet")
    state = spark.read.parquet(f"{out}/state/batch_id={batches[-1]}")
    img = F.from_json(F.col("new_image"), ch.IMAGE_SCHEMA)
    return (state.filter(F.col("event_name") != "REMOVE")
            .select("job_id", "created_date", tg.text(img["status"]).alias("status"),
                    tg.number(img["stops"], "bigint").alias("stops"),
                    tg.number(img["weight_kg"], "decimal(38,10)").alias("weight_kg"),
                    tg.text(img["driver"]["M"]["name"]).alias("driver_name"),
                    F.col("approx_creation_time").alias("last_change")))
