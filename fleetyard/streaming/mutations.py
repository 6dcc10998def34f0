"""Streaming command replay, the same as the batch replay whatever the order of arrival.

Each micro-batch stores its commands and replays the whole stored history of
the records they name, so a late command takes its place in the sequence. It
writes those records, deleted ones too (``present`` is false), and their
rejected commands; for each record the newest batch that names it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators import mutations as mu
from fleetyard.streaming.runner import run_batches, write_batch

RECORD = [*mu.FIELDS, "ups", "downs", "version"]


def handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/commands", batch_id)
        stored = batch.sparkSession.read.parquet(f"{out}/commands")
        named = stored.where(F.col("batch_id") == batch_id).select(F.col("id").alias("named")).distinct()
        history = stored.join(named, F.col("id").eqNullSafe(F.col("named")), "left_semi")
        state, rejected = mu.apply_mutations(history)
        records = named.join(state.withColumn("present", F.lit(True)), F.col("id").eqNullSafe(F.col("named")), "left")
        write_batch(rejected, f"{out}/rejected", batch_id)
        write_batch(records.select(F.col("named").alias("id"), *RECORD, F.coalesce("present", F.lit(False)).alias("present")),
                    f"{out}/records", batch_id)
    return handle


def run(spark: SparkSession, commands_dir: str, out: str, max_files: int | None = None):
    """Replay the command files under ``commands_dir`` (id, seq, op, fields, expected_version, direction)."""
    reader = spark.readStream.schema(spark.read.parquet(commands_dir).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return run_batches(reader.parquet(commands_dir), handler(out), f"{out}/_checkpoint")


def records(spark: SparkSession, out: str) -> DataFrame:
    """The records that exist after all commands so far."""
    newest = spark.read.parquet(f"{out}/records").groupBy("id").agg(
        F.max_by(F.struct("present", *RECORD), "batch_id").alias("r"))
    return newest.where("r.present").select("id", *[f"r.{c}" for c in RECORD])
