"""Run bookkeeping: per-run count summaries and audit rows folded from workflow events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DURATION_FIELD = "execution_time"

# Event kinds, in the order their marker field is tested, with the fields each sets.
AUDIT_KINDS = [
    ("start", "workflow_start_time", ["workflow_start_time", "workflowName", "source_system", "target_system", "layer"]),
    ("discovery", "lambda_function_name", ["lambda_function_name", "schema_list"]),
    ("job", "gluejob_name", ["gluejob_name", "schema_counts", "time_taken_for_workflow_execution"]),
    ("end", "workflow_end_time", ["workflow_end_time", "workflow_status"]),
]


def run_summary(counts: DataFrame, pad_minutes: float = 5.0) -> DataFrame:
    """Per run: its count records and the longest ``"N min"`` duration plus a pad, as HH:MM:SS.

    ``counts`` has (run_id, record) with each record a JSON object. Empty and
    malformed records are skipped, as are durations that are not ``N min``.
    Seconds are rounded half to even.
    """
    parsed = counts.select("run_id", "record",
                           F.from_json("record", T.MapType(T.StringType(), T.StringType())).alias("m"))
    good = parsed.filter(F.col("m").isNotNull() & (F.size("m") > 0))
    minutes = F.regexp_extract(F.col("m")[DURATION_FIELD], r"^\s*([0-9]+(\.[0-9]+)?)\s*min\s*$", 1)
    per_run = good.groupBy("run_id").agg(
        F.sort_array(F.collect_list("record")).alias("records"),
        F.max(F.when(minutes != "", minutes.cast("double"))).alias("longest_minutes"))
    total = F.col("longest_minutes") + F.lit(pad_minutes)
    seconds = F.bround(total * 60, 0).cast("long")
    hms = F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    return per_run.select("run_id", "records", "longest_minutes",
                          F.when(F.col("longest_minutes").isNotNull(), hms).alias("padded_time"))


def audit_runs(events: DataFrame) -> DataFrame:
    """One audit row per run from (ExecutionName, seq, event JSON).

    The kind of an event is the first marker field it carries (start,
    discovery, job, end). Only events from the run's last start count (all
    events when there is none); each field takes its value from the latest
    event of its kind. Text fields default to ``""`` and the duration to 0, so
    an unfinished run keeps an empty status.
    """
    fields = [f for _, _, fs in AUDIT_KINDS for f in fs]
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    ev = events.withColumn("__e", F.from_json("event", schema))
    kind = F.lit(None).cast("string")
    for name, marker, _ in reversed(AUDIT_KINDS):
        kind = F.when(F.col("__e")[marker].isNotNull(), F.lit(name)).otherwise(kind)
    ev = ev.withColumn("__kind", kind).filter(F.col("__kind").isNotNull())
    last_start = F.max(F.when(F.col("__kind") == "start", F.col("seq"))).over(Window.partitionBy("ExecutionName"))
    ev = ev.withColumn("__from", last_start).filter(F.col("__from").isNull() | (F.col("seq") >= F.col("__from")))
    aggs = []
    for name, _, fs in AUDIT_KINDS:
        for f in fs:
            value = F.max_by(F.col("__e")[f], F.when(F.col("__kind") == name, F.col("seq")))
            if f == "time_taken_for_workflow_execution":
                aggs.append(F.coalesce(value.try_cast("double"), F.lit(0.0)).alias(f))
            else:
                aggs.append(F.coalesce(value, F.lit("")).alias(f))
    return ev.groupBy("ExecutionName").agg(*aggs)
