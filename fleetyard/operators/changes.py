"""Change-stream operators for the live jobs table.

A change event carries an event id and name, a creation time, a sequence
number that rises with the stream, the item's key, and its new and old
images as type-tagged JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetyard.functions import tagged as tg
from fleetyard.functions.telemetry import with_parsed
from fleetyard.operators import sequence
from fleetyard.operators.versions import latest_by_key
from fleetyard.session import ship_package

NOTIFIED_KINDS = ["INSERT", "MODIFY", "DELETE"]
APPLIED_KINDS = ["INSERT", "MODIFY", "REMOVE"]

KEY_SCHEMA = T.StructType([
    T.StructField("job_id", tg.tag_struct("S")),
    T.StructField("created_date", tg.tag_struct("S")),
])

IMAGE_SCHEMA = T.StructType([
    T.StructField("status", tg.tag_struct("S")),
    T.StructField("stops", tg.tag_struct("N")),
    T.StructField("weight_kg", tg.tag_struct("N")),
    T.StructField("priority", tg.tag_struct("BOOL")),
    T.StructField("driver", tg.tag_struct(M=T.StructType([T.StructField("name", tg.tag_struct("S"))]))),
    T.StructField("tags", tg.tag_struct("SS")),
    T.StructField("bin_sizes", tg.tag_struct("NS")),
    T.StructField("signature", tg.tag_struct("B")),
    T.StructField("checkpoints", tg.tag_struct("L")),
])


def sequence_value(c) -> F.Column:
    """The stream's sequence number (numeric text of up to 38 digits) as a number."""
    return F.col(c).try_cast("decimal(38,0)")


def select_changes(changes: DataFrame, kinds: Sequence[str] = NOTIFIED_KINDS) -> DataFrame:
    """Events of the given kinds (exact names) with id and both images."""
    return (changes.filter(F.col("event_name").isin(*kinds))
            .select("event_id", "event_name", "new_image", "old_image"))


def with_key(changes: DataFrame) -> DataFrame:
    k = F.from_json("keys", KEY_SCHEMA)
    return changes.withColumn("__k", k).withColumn("job_id", tg.text(F.col("__k.job_id"))) \
        .withColumn("created_date", F.try_to_date(tg.text(F.col("__k.created_date")))).drop("__k")


def image_columns(image: str, prefix: str) -> list:
    """Typed columns decoded from one image column."""
    img = F.from_json(F.col(image), IMAGE_SCHEMA)
    return [
        tg.text(img["status"]).alias(f"{prefix}status"),
        tg.number(img["stops"], "bigint").alias(f"{prefix}stops"),
        tg.number(img["weight_kg"], "decimal(38,10)").alias(f"{prefix}weight_kg"),
        tg.boolean(img["priority"]).alias(f"{prefix}priority"),
        tg.text(img["driver"]["M"]["name"]).alias(f"{prefix}driver_name"),
        tg.string_set(img["tags"]).alias(f"{prefix}tags"),
        tg.number_set(img["bin_sizes"]).alias(f"{prefix}bin_sizes"),
        tg.binary(img["signature"]).alias(f"{prefix}signature"),
        tg.list_length(img["checkpoints"]).alias(f"{prefix}checkpoints"),
    ]


def decode_images(changes: DataFrame) -> DataFrame:
    """Every event with its key and the typed fields of both images (new_ and old_)."""
    keyed = with_key(changes)
    return keyed.select("event_id", "event_name", "job_id", "created_date",
                        *image_columns("new_image", "new_"), *image_columns("old_image", "old_"))


def stage_times(changes: DataFrame, rows_per_bucket: int = 10_000) -> DataFrame:
    """How long each job stayed in each status: one row per stage.

    A stage begins with a status that differs from the current one, or with any
    status after a removal, and ends where the next begins or at the removal.
    Events count once and in the order of their sequence numbers; those without
    a job key, and inserts and changes without a status, are skipped. Stretches
    of about ``rows_per_bucket`` events are worked on apart, so a job with very
    many events is no single task.
    """
    keys, order = ["job_id", "created_date"], ["sequence", "event_id"]
    image = F.from_json("new_image", T.StructType([IMAGE_SCHEMA["status"]]))
    removed = F.col("event_name") == "REMOVE"
    events = (with_key(changes.filter(F.col("event_name").isin(*APPLIED_KINDS)).dropDuplicates(["event_id"]))
              .select(*keys, "event_id", sequence_value("sequence_number").alias("sequence"), F.col("approx_creation_time").alias("at"),
                      F.when(~removed, tg.text(image["status"])).alias("status"), removed.alias("removed"))
              .filter("job_id IS NOT NULL AND created_date IS NOT NULL AND (removed OR status IS NOT NULL)"))
    first, last, count = changes.select(sequence_value("sequence_number").alias("s")).agg(F.min("s"), F.max("s"), F.count("s")).first()
    width = max(1, int(last - first) * rows_per_bucket // count) if count else 1
    bucket = F.floor((F.col("sequence").cast("double") - float(first or 0)) / float(width)).cast("long")

    here = F.struct(*order, "status")
    events = sequence.with_max_before(events.withColumn("here", here), keys, order, bucket, "here", "before")
    begins = F.expr("NOT removed AND NOT (before.status <=> status)")  # a removal has no status
    edges = events.withColumn("begins", begins).filter("begins OR removed").drop("here", "before")
    edges = sequence.with_running_count(edges, keys, order, bucket, F.col("begins"), "stage_no")
    edges = sequence.with_next(edges, keys, order, bucket, ["at"])
    minutes = (F.unix_micros("next_at") - F.unix_micros("at")) / 60_000_000
    return edges.filter("begins").select(*keys, "stage_no", "status", F.col("at").alias("entered_at"),
                                         F.col("next_at").alias("left_at"), minutes.alias("minutes"))


def current_state(changes: DataFrame) -> DataFrame:
    """The jobs table as the stream leaves it: per key the newest applied event decides.

    A removal deletes the key; otherwise the event's new image is the row.
    The grouped ``max_by`` over the sequence number reduces per task before
    the shuffle, and redelivered events (same sequence number, same image)
    change nothing.
    """
    applied = with_key(changes.filter(F.col("event_name").isin(*APPLIED_KINDS)))
    applied = applied.filter(F.col("job_id").isNotNull() & F.col("created_date").isNotNull())
    last = latest_by_key(
        applied.select("job_id", "created_date", "event_name", "new_image", "approx_creation_time",
                       sequence_value("sequence_number").alias("__seq")),
        ["job_id", "created_date"], ["__seq"])
    img = F.from_json(F.col("new_image"), IMAGE_SCHEMA)
    return (last.filter(F.col("event_name") != "REMOVE")
            .select("job_id", "created_date", tg.text(img["status"]).alias("status"),
                    tg.number(img["stops"], "bigint").alias("stops"),
                    tg.number(img["weight_kg"], "decimal(38,10)").alias("weight_kg"),
                    tg.text(img["driver"]["M"]["name"]).alias("driver_name"),
                    F.col("approx_creation_time").alias("last_change")))


def deciding_images(changes: DataFrame) -> DataFrame:
    """Per present key, the new image of the event that decides its current state."""
    applied = with_key(changes.filter(F.col("event_name").isin(*APPLIED_KINDS)))
    last = latest_by_key(
        applied.filter(F.col("job_id").isNotNull() & F.col("created_date").isNotNull())
        .select("job_id", "created_date", "event_name", "new_image",
                sequence_value("sequence_number").alias("__seq")),
        ["job_id", "created_date"], ["__seq"])
    return last.filter(F.col("event_name") != "REMOVE").select("job_id", "created_date", "new_image")


def status_transitions(changes: DataFrame) -> DataFrame:
    """Status changes per day: MODIFY events (one per event id) whose old and new status differ."""
    status = T.StructType([T.StructField("status", tg.tag_struct("S"))])
    mods = changes.filter(F.col("event_name") == "MODIFY").dropDuplicates(["event_id"])
    mods = with_parsed(with_parsed(mods, "old_image", status, "__old"), "new_image", status, "__new")
    old = tg.text(F.col("__old")["status"])
    new = tg.text(F.col("__new")["status"])
    return (mods.select(F.to_date("approx_creation_time").alias("day"), old.alias("from_status"),
                        new.alias("to_status"))
            .filter(F.col("from_status").isNotNull() & F.col("to_status").isNotNull()
                    & (F.col("from_status") != F.col("to_status")))
            .groupBy("day", "from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


def notifications(changes: DataFrame, kinds: Sequence[str] = NOTIFIED_KINDS,
                  ids: Sequence[str] | None = None) -> DataFrame:
    """A plain-JSON payload of the new image for each kept event that has one."""
    ship_package(changes.sparkSession)
    kept = changes.filter(F.col("event_name").isin(*kinds) & F.col("new_image").isNotNull())
    keyed = with_key(kept)
    if ids is not None:
        keyed = keyed.filter(F.col("job_id").isin(*ids))
    return keyed.select("event_id", "event_name", "job_id", tg.plain_json(F.col("new_image")).alias("payload"))
