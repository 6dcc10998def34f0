"""Ingestion runs that land source extracts in the raw zone.

``ingest_by_hash`` lands the rows of one extract whose fingerprint never
landed before, keeping a per-table fingerprint ledger. ``ingest_since_sync``
lands rows modified after the table's last sync mark and advances the mark in
a control table. Both are restart-safe: the data is written first, then the
bookkeeping, and a rerun repairs or repeats only idempotent steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetyard.operators import ingest, quality
from fleetyard.sinks.lake import write_daily

AUDIT_TEXT_COLUMNS = ["created_at", "modified_at"]


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The dataset at ``path``, or None when the path does not exist or holds no data file."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        text = str(e)
        if any(m in text for m in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def repair_ledger(spark: SparkSession, raw_path: str, ledger_path: str) -> None:
    """Add to the ledger the fingerprints of landed runs it lacks.

    A run that stopped after its data write but before its ledger write would
    otherwise land the same rows again, also when another run landed rows on
    the same day.
    """
    raw, ledger = read_or_none(spark, raw_path), read_or_none(spark, ledger_path)
    if raw is None:
        return
    landed = raw.select("load_date", "ingested_at").distinct()
    if ledger is not None:
        landed = landed.join(ledger.select("load_date", "ingested_at").distinct(), ["load_date", "ingested_at"], "left_anti")
    days = [r["load_date"] for r in landed.select("load_date").distinct().collect()]
    if days:
        _write_ledger(raw.filter(F.col("load_date").isin(days)), ledger_path)


def _write_ledger(landed: DataFrame, ledger_path: str) -> None:
    """Replace the ledger of the days that ``landed`` holds in full."""
    (landed.select("row_hash", "ingested_at", "load_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(ledger_path))


def ingest_by_hash(spark: SparkSession, extract: DataFrame, raw_path: str, ledger_path: str,
                   load_date: dt.date, run_ts: dt.datetime) -> int:
    """Land the unseen rows of one full extract; returns the number of rows landed.

    ``run_ts`` identifies the run and is stored as ``ingested_at``.

    Audit timestamps become text, the fingerprint covers every source column,
    and rows already in the ledger are dropped. The delta is evaluated once,
    by the data write; the landed rows are then counted and fingerprinted
    from the written files (this run's rows carry its own ``ingested_at``).
    """
    repair_ledger(spark, raw_path, ledger_path)
    src = ingest.stringify_columns(extract, AUDIT_TEXT_COLUMNS)
    hashed = quality.with_row_hash(src)
    delta = ingest.new_rows(hashed, read_or_none(spark, ledger_path))
    landed = ingest.stamp_ingestion(delta.withColumn("load_date", F.lit(load_date).cast("date")), run_ts)
    write_daily(landed, raw_path, mode="append")
    day_rows = spark.read.parquet(raw_path).filter(F.col("load_date") == F.lit(load_date).cast("date"))
    rows = day_rows.filter(F.col("ingested_at") == F.lit(run_ts).cast("timestamp")).count()
    _write_ledger(day_rows, ledger_path)
    return rows


def read_control(spark: SparkSession, control_path: str) -> DataFrame | None:
    """The current control table: the newest version of (database, table, last sync)."""
    control = read_or_none(spark, control_path)
    if control is None:
        return None
    newest = control.agg(F.max("version")).first()[0]
    return control.filter(F.col("version") == newest).drop("version")


def ingest_since_sync(spark: SparkSession, extract: DataFrame, target_path: str, control_path: str,
                      database: str, table: str, batch: str, modified_column: str = "modified_at") -> int:
    """Land rows modified after the table's sync mark as batch ``batch``; advance the mark.

    The control table keeps the mark each batch started from. Repeating a batch
    starts from that same mark and replaces the batch, so it loses no row it had
    and takes in those that the extract has gained. The control table is written
    as a new version after the data, keeping every other table's entry; a run
    landing no timestamped row leaves the mark as it was.
    """
    control = read_control(spark, control_path)
    mark = since = None
    if control is not None:
        mine = (F.col("database_name") == database) & (F.col("table_name") == table)
        row = control.filter(mine).select("last_sync_timestamp").first()
        mark = since = row[0] if row else None
        earlier = (spark.read.parquet(control_path).filter(mine & (F.col("batch_name") == batch))
                   .orderBy("version").select("started_from").first())
        since = earlier[0] if earlier else since
    rows = ingest.changed_since(extract, modified_column, since).withColumn("batch", F.lit(batch))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(target_path))
    # The given schema keeps the batch name a text; a name like 001 would be read as a number.
    written = spark.read.schema(rows.schema).parquet(target_path).filter(F.col("batch") == batch)
    stats = written.agg(F.count(F.lit(1)).alias("rows"), F.max(modified_column).alias("mark")).first()
    landed, newest = stats["rows"], stats["mark"]
    if newest is not None:
        entry = spark.createDataFrame([(database, table, max(newest, mark or newest), batch, since)],
                                      "database_name string, table_name string, last_sync_timestamp timestamp, "
                                      "batch_name string, started_from timestamp")
        if control is None:
            merged = entry
        else:
            merged = control.join(entry.select("database_name", "table_name"),
                                  ["database_name", "table_name"], "left_anti").unionByName(entry)
        version = 0 if control is None else spark.read.parquet(control_path).agg(F.max("version")).first()[0] + 1
        merged.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(control_path)
    return landed
