"""Daily landing of all source tables in the raw lake, with counts per run and schema.

Rows are recognised by fingerprint. Each table keeps a ledger of the fingerprints
it landed, stored in hash buckets, so a run joins the ledger where it lies and
shuffles only its own rows. All days that are still to be landed are landed
together: a row belongs to the first day that has its fingerprint.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetyard.operators import quality
from fleetyard.plans.ingest import read_or_none
from fleetyard.session import run_dir, use_utc
from fleetyard.sinks.lake import write_daily
from fleetyard.sources.lake import read_table

BUCKETS = 64
LAKE_TABLES = ["job_facts", "job_details", "route_facts", "route_details", "fleet_vehicles"]
RECORD = ("load_date date, schema_name string, execution_time string, "
          "tables array<struct<table_name: string, extracted_rows: bigint, landed_rows: bigint>>")


def ledger_table(spark: SparkSession, path: str) -> str:
    """Name under which the session knows the bucketed ledger stored at ``path``."""
    name = f"ledger_{hashlib.md5(path.encode()).hexdigest()}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (row_hash STRING, load_date DATE) USING parquet "
              f"CLUSTERED BY (row_hash) INTO {BUCKETS} BUCKETS LOCATION '{path}'")
    return name


def land_days(spark: SparkSession, extracts: DataFrame, out: str) -> DataFrame:
    """Land the new rows of ``extracts``, which hold whole days in ``load_date``; returns (load_date, extracted_rows, landed_rows).

    Landing the same days again replaces them with the same rows: the ledger
    names the day on which a fingerprint landed, and is written after the rows.
    """
    hashed = quality.with_row_hash(extracts, exclude=["load_date"])
    ledger = ledger_table(spark, f"{out}/ledger")
    known = spark.table(ledger).groupBy("row_hash").agg(F.min("load_date").alias("landed"))
    first = hashed.groupBy("row_hash").agg(F.min("load_date").alias("first")).join(known, "row_hash", "left")
    due = first.select("row_hash", F.coalesce("landed", "first").alias("load_date"))
    write_daily(hashed.join(due, ["row_hash", "load_date"], "left_semi"), f"{out}/rows", mode="overwrite")
    extracted = extracts.groupBy("load_date").agg(F.count("*").alias("extracted_rows"))
    rows = read_or_none(spark, f"{out}/rows")  # nothing is there if the first extracts are empty
    if rows is None:
        return extracted.withColumn("landed_rows", F.lit(0).cast("bigint"))
    new = rows.join(extracted.select("load_date"), "load_date", "left_semi")
    fingerprints = new.select("row_hash", "load_date").distinct().join(spark.table(ledger), ["row_hash"], "left_anti")
    fingerprints.repartition(BUCKETS, "row_hash").write.insertInto(ledger)
    landed = new.groupBy("load_date").agg(F.count("*").alias("landed_rows"))
    return extracted.join(landed, "load_date", "left").na.fill(0, ["landed_rows"])


def ingest_schema(spark: SparkSession, schema: str, tables: dict[str, DataFrame], out: str) -> None:
    """Land every day of a schema's tables that has no count record yet, then write those records as JSON."""
    began, path = time.monotonic(), f"{out}/counts/{schema}"
    records = _records(spark, path)
    done = [r[0] for r in records.select("load_date").collect()] if records is not None else []
    counts = None
    for name, extracts in tables.items():
        due = extracts.where(F.col("load_date").isNotNull() & ~F.col("load_date").isin(done)) if done else extracts.where("load_date IS NOT NULL")
        found = spark.createDataFrame(land_days(spark, due, f"{out}/{schema}/{name}").collect(), "load_date date, extracted_rows bigint, landed_rows bigint")
        found = found.withColumn("table_name", F.lit(name))
        counts = found if counts is None else counts.unionByName(found)
    runs = counts.groupBy("load_date").agg(F.collect_list(F.struct("table_name", "extracted_rows", "landed_rows")).alias("tables"))
    minutes = (time.monotonic() - began) / 60 / max(1, runs.count())
    runs.select(F.col("load_date"), F.lit(schema).alias("schema_name"), F.lit(f"{minutes:.4f} min").alias("execution_time"), "tables").write.mode(
        "append").json(path)


def _records(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(RECORD).json(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def run_counts(spark: SparkSession, schemas: list[str], out: str) -> DataFrame:
    """Extracted and landed rows per run day and table, with the day's total of the schema."""
    tables = spark.read.schema(RECORD).json([f"{out}/counts/{s}" for s in schemas]).select("load_date", "schema_name", F.inline("tables"))
    return tables.withColumn("schema_rows", F.sum("landed_rows").over(Window.partitionBy("load_date", "schema_name")))


def ingest_lake_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the relational tables, the account extracts and the items of the live jobs table, and report the counts."""
    use_utc(spark)
    out = out or run_dir(spark, "ingest_lake_sources")
    images = read_table(spark, root, "job_changes").where("new_image IS NOT NULL").select(
        "new_image", F.to_date("approx_creation_time").alias("load_date"))
    schemas = {"ops": {t: read_table(spark, root, t) for t in LAKE_TABLES},
               "crm": {"account_snapshots": read_table(spark, root, "account_snapshots").withColumnRenamed("snapshot_date", "load_date")},
               "live": {"jobs": images}}
    for schema, tables in schemas.items():
        ingest_schema(spark, schema, tables, out)
    return run_counts(spark, list(schemas), out)
