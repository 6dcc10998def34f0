"""Cleansing of a whole lake: every table of its manifest, under the rules of one rule table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetyard.functions.values import is_blank
from fleetyard.operators import cleansing
from fleetyard.plans.accounts import cleanse_table
from fleetyard.session import use_utc
from fleetyard.sources.inventory import lake_inventory

COUNTS = ["input_rows", "blank_rows", "repeated_rows", "duplicate_pk_count", "invalid_email_count", "invalid_contact_count",
          "clean_rows"]


def cleanse_lake(spark: SparkSession, root: str, rules: DataFrame, out: str) -> DataFrame:
    """Cleanse all tables under ``root`` into ``out`` and return row counts per table and schema.

    Tables lie in ``root/<schema>/<table>/<day column>=YYYY-MM-DD``. Each gets
    ``out/<schema>/<table>`` with its clean rows, quarantine and anomaly record;
    clean rows and quarantine replace those of earlier runs. A table without
    rules only loses blank and repeated rows. Input rows always equal clean rows
    plus the five kinds of removed rows. A table that fails doesn't keep the others
    from being cleansed; its error is raised at the end.
    """
    use_utc(spark)
    by_table, rows, failed = cleansing.rules_by_table(rules), [], []
    for table in lake_inventory(spark, root).collect():
        name = table["schema_name"], table["table_name"]
        try:
            rows.append((*name, *_cleansed(spark, table["path"], by_table.get(name, cleansing.TableRules()), name, f"{out}/{'/'.join(name)}")))
        except Exception as e:
            e.add_note(f"while cleansing {'.'.join(name)}")
            failed.append(e)
    if failed:
        raise ExceptionGroup("tables that could not be cleansed", failed)
    counted = spark.createDataFrame(rows, "schema_name string, table_name string, " + ", ".join(f"{c} bigint" for c in COUNTS))
    return counted.withColumn("schema_rows", F.sum("clean_rows").over(Window.partitionBy("schema_name")))


def _cleansed(spark: SparkSession, path: str, rules: cleansing.TableRules, name: tuple[str, str], out: str) -> list[int]:
    """Cleanse one table and return its ``COUNTS``."""
    raw = spark.read.option("mergeSchema", "true").parquet(path)
    *data, day = raw.columns  # the column named by the day folders comes last
    blank = reduce(and_, [is_blank(raw, c) for c in data])
    total, blanks = raw.agg(F.count("*"), F.count_if(blank)).first()
    found = cleanse_table(spark, raw, rules, day, *name, out)["counts"]
    return [total, blanks, total - blanks - sum(found.values()), *[found[r] for r in cleansing.REASONS], found["clean"]]
