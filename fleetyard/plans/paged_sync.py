"""Daily synchronisation of paged sources: only rows changed since a table's last sync are asked for.

Each run saves its rows as a JSON extract, then its record with the table's new
mark. A run without a record is repeated and replaces its extract; one with a
record is never repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.plans.ingest import read_or_none
from fleetyard.session import use_utc
from fleetyard.sinks.lake import JSON_TIME, write_json_batch
from fleetyard.sources.api import PAGE_SIZE

RUN = ("load_date date, database_name string, table_name string, mark_before timestamp, rows_fetched bigint, pages_fetched bigint, "
       "mark_after timestamp")


def sync_table(spark: SparkSession, source: Callable[[dt.date], DataFrame], days: Iterable[dt.date], changed_at: str,
               database: str, table: str, out: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Run the days that have no record yet, in order, and return the records of all runs.

    ``source(day)`` is the paged table as it stands on that day. The mark becomes
    the latest change fetched that isn't after the day's end, so a time in the
    future never hides later changes.
    """
    use_utc(spark)
    extracts, records = f"{out}/extracts/{database}/{table}", f"{out}/runs/{database}/{table}"
    known = read_or_none(spark, records)
    saved = {} if known is None else {r["load_date"]: r["mark_after"] for r in known.collect()}
    for day in sorted(set(days) - saved.keys()):
        earlier = [d for d in saved if d < day]
        mark = saved[max(earlier)] if earlier else None
        rows = source(day)
        changed = rows if mark is None else rows.where(F.col(changed_at) > F.lit(mark))
        write_json_batch(changed, extracts, day.isoformat())
        fetched, newest = _saved(spark, rows, f"{extracts}/batch={day}", changed_at, day)
        saved[day] = newest or mark
        run = (day, database, table, mark, fetched, fetched // page_size + 1, saved[day])
        spark.createDataFrame([run], RUN).coalesce(1).write.mode("append").parquet(records)
    return spark.read.schema(RUN).parquet(records)


def _saved(spark: SparkSession, like: DataFrame, path: str, changed_at: str, day: dt.date) -> tuple[int, dt.datetime | None]:
    """Rows of a saved extract and its latest change up to the day's end; an extract without rows has no folder."""
    in_time = F.when(F.col(changed_at) < F.date_add(F.lit(day), 1).cast("timestamp"), F.col(changed_at))
    try:
        extract = spark.read.schema(like.schema).option("timestampFormat", JSON_TIME).json(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return 0, None
        raise
    return tuple(extract.agg(F.count("*"), F.max(in_time)).first())
