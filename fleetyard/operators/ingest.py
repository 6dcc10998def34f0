"""Incremental-ingestion operators: text audit columns, change detection, stamping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stringify_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the named columns (where present) to text; timestamps drop trailing zeros."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).cast("string") for c in present}) if present else df


def new_rows(df: DataFrame, ledger: DataFrame | None, hash_column: str = "row_hash") -> DataFrame:
    """Rows whose fingerprint is not in the ledger; every row when there is no ledger.

    A left-anti join: the strategy is Spark's. The ledger grows with history,
    so it is never forced into a broadcast; repeated fingerprints are folded
    map-side first, and that exchange on the fingerprint also serves the join.
    """
    if ledger is None:
        return df
    return df.join(ledger.select(hash_column).distinct(), hash_column, "left_anti")


def stamp_ingestion(df: DataFrame, run_ts: dt.datetime, column: str = "ingested_at",
                    as_text: bool = False) -> DataFrame:
    """Add the run time, after hashing; ``as_text`` gives the ``dd-MM-yyyy:HH:mm`` form."""
    stamp = F.lit(run_ts).cast("timestamp")
    if as_text:
        stamp = F.date_format(stamp, "dd-MM-yyyy:HH:mm")
    return df.withColumn(column, stamp)


def changed_since(df: DataFrame, column: str, since: dt.datetime | None) -> DataFrame:
    """Rows modified strictly after ``since``; all rows on a first sync (``since`` None).

    A plain comparison with a literal, so it is pushed to Parquet and JDBC scans.
    """
    if since is None:
        return df
    return df.filter(F.col(column) > F.lit(since).cast("timestamp"))


def landed_per_day(history: DataFrame, day_column: str, hash_column: str = "row_hash") -> DataFrame:
    """Rows a day-by-day hash ingestion of ``history`` would land per day, in one pass.

    A row of day d lands when no earlier day holds its fingerprint, which is
    the same as d being the fingerprint's first day; repeats within that day
    all land. Rows are first counted per (fingerprint, day) with a partial
    aggregate, so a row repeated many times is one row before any window.
    """
    per_day = history.groupBy(hash_column, day_column).agg(F.count(F.lit(1)).alias("__n"))
    first = F.min(day_column).over(Window.partitionBy(hash_column))
    return (per_day.withColumn("__first", first).filter(F.col(day_column) == F.col("__first"))
            .groupBy(day_column).agg(F.sum("__n").alias("rows_landed")))
