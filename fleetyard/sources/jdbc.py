"""Relational sources read with split JDBC scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, split_column: str | None = None,
              partitions: int = 20, properties: dict[str, str] | None = None,
              bounds: tuple | None = None) -> DataFrame:
    """Full scan of ``table``; with ``split_column`` the scan is split into ``partitions`` range reads.

    Bounds, when not given, come from one ``min``/``max`` query that the
    database answers; the ranges only split the work, every row is read.
    """
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        probe = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, probe, properties=props).first()
        bounds = (row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"])
    lo, hi = bounds
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lo, upperBound=hi,
                           numPartitions=partitions, properties=props)
