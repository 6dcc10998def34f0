"""Reading lake tables: one table, every daily version, or only the newest day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root`` (``root/name.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read one lake table from any Parquet path."""
    use_utc(spark)
    return spark.read.parquet(path)


def scan_history(spark: SparkSession, path: str, partition_column: str = "load_date") -> DataFrame:
    """Read every daily folder under ``path`` with one merged schema.

    Folders are ``path/<partition_column>=YYYY-MM-DD``. Columns that some days
    lack are NULL on those days' rows. Partition discovery turns the folder
    name into a typed date column, so later filters on it prune folders.
    """
    use_utc(spark)
    return (spark.read.option("mergeSchema", "true")
            .option("basePath", path)
            .parquet(path)
            .withColumn(partition_column, F.col(partition_column).cast("date")))


def scan_latest(df: DataFrame, partition_column: str = "load_date") -> DataFrame:
    """Only the rows of the greatest partition value; an empty table is an error.

    The greatest value is found with one aggregate over the partition column
    (a metadata-sized result) and applied as a literal filter, so a table
    partitioned on that column is pruned to a single folder.
    """
    newest = df.agg(F.max(partition_column).alias("m")).first()["m"]
    if newest is None:
        raise ValueError(f"no {partition_column} found: the table is empty")
    return df.filter(F.col(partition_column) == F.lit(newest))
