"""Lake inventory: the (schema, table, path) manifest of a zone, from its file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative location of a data file: <schema>/<table>/<YYYY-MM-DD>/<file>.parquet; the day
# folder may also carry a partition-column prefix, as in load_date=YYYY-MM-DD.
DATA_FILE = r"/([^/]+)/([^/]+)/(?:[^/=]+=)?(\d{4}-\d{2}-\d{2})/[^/]+\.parquet$"


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per (schema, table) with at least one data file, and its day-folder count.

    The listing is a ``binaryFile`` scan that selects only the path, so file
    contents are never read; it runs as a distributed job over the listing.
    Hidden and marker files (``_SUCCESS``, ``.crc``) and non-Parquet files are
    ignored, as are folders without data files.
    """
    root = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    rel = F.regexp_extract("path", DATA_FILE, 0)
    parts = files.filter(rel != "").select(
        F.regexp_extract("path", DATA_FILE, 1).alias("schema_name"),
        F.regexp_extract("path", DATA_FILE, 2).alias("table_name"),
        F.regexp_extract("path", DATA_FILE, 3).alias("day"))
    return (parts.groupBy("schema_name", "table_name")
            .agg(F.count_distinct("day").alias("day_folders"))
            .select("schema_name", "table_name",
                    F.concat(F.lit(root + "/"), "schema_name", F.lit("/"), "table_name").alias("path"),
                    "day_folders"))
