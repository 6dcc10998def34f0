"""Source catalogs: which tables to ingest, and which tables an API describes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prefix of view-like object names that are never ingested.
VIEW_PREFIX = "V_"


def select_tables(catalog: DataFrame, excluded_schemas: Sequence[str] = (),
                  wanted: DataFrame | None = None) -> DataFrame:
    """Tables to ingest from a catalog of (schema_name, table_name).

    Drops excluded schemas and names starting with ``V_``; with ``wanted``
    (a configured list of the same columns) keeps only tables on that list.
    """
    rows = catalog.filter(~F.col("table_name").startswith(VIEW_PREFIX))
    if excluded_schemas:
        rows = rows.filter(~F.col("schema_name").isin(*excluded_schemas))
    if wanted is not None:
        rows = rows.join(wanted.select("schema_name", "table_name"), ["schema_name", "table_name"], "left_semi")
    return rows.select("schema_name", "table_name").distinct()


SPEC_PATHS = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StructType([
    T.StructField("tags", T.ArrayType(T.StringType()))])))


def api_tables(specs: DataFrame) -> DataFrame:
    """Per API description (url, spec JSON): its schema and the distinct tags of GET operations.

    The schema is the fifth element of the URL split on ``/``.
    """
    parsed = specs.select(F.get(F.split("url", "/"), 4).alias("schema_name"),
                          F.from_json(F.get_json_object("spec", "$.paths"), SPEC_PATHS).alias("paths"))
    ops = parsed.select("schema_name", F.explode("paths").alias("path", "methods"))
    gets = ops.select("schema_name", F.col("methods")["get"]["tags"].alias("tags")).filter(F.col("tags").isNotNull())
    return (gets.select("schema_name", F.explode("tags").alias("table_name"))
            .filter(F.col("schema_name").isNotNull() & F.col("table_name").isNotNull()).distinct())
