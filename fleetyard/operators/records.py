"""Record lookups and pages, for whole tables of ids and for every group at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_COLUMNS = ["id", "title", "content", "author"]


def lookup_records(records: DataFrame, ids: DataFrame, columns: Sequence[str] = RECORD_COLUMNS,
                   key: str = "id") -> DataFrame:
    """Records whose ``key`` is among ``ids`` (one column ``key``), projected to ``columns``.

    Each wanted id is taken once; an id may have several records.
    """
    wanted = ids.select(key).distinct()
    return records.join(wanted, key, "inner").select(*columns)


def _order(key: str, tie: str | None):
    order = [F.col(key).asc()]
    if tie:
        order.append(F.col(tie).asc_nulls_last())
    return order


def page_records(records: DataFrame, key: str = "id", after=None, limit: int = 20,
                 tie: str | None = "title") -> DataFrame:
    """The ``limit`` records after the cursor ``after`` in key order, with a 1-based ``position``.

    ``orderBy(...).limit(n)`` is a top-n: each task keeps its best ``n`` rows,
    so only ``n`` rows per task cross the network.
    """
    rows = records if after is None else records.filter(F.col(key) > F.lit(after))
    page = rows.orderBy(*_order(key, tie)).limit(limit)
    return page.withColumn("position", F.row_number().over(Window.orderBy(*_order(key, tie))).cast("int"))


def page_by_group(records: DataFrame, group: str, key: str = "id", limit: int = 20,
                  tie: str | None = "title") -> DataFrame:
    """The first ``limit`` records of every group in key order, with a 1-based ``position``.

    A row-number filter per group: Spark keeps each task's first ``limit``
    rows per group before the shuffle, so a large group stays cheap.
    """
    w = Window.partitionBy(group).orderBy(*_order(key, tie))
    return (records.filter(F.col(group).isNotNull())
            .withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= limit))


def kth_smallest(values: DataFrame, column: str, k: int, accuracy: int = 10_000):
    """The k-th smallest (0-based) value of ``column``, exactly, without sorting everything.

    An approximate quantile gives a pivot whose rank is off by at most
    n / ``accuracy``; one count places the pivot exactly, and the answer is
    then a top-n over at most that many rows on the correct side of it.
    """
    col = F.col(column)
    rows = values.select(col).filter(col.isNotNull())
    n = rows.count()
    if not 0 <= k < n:
        raise ValueError(f"k={k} is outside 0..{n - 1}")
    pivot = rows.agg(F.percentile_approx(col, (k + 0.5) / n, accuracy)).first()[0]
    counts = rows.agg(F.count_if(col < F.lit(pivot)).alias("below"),
                      F.count_if(col == F.lit(pivot)).alias("equal")).first()
    below, equal = counts["below"], counts["equal"]
    if below <= k < below + equal:
        return pivot
    if below <= k:
        skip = below + equal
        return rows.filter(col > F.lit(pivot)).orderBy(col.asc()).limit(k - skip + 1).agg(F.max(col)).first()[0]
    return rows.filter(col < F.lit(pivot)).orderBy(col.desc()).limit(below - k).agg(F.min(col)).first()[0]


def lower_median(values: DataFrame, column: str):
    """The lower median of the distinct values of ``column``."""
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    return kth_smallest(distinct, column, (distinct.count() - 1) // 2)
