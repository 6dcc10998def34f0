"""Row-version handling for append-only lake tables.

Raw tables keep every daily version of a row. These operators reduce them to
the current version per key, pick the best row per key by an ordering, and
merge keyed updates into a keyed table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current_rows(df: DataFrame, keys: Sequence[str], version_col: str = "load_date") -> DataFrame:
    """Distinct rows carrying the greatest ``version_col`` of their key.

    NULL keys are dropped; exact repeats count once; distinct rows that share
    the newest version all stay. The window and the distinct both need the
    data clustered by ``keys``, so Spark shuffles only once.
    """
    keys = list(keys)
    newest = F.max(version_col).over(Window.partitionBy(*keys))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.filter(not_null)
            .withColumn("__newest", newest)
            .filter(F.col(version_col) == F.col("__newest"))
            .drop("__newest")
            .dropDuplicates())


def version_spans(df: DataFrame, keys: Sequence[str], version_col: str = "load_date") -> DataFrame:
    """Distinct rows with the day from which they are current and the day (``until``) from which they no longer are.

    On any day, the rows whose span holds it are what ``current_rows`` returns for
    the versions up to that day.
    """
    days = F.datediff(F.col(version_col), F.lit("1970-01-01"))
    later = Window.partitionBy(*keys).orderBy(days).rangeBetween(1, Window.unboundedFollowing)
    return df.dropna(subset=list(keys)).dropDuplicates().withColumn("until", F.min(version_col).over(later))


def one_current_row(df: DataFrame, keys: Sequence[str], version_col: str = "load_date") -> DataFrame:
    """Exactly one row per key: one of the rows with the greatest ``version_col``."""
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.filter(not_null)
            .withColumn("__rank", F.row_number().over(order))
            .filter(F.col("__rank") == 1)
            .drop("__rank"))


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row greatest in ``order_by`` (compared left to right).

    Written as a grouped ``max_by`` over a struct so the aggregation is
    partial on the map side: each task keeps one candidate per key before the
    shuffle, which keeps a key holding a large share of rows cheap.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    best = F.max_by(F.struct(*[F.col(c) for c in values]), order)
    return (df.groupBy(*keys).agg(best.alias("__best"))
            .select(*keys, *[F.col("__best")[c].alias(c) for c in values]))


def upsert_by_key(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows of ``target`` whose key appears in ``updates``; add new keys.

    Keys compare NULL-safe, so a NULL key is replaced like any other.
    """
    if target is None:
        return updates
    incoming = updates.select(*[F.col(k).alias(f"__u_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        part = target[k].eqNullSafe(incoming[f"__u_{k}"])
        cond = part if cond is None else cond & part
    kept = target.join(incoming, cond, "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def version_history(daily: DataFrame, days: DataFrame, key: str, day: str, compared: Sequence[str]) -> DataFrame:
    """When each version of a record held, from full extracts: (key, version_no, valid_from, valid_to, changed_columns).

    ``daily`` has at most one row per key and day; ``days`` lists every extract
    day, also those on which a record is absent. A version lasts while the
    record is in each extract with equal ``compared`` columns, NULLs being equal. It
    ends on the next extract day, or is still open with a NULL. The columns
    that differ from the day before are named; a record that was absent then has none.
    """
    # One row per extract day: small enough to be numbered in one task.
    in_order = Window.orderBy(day)
    calendar = days.select(day).distinct().select(day, F.row_number().over(in_order).alias("__no"), F.lead(day).over(in_order).alias("__next"))
    history = Window.partitionBy(key).orderBy(day)
    seen = daily.select(key, day, *compared).join(calendar, day).withColumn("__before", F.lag(F.struct("__no", *compared)).over(history))
    follows = F.coalesce(F.col("__before.__no") == F.col("__no") - 1, F.lit(False))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("__before")[c]), F.lit(c)) for c in sorted(compared)]))
    marked = seen.withColumn("changed_columns", F.when(follows, differing).otherwise(F.array().cast("array<string>")))
    starts = (~follows | (F.size("changed_columns") > 0)).cast("long")
    return (marked.withColumn("version_no", F.sum(starts).over(history)).groupBy(key, "version_no")
            .agg(F.min(day).alias("valid_from"), F.max_by("__next", day).alias("valid_to"), F.min_by("changed_columns", day).alias("changed_columns")))
