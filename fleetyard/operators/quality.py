"""Rule-driven data-quality operators used by cleansing.

All of them are built from native expressions. Profiling is one aggregate
over the whole table, whatever its width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetyard.functions.values import full_match, is_blank, row_hash, strip, string_columns
from fleetyard.operators import sequence

# Validation patterns: a well-formed email address, and an international phone
# number ("+", then four groups of 1 to 4 digits, optionally separated).
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
PHONE_PATTERN = r"^\+(\d{1,4})[\s\-]?\d{1,4}[\s\-]?\d{1,4}[\s\-]?\d{1,4}$"


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Blank and filled counts of every column, from a single aggregate.

    The aggregate yields one wide row (partial per task, so cheap to shuffle);
    it is then unpivoted into one row per column.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(is_blank(df, c)).alias(f"__b{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__b{i}").alias("blank_rows"))
        for i, c in enumerate(columns)]))
    return (wide.select(F.col("__total").alias("rows_total"), stacked.alias("p"))
            .select("p.column_name", "rows_total", "p.blank_rows",
                    (F.col("rows_total") - F.col("p.blank_rows")).alias("filled_rows"))
            .withColumn("all_blank", F.col("filled_rows") == 0))


def filled_columns(df: DataFrame, keep: Sequence[str] = ()) -> list[str]:
    """Names of the columns holding at least one non-blank value, in input order.

    One pass: a single row of ``bool_or`` flags comes back to the driver.
    """
    keep = set(keep)
    tested = [c for c in df.columns if c not in keep]
    if not tested:
        return list(df.columns)
    flags = df.agg(*[F.bool_or(~is_blank(df, c)).alias(f"__f{i}") for i, c in enumerate(tested)]).first()
    has_value = {c: bool(flags[f"__f{i}"]) for i, c in enumerate(tested)}
    return [c for c in df.columns if c in keep or has_value[c]]


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep, in order, the columns with at least one non-blank value (and ``keep``)."""
    return df.select(*[F.col(f"`{c}`") for c in filled_columns(df, keep)])


def drop_empty_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Keep rows with at least one non-blank value among the columns not ignored; without such columns no row has one."""
    tested = [c for c in df.columns if c not in set(ignore)]
    any_value = F.lit(False)
    for c in tested:
        any_value = any_value | ~is_blank(df, c)
    return df.filter(any_value)


def strip_whitespace(df: DataFrame) -> DataFrame:
    """Strip leading and trailing white space from every text column, in one projection."""
    text = set(string_columns(df))
    return df.select(*[strip(F.col(f"`{c}`")).alias(c) if c in text else F.col(f"`{c}`")
                       for c in df.columns])


def with_row_hash(df: DataFrame, exclude: Sequence[str] = (), name: str = "row_hash",
                  length_prefixed: bool = False) -> DataFrame:
    """Add the row fingerprint over all columns not excluded."""
    return df.withColumn(name, row_hash(df, exclude, length_prefixed))


def dedup_by_hash(df: DataFrame, order_by: str | None = None, hash_column: str = "row_hash") -> DataFrame:
    """One row per fingerprint; with ``order_by``, the row smallest in it.

    A grouped ``min_by`` keeps one candidate per fingerprint per task before
    the shuffle. Without the hash column the input is returned unchanged.
    """
    if hash_column not in df.columns:
        return df
    if order_by is None:
        return df.dropDuplicates([hash_column])
    others = [c for c in df.columns if c != hash_column]
    best = F.min_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(order_by))
    return (df.groupBy(hash_column).agg(best.alias("__r"))
            .select(*[F.col("__r")[c].alias(c) if c != hash_column else F.col(c) for c in df.columns]))


def rank_duplicate_keys(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Rank rows within each key (NULL keys form one group); adds ``dup_rank``."""
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order_by)
    return df.withColumn("dup_rank", F.row_number().over(w))


def rank_within_key(df: DataFrame, keys: Sequence[str], day_column: str, hash_column: str = "row_hash",
                    fanout_bits: int = 8) -> DataFrame:
    """``dup_rank`` within each key, newest day first, then smallest fingerprint.

    Equal to a row number over the key, but computed per (key, day,
    fingerprint prefix) bucket with the counts of earlier buckets added from a
    small per-bucket table, so one key holding a large share of the rows
    (such as the NULL key) is ranked by many tasks.
    """
    prefix = F.conv(F.substring(F.col(hash_column), 1, fanout_bits // 4), 16, 10).cast("long")
    bucket = (-F.unix_date(F.col(day_column))).cast("long") * F.lit(1 << fanout_bits) + prefix
    ranked = sequence.with_running_count(df, keys, [F.col(day_column).desc(), F.col(hash_column).asc()],
                                         bucket, F.lit(True), "dup_rank")
    return ranked.withColumn("dup_rank", F.col("dup_rank").cast("int"))


def split_duplicate_keys(df: DataFrame, keys: Sequence[str], order_by: Sequence):
    """(unique, duplicates): the first row per key by ``order_by`` against the rest."""
    ranked = rank_duplicate_keys(df, keys, order_by)
    return (ranked.filter("dup_rank = 1").drop("dup_rank"),
            ranked.filter("dup_rank > 1").drop("dup_rank"))


def key_winners(df: DataFrame, keys: Sequence[str], day_column: str, hash_column: str = "row_hash") -> DataFrame:
    """The fingerprint of the winning row per key: newest day, then smallest fingerprint.

    A grouped ``min_by`` with map-side partial aggregation, so one key holding
    a large share of the rows (such as the NULL key) is reduced within each
    task instead of landing whole on one.
    """
    order = F.struct((-F.unix_date(F.col(day_column))).alias("d"), F.col(hash_column).alias("h"))
    return df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.min_by(F.col(hash_column), order).alias(hash_column))


def first_failing(columns: Sequence[str], pattern: str, allow_blank: bool = True):
    """Expression naming the first column whose value fails ``pattern`` (NULL if all pass)."""
    checks = []
    for c in columns:
        v = F.col(f"`{c}`")
        good = full_match(v, pattern)
        if allow_blank:
            good = v.isNull() | (v == "") | good
        else:
            good = v.isNotNull() & (v != "") & good
        checks.append(F.when(~good, F.lit(c)))
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def split_emails(df: DataFrame, columns: Sequence[str], allow_blank: bool = True):
    """(valid, invalid) by the email pattern; invalid is the exact complement."""
    bad = first_failing(columns, EMAIL_PATTERN, allow_blank)
    return df.filter(bad.isNull()), df.filter(bad.isNotNull())


def split_phones(df: DataFrame, columns: Sequence[str], allow_blank: bool = True, enforce: bool = True):
    """(valid, invalid) by the phone pattern; with ``enforce=False`` valid is the whole input."""
    bad = first_failing(columns, PHONE_PATTERN, allow_blank)
    return (df.filter(bad.isNull()) if enforce else df), df.filter(bad.isNotNull())


def column_rules(rules: DataFrame, table_columns: dict[tuple[str, str], Sequence[str]] | None = None) -> DataFrame:
    """Distinct key, email and phone columns per table, sorted.

    ``rules`` has (schema_name, table_name, column_name, type) with type one of
    ``pk``, ``email``, ``contact``. Rules naming a column the table lacks are
    dropped when ``table_columns`` gives each table's columns.
    """
    if table_columns:
        spark = rules.sparkSession
        present = spark.createDataFrame(
            [(s, t, c) for (s, t), cols in table_columns.items() for c in cols],
            "schema_name string, table_name string, column_name string")
        rules = rules.join(present, ["schema_name", "table_name", "column_name"], "left_semi")
    return (rules.groupBy("schema_name", "table_name", "type")
            .agg(F.sort_array(F.collect_set("column_name")).alias("columns")))
