"""Jobs over the daily extracts of the customer-account source table.

``account_snapshots`` holds six daily full extracts; ``snapshot_date`` is the
load day. The jobs fingerprint rows, detect changes without a key, land the
extracts incrementally, and cleanse the table under its rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.functions.values import BLANK_SENTINELS, string_columns, trim_unicode
from fleetyard.operators import cleansing, ingest, quality
from fleetyard.operators.versions import version_history
from fleetyard.plans import ingest as runs
from fleetyard.session import run_dir
from fleetyard.sinks.lake import write_daily, write_quarantine
from fleetyard.sources.lake import read_table, scan_latest

TABLE = "account_snapshots"
SCHEMA = "crm"
DAY = "snapshot_date"
ACCOUNT_RULES = cleansing.TableRules(keys=["account_id"], emails=["contact_email", "billing_email"],
                                     phones=["phone", "mobile"])
CHANGED_SINCE = dt.datetime(2026, 3, 4, 0, 0, 0)


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def hashed_accounts(spark: SparkSession, root: str) -> DataFrame:
    df = accounts(spark, root)
    return quality.with_row_hash(df, exclude=[DAY])


def account_row_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every extract row."""
    return hashed_accounts(spark, root).select(DAY, "account_id", "row_hash")


def account_hash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per fingerprint, from the earliest extract holding it."""
    df = hashed_accounts(spark, root).select(DAY, "account_id", "status", "row_hash")
    return quality.dedup_by_hash(df, order_by=DAY)


def account_new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest extract whose fingerprint no earlier extract holds."""
    df = hashed_accounts(spark, root)
    newest = df.agg(F.max(DAY)).first()[0]
    ledger = df.filter(F.col(DAY) < F.lit(newest)).select("row_hash")
    latest = df.filter(F.col(DAY) == F.lit(newest))
    return ingest.new_rows(latest, ledger).select("account_id", "status", "modified_at", "row_hash")


VERSIONED = ["account_name", "contact_email", "billing_email", "phone", "mobile", "address_line", "city", "postcode", "status", "credit_limit"]


def account_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version history of the accounts, deletions included.

    Stray white space and case make no version. Of rows that share an account
    and a day, the one with the smallest fingerprint counts.
    """
    df = hashed_accounts(spark, root)
    texts = [c for c in VERSIONED if c in string_columns(df)]
    plain = df.select(DAY, "row_hash", trim_unicode(F.col("account_id")).alias("account_id"), *[
        F.lower(trim_unicode(F.col(c))).alias(c) if c in texts else F.col(c) for c in VERSIONED])
    filled = plain.select(DAY, "row_hash", "account_id", *[
        F.when(~F.col(c).isin(*BLANK_SENTINELS), F.col(c)).alias(c) if c in texts else F.col(c) for c in VERSIONED])
    chosen = F.min(F.struct("row_hash", *VERSIONED)).alias("chosen")
    daily = filled.filter(~F.col("account_id").isin(*BLANK_SENTINELS)).groupBy("account_id", DAY).agg(chosen).select("account_id", DAY, "chosen.*")
    return version_history(daily, accounts(spark, root), "account_id", DAY, VERSIONED)


def account_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the newest extract; an empty table raises."""
    return scan_latest(accounts(spark, root), DAY)


def account_changed_since(spark: SparkSession, root: str) -> DataFrame:
    """Rows modified strictly after the sync time 2026-03-04 00:00:00 UTC."""
    df = ingest.changed_since(accounts(spark, root), "modified_at", CHANGED_SINCE)
    return df.select(DAY, "account_id", "status", "modified_at")


def account_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Blank and filled counts of every column, in one pass."""
    return quality.column_profile(accounts(spark, root))


def account_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """The table without the columns that hold no non-blank value."""
    return quality.drop_empty_columns(accounts(spark, root))


def account_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with at least one value among the data columns."""
    return quality.drop_empty_rows(accounts(spark, root), ignore=[DAY]).select(
        DAY, "account_id", "account_name", "status")


def account_strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Every text column stripped of leading and trailing white space."""
    return quality.strip_whitespace(accounts(spark, root)).select(
        DAY, "account_id", "account_name", "contact_email", "phone", "city", "status",
        "address_line", "fax")


def account_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every row ranked within its account id: newest day first, then fingerprint."""
    ranked = quality.rank_within_key(hashed_accounts(spark, root), ["account_id"], DAY, "row_hash")
    return ranked.select(DAY, "account_id", "row_hash", "dup_rank",
                         (F.col("dup_rank") > 1).alias("is_duplicate"))


def _invalid(spark: SparkSession, root: str, columns: list[str], pattern: str) -> DataFrame:
    df = accounts(spark, root).select(DAY, "account_id", *[quality.strip(F.col(c)).alias(c) for c in columns])
    bad = quality.first_failing(columns, pattern)
    return df.withColumn("bad_column", bad).filter(F.col("bad_column").isNotNull())


def account_invalid_emails(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose contact or billing email fails validation, naming the first bad column."""
    return _invalid(spark, root, ["contact_email", "billing_email"], quality.EMAIL_PATTERN)


def account_invalid_phones(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose phone or mobile fails the international format, naming the first bad column."""
    return _invalid(spark, root, ["phone", "mobile"], quality.PHONE_PATTERN)


def cleanse_table(spark: SparkSession, df: DataFrame, rules: cleansing.TableRules, day_column: str,
                  schema_name: str, table_name: str, out: str, whole: bool = True) -> dict:
    """Cleanse one raw table into ``out``: clean rows, quarantine and metrics.

    Rows are tagged once and kept on executor disk; both writes and the counts
    read the tagged rows, so the metrics are those of this run. ``df`` is the whole
    raw table and replaces all earlier results: a corrected row leaves the
    quarantine, and a key's clean row moves with its newest copy. For a table
    given in parts, ``whole=False`` replaces only the days that get rows.
    """
    tagged = cleansing.tag_rows(df, rules, day_column).persist(StorageLevel.DISK_ONLY)
    try:
        clean = tagged.filter(F.col("reason").isNull()).drop("reason", "row_hash")
        write_daily(clean, f"{out}/clean", partition_column=day_column, mode="overwrite", whole=whole)
        quarantine = (tagged.filter(F.col("reason").isNotNull()).drop("row_hash")
                      .withColumnRenamed(day_column, "load_date"))
        write_quarantine(quarantine, f"{out}/quarantine", whole=whole)
        by_reason = {r["reason"]: r["count"] for r in tagged.groupBy("reason").count().collect()}
    finally:
        tagged.unpersist()
    counts = {"clean": by_reason.get(None, 0)}
    counts.update({r: by_reason.get(r, 0) for r in cleansing.REASONS})
    metrics = spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), schema_name, table_name, "lake",
          counts["duplicate_pk"], counts["invalid_email"], counts["invalid_contact"],
          cleansing.anomaly_text(counts["duplicate_pk"], counts["invalid_email"], counts["invalid_contact"]),
          counts["clean"])],
        "timestamp timestamp, schema_name string, table_name string, data_source string, "
        "duplicate_pk_count bigint, invalid_email_count bigint, invalid_contact_count bigint, "
        "anomalies string, rows_cleansed bigint")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return {"columns": [c for c in clean.columns], "counts": counts}


def run_cleanse_accounts(spark: SparkSession, root: str, out: str | None = None) -> tuple[str, list[str]]:
    out = out or run_dir(spark, "cleanse_accounts")
    result = cleanse_table(spark, accounts(spark, root), ACCOUNT_RULES, DAY, SCHEMA, TABLE, out)
    return out, result["columns"]


def cleanse_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The cleansed account table, read back from its daily partitions."""
    out, columns = run_cleanse_accounts(spark, root)
    return spark.read.parquet(f"{out}/clean").select(*columns)


def account_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rows cleansing set aside, with their first failing reason."""
    out, _ = run_cleanse_accounts(spark, root)
    return spark.read.parquet(f"{out}/quarantine").select(
        "reason", "load_date", "account_id", "contact_email", "phone")


def account_anomaly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The anomaly record stored for the account table."""
    out, _ = run_cleanse_accounts(spark, root)
    return spark.read.parquet(f"{out}/metrics").select(
        "schema_name", "table_name", "duplicate_pk_count", "invalid_email_count",
        "invalid_contact_count", "anomalies")


def _extract_days(df: DataFrame) -> list[dt.date]:
    """The load days present, in ascending order (one value per daily run)."""
    return [r[0] for r in df.select(DAY).distinct().orderBy(DAY).collect()]


def run_hash_ingestion(spark: SparkSession, root: str, out: str | None = None) -> tuple[str, list]:
    """Land every daily extract in ascending day order; returns the folder and per-run counts."""
    out = out or run_dir(spark, "ingest_accounts_by_hash")
    df = accounts(spark, root)
    counts = []
    for day in _extract_days(df):
        extract = df.filter(F.col(DAY) == F.lit(day)).drop(DAY)
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        counts.append((day, runs.ingest_by_hash(spark, extract, f"{out}/raw", f"{out}/ledger", day, run_ts)))
    return out, counts


def ingest_accounts_by_hash(spark: SparkSession, root: str) -> DataFrame:
    """The raw account table after landing all six extracts by fingerprint."""
    out, _ = run_hash_ingestion(spark, root)
    source = [c for c in accounts(spark, root).columns if c != DAY]
    return spark.read.parquet(f"{out}/raw").select("load_date", *source, "row_hash", "ingested_at")


def account_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each daily hash run lands, per table and summed per schema.

    Computed for the whole history in one pass: a row lands on the first day
    its fingerprint appears (repeats within that day included), which is what
    the day-by-day runs land.
    """
    df = accounts(spark, root)
    src = ingest.stringify_columns(df, runs.AUDIT_TEXT_COLUMNS)
    hashed = quality.with_row_hash(src, exclude=[DAY])
    per_day = ingest.landed_per_day(hashed.select(DAY, "row_hash"), DAY)
    days = df.select(DAY).distinct()
    counts = (days.join(per_day, DAY, "left")
              .select(F.col(DAY).alias("load_date"), F.lit(SCHEMA).alias("schema_name"),
                      F.lit(TABLE).alias("table_name"),
                      F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed")))
    schema_totals = counts.groupBy("load_date", "schema_name").agg(F.sum("rows_landed").alias("schema_rows"))
    return counts.join(schema_totals, ["load_date", "schema_name"]).select(
        "load_date", "schema_name", "table_name", "rows_landed", "schema_rows")


def ingest_accounts_since_sync(spark: SparkSession, root: str) -> DataFrame:
    """The landed batches after one sync-mark run per extract day."""
    out = run_dir(spark, "ingest_accounts_since_sync")
    df = accounts(spark, root)
    for day in _extract_days(df):
        extract = df.filter(F.col(DAY) == F.lit(day)).drop(DAY)
        runs.ingest_since_sync(spark, extract, f"{out}/landed", f"{out}/control", SCHEMA, TABLE,
                               batch=day.isoformat())
    source = [c for c in df.columns if c != DAY]
    return (spark.read.parquet(f"{out}/landed")
            .select(F.to_date("batch").alias("load_date"), *source))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

def _sql_text(c: str, kind: str) -> str:
    """DuckDB text of a value as fingerprinted: timestamps without trailing zeros."""
    if kind == "ts":
        return (f"CASE WHEN {c} IS NULL THEN NULL ELSE strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
                f" || CASE WHEN microsecond({c}) % 1000000 = 0 THEN ''"
                f" ELSE '.' || rtrim(lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0'), '0') END END")
    return f"CAST({c} AS VARCHAR)"


_ACCOUNT_COLUMNS = [
    ("account_id", "s"), ("account_name", "s"), ("contact_email", "s"), ("billing_email", "s"),
    ("phone", "s"), ("mobile", "s"), ("address_line", "s"), ("city", "s"), ("postcode", "s"),
    ("status", "s"), ("credit_limit", "n"), ("customer_since", "d"), ("notes", "s"), ("fax", "s"),
    ("legacy_ref", "s"), ("created_at", "ts"), ("modified_at", "ts"),
]


def _sql_hash(columns) -> str:
    parts = [f"coalesce(trim({_sql_text(c, k)}, ' '), 'NULL')" for c, k in sorted(columns)]
    return "md5(" + " || ".join(parts) + ")"


_SQL_STRIP_CHARS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _sql_strip(c: str) -> str:
    return f"trim({c}, {_SQL_STRIP_CHARS})"


def _sql_blank(c: str, kind: str) -> str:
    return f"({c} IS NULL OR {c} IN ('', 'null'))" if kind == "s" else f"({c} IS NULL)"


_EMAIL_RE = EMAIL_SQL_PATTERN = quality.EMAIL_PATTERN
_PHONE_RE = quality.PHONE_PATTERN


def _sql_good(c: str, pattern: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR regexp_full_match({c}, '{pattern}'))"


ACCOUNT_ROW_HASHES_SQL = f"""
SELECT snapshot_date, account_id, {_sql_hash(_ACCOUNT_COLUMNS)} AS row_hash FROM account_snapshots
"""

ACCOUNT_HASH_DEDUP_SQL = f"""
SELECT min(snapshot_date) AS snapshot_date, any_value(account_id) AS account_id,
       any_value(status) AS status, row_hash
FROM (SELECT snapshot_date, account_id, status, {_sql_hash(_ACCOUNT_COLUMNS)} AS row_hash
      FROM account_snapshots)
GROUP BY row_hash
"""

ACCOUNT_NEW_ROWS_SQL = f"""
WITH h AS (SELECT *, {_sql_hash(_ACCOUNT_COLUMNS)} AS row_hash FROM account_snapshots)
SELECT account_id, status, modified_at, row_hash FROM h
WHERE snapshot_date = (SELECT max(snapshot_date) FROM h)
  AND row_hash NOT IN (SELECT row_hash FROM h WHERE snapshot_date < (SELECT max(snapshot_date) FROM h))
"""

ACCOUNT_LATEST_SNAPSHOT_SQL = """
SELECT * FROM account_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots)
"""

ACCOUNT_CHANGED_SINCE_SQL = """
SELECT snapshot_date, account_id, status, modified_at FROM account_snapshots
WHERE modified_at > TIMESTAMPTZ '2026-03-04 00:00:00+00'
"""

ACCOUNT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows_total, count(*) FILTER (WHERE {_sql_blank(c, k)}) AS blank_rows,"
    f" count(*) - count(*) FILTER (WHERE {_sql_blank(c, k)}) AS filled_rows,"
    f" count(*) = count(*) FILTER (WHERE {_sql_blank(c, k)}) AS all_blank FROM account_snapshots"
    for c, k in [("snapshot_date", "d")] + _ACCOUNT_COLUMNS)

# On this table only legacy_ref holds no value, so it is the column dropped.
ACCOUNT_EMPTY_COLUMNS_SQL = "SELECT * EXCLUDE (legacy_ref) FROM account_snapshots"

ACCOUNT_BLANK_ROWS_SQL = f"""
SELECT snapshot_date, account_id, account_name, status FROM account_snapshots
WHERE NOT ({' AND '.join(_sql_blank(c, k) for c, k in _ACCOUNT_COLUMNS)})
"""

ACCOUNT_STRIP_WHITESPACE_SQL = f"""
SELECT snapshot_date, {', '.join(_sql_strip(c) + ' AS ' + c for c in
    ['account_id', 'account_name', 'contact_email', 'phone', 'city', 'status', 'address_line', 'fax'])}
FROM account_snapshots
"""

ACCOUNT_DUPLICATE_KEYS_SQL = f"""
SELECT snapshot_date, account_id, row_hash, CAST(dup_rank AS INTEGER) AS dup_rank, dup_rank > 1 AS is_duplicate
FROM (SELECT snapshot_date, account_id, row_hash,
             row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC, row_hash) AS dup_rank
      FROM (SELECT *, {_sql_hash(_ACCOUNT_COLUMNS)} AS row_hash FROM account_snapshots))
"""


def _sql_invalid(columns, pattern):
    stripped = ", ".join(f"{_sql_strip(c)} AS {c}" for c in columns)
    first_bad = "CASE " + " ".join(f"WHEN NOT {_sql_good(c, pattern)} THEN '{c}'" for c in columns) + " END"
    return (f"SELECT * FROM (SELECT snapshot_date, account_id, {', '.join(columns)}, {first_bad} AS bad_column "
            f"FROM (SELECT snapshot_date, account_id, {stripped} FROM account_snapshots)) WHERE bad_column IS NOT NULL")


ACCOUNT_INVALID_EMAILS_SQL = _sql_invalid(["contact_email", "billing_email"], quality.EMAIL_PATTERN)
ACCOUNT_INVALID_PHONES_SQL = _sql_invalid(["phone", "mobile"], quality.PHONE_PATTERN)

# Cleansing as one statement; legacy_ref is the column this table has empty.
_CLEANSE_COLUMNS = [ck for ck in _ACCOUNT_COLUMNS if ck[0] != "legacy_ref"]
CLEANSE_TAGGED_SQL = f"""
WITH nonblank AS (
  SELECT snapshot_date, {', '.join(c for c, _ in _CLEANSE_COLUMNS)} FROM account_snapshots
  WHERE NOT ({' AND '.join(_sql_blank(c, k) for c, k in _CLEANSE_COLUMNS)})),
stripped AS (
  SELECT snapshot_date, {', '.join((_sql_strip(c) if k == 's' else c) + ' AS ' + c for c, k in _CLEANSE_COLUMNS)}
  FROM nonblank),
hashed AS (SELECT *, {_sql_hash(_CLEANSE_COLUMNS)} AS row_hash FROM stripped),
dedup AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_hash ORDER BY snapshot_date) AS rn FROM hashed) WHERE rn = 1),
keyed AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC, row_hash) AS krank
  FROM dedup)
SELECT * EXCLUDE (krank),
  CASE WHEN krank > 1 THEN 'duplicate_pk'
       WHEN NOT ({_sql_good('contact_email', _EMAIL_RE)} AND {_sql_good('billing_email', _EMAIL_RE)}) THEN 'invalid_email'
       WHEN NOT ({_sql_good('phone', _PHONE_RE)} AND {_sql_good('mobile', _PHONE_RE)}) THEN 'invalid_contact'
  END AS reason
FROM keyed
"""

CLEANSE_ACCOUNTS_SQL = f"""
SELECT snapshot_date, {', '.join(c for c, _ in _CLEANSE_COLUMNS)} FROM ({CLEANSE_TAGGED_SQL}) WHERE reason IS NULL
"""

ACCOUNT_QUARANTINE_SQL = f"""
SELECT reason, snapshot_date AS load_date, account_id, contact_email, phone
FROM ({CLEANSE_TAGGED_SQL}) WHERE reason IS NOT NULL
"""

ACCOUNT_ANOMALY_METRICS_SQL = f"""
SELECT 'crm' AS schema_name, 'account_snapshots' AS table_name,
       count(*) FILTER (WHERE reason = 'duplicate_pk') AS duplicate_pk_count,
       count(*) FILTER (WHERE reason = 'invalid_email') AS invalid_email_count,
       count(*) FILTER (WHERE reason = 'invalid_contact') AS invalid_contact_count,
       '[duplicate_pk_count=' || count(*) FILTER (WHERE reason = 'duplicate_pk')
       || '],[invalidEmails_count=' || count(*) FILTER (WHERE reason = 'invalid_email')
       || '],[invalidContacts_count=' || count(*) FILTER (WHERE reason = 'invalid_contact') || ']' AS anomalies
FROM ({CLEANSE_TAGGED_SQL})
"""

ACCOUNT_RUN_COUNTS_SQL = f"""
WITH h AS (SELECT snapshot_date, {_sql_hash(_ACCOUNT_COLUMNS)} AS row_hash FROM account_snapshots),
f AS (SELECT row_hash, min(snapshot_date) AS first_day FROM h GROUP BY row_hash),
d AS (SELECT DISTINCT snapshot_date FROM account_snapshots),
c AS (SELECT d.snapshot_date AS load_date,
             (SELECT count(*) FROM h JOIN f USING (row_hash)
              WHERE h.snapshot_date = d.snapshot_date AND f.first_day = d.snapshot_date) AS rows_landed
      FROM d)
SELECT load_date, 'crm' AS schema_name, 'account_snapshots' AS table_name, rows_landed, rows_landed AS schema_rows
FROM c
"""

INGEST_ACCOUNTS_BY_HASH_SQL = f"""
WITH h AS (SELECT snapshot_date, {', '.join(c if k != 'ts' else _sql_text(c, k) + ' AS ' + c for c, k in _ACCOUNT_COLUMNS)},
                  {_sql_hash(_ACCOUNT_COLUMNS)} AS row_hash FROM account_snapshots),
f AS (SELECT row_hash, min(snapshot_date) AS first_day FROM h GROUP BY row_hash)
SELECT h.snapshot_date AS load_date, {', '.join('h.' + c for c, _ in _ACCOUNT_COLUMNS)}, h.row_hash
FROM h JOIN f ON h.row_hash = f.row_hash AND h.snapshot_date = f.first_day
"""

# The mark after each run is the running maximum of modified_at over the days
# landed so far, so a day lands the rows modified after the earlier days' maximum.
INGEST_ACCOUNTS_SINCE_SYNC_SQL = f"""
SELECT snapshot_date AS load_date, {', '.join(c for c, _ in _ACCOUNT_COLUMNS)}
FROM account_snapshots a
WHERE (SELECT max(modified_at) FROM account_snapshots b WHERE b.snapshot_date < a.snapshot_date) IS NULL
   OR modified_at > (SELECT max(modified_at) FROM account_snapshots b WHERE b.snapshot_date < a.snapshot_date)
"""

_EDGE_SPACE = "[\\s\\p{Z}\\x{0B}\\x{85}]+"
_TRIMMED = f"regexp_replace({{c}}, '^{_EDGE_SPACE}|{_EDGE_SPACE}$', '', 'g')"
_PLAIN = ", ".join(c if c == "credit_limit" else f"CASE WHEN lower({_TRIMMED.replace('{c}', c)}) NOT IN ('', 'null') THEN lower({_TRIMMED.replace('{c}', c)}) END AS {c}"
                   for c in VERSIONED)
_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(VERSIONED))
ACCOUNT_VERSIONS_SQL = f"""
WITH days AS (SELECT snapshot_date AS day, lag(snapshot_date) OVER w AS before, lead(snapshot_date) OVER w AS following
              FROM (SELECT DISTINCT snapshot_date FROM account_snapshots) WINDOW w AS (ORDER BY snapshot_date)),
plain AS (SELECT snapshot_date AS day, {_TRIMMED.replace('{c}', 'account_id')} AS id, {_sql_hash(_ACCOUNT_COLUMNS)} AS row_hash, {_PLAIN}
          FROM account_snapshots),
daily AS (SELECT * FROM plain WHERE id NOT IN ('', 'null') QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY row_hash) = 1),
compared AS (SELECT a.id, a.day, following, b.id IS NULL AS absent, list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed
             FROM daily a JOIN days USING (day) LEFT JOIN daily b ON b.id = a.id AND b.day = days.before),
numbered AS (SELECT *, sum(CASE WHEN absent OR len(changed) > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY day) AS version_no FROM compared)
SELECT id AS account_id, CAST(version_no AS BIGINT) AS version_no, min(day) AS valid_from, last(following ORDER BY day) AS valid_to,
       CASE WHEN first(absent ORDER BY day) THEN [] ELSE first(changed ORDER BY day) END AS changed_columns
FROM numbered GROUP BY id, version_no
"""
