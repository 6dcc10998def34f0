import pytest

from fleetyard.plans import accounts as acc
from tests.oracle import assert_same, duck

CASES = [
    (acc.account_row_hashes, acc.ACCOUNT_ROW_HASHES_SQL),
    (acc.account_new_rows, acc.ACCOUNT_NEW_ROWS_SQL),
    (acc.account_latest_snapshot, acc.ACCOUNT_LATEST_SNAPSHOT_SQL),
    (acc.account_changed_since, acc.ACCOUNT_CHANGED_SINCE_SQL),
    (acc.account_column_profile, acc.ACCOUNT_COLUMN_PROFILE_SQL),
    (acc.account_empty_columns, acc.ACCOUNT_EMPTY_COLUMNS_SQL),
    (acc.account_blank_rows, acc.ACCOUNT_BLANK_ROWS_SQL),
    (acc.account_strip_whitespace, acc.ACCOUNT_STRIP_WHITESPACE_SQL),
    (acc.account_duplicate_keys, acc.ACCOUNT_DUPLICATE_KEYS_SQL),
    (acc.account_invalid_emails, acc.ACCOUNT_INVALID_EMAILS_SQL),
    (acc.account_invalid_phones, acc.ACCOUNT_INVALID_PHONES_SQL),
    (acc.cleanse_accounts, acc.CLEANSE_ACCOUNTS_SQL),
    (acc.account_quarantine, acc.ACCOUNT_QUARANTINE_SQL),
    (acc.account_anomaly_metrics, acc.ACCOUNT_ANOMALY_METRICS_SQL),
    (acc.account_run_counts, acc.ACCOUNT_RUN_COUNTS_SQL),
    (acc.account_versions, acc.ACCOUNT_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_account_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_hash_dedup_keeps_earliest_day(spark, sf001):
    df = acc.account_hash_dedup(spark, sf001)
    want = duck(sf001).execute(
        f"SELECT row_hash, snapshot_date FROM ({acc.ACCOUNT_HASH_DEDUP_SQL})").fetchall()
    got = {(r["row_hash"], r["snapshot_date"]) for r in df.select("row_hash", "snapshot_date").collect()}
    assert got == set(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_by_hash_lands_first_sightings(spark, request, which):
    root = request.getfixturevalue(which)
    df = acc.ingest_accounts_by_hash(spark, root).drop("ingested_at")
    assert_same(df, duck(root), acc.INGEST_ACCOUNTS_BY_HASH_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_since_sync_matches_running_mark(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(acc.ingest_accounts_since_sync(spark, root), duck(root), acc.INGEST_ACCOUNTS_SINCE_SYNC_SQL)


def test_ingest_rerun_lands_nothing(spark, sf0001, scratch):
    out, first = acc.run_hash_ingestion(spark, sf0001, out=scratch)
    again = acc.run_hash_ingestion(spark, sf0001, out=scratch)[1]
    assert sum(n for _, n in first) > 0
    assert all(n == 0 for _, n in again)


def test_ingest_repairs_ledger_after_stop(spark, sf0001, scratch):
    """A run that stopped after landing data but before the ledger write lands nothing twice."""
    import datetime as dt
    from fleetyard.plans import ingest as runs

    df = acc.accounts(spark, sf0001)
    day = df.agg({"snapshot_date": "min"}).first()[0]
    extract = df.filter(df.snapshot_date == day).drop("snapshot_date")
    first_run, rerun = dt.datetime(2026, 3, 2, 6, 0), dt.datetime(2026, 3, 2, 7, 0)
    n = runs.ingest_by_hash(spark, extract, f"{scratch}/raw", f"{scratch}/ledger", day, first_run)
    # Simulate the lost ledger write by starting over with an empty ledger path.
    assert runs.ingest_by_hash(spark, extract, f"{scratch}/raw", f"{scratch}/ledger2", day, rerun) == 0
    assert spark.read.parquet(f"{scratch}/raw").count() == n


def test_run_counts_equal_day_by_day_runs(spark, sf0001, scratch):
    _, counts = acc.run_hash_ingestion(spark, sf0001, out=scratch)
    got = {r["load_date"]: r["rows_landed"] for r in acc.account_run_counts(spark, sf0001).collect()}
    assert got == dict(counts)


def _extract(spark, *rows):
    """A made-up extract of (id, minute of last change)."""
    import datetime as dt
    return spark.createDataFrame([(i, dt.datetime(2026, 3, 2, 6, minute)) for i, minute in rows], "id long, modified_at timestamp")


def test_repeated_sync_batch_keeps_and_gains_rows(spark, scratch):
    from fleetyard.plans import ingest as runs

    def run(batch, *rows):
        return runs.ingest_since_sync(spark, _extract(spark, *rows), f"{scratch}/landed", f"{scratch}/control", "db", "t", batch)

    assert run("001", (1, 1), (2, 2)) == 2
    assert run("001", (1, 1), (2, 2), (3, 3)) == 3
    assert run("002", (1, 1), (2, 2), (3, 3), (4, 4)) == 1
    assert run("001", (1, 1), (2, 2), (3, 3)) == 3
    assert run("003", (4, 4), (5, 5)) == 1
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/landed").collect()) == [1, 2, 3, 4, 5]


def test_second_extract_of_a_day_stopped_before_its_ledger_write(spark, scratch, monkeypatch):
    import datetime as dt
    import pytest
    from fleetyard.plans import ingest as runs

    day = dt.date(2026, 3, 2)

    def run(hour, *rows):
        return runs.ingest_by_hash(spark, _extract(spark, *rows), f"{scratch}/raw", f"{scratch}/ledger", day, dt.datetime(2026, 3, 2, hour))

    def stop(*_):
        raise RuntimeError("stopped")

    assert run(6, (1, 1)) == 1
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(runs, "_write_ledger", stop)
        run(7, (1, 1), (2, 2))
    assert run(8, (1, 1), (2, 2), (3, 3)) == 1
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/raw").collect()) == [1, 2, 3]


def test_cleansing_a_grown_table_again(spark, sf0001, scratch):
    """Each run leaves what a first run over the same table would, also when days come and go."""
    def stored(out):
        clean, aside = (spark.read.parquet(f"{out}/{part}") for part in ("clean", "quarantine"))
        keys = clean.filter("account_id IS NOT NULL")
        assert keys.count() == keys.select("account_id").distinct().count()
        return (sorted(map(str, clean.select("snapshot_date", "account_id", "status").collect())),
                sorted(map(str, aside.select("load_date", "account_id", "reason").collect())))

    df = acc.accounts(spark, sf0001)
    days = sorted(r[0] for r in df.select("snapshot_date").distinct().collect())
    for run, upto in enumerate((days[:1], days[:3], days[1:2])):
        root = f"{scratch}/run-{run}"
        df.filter(df.snapshot_date.isin(upto)).write.parquet(f"{root}/account_snapshots.parquet")
        acc.run_cleanse_accounts(spark, root, out=f"{scratch}/out")
        acc.run_cleanse_accounts(spark, root, out=f"{scratch}/fresh-{run}")
        assert stored(f"{scratch}/out") == stored(f"{scratch}/fresh-{run}")


def test_versions_end_on_absence_and_ignore_case_and_space(spark, scratch):
    day = "2026-03-0{}".format
    names = [(day(1), "a ", "Ann"), (day(2), "a", " ANN\u00a0"), (day(3), "b", "Bo"), (day(4), "a", "Ann"), (day(5), "a", "Anna"), (day(5), "null", "x")]
    rows = [(d, i, n, "null") for d, i, n in names]
    missing = ["CAST(NULL AS STRING) AS " + c for c in acc.VERSIONED if c not in ("account_name", "city", "credit_limit")]
    spark.createDataFrame(rows, "day string, account_id string, account_name string, city string").selectExpr(
        "CAST(day AS DATE) AS snapshot_date", "account_id", "account_name", "city", "CAST(1 AS DECIMAL(18, 2)) AS credit_limit",
        *missing).write.parquet(f"{scratch}/account_snapshots.parquet")
    found = acc.account_versions(spark, scratch).orderBy("account_id", "version_no").collect()
    assert [(r.account_id, r.version_no, str(r.valid_from), str(r.valid_to), r.changed_columns) for r in found] == [
        ("a", 1, day(1), day(3), []), ("a", 2, day(4), day(5), []), ("a", 3, day(5), "None", ["account_name"]), ("b", 1, day(3), day(4), [])]
