"""Laws and worked examples on small made-up rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetyard.operators import alarms, quality, telemetry

TEXT = st.one_of(st.none(), st.text(alphabet=" \tabcXYZ@.+-19null", max_size=8))


def test_row_hash_example(spark):
    df = spark.createDataFrame([(1, None, " x ")], "a int, b string, c string")
    assert quality.with_row_hash(df).first()["row_hash"] == "b7347cb8791ef3922bef933dcf393d7c"


def test_row_hash_joins_without_separator(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    hashes = [r["row_hash"] for r in quality.with_row_hash(df).collect()]
    assert hashes[0] == hashes[1]
    prefixed = [r["row_hash"] for r in quality.with_row_hash(df, length_prefixed=True).collect()]
    assert prefixed[0] != prefixed[1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=6))
def test_row_hash_ignores_column_order(spark, rows):
    df = spark.createDataFrame(rows, "p string, q string, r int")
    a = [r["row_hash"] for r in quality.with_row_hash(df).orderBy("p", "q", "r").collect()]
    b = [r["row_hash"] for r in quality.with_row_hash(df.select("r", "q", "p")).orderBy("p", "q", "r").collect()]
    assert a == b


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=8))
def test_email_split_is_disjoint_and_complete(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, e1 string, e2 string")
    valid, invalid = quality.split_emails(df, ["e1", "e2"])
    v = {r["i"] for r in valid.collect()}
    w = {r["i"] for r in invalid.collect()}
    assert not v & w and v | w == set(range(len(rows)))


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_strip_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = quality.strip_whitespace(df)
    assert once.collect() == quality.strip_whitespace(once).collect()


def test_email_and_phone_examples(spark):
    emails = spark.createDataFrame([("a@example.com",), (None,), ("",), ("a@b",), ("null",)], "e string")
    valid, invalid = quality.split_emails(emails, ["e"])
    assert {r["e"] for r in invalid.collect()} == {"a@b", "null"}
    phones = spark.createDataFrame([("+1 313 555 0100",), ("+1234",), ("313-555-0100",), ("+123",)], "p string")
    valid, invalid = quality.split_phones(phones, ["p"])
    assert {r["p"] for r in valid.collect()} == {"+1 313 555 0100", "+1234"}


def test_duplicate_key_example(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k int, v string")
    unique, dups = quality.split_duplicate_keys(df, ["k"], [F.col("v")])
    assert unique.count() == 3 and dups.count() == 2


def test_heading_example(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    # Made-up track: a step north, east, south, west, then none.
    pts = [(0.0, 0.0), (0.001, 0.0), (0.001, 0.001), (0.0, 0.001), (0.0, 0.0), (0.0, 0.0)]
    rows = [("V", t0 + dt.timedelta(seconds=i), lat, lon) for i, (lat, lon) in enumerate(pts)]
    df = spark.createDataFrame(rows, "VIN string, timestamp timestamp, latitude double, longitude double")
    got = [r["heading"] for r in telemetry.headings(df).orderBy("timestamp").collect()]
    assert got == [0.0, 90.0, 180.0, 270.0, 0.0]


def test_threshold_alarm_example(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    # Made-up samples: period averages 59 and 60, then an empty period, then a sample closing the grid.
    rows = [(t0, "c", "node_cpu_utilization", None, 59.0),
            (t0 + dt.timedelta(minutes=5), "c", "node_cpu_utilization", None, 60.0),
            (t0 + dt.timedelta(minutes=15), "c", "node_cpu_utilization", None, 10.0)]
    df = spark.createDataFrame(rows, "ts timestamp, cluster_name string, metric_name string, dimension string, value double")
    got = [r["state"] for r in alarms.threshold_alarm(df, ["node_cpu_utilization"]).orderBy("period_start").collect()]
    assert got == ["OK", "ALARM", "ALARM", "OK"]


def test_difference_alarm_example(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = []
    # Made-up samples: node count minus ready nodes is 0, 1, 1, 0 in four periods.
    for i, diff in enumerate([0, 1, 1, 0]):
        ts = t0 + dt.timedelta(minutes=5 * i)
        rows.append((ts, "c", "cluster_node_count", None, 3.0))
        rows.append((ts, "c", "node_status_condition_ready", None, 3.0 - diff))
    df = spark.createDataFrame(rows, "ts timestamp, cluster_name string, metric_name string, dimension string, value double")
    got = [r["state"] for r in alarms.difference_alarm(df, "cluster_node_count", "node_status_condition_ready")
           .orderBy("period_start").collect()]
    assert got == ["OK", "OK", "ALARM", "OK"]
