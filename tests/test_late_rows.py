"""Streams whose rows arrive late, over several files and a restart. All rows are made up for the tests."""

from pyspark.sql import functions as F

from fleetyard.operators import mutations as mu
from fleetyard.streaming import jitter, mutations, rate_limit


def test_late_request_raises_counts_of_earlier_ones(spark, scratch):
    table, out = f"{scratch}/web_requests.parquet", f"{scratch}/out"
    for name, second in (("a", 50), ("b", 70), ("c", 30)):
        spark.sql(f"SELECT '{name}' request_id, '10.0.0.1' client_ip, timestamp_seconds(1700000000 + {second}) ts").write.mode("append").parquet(table)
        rate_limit.run(spark, str(scratch), out, limit=2)
    assert [(r["request_id"], r["window_count"]) for r in rate_limit.flagged(spark, out).collect()] == [("b", 3)]


def test_late_command_takes_its_place_and_the_last_record_can_go(spark, scratch):
    commands, out = f"{scratch}/commands", f"{scratch}/out"

    def send(seq, op, title="NULL", expected="NULL"):
        fields = f"map('title', {title})" if title != "NULL" else "CAST(map() AS map<string,string>)"
        spark.sql(f"""SELECT 'x' id, {seq}L seq, '{op}' op, {fields} fields, CAST({expected} AS bigint) expected_version,
                      'UP' direction""").write.mode("append").parquet(commands)
        mutations.run(spark, commands, out)
        return mutations.records(spark, out)

    assert send(1, "add", "'old'").count() == 1
    send(3, "vote")
    late = send(2, "update", "'new'", 1).first()
    assert (late["title"], late["ups"], late["version"]) == ("new", 2, 3)
    assert send(4, "delete").count() == 0
    assert mu.apply_mutations(spark.read.parquet(commands))[0].count() == 0


def test_jitter_places_late_readings_and_counts_those_behind_the_delay(spark, scratch, monkeypatch):
    table, out = f"{scratch}/telemetry_messages.parquet", f"{scratch}/out"
    monkeypatch.setattr(jitter.tel, "valid_readings", lambda messages: messages)
    for minute, latitude in ((0, 1.0), (2, 1.2), (1, 1.1), (200, 1.3), (1.5, 1.15)):
        spark.sql(f"""SELECT 'v' VIN, timestamp_seconds({int(minute * 60)}) timestamp, CAST({latitude} AS decimal(18,8)) latitude,
                      CAST(1 AS decimal(18,8)) longitude, CAST(5 AS decimal(18,8)) accuracy,
                      timestamp_seconds({int(minute * 60)}) received_at, 'm{minute}' msg_id""").write.mode("append").parquet(table)
        jitter.run(spark, str(scratch), out, delay="1 hour")
    rows = jitter.kept(spark, out).select(F.unix_seconds("timestamp").alias("s"), "distance_m").orderBy("s").collect()
    assert [r["s"] // 60 for r in rows] == [0, 1, 2, 200]
    assert all(abs(r["distance_m"] - 11_120) < 10 for r in rows[1:])
    assert spark.read.parquet(f"{out}/dropped").count() == 1
