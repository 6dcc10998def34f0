"""Streams over several files and a restart equal the batch forms."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetyard.plans import changes as cp
from fleetyard.plans import telemetry as tp
from fleetyard.streaming import notifications, rollup, vehicle_status
from tests.oracle import rows_of_spark


_CLOCK = [1_700_000_000]


def _place(src, folder):
    """Copy a file into a streamed folder with a strictly later modification time than the last one."""
    import os
    import shutil
    target = os.path.join(folder, os.path.basename(src))
    shutil.copy(src, target)
    _CLOCK[0] += 10
    os.utime(target, (_CLOCK[0], _CLOCK[0]))


def _split(spark, root, table, order_col, parts, dest):
    """Write ``table`` as ``parts`` files in ``order_col`` order under dest/<table>.parquet/."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    ranked = df.withColumn("__q", F.ntile(parts).over(Window.orderBy(order_col)))
    for q in range(1, parts + 1):
        ranked.filter(F.col("__q") == q).drop("__q").coalesce(1).write.mode("append").parquet(f"{dest}/{table}.parquet")


def _stage(spark, root, table, order_col, scratch):
    """Stage the first half of the files, return a function that stages the rest."""
    full = f"{scratch}/full"
    _split(spark, root, table, order_col, 4, full)
    import glob
    import os
    import shutil
    files = sorted(glob.glob(f"{full}/{table}.parquet/part-*.parquet"), key=os.path.getmtime)
    live = f"{scratch}/live/{table}.parquet"
    os.makedirs(live)
    for f in files[:2]:
        _place(f, live)

    def rest():
        for f in files[2:]:
            _place(f, live)
    return f"{scratch}/live", rest


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_status_stream_restart_equals_batch(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    live, rest = _stage(spark, root, "telemetry_messages", "received_at", scratch)
    out = f"{scratch}/out"
    vehicle_status.run(spark, live, out, max_files=1)
    rest()
    vehicle_status.run(spark, live, out, max_files=1)
    got = rows_of_spark(vehicle_status.current_status(spark, out))
    want = rows_of_spark(tp.vehicle_latest_status(spark, root).drop("received_at"))
    assert got == want
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == tp.telemetry_rejects(spark, root).count()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_rollup_stream_restart_equals_batch(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    live, rest = _stage(spark, root, "telemetry_messages", "received_at", scratch)
    out = f"{scratch}/out"
    rollup.run(spark, live, out, max_files=1)
    rest()
    rollup.run(spark, live, out, max_files=1)
    got = rows_of_spark(rollup.current_rollup(spark, out), places=6)
    want = rows_of_spark(tp.vehicle_hourly_rollup_batch(spark, root), places=6)
    assert got == want


def test_rollup_batches_read_back_only_earlier_readings(spark, sf0001, scratch, monkeypatch):
    """Late, empty and replayed batches give the rollup of all readings, and no batch reads what it stores itself."""
    write, read = rollup.write_batch, {}

    def watched(df, path, batch_id):
        read.setdefault(batch_id, []).append({f for f in df.inputFiles() if "/out/readings/" in f})
        write(df, path, batch_id)

    def stored():
        return set(spark.read.parquet(f"{scratch}/out/readings").inputFiles())

    monkeypatch.setattr(rollup, "write_batch", watched)
    messages = tp.messages(spark, sf0001)
    halves = [messages.filter(F.col("msg_id") % 2 == i) for i in range(2)]
    handle = rollup.handler(f"{scratch}/out")
    handle(messages.limit(0), 0)
    with pytest.raises(ValueError):
        rollup.current_rollup(spark, f"{scratch}/out")
    handle(halves[0], 1)
    first = stored()
    handle(messages.limit(0), 2)
    assert rows_of_spark(rollup.current_rollup(spark, f"{scratch}/out"), places=6) == rows_of_spark(
        tp.tel.hourly_rollup(tp.tel.dedup_readings(tp.tel.valid_readings(halves[0]))), places=6)
    handle(halves[1], 3)
    assert read[1] == [set()] and read[3] == [first] and stored() > first
    handle(halves[1], 3)
    assert rows_of_spark(rollup.current_rollup(spark, f"{scratch}/out"), places=6) == rows_of_spark(
        tp.vehicle_hourly_rollup_batch(spark, sf0001), places=6)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_notification_stream_restart_equals_batch(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    live, rest = _stage(spark, root, "job_changes", "sequence_number", scratch)
    out = f"{scratch}/out"
    notifications.run(spark, live, out, max_files=1)
    rest()
    notifications.run(spark, live, out, max_files=1)
    assert rows_of_spark(notifications.outbox(spark, out)) == rows_of_spark(cp.job_change_notifications_batch(spark, root))
    counts = notifications.batch_counts(spark, out).collect()
    assert sum(r["records_processed"] for r in counts) == spark.read.parquet(f"{root}/job_changes.parquet").count()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_job_state_stream_restart_equals_batch(spark, request, which, scratch):
    from fleetyard.streaming import job_state

    root = request.getfixturevalue(which)
    live, rest = _stage(spark, root, "job_changes", "approx_creation_time", scratch)
    out = f"{scratch}/out"
    job_state.run(spark, live, out, max_files=1)
    rest()
    job_state.run(spark, live, out, max_files=1)
    assert rows_of_spark(job_state.current_jobs(spark, out)) == rows_of_spark(cp.job_state_from_changes(spark, root))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_routing_stream_restart_equals_batch(spark, request, which, scratch):
    from fleetyard.streaming import routing

    root = request.getfixturevalue(which)
    live, rest = _stage(spark, root, "telemetry_messages", "received_at", scratch)
    out = f"{scratch}/out"
    routing.run(spark, live, out, max_files=1)
    rest()
    routing.run(spark, live, out, max_files=1)
    assert rows_of_spark(routing.routed(spark, out)) == rows_of_spark(tp.telemetry_topic_routing(spark, root))
    assert rows_of_spark(routing.alert_table(spark, out)) == rows_of_spark(tp.alert_latest_by_event(spark, root))


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("limit", [200, 3])
def test_rate_stream_restart_equals_batch(spark, request, which, limit, scratch):
    import glob
    import os
    import shutil

    from fleetyard.operators import requests as rq
    from fleetyard.streaming import rate_limit

    root = request.getfixturevalue(which)
    df = spark.read.parquet(f"{root}/web_requests.parquet")
    hours = df.select(F.date_trunc("hour", "ts").alias("h")).distinct()
    quarter = hours.withColumn("q", F.ntile(4).over(Window.orderBy("h")))
    staged = df.join(quarter, F.date_trunc("hour", df["ts"]) == quarter["h"]).drop("h")
    full = f"{scratch}/full/web_requests.parquet"
    for q in range(1, 5):
        staged.filter(F.col("q") == q).drop("q").coalesce(1).write.mode("append").parquet(full)
    files = sorted(glob.glob(f"{full}/part-*.parquet"), key=os.path.getmtime)
    live = f"{scratch}/live/web_requests.parquet"
    os.makedirs(live)
    for f in files[:2]:
        _place(f, live)
    out = f"{scratch}/out"
    rate_limit.run(spark, f"{scratch}/live", out, limit=limit, max_files=1)
    for f in files[2:]:
        _place(f, live)
    rate_limit.run(spark, f"{scratch}/live", out, limit=limit, max_files=1)
    want = rq.flag_rate_excess(df, limit=limit).select("request_id", "client_ip", "ts", "window_count")
    assert rows_of_spark(rate_limit.flagged(spark, out)) == rows_of_spark(want)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_jitter_stream_in_event_order_equals_batch(spark, request, which, scratch):
    from fleetyard.streaming import jitter

    root = request.getfixturevalue(which)
    parsed = spark.read.parquet(f"{root}/telemetry_messages.parquet").withColumn(
        "__ev", F.coalesce(F.try_to_timestamp(F.get_json_object("payload", "$.timestamp")), F.col("received_at")))
    ordered = parsed.withColumn("__q", F.ntile(4).over(Window.orderBy("__ev")))
    # Copies of one reading share an event time, so a split on event time keeps them together.
    bounds = ordered.groupBy("__ev").agg(F.min("__q").alias("__q2"))
    staged = ordered.drop("__q").join(bounds, "__ev").drop("__ev")
    import glob
    import os
    import shutil
    full = f"{scratch}/full/telemetry_messages.parquet"
    for q in range(1, 5):
        staged.filter(F.col("__q2") == q).drop("__q2").coalesce(1).write.mode("append").parquet(full)
    files = sorted(glob.glob(f"{full}/part-*.parquet"), key=os.path.getmtime)
    live = f"{scratch}/live/telemetry_messages.parquet"
    os.makedirs(live)
    for f in files[:2]:
        _place(f, live)
    out = f"{scratch}/out"
    jitter.run(spark, f"{scratch}/live", out, max_files=1)
    for f in files[2:]:
        _place(f, live)
    jitter.run(spark, f"{scratch}/live", out, max_files=1)
    assert rows_of_spark(jitter.kept(spark, out)) == rows_of_spark(tp.position_jitter_filter(spark, root))


def test_tables_stream_from_file_urls_as_file_and_as_folder(spark, sf0001, scratch):
    from fleetyard.streaming.runner import read_stream, run_batches

    table = spark.read.parquet(f"{sf0001}/job_changes.parquet")
    table.repartition(3).write.parquet(f"{scratch}/lake/job_changes.parquet")
    for i, root in enumerate((sf0001, f"file:{sf0001}", f"{scratch}/lake", f"file:{scratch}/lake")):
        rows = []
        run_batches(read_stream(spark, root, "job_changes"), lambda batch, _: rows.append(batch.count()), f"{scratch}/checkpoint-{i}")
        assert sum(rows) == table.count()
