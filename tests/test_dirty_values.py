"""Values of an unexpected kind don't stop a job or pass for something else. All values are made up."""

import os

import pytest
from pyspark.sql import functions as F

from fleetyard.functions import tagged
from fleetyard.operators import audit, telemetry


def test_unreadable_number_in_a_set_becomes_null():
    assert [None if x is None else int(x) for x in tagged.plain_value({"NS": ["7", "x", "2"]})] == [2, 7, None]


def test_numeric_event_id_is_no_alert(spark):
    from fleetyard.functions.telemetry import ALERTS_TOPIC

    rows = [(1, ALERTS_TOPIC, '{"event_id": 7, "VIN": "A"}'), (2, ALERTS_TOPIC, '{"event_id": "7", "VIN": "A"}')]
    messages = spark.createDataFrame(rows, "msg_id long, topic string, payload string").withColumn("received_at", F.current_timestamp())
    assert [r["msg_id"] for r in telemetry.alerts(messages).collect()] == [2]


def test_padded_time_carries_full_minutes(spark):
    counts = spark.createDataFrame([("r", '{"%s": "1.995 min"}' % audit.DURATION_FIELD)], "run_id string, record string")
    assert audit.run_summary(counts, pad_minutes=5.0).first()["padded_time"] == "00:07:00"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


def test_fault_codes_must_be_text(spark):
    from fleetyard.operators.telemetry import diagnostic_codes
    made = [(i, "vehicles/diagnostics", f'{{"VIN": "v", "timestamp": "2026-03-02T00:00:00Z", "dtc": {codes}}}')
            for i, codes in enumerate(['["P1", "P1"]', "[8]", '["P1", 8]', "[]", '"P1"'])]
    got = diagnostic_codes(spark.createDataFrame(made, "msg_id long, topic string, payload string")).collect()
    assert [(r["code"], r["messages"]) for r in got] == [("P1", 1)]
