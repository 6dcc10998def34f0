import base64
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetyard.functions import tagged
from fleetyard.operators import changes as ch
from fleetyard.plans import changes as cp
from tests.oracle import assert_same, duck

CASES = [
    (cp.select_job_changes, cp.SELECT_JOB_CHANGES_SQL),
    (cp.decode_change_images, cp.DECODE_CHANGE_IMAGES_SQL),
    (cp.job_state_from_changes, cp.JOB_STATE_FROM_CHANGES_SQL),
    (cp.job_status_transitions, cp.JOB_STATUS_TRANSITIONS_SQL),
    (cp.job_stage_times, cp.JOB_STAGE_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_plain_value_decodes_every_tag():
    item = {"a": {"S": "x"}, "n": {"N": "3.0"}, "d": {"N": "2.50"}, "b": {"BOOL": True}, "z": {"NULL": True},
            "l": {"L": [{"N": "1"}, {"S": "y"}]}, "m": {"M": {"k": {"N": "-4"}}},
            "ss": {"SS": ["b", "a"]}, "ns": {"NS": ["10", "9", "1.5"]},
            "bin": {"B": base64.b64encode(b"hi").decode()}, "bs": {"BS": ["Yg==", "YQ=="]}}
    out = json.loads(tagged.plain_item_json(json.dumps(item)), parse_float=Decimal)
    assert out == {"a": "x", "n": 3, "d": Decimal("2.5"), "b": True, "z": None, "l": [1, "y"], "m": {"k": -4},
                   "ss": ["a", "b"], "ns": [Decimal("1.5"), 9, 10], "bin": "aGk=", "bs": ["YQ==", "Yg=="]}
    assert tagged.plain_item_json(None) is None
    assert tagged.plain_item_json("{truncated") is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_notifications_decode_new_images(spark, request, which):
    root = request.getfixturevalue(which)
    got = sorted((r["event_id"], r["event_name"], r["job_id"], r["payload"])
                 for r in cp.job_change_notifications_batch(spark, root).collect())
    rows = duck(root).execute("""SELECT event_id, event_name, json_extract_string(keys, '$.job_id.S'), new_image
                                 FROM job_changes WHERE event_name IN ('INSERT', 'MODIFY', 'DELETE')
                                 AND new_image IS NOT NULL""").fetchall()
    want = sorted((e, n, j, tagged.plain_item_json(img)) for e, n, j, img in rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert json.loads(g[3], parse_float=Decimal) == json.loads(w[3], parse_float=Decimal)


def test_stages_end_at_removals_and_do_not_depend_on_buckets(spark):
    key = '{"job_id": {"S": "j"}, "created_date": {"S": "2026-03-01"}}'
    steps = ["open", "open", "done", None, None, "done", "open"]  # None removes the job
    rows = [(f"e{i}", "MODIFY" if s else "REMOVE", f"2026-03-01 10:0{i}:00", str(i * i), key,
             json.dumps({"status": {"S": s}}) if s else None) for i, s in enumerate(steps)]
    changes = spark.createDataFrame(rows + rows[:3], "event_id string, event_name string, at string, sequence_number string, "
                                    "keys string, new_image string").withColumn("approx_creation_time", F.to_timestamp("at"))
    for size in (1, 2, 100):
        got = sorted((r["stage_no"], r["status"], r["minutes"]) for r in ch.stage_times(changes, size).collect())
        assert got == [(1, "open", 2.0), (2, "done", 1.0), (3, "done", 1.0), (4, "open", None)]
    assert ch.stage_times(changes.limit(0)).count() == 0
