import math

import pytest


def test_rate_window_counts_match_brute_force(spark):
    import datetime as dt
    from fleetyard.operators import requests

    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    # Made-up requests: one busy address with bursts on both sides of a minute edge, ties and a gap.
    offsets = [0, 0, 1, 30, 59, 59.999999, 60, 61, 119, 120, 180, 181, 181, 300]
    rows = [(f"r{i}", "10.0.0.1", base + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)]
    rows += [("x1", "10.0.0.2", base), ("x2", None, base)]
    df = spark.createDataFrame(rows, "request_id string, client_ip string, ts timestamp")
    got = {r["request_id"]: r["window_count"] for r in requests.rate_window_counts(df).collect()}
    for rid, ip, ts in rows:
        want = sum(1 for _, ip2, ts2 in rows if ip2 == ip and ip is not None
                   and ts - dt.timedelta(seconds=60) < ts2 <= ts)
        if ip is None:
            want = sum(1 for _, ip2, ts2 in rows if ip2 is None and ts - dt.timedelta(seconds=60) < ts2 <= ts)
        assert got[rid] == want, rid
