"""A paged source that sends only changed rows, and a sync that stops half-way. All rows are made up for the test."""

import datetime as dt

from fleetyard.plans.paged_sync import sync_table
from fleetyard.sources.api import scan_paged

DAY = dt.date(2026, 3, 2)
TIMES = [None, *(dt.datetime(2026, 3, 2, h, tzinfo=dt.timezone.utc) for h in (1, 5)), dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)]


def source(spark, rows):
    def fetch(offset, limit, since):
        asked = since and since.replace(tzinfo=since.tzinfo or dt.timezone.utc)
        sent = [{"id": i, "at": t} for i, t in rows if asked is None or t is not None and t > asked]
        return [r | {"since": str(since)} for r in sent[offset:offset + limit]]
    return scan_paged(spark, fetch, "id long, at timestamp, since string", page_size=2, partitions=2, changed_at="at")


def test_filter_reaches_the_source(spark):
    rows = source(spark, list(enumerate(TIMES)))
    assert rows.count() == 4
    later = rows.where("at > timestamp'2026-03-02 01:00:00'").collect()
    assert [r["id"] for r in sorted(later)] == [2, 3] and all(r["since"].startswith("2026-03-02 01:00") for r in later)


def test_sync_continues_where_it_stopped(spark, scratch):
    table = list(enumerate(TIMES))
    sync = lambda days: [tuple(r)[3:] for r in sync_table(spark, lambda day: source(spark, table), days, "at", "d", "t", scratch, page_size=2)
                         .orderBy("load_date").collect()]
    at = lambda h: dt.datetime(2026, 3, 2, h)
    first = sync([DAY])
    assert first == [(None, 4, 3, at(5))]  # the change in the future doesn't move the mark
    table.append((9, dt.datetime(2026, 3, 2, 7, tzinfo=dt.timezone.utc)))
    assert sync([DAY]) == first
    assert sync([DAY, DAY + dt.timedelta(1)]) == [*first, (at(5), 2, 2, at(7))]
    assert spark.read.json(f"{scratch}/extracts/d/t").count() == 6
