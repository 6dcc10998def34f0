"""Replaying a command log into versioned records with optimistic version checks.

Commands per record id, in sequence order:

- ``add``: sets the given fields; ``ups`` 1, ``downs`` 0, ``version`` 1 (overwrites).
- ``update``: only when the record's version equals ``expected_version``; sets given
  fields, removes fields given as NULL, leaves the others; ``version`` + 1.
- ``vote``: ``ups`` + 1 for direction ``UP``, else ``downs`` + 1 (missing counters
  start at 0); ``version`` + 1.
- ``delete``: when ``expected_version`` is absent or 0, or the record is absent, or
  its version matches; removes the record.

Anything else, or a failed check, rejects the command. Each step depends on
the previous ones, but an ``add`` overwrites whatever was before it. A record's
history is therefore cut at its adds; the pieces are folded in order by a grouped
Pandas function, on as many tasks as there are pieces, and the last one leaves the
record. A piece's commands come in Arrow batches, never all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetyard.operators.sequence import offset_bucket, with_running_count
from fleetyard.session import ship_package

FIELDS = ["title", "content", "author", "url"]

OUTPUT_SCHEMA = ("kind string, id string, seq long, op string, title string, content string, author string, "
                 "url string, ups long, downs long, version long, reason string, piece long")
PIECE_BUCKET = 100_000


def apply_mutations(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(state, rejected) from a log of (id, seq, op, fields map<string,string>, expected_version, direction).

    ``seq`` orders each id's commands; a command delivered again has the same one
    and counts once.
    """
    ship_package(log.sparkSession)
    pieces = with_running_count(command_columns(log), ["id"], ["seq"], offset_bucket(F.col("seq"), PIECE_BUCKET), F.col("op") == "add", "piece")
    tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # an explicit count, as small inputs take time too
    ordered = pieces.repartition(tasks, "id", "piece").sortWithinPartitions("id", "piece", "seq")
    out = ordered.groupBy("id", "piece").applyInPandas(_replay, schema=OUTPUT_SCHEMA)
    record = [*FIELDS, "ups", "downs", "version"]
    last = out.filter(F.col("kind") == "state").groupBy("id").agg(F.max_by(F.struct(*record), "piece").alias("r"))
    state = last.filter(F.col("r.version").isNotNull()).select("id", *[F.col("r")[c].alias(c) for c in record])
    rejected = out.filter(F.col("kind") == "rejected").select("id", "seq", "op", "reason")
    return state, rejected


def commands(stored: DataFrame) -> DataFrame:
    """The stored command log (record_id, seq, op, fields as a JSON object, ...) in the form that is replayed."""
    return stored.select(F.col("record_id").alias("id"), "seq", "op", F.from_json("fields", "map<string,string>").alias("fields"),
                         F.col("expected_version").cast("long").alias("expected_version"), "direction")


def _clean(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _frame(rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])


def apply_command(record: dict | None, op, given: dict, expected, direction) -> tuple[dict | None, str | None]:
    """One command applied to one record (None when absent): (new record, rejection reason or None)."""
    if op == "add":
        new = {f: given.get(f) for f in FIELDS}
        new.update(ups=1, downs=0, version=1)
        return new, None
    if op == "update":
        if record is None or record["version"] != expected:
            return record, "version_conflict"
        new = dict(record)
        new.update(given)
        new["version"] += 1
        return new, None
    if op == "vote":
        new = dict(record) if record else {f: None for f in FIELDS} | {"ups": 0, "downs": 0, "version": 0}
        new["ups" if direction == "UP" else "downs"] += 1
        new["version"] += 1
        return new, None
    if op == "delete":
        if expected in (None, 0) or record is None or record["version"] == expected:
            return None, None
        return record, "version_conflict"
    return record, "unknown_command"


def command_values(row) -> tuple[dict, int | None]:
    """The given fields (NULL meaning "remove") and the expected version of a command row."""
    expected = None if pd.isna(row.expected_version) else int(row.expected_version)
    given = {f: _clean(getattr(row, f"v_{f}")) for f in FIELDS if getattr(row, f"has_{f}")}
    return given, expected


def command_columns(log: DataFrame) -> DataFrame:
    """A command log with each field split into its value and whether it was given."""
    return log.select("id", "seq", "op", "expected_version", "direction",
                      *[F.col("fields")[f].alias(f"v_{f}") for f in FIELDS],
                      *[F.map_contains_key("fields", f).alias(f"has_{f}") for f in FIELDS])


def _replay(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    record = None
    last_seq = None
    for batch in batches:
        rejected = []
        for row in batch.itertuples(index=False):
            if last_seq is not None and row.seq < last_seq:
                raise ValueError("commands of a record reached the replay out of order")
            if row.seq == last_seq:
                continue  # delivered again
            last_seq = row.seq
            given, expected = command_values(row)
            record, reason = apply_command(record, row.op, given, expected, row.direction)
            if reason:
                rejected.append((row.id, row.seq, row.op, reason))
        if rejected:
            yield _frame([("rejected", rid, seq, op, None, None, None, None, None, None, None, reason, None)
                          for rid, seq, op, reason in rejected])
    # A piece that ends with a deleted record still has a row, or an earlier piece would speak for the record.
    values = [record[f] for f in [*FIELDS, "ups", "downs", "version"]] if record else [None] * (len(FIELDS) + 3)
    yield _frame([("state", key[0], None, None, *values, None, key[1])])
