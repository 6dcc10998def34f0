"""WARC archives of captured payloads: written by many tasks, read back as a stream.

Every record is a gzip member of its own, so an archive can be cut and joined at
record borders. Of records with equal payloads only the one with the smallest id
carries the payload (``response``); the others refer to it (``revisit``).

The reader goes through a file once. It inflates small pieces, takes as many
bytes as a record's header states and checks the digests on the way, so it holds
one record at most, and only its current piece if payloads aren't asked for.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetyard.session import ship_package

PIECE = 1 << 15  # compressed bytes; zlib makes at most 1,032 times as many of them
SUFFIX = ".warc.gz"
ID = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, "
          "intact boolean, payload binary")


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"(?:file:/*)?/(?=[^/])(.*)", path)
    return (fs.LocalFileSystem(), f"/{local[1]}") if local else fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _fields(pairs: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs.items() if v is not None).encode() + b"\r\n"


def member(record_id: str, uri: str | None, date: str, payload: bytes | None, size: int, digest: str, refers_to: str | None = None) -> bytes:
    """One record as a gzip member; a record that refers to another one has no payload of its own."""
    block = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": size})
    block += b"" if refers_to else payload or b""
    head = _fields({
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{ID}{record_id}>", "WARC-Date": date,
        # White space and control characters would end the field.
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri),
        "WARC-Refers-To": refers_to and f"<{ID}{refers_to}>", "WARC-Profile": refers_to and SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packed.compress(b"WARC/1.1\r\n" + head) + packed.compress(block) + packed.compress(END) + packed.flush()


def write(records: DataFrame, folder: str, least_bytes: int = 100, slices: int = 16) -> int:
    """Archive (id, uri, payload) rows in ``folder``, a file per task, and return the number of records.

    NULL payloads are empty. Payloads under ``least_bytes`` are never replaced by
    a reference. Rows that repeat the smallest id of a payload all carry it. The
    copies of a payload are spread over ``slices`` tasks. A task that is run again
    replaces its file as a whole.
    """
    ship_package(records.sparkSession)
    files, root = _opened(folder)
    files.create_dir(root)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    sized = records.select("id", "uri", body.alias("payload")).withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    copied = (sized.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")))
    placed = sized.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")).join(copied, ["digest", "slice"], "left")
    repeats = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = placed.select(F.col("id").cast("string").alias("id"), "uri", "size", "digest",
                         F.when(repeats, F.col("first").cast("string")).alias("refers_to"), F.when(~repeats, F.col("payload")).alias("payload"))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _opened(folder)
        name, count = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}", 0
        draft = f"{base}/.{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for r in batch.astype(object).where(batch.notna(), None).itertuples():
                    out.write(member(r.id or "", r.uri, date, r.payload, r.size, r.digest, r.refers_to))
                    count += 1
        store.move(draft, f"{base}/{name}")
        yield pd.DataFrame({"n": [count]})

    return rows.mapInPandas(archive, "n long").agg(F.sum("n")).first()[0] or 0


class _Member:
    """The inflated bytes of one gzip member; what follows it in the file ends up in ``rest``."""

    def __init__(self, file: BinaryIO, raw: bytes):
        self.file, self.rest, self.ready, self.zip = file, raw, b"", zlib.decompressobj(31)

    def more(self) -> bytes:
        """Further bytes, none at the member's end."""
        out = b""
        while not out and not self.zip.eof:
            self.rest = self.rest or self.file.read(PIECE)
            if not self.rest:
                raise ValueError("the archive ends within a record")
            out, self.rest = self.zip.decompress(self.rest), b""
            if self.zip.eof:
                self.rest = self.zip.unused_data
        return out

    def until(self, mark: bytes) -> bytes:
        """What comes before ``mark``, which is taken too."""
        while mark not in self.ready:
            part = self.more()
            if not part:
                raise ValueError(f"a record lacks {mark!r}")
            self.ready += part
        head, _, self.ready = self.ready.partition(mark)
        return head

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            part = self.ready or self.more()
            if not part:
                raise ValueError("a record is shorter than its header states")
            self.ready = part[size:]
            yield part[:size]
            size -= min(size, len(part))


def _named(head: bytes) -> dict[str, str]:
    """Header fields by lower-cased name, without the first line."""
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _checker(stated: str | None) -> tuple[Callable[[bytes], None], Callable[[], bool], Callable[[], str | None]]:
    """(feed, is the digest as stated, its value) for ``algorithm:value``, in hexadecimal or base 32; without a digest nothing is wrong."""
    kind, _, value = (stated or "").partition(":")
    if not value:
        return lambda part: None, lambda: True, lambda: None
    found = hashlib.new(kind.replace("-", ""))
    forms = lambda: (found.hexdigest(), base64.b32encode(found.digest()).decode().lower())
    return found.update, lambda: value.lower() in forms(), found.hexdigest


def read_records(file: BinaryIO, payloads: bool = True) -> Iterator[tuple]:
    """The records of one archive in order, as tuples of ``SCHEMA``.

    ``intact`` is false where a digest doesn't match. Broken framing is an error.
    """
    raw = file.read(PIECE)
    while raw:
        part = _Member(file, raw)
        head = part.until(END)
        if not head.startswith(b"WARC/"):
            raise ValueError("a record lacks its version line")
        fields = _named(head)
        size, http = int(fields["content-length"]), {}
        block, block_right, _ = _checker(fields.get("warc-block-digest"))
        content, content_right, digest = _checker(fields.get("warc-payload-digest"))
        if size and fields.get("content-type", "").startswith("application/http"):
            lead = part.until(END)
            http = _named(lead)
            block(lead + END)
            size -= len(lead) + len(END)
            if size < 0:
                raise ValueError("a record's HTTP header doesn't end within the record")
        kept = []
        for piece in part.take(size):
            block(piece)
            content(piece)
            if payloads:
                kept.append(piece)
        if b"".join(part.take(len(END))) != END or part.ready or part.more():
            raise ValueError("a record is longer than its header states")
        name = lambda field: fields.get(field, "").strip("<>").removeprefix(ID) or None
        revisit = fields["warc-type"] == "revisit"
        yield (name("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), name("warc-refers-to"),
               int(http.get("content-length", size)) if revisit else size,
               fields.get("warc-payload-digest", "").partition(":")[2] or None if revisit else digest(),
               block_right() and (revisit or content_right()), b"".join(kept) if payloads and not revisit else None)
        raw = part.rest or file.read(PIECE)


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``; a file is read by one task, from start to end."""
    ship_package(spark)

    def per_file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            store, name = _opened(path)
            with store.open_input_stream(name, compression=None) as file:
                rows, held = [], 0
                for row in read_records(file, payloads):
                    rows.append(row)
                    held += 500 + len(row[-1] or b"")
                    if held > 1 << 23:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    listed = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").schema(
        "path string, modificationTime timestamp, length long, content binary").load(folder)
    return listed.select("path").mapInPandas(per_file, SCHEMA)
