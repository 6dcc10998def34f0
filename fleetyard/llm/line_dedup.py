"""Removal of lines that many documents repeat, kept up to date as documents come and go.

An index under one folder has three parts. *Postings* are the exact record:
one row per long line and document, with +1 when the document came in and -1
when it left. *References* list each line that enough documents hold, with the
number of those documents and the largest id among them. A *cuckoo filter* per
shard summarises the references, so that all other lines are passed over
without a join; what a filter lets through is checked against the references.
Each change of the index writes new files named after its batch and leaves the
older ones as they are, so a batch that was cut off can simply be run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetyard.llm.cuckoo import CuckooFilter
from fleetyard.llm.text import WHITE, lower_ascii
from fleetyard.session import ship_package

POSTING = "doc_id long, line_no int, key long, check long, sign int, batch int"
REFERENCE = "shard int, key long, check long, n_docs long, last_doc long"


def line_key(line: Column) -> Column:
    """Lines are equal when they agree but for A-Z case and ASCII white space at both ends."""
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


class LineIndex:
    """Index of the lines of at least ``min_chars`` characters that ``min_docs`` or more documents hold."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 5, min_chars: int = 40, shards: int = 32,
                 filter_bytes: int = 64 << 20):
        """``filter_bytes`` bounds the filters sent to executors at once; more shards are screened in turns."""
        ship_package(spark)
        self.spark, self.folder, self.batch = spark, folder, 0
        self.min_docs, self.min_chars, self.shards, self.filter_bytes = min_docs, min_chars, shards, filter_bytes

    def _store(self, frame: DataFrame, part: str) -> None:
        frame.write.mode("overwrite").parquet(f"{self.folder}/{part}/batch={self.batch}")

    def _postings(self) -> DataFrame:
        return self.spark.read.schema(POSTING).option("basePath", f"{self.folder}/postings").parquet(
            *[f"{self.folder}/postings/batch={b}" for b in range(1, self.batch + 1)])

    def references(self) -> DataFrame:
        """(shard, key, check, n_docs, last_doc) of every line held by enough documents."""
        return self.spark.read.schema(REFERENCE).parquet(f"{self.folder}/references/batch={self.batch}").where(
            F.col("n_docs") >= self.min_docs)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> None:
        """Take in documents. Rows without an id are left out; rows that repeat an id are one document."""
        lines = docs.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("line_no", "line"))
        keys = lines.select("doc_id", "line_no", line_key(F.col("line")).alias("line")).where(F.length("line") >= self.min_chars)
        self._change(keys.select("doc_id", "line_no", F.xxhash64("line").alias("key"),
                                 F.xxhash64("line", F.lit(1)).alias("check"), F.lit(1).alias("sign")))

    def remove(self, ids: DataFrame, id_column: str = "doc_id") -> None:
        """Undo the documents with these ids; lines that fall below the limit are released again."""
        gone = ids.select(F.col(id_column).cast("long").alias("doc_id")).distinct()
        held = (self._postings().join(gone, "doc_id", "left_semi").groupBy("doc_id", "line_no", "key", "check")
                .agg(F.sum("sign").alias("sign")).where("sign > 0"))
        self._change(held.withColumn("sign", -F.col("sign").cast("int")))

    def _change(self, postings: DataFrame) -> None:
        earlier = self.batch
        self.batch += 1
        self._store(postings, "postings")
        now, before = F.sum("sign"), F.sum(F.when(F.col("batch") <= earlier, F.col("sign")).otherwise(0))
        held = self._postings().groupBy("key", "check", "doc_id").agg(now.alias("now"), before.alias("before"))
        counts = held.groupBy("key", "check").agg(
            F.count_if(F.col("now") > 0).alias("n_docs"), F.count_if(F.col("before") > 0).alias("n_before"),
            F.max(F.when(F.col("now") > 0, F.col("doc_id"))).alias("last_doc"))
        listed = counts.where(F.greatest("n_docs", "n_before") >= self.min_docs)
        self._store(listed.withColumn("shard", F.pmod("check", F.lit(self.shards)).cast("int")), "references")
        self._update_filters(earlier)

    def _update_filters(self, earlier: int) -> None:
        least = self.min_docs

        def per_shard(_, lines: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            if not len(lines):
                return old[["shard", "filter"]]
            is_in, was_in = lines["n_docs"] >= least, lines["n_before"] >= least
            found = CuckooFilter.from_bytes(old["filter"][0]) if len(old) else CuckooFilter.sized(int(is_in.sum()))
            for key in lines["key"][was_in & ~is_in]:
                found.remove(int(key))
            if not all(found.add(int(key)) for key in lines["key"][is_in & ~(was_in & (len(old) > 0))]):
                size = int(is_in.sum())
                while True:  # full: build it anew from the exact references
                    found, size = CuckooFilter.sized(size), size * 2
                    if all(found.add(int(key)) for key in lines["key"][is_in]):
                        break
            return pd.DataFrame({"shard": [lines["shard"][0]], "filter": [found.to_bytes()]})

        lines = self.spark.read.parquet(f"{self.folder}/references/batch={self.batch}")
        old = self._filters(earlier) if earlier else self.spark.createDataFrame([], "shard int, filter binary")
        self._store(lines.groupBy("shard").cogroup(old.groupBy("shard")).applyInPandas(per_shard, "shard int, filter binary"),
                    "filters")

    def _filters(self, batch: int) -> DataFrame:
        return self.spark.read.schema("shard int, filter binary").parquet(f"{self.folder}/filters/batch={batch}")

    def _screened(self, lines: DataFrame) -> DataFrame:
        """The lines that the filters may hold: one pass for each set of shards within ``filter_bytes``."""
        turns: list[list[int]] = [[]]
        room = self.filter_bytes
        for shard, size in sorted(self._filters(self.batch).select("shard", F.length("filter")).collect()):
            if size > room and turns[-1]:
                turns.append([])
                room = self.filter_bytes
            turns[-1].append(shard)
            room -= size
        found = [self._screen(lines, turn) for turn in turns if turn]
        out = found[0] if found else lines.where("false")
        for more in found[1:]:
            out = out.union(more)
        return out

    def _screen(self, lines: DataFrame, shards: list[int]) -> DataFrame:
        sent = self.spark.sparkContext.broadcast(
            {r["shard"]: bytes(r["filter"]) for r in self._filters(self.batch).where(F.col("shard").isin(shards)).collect()})
        n = self.shards

        def listed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            filters = {s: CuckooFilter.from_bytes(b) for s, b in sent.value.items()}
            for keys, checks in batches:
                hit, keys, shard = np.zeros(len(keys), bool), keys.to_numpy(), checks.to_numpy() % n
                for s, found in filters.items():
                    at = np.flatnonzero(shard == s)
                    hit[at] = found.contains(keys[at])
                yield pd.Series(hit)

        return lines.where(F.pandas_udf(listed, "boolean")("key", "check"))

    def surplus(self) -> DataFrame:
        """(doc_id, line_no) of the repeated lines to drop: all but those in the largest id holding the line."""
        held = self._postings().groupBy("doc_id", "line_no", "key", "check").agg(F.sum("sign").alias("sign")).where(
            "sign > 0") if self.batch > 1 else self._postings()
        return (self._screened(held.select("doc_id", "line_no", "key", "check"))
                .join(self.references(), ["key", "check"]).where("doc_id != last_doc").select("doc_id", "line_no").distinct())


def drop_lines(docs: DataFrame, surplus: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their surplus lines, and the counts ``_lines`` (before) and ``_dropped``.

    NULL and empty texts are one empty line. Texts that lose nothing stay as they are.
    """
    per_doc = surplus.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_gone"))
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), F.col("_gone"))
    cut = F.array_join(F.transform(kept, lambda i: F.get("_split", i)), "\n")
    joined = docs.join(per_doc, F.col(id_column) == F.col("_doc"), "left").drop("_doc")
    return (joined.withColumn("_split", F.when(F.col("_gone").isNotNull(), lines))
            .withColumn("_lines", F.when(F.col("_gone").isNull(), F.size(lines)).otherwise(F.size("_split")))
            .withColumn("_dropped", F.coalesce(F.size("_gone"), F.lit(0)))
            .withColumn(text, F.when(F.col("_gone").isNotNull(), cut).otherwise(F.col(text))).drop("_split", "_gone"))
