"""Text probabilities from context-tree weighting over bytes.

Each byte is eight binary decisions. For every context, the last 0 to ``depth``
bytes, the corpus gives how often each decision went either way; the
Krichevsky-Trofimov estimate turns such counts into probabilities. Context-tree
weighting mixes the estimates of all depths, each weighted by how well it
predicted the corpus against its longer contexts.

All contexts of the corpus count, however rare. They are kept in a table with a
row per context and next byte. Contexts that end in the same three bytes are
weighed together by one task; what they leave for shorter contexts is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from fleetyard.session import run_dir, ship_package

END = 0xFF  # never part of UTF-8, so it can stand for the start and the end of a text
SLICE = 1 << 21


def encoded(text: str | None) -> bytes:
    """Bytes of the text with A-Z lower-cased; NULL is an empty text."""
    return (text or "").encode("utf-8", "replace").lower()


def text_slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``SLICE`` bytes each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t) + 8
        if size >= SLICE:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def coded(texts: list[bytes], depth: int) -> np.ndarray:
    """``depth`` bytes and the byte after them as one number: for each byte of each text, and for each text's end."""
    lead = bytes([END]) * depth
    flat = np.frombuffer(b"".join(lead + t + b"\xff" for t in texts), np.uint8)
    code = np.zeros(len(flat) - depth, np.int64)
    for i in range(depth + 1):
        code = code << 8 | flat[i:len(flat) - depth + i]
    ends = np.cumsum([len(t) + depth + 1 for t in texts])[:-1]
    real = np.ones(len(code), bool)  # positions that predict a lead mark of the next text are none
    for i in range(depth):
        real[ends - depth + i] = False
    return code[real]


def counted(docs: DataFrame, text: str = "text", depth: int = 5) -> DataFrame:
    """(gram, n): how often each byte follows each context in all texts."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [encoded(t) for t in batch["text"]]
            for a, b in text_slices(texts):
                grams, counts = np.unique(coded(texts[a:b], depth), return_counts=True)
                yield pd.DataFrame({"gram": grams, "n": counts})

    ship_package(docs.sparkSession)
    return (docs.select(F.col(text).alias("text")).mapInPandas(per_batch, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after seven steps up; exact to about 1e-11 for x >= 0.5."""
    steps, y = np.prod([x + i for i in range(7)], axis=0), x + 7
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - 1 / (1680 * y ** 7) - np.log(steps)


def _decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions of each gram's last byte: the context with the bits before a decision, and the bit decided."""
    byte = grams[:, None] & 255
    k = np.arange(8)
    return (grams[:, None] >> 8 << 8) | byte >> (8 - k) | 1 << k, byte >> (7 - k) & 1


class _Levels:
    """Weights of a set of decisions in contexts of ``longest`` down to ``shortest`` bytes.

    ``rest`` holds what contexts of one byte less need: (at, all, ones, below),
    where ``below`` is the log probability that the longer contexts gave.
    """

    def __init__(self, at: np.ndarray, total: np.ndarray, ones: np.ndarray, below: np.ndarray | None, longest: int, shortest: int):
        self.levels = []
        for length in range(longest, shortest - 1, -1):
            own = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - _log_gamma(total + 1) - log(pi)
            # How much of the weight stays with this context, and the log probability it gives with all longer ones.
            stay = np.ones(len(at)) if below is None else np.exp(-np.logaddexp(0, below - own))
            mixed = own if below is None else np.logaddexp(own, below) - log(2)
            shorter, up = np.unique(at & (1 << 8 * length) - 1, return_inverse=True)
            self.levels.append((stay, (ones + 0.5) / (total + 1), up))
            at, total, ones, below = shorter, np.bincount(up, total), np.bincount(up, ones), np.bincount(up, mixed)
        self.rest = at, total, ones, below

    def chances(self, chance: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of a 1 for each decision, and the weight left for longer contexts, given both for ``rest``."""
        for stay, here, up in reversed(self.levels):
            chance, left = chance[up] + left[up] * stay * here, left[up] * (1 - stay)
        return chance, left


def log_probabilities(grams: DataFrame, depth: int = 5, bucket_rows: int = 500_000) -> DataFrame:
    """(gram, n, log): log10 of the probability of each gram's last byte after the bytes before it.

    ``grams`` has each (gram, n) once. Those with an ``n`` of 0 teach nothing and
    only ask for their probability. Grams with the same last three context bytes,
    2^24 at most, are worked out together, in buckets of about ``bucket_rows``. The
    sums for shorter contexts have a row per decision after two bytes, and are few
    enough for one machine however large the corpus is.
    """
    near = min(depth, 3)
    buckets = grams.count() // bucket_rows + 1
    suffix = F.shiftright("gram", 8).bitwiseAND((1 << 8 * near) - 1)
    placed = grams.select("gram", "n", F.pmod(F.xxhash64(suffix), F.lit(buckets)).alias("bucket"))

    def levels(part: pd.DataFrame) -> tuple[_Levels, np.ndarray, np.ndarray]:
        at, one = _decisions(part["gram"].to_numpy())
        nodes, where = np.unique(at, return_inverse=True)
        n = np.repeat(part["n"].to_numpy(), 8)
        return _Levels(nodes, np.bincount(where.ravel(), n), np.bincount(where.ravel(), n * one.ravel()), None, depth, near), where.reshape(at.shape), one

    def sums(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("at", "total", "ones", "below"), levels(part)[0].rest)))

    rows = (placed.groupBy("bucket").applyInPandas(sums, "at long, total double, ones double, below double")
            .groupBy("at").agg(*[F.sum(c).alias(c) for c in ("total", "ones", "below")]).toPandas().sort_values("at"))
    short = _Levels(*(rows[c].to_numpy() for c in ("at", "total", "ones", "below")), near - 1, 0)
    sent = grams.sparkSession.sparkContext.broadcast((rows["at"].to_numpy(), *short.chances(np.zeros(1), np.ones(1))))

    def logs(part: pd.DataFrame) -> pd.DataFrame:
        known, chance, left = sent.value
        own, where, one = levels(part)
        place = np.searchsorted(known, own.rest[0])
        ones = own.chances(chance[place], left[place])[0][where]
        return part[["gram", "n"]].assign(log=np.log10(np.where(one == 1, ones, 1 - ones)).sum(axis=1))

    return placed.groupBy("bucket").applyInPandas(logs, "gram long, n long, log double")


def scores(docs: DataFrame, train: DataFrame, id_column: str = "doc_id", text: str = "text", depth: int = 5,
           frequent: int = 1 << 19) -> DataFrame:
    """(id, score): log10 of the probability of each text, its end included, after learning from all of ``train``.

    Up to ``frequent`` of the commonest grams are looked up in memory, all others
    by a join. Without texts to learn from every byte is equally likely. Rows that
    repeat an id are added up.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "context-scores")
    ship_package(spark)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    grams = stored(counted(train, text, depth), "grams")
    logs = stored(log_probabilities(grams, depth), "logs")
    # Counts by their number of binary digits: few rows, enough to see down to which count all grams fit.
    digits = logs.groupBy(F.floor(F.log2("n")).alias("digits")).count().orderBy(F.desc("digits")).toPandas()
    fitting = digits["digits"][digits["count"].cumsum() <= frequent]
    common = logs.where(F.col("n") >= (2 ** int(fitting.min()) if len(fitting) else 1 << 62)).select("gram", "log").toPandas().sort_values("gram")
    sent = spark.sparkContext.broadcast((common["gram"].to_numpy(), common["log"].to_numpy()))

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, values = (np.append(x, -1) for x in sent.value)  # a last entry that no gram equals
        for batch in batches:
            texts = [encoded(t) for t in batch["text"]]
            for a, b in text_slices(texts):
                code = coded(texts[a:b], depth)
                lengths = [len(t) + 1 for t in texts[a:b]]
                place = np.searchsorted(known[:-1], code)
                hit, ids = known[place] == code, batch["id"].to_numpy()[a:b]
                each = np.add.reduceat(np.where(hit, values[place], 0.0), np.cumsum([0, *lengths[:-1]]))
                yield pd.DataFrame({"id": ids, "gram": -1 - np.arange(b - a), "times": 0, "score": each})
                if not hit.all():
                    rare = pd.DataFrame({"id": np.repeat(ids, lengths)[~hit], "gram": code[~hit]})
                    yield rare.groupby(["id", "gram"]).size().rename("times").reset_index().assign(score=0.0)

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    found = stored(texts.mapInPandas(per_batch, "id long, gram long, times long, score double"), "found")
    rare = found.where("times > 0")
    new = rare.select("gram").distinct().join(grams, "gram", "left_anti").withColumn("n", F.lit(0).cast("long"))
    more = log_probabilities(stored(grams.unionByName(new), "all-grams"), depth).select("gram", "log")
    return (found.where("times = 0").select("id", "score").unionByName(rare.join(more, "gram").select("id", (F.col("times") * F.col("log")).alias("score")))
            .groupBy("id").agg(F.sum("score").alias("score")))
