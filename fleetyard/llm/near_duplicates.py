"""Near-duplicate groups by MinHash signatures and a multi-index Hamming join.

A text's set holds its distinct five-word shingles. Its signature has one symbol
of b bits per MinHash function; two sets of similarity s agree in each symbol
with probability s. The signature is split into chunks. By the pigeonhole
principle two signatures that differ in fewer than ``chunks * (errors + 1)``
symbols have a chunk with at most ``errors`` differing symbols, so indexing each
chunk once per choice of ``errors`` symbols left out finds every such pair by
equality alone. Pairs found that way are confirmed on the full sets.

Work per bucket stays in proportion to its size: exact copies are collapsed
first, each document is compared with at most two of the smallest members of its
buckets, and only members that still belong to different components are then
compared with each other, components first by their nearest pair, so a group of
many copies never becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from fleetyard.llm.components import connected
from fleetyard.session import run_dir, ship_package

SKETCH = 128
SKETCHED = ("n", "bits0", "bits1")
MAP_LONGS = 16  # comparing longer maps makes a method too big for the JVM to compile
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Scheme:
    """How signatures are made and split.

    With the defaults every pair that differs in fewer than 28 of 84 symbols is
    found; at a similarity of 0.75, 21 differ on average and one pair in about
    40,000 has no chunk within its allowed errors.
    """

    words: int = 5
    percent: int = 75
    chunks: int = 14
    symbols: int = 6
    errors: int = 1
    bits: int = 16

    @property
    def functions(self) -> int:
        return max(SKETCH, self.chunks * self.symbols)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; a shorter text is one shingle, one without words has none."""
    found = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(found) - width + 1 + i]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray, functions: int) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    rng = np.random.default_rng(5)
    flips = rng.integers(0, 1 << 32, functions, np.uint32)
    factors = rng.integers(0, 1 << 31, functions, np.uint32) * np.uint32(2) + np.uint32(1)
    folded, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(functions, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(folded), 1024):
        np.minimum(least, ((folded[at:at + 1024, None] ^ flips) * factors).min(axis=0), out=least)
    return least


def chunk_keys(signatures: np.ndarray, scheme: Scheme) -> np.ndarray:
    """For each signature, a key per chunk and choice of symbols left out."""
    symbols = (signatures & np.uint32((1 << scheme.bits) - 1)).astype(np.uint64)
    keys = []
    for chunk in range(scheme.chunks):
        for kept in combinations(range(scheme.symbols), scheme.symbols - scheme.errors):
            key = np.full(len(symbols), len(keys) + 1, np.uint64)
            for i in kept:
                key = (key ^ symbols[:, chunk * scheme.symbols + i]) * MULTIPLIER
                key ^= key >> np.uint64(31)
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def signed(docs: DataFrame, scheme: Scheme) -> DataFrame:
    """(id, n, print, bits0, bits1, keys) per document.

    ``print`` identifies the set; the bits are one per hash function, for a quick
    estimate of how alike two sets are.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for batch in batches:
            sets = [shingles(t, scheme.words) for t in batch["text"]]
            signatures = np.stack([signature(s, scheme.functions) for s in sets])
            odd = signatures[:, :SKETCH].astype(np.uint64) >> np.uint64(7) & np.uint64(1)
            yield pd.DataFrame({
                "id": batch["id"], "n": [len(s) for s in sets],
                "print": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bits0": (odd[:, :64] * one).sum(axis=1, dtype=np.uint64).view(np.int64),
                "bits1": (odd[:, 64:] * one).sum(axis=1, dtype=np.uint64).view(np.int64),
                "keys": list(chunk_keys(signatures, scheme))})

    return docs.mapInPandas(per_batch, "id long, n long, print binary, bits0 long, bits1 long, keys array<long>")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", scheme: Scheme = Scheme()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row with an id.

    Documents whose sets have ``100 * common >= percent * union`` are linked;
    ``component_id`` is the smallest id reachable and ``kept`` marks that
    document. NULL and blank texts have no shingles and are linked with nothing.
    Rows that repeat an id are one document with the set of any of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    all_signed = stored(signed(texts, scheme), "signed")
    classes = all_signed.where("n > 0").groupBy("print").agg(F.min("id").alias("rep"))
    reps = all_signed.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    keyed = reps.select("id", F.explode("keys").alias("key"))  # many rows: the sketches join those left
    shared = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("pivot")).where("size > 1").drop("size")
    buckets = stored(keyed.join(shared, "key").join(reps.select("id", *SKETCHED), "id"), "buckets")
    sketches = buckets.select("id", "n", "bits0", "bits1").distinct()
    sets = _sets(texts.join(sketches.select("id"), "id", "left_semi").dropDuplicates(["id"]), scheme)
    sets = stored(sets, "sets")

    # The smallest member around is the same for most of a large group; the one met in most buckets is the most alike.
    met = buckets.where("id != pivot").groupBy("id", "pivot").agg(F.count("*").alias("times"))
    chosen = met.groupBy("id").agg(F.array_distinct(F.array(F.min("pivot"), F.max_by("pivot", "times"))).alias("pivots"))
    pivots = sketches.select(F.col("id").alias("a"), *[F.col(c).alias(f"{c}_b") for c in SKETCHED])
    stars = (chosen.select("id", F.explode("pivots").alias("a")).join(sketches, "id").join(pivots, "a")
             .where(_alike(scheme)).select("a", F.col("id").alias("b")))
    first = stored(_confirmed(stars, sets, scheme), "first-links")
    links, roots = first, stored(connected(first, f"{folder}/first"), "first-roots")
    for turn, pick in enumerate((F.min, F.max)):
        more = stored(_confirmed(_closest(buckets, roots, pick, scheme), sets, scheme), f"closest-links-{turn}")
        links = links.union(more)
        roots = stored(connected(links, f"{folder}/closest-{turn}"), f"closest-roots-{turn}")

    links = links.union(stored(_confirmed(_across(buckets, roots, sets, scheme), sets, scheme), "last-links"))
    final = connected(links, f"{folder}/final")
    member = all_signed.select("id", "n", "print").dropDuplicates(["id"]).join(classes, "print", "left")
    component = F.when(F.col("n") > 0, F.coalesce("root", "rep")).otherwise(F.col("id"))
    return (member.join(final.withColumnRenamed("node", "rep"), "rep", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def _alike(scheme: Scheme) -> Column:
    """Bounds that no pair to be linked can break: set sizes, and (but for one pair in 100,000) sketch distance."""
    expected = SKETCH * (1 - scheme.percent / 100) / 2
    most = int(expected + 4.5 * (expected * (1 - expected / SKETCH)) ** 0.5)
    return F.expr(f"100 * least(n, n_b) >= {scheme.percent} * greatest(n, n_b)") & (_distance() <= most)


def _distance() -> Column:
    return F.expr("bit_count(bits0 ^ bits0_b) + bit_count(bits1 ^ bits1_b)")


def _sets(texts: DataFrame, scheme: Scheme) -> DataFrame:
    """(id, members, map) per document; the map has a bit set for each place that a member hashes to."""

    def bitmap(members: np.ndarray) -> np.ndarray:
        places = np.zeros(MAP_LONGS * 64, np.uint8)
        places[members >> np.uint64(20) & np.uint64(MAP_LONGS * 64 - 1)] = 1
        return np.packbits(places).view(np.int64)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, scheme.words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "members": [s.view(np.int64) for s in sets], "map": [bitmap(s) for s in sets]})

    return texts.mapInPandas(per_batch, "id long, members array<long>, map array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, scheme: Scheme) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
            .where(F.expr(f"100 * common >= {scheme.percent} * (size(x) + size(y) - common)")).select("a", "b"))


def _placed(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    return (buckets.select("key", "id", *SKETCHED).join(roots.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("root", F.coalesce("root", "id")))


def _closest(buckets: DataFrame, roots: DataFrame, pick: Callable[[Column], Column], scheme: Scheme) -> DataFrame:
    """For two components that meet in buckets, the pair of a bucket's picked member and another with the nearest sketches.

    One link is enough to join two components, so a large group that the first
    links left in several parts is joined without pairing all of their members.
    """
    placed = _placed(buckets, roots)
    picked = placed.groupBy("key").agg(pick(F.struct("id", "root", *SKETCHED)).alias("p")).select(
        "key", *[F.col(f"p.{c}").alias(f"{c}_b") for c in ("id", "root", *SKETCHED)])
    apart = placed.join(picked, "key").where(F.expr("root != root_b") & _alike(scheme))
    nearest = apart.groupBy("root", "root_b").agg(F.min(F.struct(_distance().alias("distance"), "id", "id_b")).alias("pair"))
    return nearest.select(F.least("pair.id", "pair.id_b").alias("a"), F.greatest("pair.id", "pair.id_b").alias("b")).distinct()


def _across(buckets: DataFrame, roots: DataFrame, sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Pairs of one bucket that still lie in different components and may be similar enough.

    Members outside the bucket's largest component are compared with all others,
    so a bucket of one large component and a few strangers costs their product.
    A pair leaves the join only from the first bucket it shares, and only if the
    maps of both sets allow enough common members: places set in one map alone
    are members that the other set lacks, so no link is lost.
    """
    placed = _placed(buckets, roots)
    parts = placed.groupBy("key", "root").count()
    mixed = (parts.groupBy("key").agg(F.max_by("root", "count").alias("largest"), F.count("*").alias("parts"))
             .where("parts > 1").select("key", "largest"))
    open_rows = placed.join(mixed, "key")
    filled = F.expr(" + ".join(f"bit_count(map[{i}])" for i in range(MAP_LONGS)))
    details = (open_rows.groupBy("id").agg(F.collect_list("key").alias("keys"))
               .join(sets.select("id", "map", (F.size("members") - filled).alias("hidden")), "id"))
    members = open_rows.join(details, "id")
    strangers = members.where("root != largest").select(
        "key", *[F.col(c).alias(f"{c}_b") for c in ("id", "root", *SKETCHED, "keys", "map", "hidden")])
    shared = " + ".join(f"bit_count(map[{i}] & map_b[{i}])" for i in range(MAP_LONGS))
    enough = F.expr(f"{100 + scheme.percent} * ({shared} + least(hidden, hidden_b)) >= {scheme.percent} * (n + n_b)")
    once = F.expr("(root = largest OR id < id_b) AND array_min(array_intersect(keys, keys_b)) = key")
    pairs = members.join(strangers, "key").where(F.expr("root != root_b") & _alike(scheme) & enough & once)
    return pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"))
