"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers cut the same bytes. Wherever tokens of both end at the same byte,
a group ends; within a group every token of one is linked with every token of the
other. A link counts for as many documents as hold it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, functions as F

from fleetyard.session import run_dir, ship_package

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_TEXT = 500_000
LARGE_GROUP = 4096
BATCH = 1 << 21


class ByteLevel:
    """A byte-level vocabulary with merges in the order of its ids, from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # Bytes that can't be printed stand for themselves as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(map(shown.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = tokenizers.Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        # The fast one gives up on runs of about a million spaces; both give the same ids.
        return self.fast.encode_ordinary(text) if len(text) < LONG_TEXT else self.slow.encode(text, add_special_tokens=False).ids


class Pieces:
    """A sentence-piece model with bytes to fall back on. It puts a space before the text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece = self.model.id_to_piece
        self.bytes = [bytes([int(piece(i)[3:5], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
                      for i in range(self.model.get_piece_size())]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


@lru_cache(maxsize=4)
def loaded(kind: type, path: str) -> ByteLevel | Pieces:
    """One tokenizer per Python worker, however many batches it sees."""
    return kind(path)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each byte at which both have an end, 0 first."""
    at_a, at_b = dict(zip(ends_a.tolist(), count(1))), dict(zip(ends_b.tolist(), count(1)))
    common = sorted(at_a.keys() & at_b.keys())
    return np.array([0, *map(at_a.__getitem__, common)]), np.array([0, *map(at_b.__getitem__, common)])


def links(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs of one text, as ``a << 32 | b``, and how often each is linked."""
    wide_a, wide_b = np.diff(cut_a), np.diff(cut_b)
    size = wide_a * wide_b
    usual = np.flatnonzero(size <= LARGE_GROUP)
    group = np.repeat(usual, size[usual])
    place = np.arange(len(group)) - np.repeat(np.cumsum(size[usual]) - size[usual], size[usual])
    pairs, times = np.unique(a[cut_a[group] + place // wide_b[group]] << 32 | b[cut_b[group] + place % wide_b[group]], return_counts=True)
    large = np.flatnonzero(size > LARGE_GROUP)
    if not len(large):
        return pairs, times
    all_pairs, all_times = [pairs], [times]
    for g in large:  # distinct ids first, so that a long stretch doesn't become all its links
        ids_a, n_a = np.unique(a[cut_a[g]:cut_a[g + 1]], return_counts=True)
        ids_b, n_b = np.unique(b[cut_b[g]:cut_b[g + 1]], return_counts=True)
        all_pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
        all_times.append((n_a[:, None] * n_b).ravel())
    pairs, where = np.unique(np.concatenate(all_pairs), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate(all_times)).astype(np.int64)


def written(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, names: list[str]) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``; ``names`` holds every id with a comma, then with a bar, then with a semicolon."""
    ids, kinds = np.empty(len(a) + len(b), np.int64), len(names) // 3
    end_a, end_b = a.copy(), b.copy()
    end_a[cut_a[1:] - 1] += kinds
    end_b[cut_b[1:] - 1] += 2 * kinds
    ids[np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = end_a
    ids[np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = end_b
    return "".join(map(names.__getitem__, ids.tolist()))[:-1]


ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def aligned(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups, pairs, times) per row.

    ``byte_level`` and ``pieces`` are tokenizer files that every worker can open.
    Both encode the text with a space before it. NULL and empty texts, and texts
    that the tokens don't give back byte for byte, have no tokens.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        one, two = loaded(ByteLevel, byte_level), loaded(Pieces, pieces)
        size_a, size_b = (np.array([len(x) for x in t.bytes]) for t in (one, two))
        names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(size_a), len(size_b)))]

        def row(id_: int, body: str | None) -> tuple:
            spaced = f" {body or ''}"
            ids_a, ids_b = (one.encode(spaced), two.encode(body)) if body else ([], [])
            whole = spaced.encode()
            if not body or any(b"".join(map(t.bytes.__getitem__, ids)) != whole for t, ids in ((one, ids_a), (two, ids_b))):
                return id_, 0, 0, 0, 0, "", [], []
            a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
            cuts = shared_cuts(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
            pairs, times = links(a, b, *cuts)
            return id_, len(a), len(b), len(cuts[0]) - 1, int(times.sum()), written(a, b, *cuts, names), pairs, times

        columns, rows, held = [x.split()[0] for x in ALIGNED.split(", ")], [], 0
        for batch in batches:
            for id_, body in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"]):
                rows.append(row(id_, body))
                held += len(body or "") + 100
                if held > BATCH:
                    yield pd.DataFrame(rows, columns=columns).astype({"id": "Int64"})
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns).astype({"id": "Int64"})

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(per_batch, ALIGNED)


def pair_counts(rows: DataFrame) -> DataFrame:
    """(pair, n, best): documents that hold each linked pair, and whether no other partner of its first id is in more."""
    counted = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    first = F.shiftright("pair", 32)
    most = counted.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # no more rows than the vocabulary has ids
    return counted.withColumn("a", first).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weighed(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text: str = "text", frequent: int = 65_536) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) per row.

    ``n_best`` counts the links whose pair is the commonest of its first id,
    ``count_sum`` adds up the document counts of all links. The ``frequent`` most
    common pairs are looked up in memory, all others by a join.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "alignment")
    found = aligned(docs, byte_level, pieces, id_column, text)
    hashed = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (found.select(F.monotonically_increasing_id().alias("row"), "*", hashed.alias("groups_sha256")).drop("groups")
     .write.option("compression", "zstd").parquet(f"{folder}/aligned"))
    rows = spark.read.parquet(f"{folder}/aligned")
    pair_counts(rows).write.option("compression", "zstd").parquet(f"{folder}/pairs")
    known = spark.read.parquet(f"{folder}/pairs")
    common = known.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    sent = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, numbers, best = sent.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch[at:at + 1000]
                lengths = part["pairs"].map(len).to_numpy()
                if not lengths.sum():
                    continue
                row = np.repeat(part["row"].to_numpy(), lengths)
                pair, times = np.concatenate(part["pairs"].to_numpy()), np.concatenate(part["times"].to_numpy())
                place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                hit = pairs[place] == pair
                own = pd.DataFrame({"row": row[hit], "n_best": (times * best[place])[hit], "count_sum": (times * numbers[place])[hit]})
                own = own.groupby("row", as_index=False).sum()
                yield own.assign(pair=-1 - own["row"], times=0)  # no pair is negative
                yield pd.DataFrame({"row": row[~hit], "n_best": 0, "count_sum": 0, "pair": pair[~hit], "times": times[~hit]})

    looked_up = rows.select("row", "pairs", "times").mapInPandas(per_batch, "row long, n_best long, count_sum long, pair long, times long")
    total = looked_up.join(known, "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.col("times") * F.coalesce("n", F.lit(0))).alias("count_sum"))
    return rows.drop("pairs", "times").join(total, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])
