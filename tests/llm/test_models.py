"""Held-out accuracy of the learned scores, laws of the context tree and the cuckoo filter, and the whole pipeline."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from fleetyard.llm import context_tree, queries
from fleetyard.llm.cuckoo import CuckooFilter


def accuracy(spark, folder, scored, label):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held = scored.where("held_out").join(labels, "doc_id")
    return held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_toxicity_on_held_out_labels(spark, sf001):
    assert accuracy(spark, sf001, queries.toxicity_scores(spark, sf001), "toxic") > 0.95


def test_quality_on_held_out_labels(spark, sf001):
    assert accuracy(spark, sf001, queries.quality_scores(spark, sf001), "quality") > 0.9


def weighted_by_definition(text, depth):
    """Probability of one more byte under context-tree weighting, from the definition: P(text + byte) / P(text)."""
    def log_kt(bits):
        total, seen = 0.0, [0, 0]
        for b in bits:
            total += np.log((seen[b] + 0.5) / (sum(seen) + 1))
            seen[b] += 1
        return total

    def log_weighted(steps, length):  # steps: (history, bit)
        own = log_kt([b for _, b in steps])
        if length == depth or not steps:
            return own
        groups = {}
        for h, b in steps:
            groups.setdefault(h[-length - 1], []).append((h, b))
        return np.logaddexp(own, sum(log_weighted(g, length + 1) for g in groups.values())) - np.log(2)

    def log_all(data):
        places = {}
        for i in range(depth, len(data)):
            for k in range(8):
                places.setdefault((k, data[i] >> (8 - k)), []).append((data[i - depth:i], data[i] >> (7 - k) & 1))
        return sum(log_weighted(steps, 0) for steps in places.values())

    return lambda more: log_all(text + more) - log_all(text)


def test_context_tree_equals_its_definition(spark):
    text, depth = "abracadabra abracadabra", 2
    seen = context_tree.counted(spark.createDataFrame([(text,)], "text string"), depth=depth)
    # The definition can only append after the text's end, so all bytes are asked for in that context.
    after_end = int.from_bytes(b"a\xff\0", "big")
    asked = spark.range(after_end, after_end + 256).selectExpr("id AS gram", "0L AS n")
    found = context_tree.log_probabilities(seen.unionByName(asked), depth)
    logs = {r["gram"] - after_end: r["log"] for r in found.where(F.col("gram").between(after_end, after_end + 255)).collect()}
    assert abs(sum(10.0 ** x for x in logs.values()) - 1) < 1e-9
    by_definition = weighted_by_definition(b"\xff" * depth + text.encode() + b"\xff", depth)
    for byte in b"ab\xff\0":
        assert abs(logs[byte] * np.log(10) - by_definition(bytes([byte]))) < 1e-6


def test_rare_contexts_count_however_many_there_are(spark):
    letters = np.random.default_rng(2).integers(97, 123, (40, 1000), np.uint8)  # nearly 40,000 contexts of five letters
    docs = spark.createDataFrame([(i, bytes(x).decode()) for i, x in enumerate(letters)], "doc_id long, text string")
    per_letter = context_tree.scores(docs, docs.union(docs).union(docs)).agg(F.avg("score")).first()[0] / 1000
    assert per_letter > -1  # letters drawn evenly, without their context, have -1.41


def test_grams_outside_the_memory_table_score_the_same(spark):
    texts = ["the cat sat on the mat", "the dog sat", None, "", "unseen words here", "Ünïcode " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    train = docs.where("doc_id < 2")
    by_join, by_memory = ({r["id"]: r["score"] for r in context_tree.scores(docs, train, frequent=n).collect()} for n in (0, 1 << 20))
    assert by_join.keys() == by_memory.keys() == set(range(len(texts)))
    assert all(abs(by_join[i] - by_memory[i]) < 1e-9 for i in by_join)


def test_cuckoo_filter_adds_finds_and_removes():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 3000)
    found = CuckooFilter.sized(len(keys))
    assert all(found.add(int(k)) for k in keys)
    again = CuckooFilter.from_bytes(found.to_bytes())
    assert again.contains(keys).all()
    assert again.contains(keys + 1).mean() < 0.01
    for k in keys[:1500]:
        again.remove(int(k))
    assert again.contains(keys[1500:]).all() and again.contains(keys[:1500]).mean() < 0.01


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).withColumn("score", F.lit("kept as it is"))
        docs = docs.limit(0) if folder == odd else docs
        for (_, stage), last in zip(corpus_pipeline.STAGES, itertools.chain([False] * 4, [True])):
            out = stage(spark, docs, folder)
            assert last or out.columns == docs.columns
            assert set(docs.columns) <= set(out.columns)
            out.count()


def test_pipeline_on_odd_tables(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert 0 < out.count() < spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
