"""Probabilities of texts under models of the corpus: a word-count baseline and context-tree weighting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from fleetyard.llm import context_tree
from fleetyard.session import run_dir, ship_package

# Stands for the end of a text among its tokens; no word is empty.
END_TOKEN = b""


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """(token, n): how often each lower-cased word occurs in all texts, and the end of a text."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                texts = batch["text"][at:at + 1000]
                counts = Counter({END_TOKEN: len(texts)})
                for t in texts:
                    counts.update(context_tree.encoded(t).split())
                yield pd.DataFrame({"token": list(counts), "n": list(counts.values())})

    ship_package(docs.sparkSession)
    return (docs.select(F.col(text).alias("text")).mapInPandas(per_batch, "token binary, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def scores(docs: DataFrame, train: DataFrame, id_column: str = "doc_id", text: str = "text", frequent: int = 65_536,
           **tree_options) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` with an id.

    ``train`` holds the texts to learn from. Both scores are log10 probabilities
    of the whole text and its end: ``base_score`` adds up smoothed word counts,
    ``score`` comes from context-tree weighting. The ``frequent`` most common words are
    looked up in memory; all others are joined with the full vocabulary. Rows that
    repeat an id are added up.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language-scores")
    vocabulary(train, text).write.parquet(f"{folder}/vocabulary")
    words = spark.read.parquet(f"{folder}/vocabulary")
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    common = words.orderBy(F.desc("n"), "token").limit(frequent).toPandas()
    sent = spark.sparkContext.broadcast({bytes(t): log10(n + 1) for t, n in zip(common["token"], common["n"])})

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = sent.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                texts = [context_tree.encoded(t) for t in part["text"]]
                rows, rare, owners = [], [], []
                for id_, t in zip(part["id"], texts):
                    found = t.split()
                    found.append(END_TOKEN)
                    logs = list(map(known.get, found))
                    others = logs.count(None)
                    if others:
                        rare += [w for w, x in zip(found, logs) if x is None]
                        owners += [id_] * others
                    rows.append((len(found), len(found) - others, sum(filter(None, logs))))
                # A document's own row carries a token with a space, which no vocabulary has.
                own = pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs"]).assign(
                    id=part["id"].to_numpy(), token=[b" %d" % i for i in part["id"]])
                yield own[["id", "token", "n_tokens", "n_known", "logs"]]
                if rare:
                    yield pd.DataFrame({"id": owners, "token": rare, "n_tokens": 0, "n_known": 0, "logs": 0.0})

    looked_up = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
                 .mapInPandas(per_batch, "id long, token binary, n_tokens long, n_known long, logs double")
                 .join(words, "token", "left")
                 .unionByName(context_tree.scores(docs, train, id_column, text, **tree_options), allowMissingColumns=True))
    base = F.sum(F.col("logs") + F.log10(F.coalesce("n", F.lit(0)) + 1)) - F.sum("n_tokens") * log10(total + distinct + 1)
    return looked_up.groupBy(F.col("id").alias("doc_id")).agg(
        F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.count("n")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), F.sum("score").alias("score"))
