"""Benchmark passages in documents, found by a prefix-filtered join on word shingles.

An item is cut into windows of ten words (a shorter item is one window). A
window stands in a document exactly when all its three-word shingles follow one
another there. So it is enough to look for the window's rarest shingle, its
necessary prefix when shingles are ordered by how often documents hold them.
Where that shingle occurs, its offset in the window gives the only possible
start; starts outside the document are ruled out by position and length, and the
others are confirmed on all remaining shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetyard.llm import bloom
from fleetyard.llm.text import let, plain_words
from fleetyard.session import run_dir


def _grams(words: Column, width: int) -> Column:
    """64-bit hash of each run of ``width`` words, by position."""
    def at(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - width + 1, F.lit(0))), lambda first, i: F.xxhash64(
            F.lit(width), first, *[F.get(w, i + k) for k in range(1, width)]))
    return let(words, at)


def windows(items: DataFrame, item_id: str, text: str, words: int, shingle: int) -> DataFrame:
    """(window, item_id, length, width, grams): the windows of all items with their shingles."""
    split = items.select(F.col(item_id).alias("item_id"), plain_words(F.col(text)).alias("w")).where("size(w) > 0")
    cut = split.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("w") - words + 1, F.lit(1))), lambda i: F.slice("w", i, words))).alias("w"))
    length = F.size("w")
    grams = F.when(length >= shingle, _grams(F.col("w"), shingle))
    for short in range(1, shingle):
        grams = grams.when(length == short, _grams(F.col("w"), short))
    return cut.select(F.xxhash64("w").alias("window"), "item_id", length.alias("length"),
                      F.least(length, F.lit(shingle)).alias("width"), grams.alias("grams"))


def occurrences(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id",
                item_text: str = "text", words: int = 10, shingle: int = 3) -> tuple[DataFrame, DataFrame]:
    """Where windows stand: (doc_id, start, length, window), and which items they belong to: (window, item_id)."""
    spark = docs.sparkSession
    folder = run_dir(spark, "decontamination")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cut = stored(windows(items, item_id, item_text, words, shingle), "windows")
    owners = cut.select("window", "item_id").distinct()
    each = cut.select("window", "length", "width", "grams").dropDuplicates(["window"])
    wanted = each.select(F.explode("grams").alias("gram")).distinct()
    widths = [r["width"] for r in each.select("width").distinct().collect()]  # at most ``shingle`` numbers
    filter_, blocks = bloom.build(wanted, "gram")
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), plain_words(F.col(text)).alias("w"))
    found = None
    for width in widths or [shingle]:
        grams = texts.select("doc_id", F.posexplode(_grams(F.col("w"), width)).alias("at", "gram"))
        found = grams if found is None else found.union(grams)
    held = stored(found.where(bloom.may_hold(filter_, blocks, F.col("gram"))).join(wanted, "gram").distinct(), "held")

    often = held.groupBy("gram").agg(F.count("*").alias("n"))
    order = Window.partitionBy("window").orderBy("n", "offset")
    rarest = (each.select("window", "length", "width", "grams", F.posexplode("grams").alias("offset", "gram"))
              .join(often, "gram").withColumn("rank", F.row_number().over(order)).where("rank = 1").drop("rank", "n"))
    starts = held.join(rarest, "gram").select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "window", "length",
                                              "grams").where("start >= 0")
    needed = starts.select("doc_id", "start", "window", "length", F.size("grams").alias("needed"),
                           F.posexplode("grams").alias("k", "gram"))
    exact = (needed.withColumn("at", F.col("start") + F.col("k")).join(held, ["doc_id", "at", "gram"])
             .groupBy("doc_id", "start", "window", "length", "needed").agg(F.count("*").alias("n")).where("n = needed"))
    return stored(exact.select("doc_id", "start", "length", "window"), "occurrences"), owners


def covered_words(places: DataFrame) -> DataFrame:
    """(doc_id, n_hit): words inside at least one of the (doc_id, start, length) places."""
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    widest = places.groupBy("doc_id", "start").agg(F.max("length").alias("length"))
    new = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
    return widest.withColumn("new", new).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", **kwargs) -> DataFrame:
    """(doc_id, n_hit, items) of each document that holds a benchmark window.

    ``items`` is the array of item ids, as text and sorted. Documents without an
    id or without words have no hits; neither do items without words. Rows that
    repeat an id count as one document that holds the windows of all of them.
    """
    places, owners = occurrences(docs, items, id_column, text, **kwargs)
    named = places.select("doc_id", "window").distinct().join(owners, "window").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return covered_words(places).join(named, "doc_id")
