"""Jobs over a folder of corpus tables: each reads whole tables and applies one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetyard.llm import (alignment, decontamination, language_scores, licenses, line_dedup, mixing, near_duplicates, outliers, phrases,
                           quality, toxicity, urls, warc)
from fleetyard.llm.text import plain_words, remainder
from fleetyard.session import run_dir

# Host, path and verdict of the standing URL rules.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
# Words in a host's name that mark sites whose pages are listed as blocked.
BLOCKED_HOST_WORDS = r"adult|\bads?-|-ads\b|bets|casino|pills|spam"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int = 5, held: int = 0) -> Column:
    """Documents that models never learn from; those without an id are among them."""
    return F.coalesce(remainder(F.col("doc_id"), parts) == held, F.lit(True))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(text, label) of the labelled documents to learn from."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    return docs.select("doc_id", "text").where(~held_out()).join(known, "doc_id").select("text", "label")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from the labels."""
    docs = _table(spark, folder, "documents")
    lexicon = toxicity.fit(labelled(docs, _table(spark, folder, "labels"), "toxic"))
    scored = toxicity.score(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by a factorisation machine fitted on the labels."""
    docs = _table(spark, folder, "documents")
    model = quality.fit(labelled(docs, _table(spark, folder, "labels"), "quality"))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of each document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when lines that five or more documents hold stay in one of them only."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark, run_dir(spark, "line-dedup"))
    index.add(docs)
    cut = line_dedup.drop_lines(docs, index.surplus())
    return cut.select("doc_id", F.col("_lines").cast("long").alias("n_lines"), F.col("_dropped").cast("long").alias("n_dropped"),
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether they are in line with its language and source."""
    return outliers.verdicts(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, probability and draw of each document when sources, languages and topics are levelled."""
    docs = _table(spark, folder, "documents")
    drawn = mixing.drawn(docs, mixing.raked(docs))
    return drawn.select("doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"),
                        F.col("_weight").alias("weight"), F.col("_probability").alias("probability"), F.col("_drawn").alias("drawn"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License statements found in each document."""
    return licenses.scan(_table(spark, folder, "documents")).drop("detections")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document under models of six sevenths of the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = language_scores.scores(docs, docs.where(~held_out(7, 2)))
    return found.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on each page's address: standing rules first, then the list of pages on unwanted sites."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    blocked = pages.where(urls.host(F.col("url")).rlike(BLOCKED_HOST_WORDS)).select("url")
    return urls.verdicts(pages, rules, blocked).drop("listed")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, _table(spark, folder, "benchmark"))
    counted = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages hold when they are read back: pages with the same content refer to one of them."""
    pages, archives = _table(spark, folder, "pages"), run_dir(spark, "archives")
    warc.write(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload")), archives)
    id_type = pages.schema["page_id"].dataType
    return warc.read(spark, archives, payloads=False).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "intact")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary line up in each document.

    The environment variable TOKENIZER_DIR names the folder of both files, on every machine.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.weighed(_table(spark, folder, "documents"), *files)
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, folder, "documents"))
