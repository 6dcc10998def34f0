"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of tables) and returns what it keeps; all
but the last return the columns they were given. ``run`` writes every stage's
result to the shared folder and reads it back for the next, so a restart of a
failed stage needs only the one before it. Rows without a document id can't be
told apart from others and stay, except where a stage judges the text alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetyard.llm import decontamination, line_dedup, mixing, near_duplicates, quality
from fleetyard.llm.queries import labelled
from fleetyard.session import run_dir

QUALITY_CUT = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(labelled(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality"))
    return quality.score(docs, model, output="_score").where(F.col("_score") >= QUALITY_CUT).drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that five or more documents hold out of all but one of them."""
    index = line_dedup.LineIndex(spark, run_dir(spark, "line-dedup"))
    index.add(docs)
    cut = line_dedup.drop_lines(docs, index.surplus()).drop("_lines", "_dropped")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    surplus = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = decontamination.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics come near their target shares; ``mix_weight`` is new, or replaced."""
    drawn = mixing.drawn(docs, mixing.raked(docs)).where("_drawn")
    return drawn.select(*[c for c in docs.columns if c != "mix_weight"], F.col("_weight").alias("mix_weight"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", draw_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage={i}")
        docs = spark.read.parquet(f"{out}/stage={i}")
    return docs
