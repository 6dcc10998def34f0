"""Quality scores from a factorisation machine.

Each text becomes one sparse vector: hashed words, shares that describe its
structure (symbols, capitals, repeated words and lines) and its length. The
machine adds a linear term per feature and a low-rank term per pair of
features; with factors v the pair terms sum to
``0.5 * sum_f((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2)``, so scoring takes time
linear in the words of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from fleetyard.llm.text import hash_share, white_words

STRUCTURE = ["_length", "_word_length", "_distinct", "_symbols", "_marks", "_capitals", "_lines_repeated"]


@dataclass(frozen=True)
class QualityModel:
    """A fitted machine, or a constant score where the labels had a single class."""

    machine: FMClassificationModel | None
    constant: float
    buckets: int


def _kept(text: Column, pattern: str) -> Column:
    """Number of characters left when every run of ``pattern`` is removed."""
    return F.length(F.regexp_replace(text, pattern, ""))


def featurize(docs: DataFrame, text: str = "text", buckets: int = 1 << 9) -> DataFrame:
    """Add the vector column ``_features``; NULL and empty texts get all-zero statistics."""
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.greatest(F.length(body), F.lit(1))
    lines = F.split(body, "\n")
    n = F.greatest(F.size("_words"), F.lit(1))
    with_words = docs.withColumn("_words", white_words(F.lower(F.col(text))))
    stats = with_words.withColumns({
        "_length": F.log10(1.0 + F.size("_words")) / 4,
        "_word_length": F.length(F.array_join("_words", "")) / n / 10,
        "_distinct": F.size(F.array_distinct("_words")) / n,
        "_symbols": F.least(F.lit(1.0), 10 * _kept(body, r"[^#*$%&|<>{}\\^~]+") / size),
        "_marks": F.least(F.lit(1.0), 10 * _kept(body, r"[^!?]+") / size),
        "_capitals": _kept(body, r"[^A-Z]+") / size,
        "_lines_repeated": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
    })
    counted = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=buckets, binary=True).transform(stats)
    scaled = Normalizer(inputCol="_counts", outputCol="_scaled").transform(counted)
    return (VectorAssembler(inputCols=[*STRUCTURE, "_scaled"], outputCol="_features").transform(scaled)
            .drop("_words", "_counts", "_scaled", *STRUCTURE))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", buckets: int = 1 << 9, factors: int = 4,
        max_rows: int = 8_000, iterations: int = 60) -> QualityModel:
    """Fit on (text, 0/1 label) rows; rows with a NULL label are left out.

    ``max_rows`` bounds the sample that the machine is fitted on; it is picked by
    the hash of the text. Labels of one class only give a constant model, and no
    labels at all the constant 1, so nothing is rejected without evidence.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")).where("label IS NOT NULL")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(None, next(iter(counts), 1.0), buckets)
    sample = featurize(hash_share(rows, "text", max_rows, sum(counts.values())), "text", buckets)
    sample = sample.select("label", "_features").coalesce(8).persist()
    machine = FMClassifier(featuresCol="_features", labelCol="label", factorSize=factors, maxIter=iterations,
                           stepSize=0.1, regParam=1e-5, initStd=0.05, seed=17).fit(sample)
    sample.unpersist()
    return QualityModel(machine, 0.0, buckets)


def score(docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add ``output``: the estimated probability (0 to 1) that the text has label 1."""
    if model.machine is None:
        return docs.withColumn(output, F.lit(float(model.constant)))
    machine = model.machine.copy().setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
    return (machine.transform(featurize(docs, text, model.buckets))
            .withColumn(output, vector_to_array("_probability")[1]).drop("_probability", "_features"))
