"""Mixing of sources, languages and topics to target shares of tokens.

Documents fall into cells of (source, language, topic). Iterative proportional
fitting scales the cells' weights to each target in turn, again and again, until
the weighted tokens meet all of them. Each document is then drawn with a
probability in proportion to its cell's weight, up to 1; what a probability can't
express stays in the weight of the drawn document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetyard.llm.text import white_words
from fleetyard.session import run_dir

# Marks that decide a text's topic; the first that occurs counts.
TOPIC_MARKS = {
    "tabular": (" | ",),
    "legal": ("License", "license", "Copyright", "copyright", "Warranty", "warranty"),
    "contact": ("@", "tel:", "Phone", "phone"),
}
DIMENSIONS = ("source", "lang", "topic")


def topic(text: Column) -> Column:
    """A broad topic by marks in the whole text; all else, also NULL, is prose."""
    found = F.when(F.lit(False), F.lit(""))
    for name, marks in TOPIC_MARKS.items():
        found = found.when(reduce(lambda a, b: a | b, [F.contains(text, F.lit(m)) for m in marks]), F.lit(name))
    return found.otherwise(F.lit("prose"))


def placed(docs: DataFrame, text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Add ``_source``, ``_lang``, ``_topic`` and ``_tokens``; a NULL source or language is one of its own."""
    return docs.withColumns({
        "_source": F.coalesce(F.col(source).cast("string"), F.lit("")), "_lang": F.coalesce(F.col(lang).cast("string"), F.lit("")),
        "_topic": topic(F.col(text)), "_tokens": F.size(white_words(F.col(text))).cast("long")})


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """(value, share): each value's share of tokens raised to ``power``, which lifts small ones; shares sum to 1."""
    sizes = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select("value", (F.col("size") / total).alias("share"))


def raked(docs: DataFrame, targets: dict[str, DataFrame] | None = None, power: float = 0.5, rounds: int = 12,
          tolerance: float = 0.01, **columns) -> DataFrame:
    """(source, lang, topic, tokens, weight) per cell, for documents that ``placed`` can take.

    ``targets`` gives (value, share) tables by dimension; a value that its table
    lacks gets no weight. A dimension without a table is tempered by ``power``.
    A weight of 1 means the average; cells without tokens keep it. Stops when
    all marginals are within ``tolerance``, or after ``rounds``.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    (placed(docs, **columns).groupBy(*[F.col(f"_{d}").alias(d) for d in DIMENSIONS]).agg(F.sum("_tokens").alias("tokens"))
     .write.parquet(f"{folder}/cells"))
    cells = spark.read.parquet(f"{folder}/cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    aimed = cells.withColumn("weight", F.lit(1.0))
    for d in DIMENSIONS:
        target = (targets or {}).get(d)
        target = tempered(cells, d, power) if target is None else target
        aimed = aimed.join(target.select(F.col("value").alias(d), (F.col("share") * total).alias(f"want_{d}")), d, "left")
    for done in range(1, rounds + 1):
        off = F.lit(0.0)
        for d in DIMENSIONS:
            have = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(d))
            want = F.coalesce(f"want_{d}", F.lit(0.0))
            aimed = aimed.withColumn("_scale", F.when(have > 0, want / have).otherwise(1.0))
            off = F.greatest(off, F.when(want > 0, F.abs(F.col(f"_off_{d}"))).otherwise(0.0))
            aimed = aimed.withColumn(f"_off_{d}", F.col("_scale") - 1).withColumn("weight", F.col("weight") * F.col("_scale"))
        aimed.withColumn("off", off).drop("_scale", *[f"_off_{d}" for d in DIMENSIONS]).write.parquet(f"{folder}/round={done}")
        aimed = spark.read.parquet(f"{folder}/round={done}")
        worst = aimed.agg(F.max("off")).first()[0]
        aimed = aimed.drop("off")
        if worst is None or worst <= tolerance:
            break
    return aimed.select(*DIMENSIONS, "tokens", "weight")


def drawn(docs: DataFrame, cells: DataFrame, whole: float = 2.0, id_column: str = "doc_id", text: str = "text",
          **columns) -> DataFrame:
    """Add ``_weight``, ``_probability`` and ``_drawn`` (and the columns of ``placed``) to every document.

    Cells of weight ``whole`` or more are kept whole, others in proportion.
    ``_weight`` is the cell's weight divided by the probability: counted with it,
    the tokens of the drawn documents meet the targets that the cells meet. The
    draw depends on the document's id and text alone, so a rerun draws the same.
    """
    keyed = cells.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], F.col("weight").alias("_cell_weight"))
    joined = placed(docs, text, **columns).join(keyed, [f"_{d}" for d in DIMENSIONS], "left")
    chance = F.least(F.lit(1.0), F.coalesce("_cell_weight", F.lit(0.0)) / whole)
    draw = F.pmod(F.xxhash64(F.col(id_column), F.col(text)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    weight = F.when(F.col("_probability") > 0, F.col("_cell_weight") / F.col("_probability")).otherwise(0.0)
    return (joined.withColumn("_probability", chance).withColumn("_weight", weight)
            .withColumn("_drawn", draw < F.col("_probability")).drop("_cell_weight"))
