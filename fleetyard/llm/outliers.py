"""Quality rules that flag texts unlike the others of their language and source.

Each text gets a vector of transformed statistics. Per group, the minimum
covariance determinant estimate finds centre and covariance of the most
concentrated three quarters of the texts: starting from medians, the closest
three quarters give new moments, and those a new choice, until it settles.
Outliers can't pull such an estimate towards themselves. Texts whose Mahalanobis
distance exceeds a chi-square quantile are rejected. It all runs as SQL
expressions and aggregates; the covariance is factored by Cholesky's formulas on
columns.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import Column, DataFrame, functions as F

from fleetyard.llm.text import WHITE_RUN, let, white_words
from fleetyard.session import run_dir

STATS = ("x0", "x1", "x2", "x3", "x4", "x5")
# Standard deviations are taken to be this large at least, so that a group of nearly equal texts rejects no small change.
LEAST_SPREAD = (0.30, 0.05, 0.10, 0.10, 0.05, 0.10)
POSITION_BITS = 24
SLICES = 32


def repeated_words(words: Column) -> Column:
    """Words inside a run of three that stands twice or more in the text, the first place included.

    Runs are sorted by their hash with the position in the low bits, so equal
    runs become neighbours; neighbours are then compared word by word.
    """
    low = (1 << POSITION_BITS) - 1

    def count(w: Column) -> Column:
        runs = F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(
            x, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(~low).bitwiseOR(i)))

        def starts(codes: Column) -> Column:
            def same(code: Column, other: Column) -> Column:
                a, b = code.bitwiseAND(low).cast("int"), other.bitwiseAND(low).cast("int")
                return (F.shiftright(code, POSITION_BITS) == F.shiftright(other, POSITION_BITS)) & (
                    F.get(w, a) == F.get(w, b)) & (F.get(w, a + 1) == F.get(w, b + 1)) & (F.get(w, a + 2) == F.get(w, b + 2))
            return F.filter(codes, lambda c, i: F.coalesce(same(c, F.get(codes, i + 1)), F.lit(False))
                            | F.coalesce(same(c, F.get(codes, i - 1)), F.lit(False)))

        places = F.transform(let(runs, starts), lambda c: c.bitwiseAND(low))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

    return let(words, count)


def text_counts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
                source: str = "source") -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_marks, n_lines) over whole texts."""
    body = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    picked = docs.select(F.col(id_column).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                         F.col(text).alias("text"))
    return picked.withColumn("w", white_words(F.col("text"))).select(
        "doc_id", "lang", "source", F.size("w").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, WHITE_RUN, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("w")).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace(body, r"[^!-/:-@\[-`{-~]+", "")).cast("long").alias("n_marks"),
        F.size(lines).cast("long").alias("n_lines"))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _transformed(counts: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1))
    values = (F.log1p("n_words"), F.log1p(F.col("word_chars") / n), F.sqrt(F.col("n_marks") / n), F.sqrt(F.col("n_repeat_words") / n),
              F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))), F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))))
    return counts.withColumns(dict(zip(STATS, values)))


def _above(x: float, freedom: int) -> float:
    """Upper tail of the chi-square distribution for an even number of degrees of freedom."""
    term, total = 1.0, 1.0
    for k in range(1, freedom // 2):
        term *= x / 2 / k
        total += term
    return exp(-x / 2) * total


def chi_square_quantile(share: float, freedom: int) -> float:
    """By bisection on the closed form."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        low, high = ((low + high) / 2, high) if 1 - _above((low + high) / 2, freedom) < share else (low, (low + high) / 2)
    return high


def _whitening(covariance: dict[tuple[int, int], Column]) -> Column:
    """The inverse of the covariance's Cholesky factor, row by row below the diagonal, as an array.

    Each entry needs earlier ones, so they are appended to one array in turn.
    """
    d, at = len(STATS), {("c", i, j): k for k, (i, j) in enumerate(covariance)}
    known = F.array(*covariance.values())

    def add(name: tuple[str, int, int], formula) -> None:
        nonlocal known
        places = dict(at)
        known = let(known, lambda s: F.concat(s, F.array(formula(lambda kind, i, j: F.get(s, places[kind, i, j])))))
        at[name] = len(at)

    for i in range(d):
        for j in range(i + 1):
            def factor(v, i=i, j=j):
                rest = v("c", i, j) - sum((v("l", i, k) * v("l", j, k) for k in range(j)), F.lit(0.0))
                return F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2 / 4))) if i == j else rest / v("l", j, j)
            add(("l", i, j), factor)
    for i in range(d):
        for j in range(i + 1):
            def inverse(v, i=i, j=j):
                return (F.lit(1.0) if i == j else -sum((v("l", i, k) * v("w", k, j) for k in range(j, i)), F.lit(0.0))) / v("l", i, i)
            add(("w", i, j), inverse)
    return F.slice(known, at["w", 0, 0] + 1, len(covariance))


def _with_distance(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the centre of the row's cell."""
    total, k = F.lit(0.0), 0
    for i in range(len(STATS)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part, k = part + F.get("whitening", k) * (F.col(STATS[j]) - F.col(f"m{j}")), k + 1
        total = total + F.pow(part, F.lit(2))
    return _beside(vectors, centres).withColumn("distance", total)


def _beside(vectors: DataFrame, per_cell: DataFrame) -> DataFrame:
    """Left join on the cell, with the cell's row repeated per slice so that a large group is spread over many tasks."""
    repeated = per_cell.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return vectors.join(repeated, ["cell", "slice"], "left")


def _centres(moments: DataFrame, inflation: float) -> DataFrame:
    """(cell, m0.., whitening) from means and covariances; the least spread keeps every covariance invertible."""
    d = len(STATS)
    covariance = {(i, j): F.col(f"c{i}{j}") * inflation + (LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i in range(d) for j in range(i + 1)}
    return moments.select("cell", *[f"m{i}" for i in range(d)], _whitening(covariance).alias("whitening"))


def verdicts(docs: DataFrame, share: float = 0.75, tail: float = 0.001, steps: int = 3, least_texts: int = 100, **columns) -> DataFrame:
    """The columns of ``text_counts`` with ``base_failed``, ``distance`` and ``kept``, one row per document.

    Texts that fail the base rule are left out of the estimates and not kept.
    Groups of fewer than ``least_texts`` are judged together with the other small
    groups of their language; where even those are too few, nothing more is
    rejected. NULL languages and sources are groups of their own.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "outliers")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(_transformed(text_counts(docs, **columns)).withColumns(
        {"base_failed": base_failed(), "own": F.to_json(F.array("lang", "source")), "shared": F.to_json(F.array("lang"))}), "counts")
    large = counts.where("NOT base_failed").groupBy("own").count().where(F.col("count") >= least_texts).select("own", F.lit(True).alias("large"))
    placed = counts.join(large, "own", "left").withColumn("cell", F.when(F.col("large"), F.col("own")).otherwise(F.col("shared")))
    placed = placed.drop("own", "shared", "large").withColumn("slice", F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(SLICES)).cast("int"))
    placed = stored(placed, "placed")
    fair = placed.where("NOT base_failed").select("cell", "slice", *STATS)

    # Start: medians, and spreads from the median absolute deviation.
    d = len(STATS)
    medians = fair.groupBy("cell").agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(STATS)], F.count("*").alias("n"))
    medians = medians.where(F.col("n") >= least_texts).drop("n")
    spreads = _beside(fair, medians).where("m0 IS NOT NULL").groupBy("cell").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(d)],
        *[F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5).alias(f"s{i}") for i, x in enumerate(STATS)])
    start = spreads.select("cell", *[f"m{i}" for i in range(d)], *[
        (F.pow(1.4826 * F.col(f"s{i}"), F.lit(2)) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(d) for j in range(i + 1)])
    centres = stored(_centres(start, 1.0), "centres-0")
    # Moments of the closest share are too small by a factor known for the normal distribution.
    cut = chi_square_quantile(share, d)
    inflation = share / (1 - _above(cut, d + 2))
    for step in range(1, steps + 1):
        far = _with_distance(fair, centres)
        limits = far.groupBy("cell").agg(F.percentile_approx("distance", share).alias("limit"))
        near = _beside(far, limits).where("distance <= limit")
        means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(STATS)]
        products = [F.covar_pop(STATS[i], STATS[j]).alias(f"c{i}{j}") for i in range(d) for j in range(i + 1)]
        centres = stored(_centres(near.groupBy("cell").agg(*means, *products), inflation), f"centres-{step}")
    judged = _with_distance(placed, centres)
    inside = F.coalesce(F.col("distance") <= chi_square_quantile(1 - tail, d), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & inside).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
