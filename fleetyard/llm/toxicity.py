"""Toxicity scores from a weighted lexicon matched in one pass over the text.

Texts are folded first: lower case, look-alike letters of other scripts and
digits written for letters become the plain letter, anything that isn't a
letter or digit becomes one space. An Aho-Corasick automaton then finds all
terms of the lexicon at once. A term ending in a space is a whole word, any
other term is the start of a word. Hits inside an exception phrase ("trash
can") don't count. The weights of the hits are summed, divided by the length
of the text in words and squeezed into 0 to 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from string import punctuation

import ahocorasick
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from fleetyard.llm.text import hash_share
from fleetyard.session import ship_package

# Letters of other scripts that look like a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "х": "x", "у": "y", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x",
} | {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
# Digits written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
WIDE_BREAKS = "\u00a0\u00a1\u00ab\u00bb\u00bf\u2013\u2014\u2018\u2019\u201c\u201d\u201e\u2026\u3000"
SIGN_IN_WORD = re.compile(r"(?<=[^\W_])[@$](?=[^\W_])")

# Harmless phrases that hold a word which is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "pond scum", "sore loser", "pathetic fallacy")

SMOOTHING_WORDS = 10


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, exception phrases, and the weight per word at which the score is one half."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    half: float = 0.01


def fold(text: str | None) -> str:
    """Folded words, each with one space on both sides; NULL folds like an empty text.

    Replacing one character at a time in the whole text runs at memory speed,
    many times faster than a translation table or a pattern.
    """
    text = (text or "").lower()
    if "@" in text or "$" in text:
        text = SIGN_IN_WORD.sub(lambda m: "a" if m[0] == "@" else "s", text)
    if not text.isascii():
        for sign in INVISIBLE:
            text = text.replace(sign, "")
        for sign in WIDE_BREAKS:
            text = text.replace(sign, " ")
        for sign, letter in LOOK_ALIKES.items():
            text = text.replace(sign, letter)
    for sign, letter in DIGITS.items():
        text = text.replace(sign, letter)
    for sign in punctuation + "\n\r\t\x0b\x0c":
        text = text.replace(sign, " ")
    text = f" {text} "
    while "  " in text:
        text = text.replace("  ", " ")
    return text


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.terms.items():
        found.add_word(" " + term, (len(term), weight))
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)) - 1, None))
    if len(found):
        found.make_automaton()
    return found


def weight_per_word(folded: str, terms: ahocorasick.Automaton) -> float:
    """Summed weight of the words hit, over the number of words plus a constant for very short texts."""
    if not len(terms):
        return 0.0
    best: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in terms.iter(folded):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        else:
            best[start] = max(weight, best.get(start, 0.0))
    total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in excused))
    return total / (folded.count(" ") - 1 + SMOOTHING_WORDS) if total else 0.0


def density(text: Column, lexicon: Lexicon) -> Column:
    """Weight of lexicon hits per word of the whole text."""

    @F.pandas_udf("double")
    def per_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = automaton(lexicon)
        for texts in batches:
            yield pd.Series([weight_per_word(fold(t), terms) for t in texts], dtype="float64")

    return per_text(text)


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words (with a space at the end) and word starts, with the number of toxic and other texts holding them."""
    for batch in batches:
        counts = [Counter(), Counter()]
        for text, toxic in zip(batch["text"], batch["label"]):
            words = set(fold(text).split())
            starts = {w[:k] for w in words for k in range(4, min(len(w), 9))}
            counts[toxic].update(starts | {w + " " for w in words if len(w) > 2})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def _likeness(texts: pd.Series) -> pd.Series:
    """The smallest hash of five words in a row: near copies of a text nearly always agree in it."""
    def smallest(text: str | None) -> int:
        words = fold(text).split()
        return min(xxhash.xxh32_intdigest(" ".join(words[i:i + 5])) for i in range(max(1, len(words) - 4)))

    return texts.map(smallest)


def fit(labelled: DataFrame, text: str = "text", label: str = "label", max_rows: int = 12_000,
        max_terms: int = 4_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn terms, weights and the cut from (text, 0/1 label) rows.

    ``max_rows`` bounds the sample of labelled rows, ``max_terms`` the lexicon. A
    term is taken when toxic texts hold it more often than chance explains among
    that many candidates; its weight is the log of how much more often. Without
    toxic and clean examples the lexicon is empty and every score 0.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    # Copies of one toxic text would make all its words look toxic.
    rows = (hash_share(rows, "text", max_rows, rows.count()).withColumn("likeness", F.pandas_udf(_likeness, "long")("text"))
            .dropDuplicates(["label", "likeness"]).persist())
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(size) < 2:
        rows.unpersist()
        return Lexicon({}, exceptions)
    share = size[1] / (size[0] + size[1])
    counts = (rows.mapInPandas(_candidates, "term string, clean long, toxic long").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 2").persist())
    chance = log(max(counts.count(), 2))
    n = F.col("clean") + F.col("toxic")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0.0)
    telling = (counts.where(F.col("toxic") > n * share).withColumn("surprise", surprise).where(F.col("surprise") > chance)
               .orderBy(F.desc("surprise"), "term").limit(max_terms).collect())
    counts.unpersist()
    weights = {r["term"]: log((r["toxic"] + 0.5) / (size[1] + 1)) - log((r["clean"] + 0.5) / (size[0] + 1)) for r in telling}
    held = {r["term"]: r["toxic"] for r in telling}
    # A longer term in just as many texts says the same more exactly; one in fewer texts adds nothing.
    terms = {t: w for t, w in weights.items()
             if not any(held.get(t[:k], 0) > held[t] for k in range(4, len(t)))
             and not any(held.get(x, 0) == held[t] and x != t for x in _longer(t, held))}
    found = Lexicon(terms, exceptions)
    scored = rows.select("label", density(F.col("text"), found).alias("x")).collect()
    rows.unpersist()
    return Lexicon(terms, exceptions, _best_cut([(r["x"], r["label"]) for r in scored]))


def _longer(term: str, held: dict[str, int]) -> list[str]:
    return [x for x in held if len(x) > len(term) and x.startswith(term)]


def _best_cut(scored: list[tuple[float, int]]) -> float:
    """The value between two neighbours that separates the labels with the best F1."""
    scored = sorted(scored, reverse=True)
    toxic, hits, best, cut = sum(y for _, y in scored), 0, -1.0, 0.01
    for i, (x, y) in enumerate(scored):
        hits += y
        below = scored[i + 1][0] if i + 1 < len(scored) else 0.0
        if x > below and (f1 := 2 * hits / (i + 1 + toxic)) > best:
            best, cut = f1, (x + below) / 2
    return cut


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", output: str = "score") -> DataFrame:
    """Add ``output``: 0 for texts without hits (also NULL and empty ones), 0.5 at the fitted cut, towards 1 above."""
    ship_package(docs.sparkSession)
    found = docs.withColumn("_density", density(F.col(text), lexicon))
    return found.withColumn(output, F.col("_density") / (F.col("_density") + lexicon.half)).drop("_density")
