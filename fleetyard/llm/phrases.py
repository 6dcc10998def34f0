"""Collocations: word sequences that occur together far more often than apart.

Texts form a weighted de Bruijn graph. An edge is a sequence of ``longest`` words
and joins two nodes, its first and its last ``longest - 1`` words. Only edges and
single words are counted in the texts. Every other count follows from the edges: a
shorter sequence occurs as often as edges leave it, plus the times that a piece of
text ends with it. A node through which most of the flow takes one and the same edge is but an
inner point of that longer phrase, and is merged into it before anything is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetyard.llm.text import UPPER
from fleetyard.session import run_dir

# What each byte of a text is: part of a word (0), a space between words (1) or the end of a piece (2). Bytes of other characters are in words.
KINDS = bytes(2 if byte in b".,;:!?\n\v\f\r" else byte in b" \t" for byte in range(256))
LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
BYTES_HELD = 1 << 23
BATCH = 10_000


def numbered(texts: pa.Table) -> tuple[pa.DictionaryArray, pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Languages and words of some texts, each of which ends with a line feed; then each word's language and piece, by number."""
    column, langs = texts["text"].combine_chunks(), texts["lang"].combine_chunks().dictionary_encode()
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    text = column.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes()
    kinds = np.frombuffer(text.translate(KINDS), np.uint8)
    turns = np.flatnonzero(np.diff(kinds == 0, prepend=False)).astype(np.int32)
    starts = turns[::2].copy()
    offsets = np.append(0, np.cumsum(turns[1::2] - starts, dtype=np.int32)).astype(np.int32)
    letters = np.frombuffer(text.translate(LOWER), np.uint8)[kinds == 0]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kinds == 2).astype(np.int32), starts).astype(np.int32)
    return langs, words, np.repeat(langs.indices.to_numpy(), np.diff(np.searchsorted(starts, bounds - bounds[0]))), piece


def added_up(texts: pa.Table, longest: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``edges`` for some texts.

    Words are numbered, so only numbers are compared and counted; each different sequence is spelled out once.
    """
    langs, words, lang, piece = numbered(texts)
    none = len(words.dictionary)
    columns = [words.indices.to_numpy()]
    for i in range(1, longest):
        following = np.full(len(piece), none, np.int32)
        following[:-i] = np.where(piece[i:] == piece[:-i], columns[0][i:], none)
        columns.append(following)
    names = ["lang", *(f"w{i}" for i in range(longest))]
    several = pa.table([lang, *columns], names).filter(pa.array(columns[1] != none))
    single = pa.table([lang, columns[0]], names[:2])
    del columns, piece
    sums = [t.group_by(t.column_names, use_threads=False).aggregate([([], "count_all")]) for t in (several, single)]
    del several, single
    lang, *columns, n = (np.concatenate([t[name].to_numpy() if name in t.column_names else np.full(len(t), none, np.int32) for t in sums])
                         for name in (*names, "count_all"))

    # Neighbours with the same beginning make the shuffled rows compress better.
    order = np.argsort(columns[0].astype(np.int64) * (none + 1) + columns[1])
    spelled = pa.concat_arrays([words.dictionary, pa.nulls(1, pa.string())])
    for rows in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
        phrase = pc.binary_join_element_wise(*(spelled.take(pa.array(numbers[rows])) for numbers in columns), " ", null_handling="skip")
        yield pa.record_batch([langs.dictionary.take(pa.array(lang[rows])), phrase, pa.array(n[rows])], ["lang", "phrase", "n"])


def edges(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3) -> DataFrame:
    """(lang, phrase, n): occurrences within a piece of sequences of ``longest`` words, and of single words.

    Every word but a piece's last starts one sequence. Near the piece's end it is
    shorter; these rows are the corrections that shorter sequences need. Each task adds
    up its own rows, so an edge has one or a few rows per task. Rows with the same first
    two words are in one partition, and so is all that adds up to the count of an edge
    or of its beginnings.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in (batch for batch in batches if batch.num_rows):
            step = max(1, batch.num_rows * BYTES_HELD // (8 * batch.nbytes))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                held.append(part)
                size += part.nbytes
                if size >= BYTES_HELD:
                    yield from added_up(pa.Table.from_batches(held), longest)
                    held, size = [], 0
        if held:
            yield from added_up(pa.Table.from_batches(held), longest)

    # No piece crosses a line's end, and batches of lines are much smaller than batches of texts.
    lines = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.explode(F.split(F.col(text), "\n")).alias("line"))
    return (lines.select("lang", F.concat("line", F.lit("\n")).alias("text"))
            .mapInArrow(counted, "lang string, phrase string, n long").repartition("lang", F.substring_index("phrase", " ", 2)))


def likely(edge_counts: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, words, phrase, n): partial sums of every word, and of longer sequences except those that occur less than ``least`` times.

    Rows are sorted by hashes of their first two words, first three and so on, so
    equal beginnings follow each other. A sum is dropped if it is too small and no
    row next to it, nor the end of the batch, could hold more of the same sequence.
    """
    levels = range(2, longest + 1)
    bits = 64 // len(levels)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            lang, key, n = batch["lang"], batch["key"].to_numpy(), batch["n"].to_numpy()
            for words in levels:
                phrase = batch[f"first{words}"]
                other = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(phrase[1:], phrase[:-1]))
                starts = np.append(0, np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1)
                total, hashes = np.add.reduceat(n, starts), key[starts] >> bits * (longest - words)
                apart = np.concatenate([[False], hashes[1:] != hashes[:-1], [False]])
                kept = (total >= least) | ~(apart[1:] & apart[:-1])
                if words == longest:
                    kept |= pc.equal(pc.find_substring(phrase.take(pa.array(starts)), " "), -1).to_numpy(zero_copy_only=False)
                rows = pa.array(starts[kept])
                yield pa.record_batch([lang.take(rows), pa.array(np.full(len(rows), words, np.int32)), phrase.take(rows), pa.array(total[kept])],
                                      ["lang", "words", "phrase", "n"])

    first = [F.substring_index("phrase", " ", words) if words < longest else F.col("phrase") for words in levels]
    key = reduce(lambda key, part: F.shiftleft(key, bits).bitwiseOR(F.hash("lang", part).cast("long").bitwiseAND(F.lit((1 << min(bits, 32)) - 1))),
                 first, F.lit(0).cast("long"))
    return (edge_counts.select("lang", "n", key.alias("key"), *(part.alias(f"first{words}") for words, part in zip(levels, first)))
            .sortWithinPartitions("key").mapInArrow(sums, "lang string, words int, phrase string, n long"))


def counts(edge_counts: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, words, n) of every word, and of longer sequences that occur ``least`` times."""
    flow = likely(edge_counts, longest, least).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    # Beginnings that are shorter than asked for were counted with their own length; single words come with the edges.
    return (flow.where(((size == F.col("words")) & (F.col("n") >= least)) | ((size == 1) & (F.col("words") == longest)))
            .select("lang", "phrase", size.alias("words"), "n"))


def merged(counted: DataFrame, percent: int = 50) -> DataFrame:
    """Phrases of two or more words without those that lie in a longer one at least ``percent`` of the time."""
    longer = counted.where("words > 2").select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    within = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    own = counted.where("words > 1").join(within, ["lang", "phrase"], "left")
    return own.where(F.expr(f"within IS NULL OR 100 * within < {percent} * n")).drop("within")


def affinity(both: str, left: str, right: str) -> Column:
    """floor(1,000,000 * both² / (left * right)), exact for counts under 10^16."""
    whole = "CAST({} AS DECIMAL(16, 0))".format
    return F.expr(f"1000000 * {whole(both)} * {whole(both)} DIV ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` its two parts at the cut
    with the lowest score (the first of equal ones), ``n`` all words of the
    language. Equal scores are ranked by ``a``, then by the phrase's bytes. NULL
    languages count as ``und``; NULL and blank texts have no words.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    counts(edges(docs, text, lang, longest), longest, least).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    cuts = merged(counted, percent).select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    parts = cuts.withColumns({"head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - words)")})
    known = lambda part, name: counted.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    scored = parts.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"]).withColumn("score", affinity("a", "l", "r"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    sizes = counted.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
