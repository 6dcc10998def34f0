"""License statements in texts, by ordered signature rules.

The rules are patterns over a text's lower-cased words, made from a table of
licenses and a table of statement forms. A rule is tried only on texts that hold
its keyword. Where detections overlap, the one that contains the other stays; of
two over the same words the one of higher priority. All of it is SQL expressions
over the text's own row, so no text is ever shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fleetyard.llm.text import NON_WORD_RUN, let, lower_ascii

# Phrases whose words decide a base label wherever they stand together.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: keyword, then the name as a pattern over words. Versions come before the bare names.
LICENSES = {
    "apache-2.0": ("apache", "apache (?:software )?license (?:version )?2(?: 0)?"),
    "apache-1.1": ("apache", "apache (?:software )?license (?:version )?1 1"),
    "apache": ("apache", "apache(?: software)?"),
    "agpl-3.0": ("affero", "(?:gnu )?affero general public license (?:version |v ?)?3(?: 0)?"),
    "agpl": ("affero", "(?:gnu )?affero general public license"),
    "lgpl-2.1": ("lesser", "(?:gnu )?lesser general public license (?:version |v ?)?2 1"),
    "lgpl-3.0": ("lesser", "(?:gnu )?lesser general public license (?:version |v ?)?3(?: 0)?"),
    "lgpl": ("lesser", "(?:gnu )?lesser general public license"),
    "gpl-2.0": ("general", "(?:gnu )?general public license (?:version |v ?)?2(?: 0)?"),
    "gpl-3.0": ("general", "(?:gnu )?general public license (?:version |v ?)?3(?: 0)?"),
    "gpl": ("general", "(?:gnu )?general public license"),
    "bsd-2-clause": ("bsd", "(?:2 clause|simplified) bsd"),
    "bsd-3-clause": ("bsd", "(?:3 clause|new|modified|revised) bsd"),
    "bsd": ("bsd", "bsd"),
    "mit": ("mit", "mit"),
    "isc": ("isc", "isc"),
    "mpl-2.0": ("mozilla", "mozilla public license (?:version |v ?)?2(?: 0)?"),
    "mpl-1.1": ("mozilla", "mozilla public license (?:version |v ?)?1 1"),
    "mpl": ("mozilla", "mozilla public license"),
    "epl-2.0": ("eclipse", "eclipse public license (?:version |v ?)?2(?: 0)?"),
    "epl-1.0": ("eclipse", "eclipse public license (?:version |v ?)?1(?: 0)?"),
    "epl": ("eclipse", "eclipse public license"),
    "eupl": ("european", "european union public licence"),
    "artistic": ("artistic", "artistic license(?: 2(?: 0)?)?"),
    "boost": ("boost", "boost software license"),
    "zlib": ("zlib", "zlib(?: libpng)?"),
    "unlicense": ("unlicense", "(?:the )?unlicense"),
    "postgresql": ("postgresql", "postgresql"),
    "python": ("python", "python software foundation"),
    "ofl": ("font", "(?:sil )?open font license"),
    "cc0": ("cc0", "(?:creative commons )?cc0(?: 1 0)?"),
    "cc-by": ("attribution", "creative commons attribution(?: \\d 0)?"),
    "cc-by-sa": ("sharealike", "creative commons attribution sharealike(?: \\d 0)?"),
    "cc-by-nc": ("noncommercial", "creative commons attribution noncommercial(?: \\d 0)?"),
    "cc-by-nc-sa": ("noncommercial", "creative commons attribution noncommercial sharealike(?: \\d 0)?"),
    "cc-by-nc-nd": ("noncommercial", "creative commons attribution noncommercial noderivatives(?: \\d 0)?"),
    "cc-by-nd": ("noderivatives", "creative commons attribution noderivatives(?: \\d 0)?"),
    "odbl": ("database", "open (?:data commons open )?database license"),
    "proprietary": ("reserved", "all rights reserved"),
    "public-domain": ("domain", "public domain"),
}

# The same for short names and SPDX identifiers. Any of the keywords, parted by |, will do.
SHORT_NAMES = {
    "apache-2.0": ("apache", "apache (?:version |v ?)?2(?: 0)?"),
    "apache-1.1": ("apache", "apache (?:version |v ?)?1 1"),
    "agpl-3.0": ("agpl|agplv3|agpl3", "(?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    "agpl": ("agpl", "(?:gnu )?agpl"),
    "lgpl-2.1": ("lgpl|lgplv2|lgpl2", "(?:gnu )?lgpl ?(?:version |v ?)?2 1(?: only| or later)?"),
    "lgpl-3.0": ("lgpl|lgplv3|lgpl3", "(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    "lgpl": ("lgpl", "(?:gnu )?lgpl"),
    "gpl-2.0": ("gpl|gplv2|gpl2", "(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?"),
    "gpl-3.0": ("gpl|gplv3|gpl3", "(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    "gpl": ("gpl", "(?:gnu )?gpl"),
    "bsd-2-clause": ("bsd", "bsd 2 clause"),
    "bsd-3-clause": ("bsd", "bsd 3 clause"),
    "mpl-2.0": ("mpl|mplv2", "mpl ?(?:version |v ?)?2 0"),
    "mpl-1.1": ("mpl|mplv1", "mpl ?(?:version |v ?)?1 1"),
    "mpl": ("mpl", "mpl"),
    "epl-2.0": ("epl|eplv2", "epl ?(?:version |v ?)?2 0"),
    "epl-1.0": ("epl|eplv1", "epl ?(?:version |v ?)?1 0"),
    "epl": ("epl", "epl"),
    "eupl": ("eupl", "eupl(?: 1 \\d)?"),
    "boost": ("bsl", "bsl 1 0"),
    "ofl": ("ofl", "ofl(?: 1 \\d)?"),
    "odbl": ("odbl", "odbl(?: 1 0)?"),
    "cc-by-nc-sa": ("cc", "cc by nc sa(?: \\d \\d)?"),
    "cc-by-nc-nd": ("cc", "cc by nc nd(?: \\d \\d)?"),
    "cc-by-sa": ("cc", "cc by sa(?: \\d \\d)?"),
    "cc-by-nc": ("cc", "cc by nc(?: \\d \\d)?"),
    "cc-by-nd": ("cc", "cc by nd(?: \\d \\d)?"),
    "cc-by": ("cc", "cc by(?: \\d \\d)?"),
}

# What a statement looks like around a license's name, with its strength from 0 to 1; the first has the highest priority.
FORMS = {
    "(?:licensed|released|distributed|available|provided|published) (?:under|subject to) (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?": 1.0,
    "under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}(?: licen[sc]e)?": 0.95,
    "(?:licen[sc]e|spdx license identifier)(?: is)? (?:the )?{}": 0.9,
    "(?:governed|covered|protected) by (?:the )?{}(?: licen[sc]e)?": 0.9,
    "(?:subject|according|pursuant) to (?:the )?{}(?: licen[sc]e)?": 0.85,
    "(?:dedicated to|placed in) (?:the )?{}": 0.8,
    "{} licen[sc]ed?": 0.7,
}

# Names that are ordinary words elsewhere need a statement around them; these stand for themselves.
SELF_EVIDENT = 0.5


def rules() -> list[tuple[str, str, str, int, float]]:
    """(label, keyword, pattern, priority, strength) of every rule, in order of priority."""
    made, names = [], {}
    for label, known in LICENSES.items():
        forms = [known, SHORT_NAMES[label]] if label in SHORT_NAMES else [known]
        names[label] = "|".join(k for k, _ in forms), [name for _, name in forms]
    for form, strength in FORMS.items():
        made += [(label, keyword, form.format(f"(?:{'|'.join(of)})"), strength) for label, (keyword, of) in names.items()]
    made += [(label, keyword, "|".join(name for name in of if " " in name), SELF_EVIDENT)
             for label, (keyword, of) in names.items() if any(" " in name for name in of)]
    return [(label, keyword, rf"(?<= )(?:{pattern})(?= )", i, strength) for i, (label, keyword, pattern, strength) in enumerate(made)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _spans(words: Column, label: str, pattern: str, priority: int, strength: float) -> Column:
    """(start, end, ...) of all places where one rule matches."""
    def of(parts: Column) -> Column:
        return let(F.regexp_extract_all(words, F.lit(pattern), F.lit(0)), lambda hits: F.transform(hits, lambda hit, i: let(
            F.length(F.array_join(F.slice(parts, 1, i + 1), "")) + F.length(F.array_join(F.slice(hits, 1, i), "")),
            lambda at: F.struct(at.alias("start"), (at + F.length(hit)).alias("end"), F.lit(priority).alias("priority"),
                                F.lit(label).alias("label"), F.lit(strength).alias("strength")))))
    return let(F.split(words, pattern), of)


def _detections(words: Column) -> Column:
    """Detections of all rules whose keyword occurs, without those inside another one."""
    by_keyword: dict[str, list] = {}
    for label, keyword, pattern, priority, strength in rules():
        by_keyword.setdefault(keyword, []).append((label, pattern, priority, strength))
    none = F.array().cast("array<struct<start:int,end:int,priority:int,label:string,strength:double>>")
    holds = lambda keywords: reduce(lambda a, b: a | b, [F.contains(words, F.lit(f" {k} ")) for k in keywords.split("|")])
    found = [F.when(holds(keywords), F.flatten(F.array(*[_spans(words, *rule) for rule in group]))).otherwise(none)
             for keywords, group in by_keyword.items()]

    def outermost(spans: Column) -> Column:
        return F.filter(spans, lambda a: ~F.exists(spans, lambda b: (b["start"] <= a["start"]) & (b["end"] >= a["end"]) & (
            (b["end"] - b["start"] > a["end"] - a["start"]) | (b["priority"] < a["priority"]))))

    return let(F.array_distinct(F.flatten(F.array(*found))), outermost)


def scan(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, detections) per row.

    ``n_base`` counts the places of the base phrases and ``first_word`` and
    ``last_word`` are their smallest and largest start in words from 0. Labels are
    sorted and comma-joined; ``labels`` has those of the rules too. ``score`` is
    the strength of the best evidence. NULL and empty texts have no words.
    """
    spaced = F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower_ascii(F.coalesce(F.col(text), F.lit(""))), NON_WORD_RUN, " ")), F.lit(" "))
    words = docs.select(F.col(id_column).alias("doc_id"), let(F.replace(spaced, F.lit("  "), F.lit(" ")), lambda w: w).alias("w"))
    has = {p: F.contains("w", F.lit(f" {p} ")) for p in BASE_PHRASES}
    count = reduce(lambda a, b: a + b, [F.when(h, F.regexp_count("w", F.lit(f" {p}(?= )"))).otherwise(0) for p, h in has.items()])
    first = F.least(*[F.when(h, _spaces(F.substring_index("w", f" {p} ", 1))) for p, h in has.items()])
    last = F.greatest(*[F.when(h, _spaces(F.col("w")) - _spaces(F.substring_index("w", f" {p} ", -1)) - p.count(" ") - 2)
                        for p, h in has.items()])
    base = F.array_compact(F.array(*[F.when(h, F.lit(BASE_PHRASES[p])) for p, h in has.items()]))
    seen = words.select("doc_id", F.greatest(_spaces(F.col("w")) - 1, F.lit(0)).cast("long").alias("n_words"),
                        count.cast("long").alias("n_base"), first.cast("long").alias("first_word"), last.cast("long").alias("last_word"),
                        F.array_sort(base).alias("base"), _detections(F.col("w")).alias("detections"))
    labels = F.array_sort(F.array_distinct(F.concat("base", F.col("detections.label"))))
    strongest = F.coalesce(F.array_max(F.col("detections.strength")), F.lit(0.0))
    return seen.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
                       F.array_join(labels, ",").alias("labels"),
                       F.greatest(strongest, F.when(F.col("n_base") > 0, SELF_EVIDENT).otherwise(0.0)).alias("score"), "detections")
