"""The document operators against plain Python on odd little tables. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from fleetyard.llm import (decontamination, language_scores, licenses, line_dedup, mixing, near_duplicates, outliers, quality,
                           toxicity, urls)
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, n int, label string"


def made_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ÉR", "tu", "Ne", "so"]) for _ in range(rng.randint(1, 3)))
    shared = [" ".join(word() for _ in range(12)) for _ in range(4)]
    texts = [None, "", "  \n\t ", "one", "one two", "One TWO", "x" * 5000, "a b c d e f g h i j k"]
    for _ in range(40):
        texts.append("\n".join(" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(4)) + "\n" + rng.choice(shared))
    base = [word() for _ in range(60)]
    for i in range(12):  # near copies, each with one word changed
        texts.append(" ".join(base[:i * 4] + ["changed"] + base[i * 4 + 1:]))
    texts += [texts[10]] * 3 + [" ".join(word() for _ in range(20_000)), "same same same same same same", "MIT License, mit-license"]
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_texts(), 1))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """One repeated row, one row without an id, NULL metadata, and columns whose names operators use themselves."""
    odd = [*rows, rows[20], (None, "no id here")]
    return spark.createDataFrame([(i, t, None if (i or 0) % 7 == 0 else "en", None, None, 0.5, "x", 1, "y") for i, t in odd], SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, none, rows):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == brute.components(rows)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_line_dedup_is_reversible(spark, docs, none, rows, scratch):
    def result(index):
        cut = line_dedup.drop_lines(docs.where("doc_id IS NOT NULL"), index.surplus())
        return {r[0]: tuple(r[1:]) for r in cut.select("doc_id", "_lines", "_dropped", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()}

    index = line_dedup.LineIndex(spark, f"{scratch}/lines", shards=4)
    index.add(docs)
    want = brute.kept_lines(rows)
    assert result(index) == want and any(v[1] for v in want.values())
    more = spark.createDataFrame([(100 + i, rows[12][1]) for i in range(6)], "doc_id long, text string")
    index.add(more)
    assert result(index) != want
    index.remove(more)
    assert result(index) == want
    empty = line_dedup.LineIndex(spark, f"{scratch}/none")
    empty.add(none)
    assert empty.surplus().count() == 0


def test_contamination(spark, docs, none, rows):
    items = [(1, rows[12][1]), (2, "one two"), (3, None), (4, ""), (20, rows[12][1]), (5, "b C-d e"), (6, rows[50][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.contamination(docs, bench).collect()}
    assert got == brute.contamination(rows, items)
    assert decontamination.contamination(none, bench).count() == 0
    assert decontamination.contamination(docs, bench.where("false")).count() == 0


def test_quality_rules(docs, none, rows):
    found = outliers.verdicts(docs, least_texts=20).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found if r["doc_id"]} == {i: brute.counts(t) for i, t in rows}
    assert len(found) == docs.count() and not any(r["kept"] for r in found if r["base_failed"])
    assert outliers.verdicts(none).count() == 0


def test_outlier_is_rejected(spark):
    rng = random.Random(1)
    text = lambda end: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(10, 99)}{end}" for _ in range(rng.randint(80, 120)))
    made = [(i, text(""), "en", "s") for i in range(200)] + [(999, text("!?!?!?"), "en", "s")]
    found = outliers.verdicts(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in found.where("NOT kept").collect()] == [999]


def test_repeated_lines_make_an_outlier(spark):
    lines = lambda i: [f"first{i}x{k} second{i}x{k}" for k in range(50)]
    twice = [lines(999)[k] for k in [*range(25), *(2 * k % 25 for k in range(25))]]  # no three words in a row stand twice
    made = [(i, "\n".join(lines(i)), "en", "s") for i in range(100, 300)] + [(999, "\n".join(twice), "en", "s")]
    found = outliers.verdicts(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in found.where("NOT kept").collect()] == [999]


def test_license_scan(spark, none):
    made = [(1, "Released under the MIT License."), (2, None), (3, "mit license mit license; GNU General Public License v3"),
            (4, "Licensed under the Apache License, Version 2.0"), (5, "smit license"), (None, "MIT\nLicense"), (6, " \n "), (7, "?!")]
    got = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert (got[1]["n_words"], got[1]["n_base"], got[1]["first_word"], got[1]["labels"], got[1]["score"]) == (5, 1, 3, "mit", 1.0)
    assert (got[2]["n_words"], got[2]["n_base"], got[2]["first_word"], got[2]["labels"]) == (0, 0, None, "")
    assert (got[3]["n_base"], got[3]["first_word"], got[3]["last_word"], got[3]["base_labels"]) == (3, 0, 5, "gpl,mit")
    assert got[3]["labels"] == "gpl,gpl-3.0,mit"  # the bare name lies inside the versioned one but is a base label
    assert [d["label"] for d in got[4]["detections"]] == ["apache-2.0"]
    assert got[6]["n_words"] == got[7]["n_words"] == 0
    assert got[5]["n_base"] == 0 and got[None]["base_labels"] == "mit"
    assert licenses.scan(none).count() == 0


def test_short_license_names(spark):
    lines = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "This work is licensed under CC BY 4.0": "cc-by", "License: CC BY-SA 3.0": "cc-by-sa",
        "License: CC-BY-ND-4.0": "cc-by-nd", "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
        "SPDX-License-Identifier: GPL-2.0": "gpl-2.0", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0", "License: GPLv3": "gpl-3.0",
        "Released under the GNU GPL": "gpl", "SPDX-License-Identifier: LGPL-2.1-only": "lgpl-2.1", "License: LGPLv3": "lgpl-3.0",
        "available under the LGPL license": "lgpl", "License: AGPL-3.0": "agpl-3.0", "licensed under the AGPL": "agpl",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "License: MPL 1.1": "mpl-1.1", "licensed under the MPL": "mpl",
        "SPDX-License-Identifier: EPL-2.0": "epl-2.0", "License: EPL-1.0": "epl-1.0", "licensed under the EPL": "epl",
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "License: Apache 1.1": "apache-1.1", "SPDX-License-Identifier: BSD-2-Clause": "bsd-2-clause",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "SPDX-License-Identifier: BSL-1.0": "boost", "Licensed under the EUPL-1.2": "eupl",
        "SPDX-License-Identifier: OFL-1.1": "ofl", "SPDX-License-Identifier: ODbL-1.0": "odbl",
        "Distributed under the 3-clause BSD": "bsd-3-clause", "Released under the MIT": "mit", "Python Software Foundation": "python"}
    made = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan(made).collect()}
    assert {line: got[i] for i, line in enumerate(lines)} == lines


def test_language_scores(docs, none, rows):
    train = docs.where("doc_id % 2 = 0").dropDuplicates(["doc_id"])
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    got = {r["doc_id"]: r for r in language_scores.scores(unique, train, frequent=20).collect()}
    want = brute.word_scores(rows, [t for i, t in rows if i % 2 == 0])
    for i, (n, known, total, base) in want.items():
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (n, known, total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
    assert language_scores.scores(none, none).count() == 0
    assert language_scores.scores(unique, none).count() == len(rows)


def test_url_verdicts(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")], "rule string, verdict string")
    made = [(1, "http://a.com/x"), (2, "http://Example.com/en/1?q"), (3, "https://m.www.example.com/en/1"), (4, "http://example.com"),
            (5, None), (6, "no address"), (7, "http://bad.org/p/?utm_source=x#top"), (8, "http://bad.org/other"), (2, "http://Example.com/en/1?q")]
    pages = spark.createDataFrame(made, "page_id long, url string")
    blocked = spark.createDataFrame([("https://www.bad.org/p",), (None,)], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.verdicts(pages, rules, blocked).collect()}
    assert got == {1: ("a.com", "/x", "com/", "allow"), 2: ("example.com", "/en/1", "example.com/en/", "block"),
                   3: ("m.www.example.com", "/en/1", "www.example.com/en/", "allow"), 4: ("example.com", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("bad.org", "/p/", None, "block"), 8: ("bad.org", "/other", None, "allow")}
    assert urls.verdicts(pages.where("false"), rules.where("false"), blocked.where("false")).count() == 0


def test_raked_weights_meet_the_targets(spark, docs, none):
    made = [(i, "w " * (1 + i % 9), "en" if i % 3 else "de", "big" if i % 5 else "small") for i in range(300)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    target = lambda d: spark.createDataFrame(list(d.items()), "value string, share double")
    cells = mixing.raked(frame, {"source": target({"big": 0.5, "small": 0.5}), "lang": target({"en": 0.3, "de": 0.7})}, tolerance=1e-6, rounds=30)
    total = cells.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0]
    for dimension, want in (("source", {"big": 0.5, "small": 0.5}), ("lang", {"en": 0.3, "de": 0.7})):
        got = {r[0]: r[1] / total for r in cells.groupBy(dimension).agg(F.sum(F.col("tokens") * F.col("weight"))).collect()}
        assert got == pytest.approx(want, abs=1e-3)
    assert mixing.drawn(docs, mixing.raked(docs)).count() == docs.count()
    assert mixing.drawn(none, mixing.raked(none)).count() == 0


def test_drawn_tokens_meet_the_targets(spark):
    made = [(i, f"{i} " + "w " * 9, "en", "small" if i % 20 == 0 else "big") for i in range(8000)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    target = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "value string, share double")  # a weight of 10 for small
    drawn = mixing.drawn(frame, mixing.raked(frame, {"source": target})).where("_drawn")
    got = {r[0]: r[1] for r in drawn.groupBy("source").agg(F.sum(F.col("_tokens") * F.col("_weight"))).collect()}
    assert got["small"] / sum(got.values()) == pytest.approx(0.5, abs=0.03)


def test_models_without_labels_reject_nothing(docs, none):
    unlabelled = docs.select("text", F.lit(None).cast("int").alias("label"))
    assert toxicity.score(docs, toxicity.fit(unlabelled)).where("score > 0").count() == 0
    assert quality.score(docs, quality.fit(unlabelled)).where("score < 1").count() == 0
    assert toxicity.score(none, toxicity.Lexicon({"scum ": 1.0})).count() == 0


def test_toxicity_folding_and_exceptions():
    terms = toxicity.automaton(toxicity.Lexicon({"scum ": 1.0, "idio": 2.0}))
    weight = lambda text: toxicity.weight_per_word(toxicity.fold(text), terms)
    assert weight("you ѕcum") == weight("YOU SCUM!") == pytest.approx(1 / 12)
    assert weight("1d1otic talk") == pytest.approx(2 / 12)
    assert weight("pond scum floats") == weight("scums") == weight(None) == weight("") == 0
