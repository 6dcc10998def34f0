"""Archives, tokenizer alignment and phrases against plain Python. All texts are made up for the tests."""

import gzip
import hashlib
import io
import os
import re
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from fleetyard.llm import alignment, phrases, queries, warc

PAGES = [(1, "http://a.com/1", "x" * 200), (2, "http://a.com/ 2\n", "x" * 200), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
         (7, "u", "é" * 100_000), (0, "u", "é" * 100_000), (8, "u", "WARC/1.1\r\n\r\n\r\n" * 10), (9, "u", "é" * 50), (10, "u", "é" * 50), (None, "u", "x" * 200)]


@pytest.fixture(scope="module")
def words():
    texts = [None, "", " ", "New York. new york, New\tYork! old new york", "a b c d e " * 12, "x y z; x y z: q y z? " * 15, "ÄB Äb   a b " * 11]
    return [(i, t, None if i % 3 == 0 else "en") for i, t in enumerate(texts + texts[3:])]


def test_archives_give_back_what_was_written(spark, scratch):
    pages = spark.createDataFrame(PAGES, "id long, uri string, payload string").repartition(3)
    assert warc.write(pages, f"{scratch}/a") == len(PAGES)
    rows = warc.read(spark, f"{scratch}/a").collect()
    got = {r["record_id"] and int(r["record_id"]): r for r in rows}
    first = {}
    for i, _, text in sorted(PAGES, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(text, i)
    for i, _, text in PAGES:
        body = (text or "").encode()
        target = first[text] if len(body) >= 100 and first[text] != i else None
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert (got[i]["refers_to"], got[i]["record_type"]) == ((str(target), "revisit") if target is not None else (None, "response"))
        assert got[i]["payload"] == (None if target is not None else body) and got[i]["intact"]
    assert got[2]["target_uri"] == "http://a.com/%202%0A" and got[3]["target_uri"] is None
    assert warc.write(pages.where("false"), f"{scratch}/none") == 0 and warc.read(spark, f"{scratch}/none").count() == 0


def test_each_record_is_a_gzip_member_and_damage_is_seen():
    body = b"hello " * 50
    one = warc.member("1", "u", "2026-01-01T00:00:00Z", body, len(body), hashlib.sha256(body).hexdigest())
    assert gzip.decompress(one).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert [r[0] for r in warc.read_records(io.BytesIO(one + one))] == ["1", "1"]
    changed = gzip.compress(gzip.decompress(one).replace(b"hello", b"jello", 1))
    assert [r[6] for r in warc.read_records(io.BytesIO(changed + one))] == [False, True]
    for broken in (one[:-20], gzip.compress(gzip.decompress(one)[:-9]), gzip.compress(gzip.decompress(one) + b"more"), gzip.compress(b"other\r\n\r\n")):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(broken)))


def test_registered_archive_job(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    got = queries.archived_pages(spark, odd).collect()
    want = Counter((p["page_id"], len((p["html"] or "").encode()), hashlib.sha256((p["html"] or "").encode()).hexdigest()) for p in pages)
    assert Counter(tuple(r)[:3] for r in got) == want and all(r["intact"] for r in got)


def plain_alignment(docs, one, two):
    piece = two.id_to_piece
    out, held = {}, {}
    for i, text in docs:
        spaced = f" {text or ''}"
        a = one.encode(spaced, add_special_tokens=False) if text else None
        b = two.encode(text) if text else []
        size_b = [1 if two.is_byte(x) else len(piece(x).replace("▁", " ").encode()) for x in b]
        given_back = b"".join(bytes([int(piece(x)[3:5], 16)]) if two.is_byte(x) else piece(x).replace("▁", " ").encode() for x in b)
        if not text or given_back != spaced.encode():
            out[i] = (0, 0, 0, [], "")
            continue
        size_a = [len(one.id_to_token(x)) for x in a.ids]  # a character of a byte-level token stands for a byte
        ends_a, ends_b = list(accumulate(size_a)), list(accumulate(size_b))
        groups, x, y = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            p, q = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a.ids[x:p], b[y:q]))
            x, y = p, q
        linked = [pair for g in groups for pair in product(*g)]
        held[i] = set(linked)
        text_form = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[i] = (len(a.ids), len(b), len(groups), linked, hashlib.sha256(text_form.encode()).hexdigest())
    numbers = Counter(pair for pairs in held.values() for pair in pairs)
    most = defaultdict(int)
    for (a, _), n in numbers.items():
        most[a] = max(most[a], n)
    return {i: (a, b, g, len(linked), sha, sum(numbers[p] == most[p[0]] for p in linked), sum(numbers[p] for p in linked))
            for i, (a, b, g, linked, sha) in out.items()}


def test_alignment(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    one, two = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    texts = [None, "", " ", "Hello world, it's 2026!", "Hello world again", "naïve Ärger 日本語 🙂🙂 \r\n\t tabs", "<|endoftext|> <s> <unk> <0x41>", "a▁b",
             "unbelievably " * 40, "\0\x01 odd", " leading and trailing  ", "Hello world, it's 2026!", "ﬁne print", "日本語" * 300, "x" * 3000]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    want = plain_alignment(docs, one, two)
    for frequent in (5, 65_536):
        got = alignment.weighed(frame, *files, frequent=frequent).collect()
        assert {r["id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")) for r in got} == want
    assert alignment.weighed(frame.where("false"), *files).count() == 0
    assert alignment.loaded(alignment.ByteLevel, files[0]).encode(" " * 600_000 + "a") == one.encode(" " * 600_000 + "a").ids


def test_large_groups_are_linked_by_distinct_ids(monkeypatch):
    import numpy as np
    a, b = np.array([1, 2, 1, 3, 1]), np.array([5, 5, 6, 7])
    cuts = np.array([0, 4, 5]), np.array([0, 3, 4])
    usual = [x.tolist() for x in alignment.links(a, b, *cuts)]
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1)
    assert [x.tolist() for x in alignment.links(a, b, *cuts)] == usual and sum(usual[1]) == 13


def plain_phrases(docs, least, top, longest=3):
    seen, total = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", low):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            seen[lang or "und"].update(tuple(w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, f in seen.items():
        found, within = [], Counter()
        for q, n in f.items():
            for p in (q[i:j] for i in range(len(q)) for j in range(i + 2, len(q) + 1) if n >= least and j - i < len(q)):
                within[p] = max(within[p], n)
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * within[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(10, 2000), (2, 2000), (2, 3)])
def test_phrases(spark, words, least, top):
    docs = spark.createDataFrame(words, "doc_id long, text string, lang string").withColumns({"phrase": F.lit(1), "n": F.lit(2), "words": F.lit("x")})
    got = phrases.collocations(docs, least=least, top=top)
    assert sorted(map(tuple, got.collect())) == plain_phrases(words, least, top)
    assert phrases.collocations(docs.where("false")).count() == 0


@pytest.mark.parametrize("longest, rows", [(2, 3), (3, 1), (3, 7), (4, 5)])
def test_phrases_of_other_lengths_and_from_small_batches(spark, words, longest, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BATCH", rows)
    monkeypatch.setattr(phrases, "BYTES_HELD", 2_000)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        got = phrases.collocations(spark.createDataFrame(words, "doc_id long, text string, lang string"), longest=longest, least=3)
        assert sorted(map(tuple, got.collect())) == plain_phrases(words, 3, 2000, longest)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)


def test_rare_sequences_are_dropped_before_sums_are_shuffled(spark):
    docs = [(i, f"new york x{i} y{i} z{i}", "en") for i in range(200)]
    edges = phrases.edges(spark.createDataFrame(docs, "doc_id long, text string, lang string").coalesce(1)).coalesce(1)
    sums = phrases.likely(edges).collect()
    assert edges.count() == 200 * 4 + 602
    assert ("en", 2, "new york", 200) in map(tuple, sums)
    # Besides this pair, only the ends of a batch may leave some.
    assert sum(" " in row["phrase"] for row in sums) <= 1 + 4


def test_affinity_is_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10**12 + 1, 4 * 10**12 + 7, 5 * 10**12 + 3
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases.affinity("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (l * r)


def test_registered_phrase_job(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang").collect()]
    got = queries.collocations(spark, odd)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_phrases(docs, 10, 2000)
