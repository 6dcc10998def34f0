"""Plain Python versions of what the document operators return, for small inputs."""

import hashlib
import math
import re
from collections import Counter

WHITE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def components(docs):
    sets = {}
    for i, text in docs:
        w = WHITE_WORD.findall(low(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i)) for i in sets}


def kept_lines(docs):
    def key(line):
        return low(line.strip(" \t\n\x0b\x0c\r"))

    held = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                held.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), ())) < 5 or max(held[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def contamination(docs, items, size=10):
    owners = {}
    for i, text in items:
        w = PLAIN_WORD.findall(low(text))
        for k in range(max(1, len(w) - size + 1) if w else 0):
            owners.setdefault(tuple(w[k:k + size]), set()).add(str(i))
    out = {}
    for i, text in docs:
        w, hit, found = PLAIN_WORD.findall(low(text)), set(), set()
        for length in {len(k) for k in owners}:
            for k in range(len(w) - length + 1):
                if names := owners.get(tuple(w[k:k + length])):
                    hit.update(range(k, k + length))
                    found |= names
        if hit:
            out[i] = (len(hit), sorted(found))
    return out


def counts(text):
    text = text or ""
    w = WHITE_WORD.findall(text)
    runs = Counter(zip(w, w[1:], w[2:]))
    repeated = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WHITE_WORD.search(x)]
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def word_scores(docs, train):
    def tokens(text):
        return [*WHITE_WORD.findall(low(text)), None]

    seen = Counter(t for text in train for t in tokens(text))
    total = sum(seen.values())
    return {i: (len(tokens(x)), sum(seen[t] > 0 for t in tokens(x)), total,
                sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens(x))) for i, x in docs}
