"""Collocations against a count of all phrases, with odd rows among the texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from clickflow.llm.collocations import find_collocations
from clickflow.llm.hash_filter import HashFilter


def plain_collocations(rows, least_uses, most):
    pieces, out = defaultdict(list), []
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces["und" if lang is None else lang] += [
            re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", text)]
    for lang, own in pieces.items():
        f = Counter(tuple(p[i:i + k]) for p in own for k in range(1, 6)
                    for i in range(len(p) - k + 1))
        n = sum(map(len, own))
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= least_uses}
        inside = {(p[i:i + k], a) for p, a in wanted.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1)}
        scored = []
        for p, a in wanted.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def test_collocations_equal_a_full_count(spark):
    rng = random.Random(5)
    common, rare = ["the", "of", "é"], [f"w{k}" for k in range(60)]
    fixed = ["new york city", "san José", "of the", "w1 w2 w3 w4 w5 w6 w7", "the w9", "z z z z"]

    def text():
        words = [rng.choice([rng.choice(common), rng.choice(common), rng.choice(rare),
                             rng.choice(fixed)]) for _ in range(rng.randint(0, 40))]
        return "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"])
                       for w in words)

    rows = [(rng.choice(["en", "en", "de", None, "und", ""]), text(), "x") for _ in range(300)]
    rows += [("en", None, None), ("fr", "", None), ("fr", "Solo words ONLY", None)]
    docs = spark.createDataFrame(rows, "lang string, text string, words string").repartition(4)
    for most, least_uses in ((12, 4), (1, 4), (2000, 6)):
        got = find_collocations(docs, least_uses, most)
        assert sorted(map(tuple, got.collect())) == plain_collocations(
            [r[:2] for r in rows], least_uses, most)


def test_texts_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")
    assert find_collocations(docs).count() == 0
    assert find_collocations(docs.limit(0)).count() == 0


def test_filter_misses_no_hash(spark):
    held = spark.range(0, 5000).selectExpr("xxhash64(id) h").cache()
    found = HashFilter.of(held, "h")
    assert found(np.array([r.h for r in held.collect()])).all()
    others = np.array([r.h for r in spark.range(5000, 15000).selectExpr("xxhash64(id) h").collect()])
    assert found(others).mean() < 0.15
