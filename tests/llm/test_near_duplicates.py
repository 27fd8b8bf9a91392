"""Components equal those of comparing all pairs; sketches fill and estimate similarity."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from clickflow.llm import near_duplicates
from clickflow.llm.near_duplicates import (SIZE, band_keys, banding, components,
                                           document_sets, group_near_duplicates, shingle_sets,
                                           sketches)


def plain_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} \
        if words else set()


def plain_components(docs, width, percent):
    sets = {k: plain_set(v, width) for k, v in docs.items()}
    label = {k: k for k in docs}

    def top(k):
        while label[k] != k:
            k = label[k]
        return k

    for a in docs:
        for b in docs:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((top(a), top(b)))
                    label[high] = low
    return {k: (len(sets[k]), top(k)) for k in docs}


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(5))
    docs, k = {}, 0
    for group in range(25):
        base = [word() for _ in range(rng.choice([1, 2, 3, 30, 120]))]
        for copy in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 3, 5]) * len(text) // 100):
                text[rng.randrange(len(text))] = word()
            docs[k] = rng.choice([" ", "\n", "\t "]).join(text).upper() + " " * (copy % 2)
            k += rng.randint(1, 5)
    docs |= {k + 1: None, k + 2: "", k + 3: " \n", k + 4: " ", k + 5: " "}
    rows = [(i, t, "x", 0) for i, t in docs.items()]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, set_key string, node int")
    got = {r.doc_id: r for r in group_near_duplicates(df, 3, 85).collect()}
    expected = plain_components(docs, 3, 85)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert len({c for _, c in expected.values()}) < len(docs) - 20
    assert group_near_duplicates(df.limit(0)).count() == 0


def test_long_chains_connect(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 200), (150, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(21)} | {100: 100, 150: 100, 200: 100}


def test_sketches_fill_and_estimate():
    text = [f"w{i}" for i in range(1200)]
    sets, ends = shingle_sets(pa.array(["a", " ".join(text[:1000]), " ".join(text[200:]), ""]), 3)
    rows = sketches(sets, ends)
    assert (rows[:3] < 2 ** 63).all() and (rows[3] == np.uint64(2 ** 64 - 1)).all()
    assert abs((rows[1] == rows[2]).sum() / SIZE - 798 / 1198) < 0.2


def test_pairs_just_similar_enough_share_a_band():
    for percent in (50, 80, 85, 95):
        bands, rows = banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1 / 85_000
    # Of the 100 shingles of each pair both sets have 80: a similarity of 0.8.
    rng = np.random.default_rng(4)
    shared = np.repeat(rng.integers(0, 2 ** 63, (20_000, 80), np.uint64), 2, axis=0)
    sets = np.concatenate([shared, rng.integers(0, 2 ** 63, (40_000, 10), np.uint64)], axis=1)
    bands, rows = banding(80)
    found = sketches(sets.ravel(), np.arange(1, 40_001) * 90, bands * rows)
    keys = band_keys(found, bands).reshape(-1, 2, bands)
    assert (keys[:, 0] != keys[:, 1]).all(axis=1).sum() <= 3


def test_few_words_in_all_texts():
    for words in range(7):
        for width in range(1, 7):
            for cut in range(words + 1):
                texts = [" ".join("abcdef"[:cut]), " ".join("abcdef"[cut:words])]
                sets, ends = shingle_sets(pa.array(texts), width)
                sizes = np.diff(ends, prepend=0).tolist()
                assert sizes == [len(plain_set(t, width)) for t in texts]
                # A text has the same shingles whatever stands beside it.
                longer, more = shingle_sets(pa.array([*texts, "x y z x y z w v u"]), width)
                assert more[:2].tolist() == ends.tolist()
                assert longer[:len(sets)].tolist() == sets.tolist()


def test_sets_of_wanted_documents_need_no_shuffle_of_texts(spark):
    docs = spark.createDataFrame([(i, f"a b c {i}") for i in range(50)] + [(None, "a b c")],
                                 "doc_id long, text string")
    sets = document_sets(docs, 3, spark.createDataFrame([(7,), (31,)], "doc_id long"))
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: len(r["items"]) for r in sets.collect()} == {7: 2, 31: 2}


def test_large_crowds_of_near_copies_are_not_compared_each_with_each(spark, monkeypatch):
    # Made-up copies of one text, most of them a little too different from each other for a link.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    docs = {}
    for k in range(300):
        text = list(docs[k - 1].split() if k % 50 == 49 else base)
        for edit in range(1 if k % 50 == 49 else rng.choice([3, 5, 6])):
            text[rng.randrange(150)] = f"x{k}-{edit}"
        docs[k] = " ".join(text)
    docs[100] = " ".join(base)
    met = []
    meetings = near_duplicates.rare_meetings

    def counted(*args):
        pairs = meetings(*args)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "rare_meetings", counted)
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in group_near_duplicates(rows, 3, 85).collect()}
    expected = plain_components(docs, 3, 85)
    assert got == expected
    assert len({c for _, c in expected.values()}) > 100
    assert met and met[0] < len(docs)
