"""Periodic runs against a search that tries every period, and texts with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm.periodic_runs import find_runs, summarize_runs
from clickflow.llm.suffix_tree import CommonPrefixes, periodic_runs


def plain_runs(words, least_periods, least_length):
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            own, length = words[i:j + p], j - i + p
            smallest = not any(own[q:] == own[:-q] for q in range(1, p))
            if j > i and length >= max(least_periods * p, least_length) and smallest:
                found.append((i, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic(parts):
    return [x for unit, times in parts for x in unit * times]


SEQUENCES = st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 6)),
                     max_size=5).map(periodic)


@settings(max_examples=400, deadline=None)
@given(SEQUENCES, st.sampled_from([(2, 2), (3, 5), (4, 6)]))
def test_runs_equal_those_of_every_period(words, least):
    got = periodic_runs(np.array(words, np.int64), *least)
    assert [tuple(r) for r in got.tolist()] == plain_runs(words, *least)


@settings(max_examples=100, deadline=None)
@given(SEQUENCES.filter(lambda s: len(s) > 1))
def test_common_prefixes(words):
    ahead = CommonPrefixes(np.array(words) + 1)
    a, b = np.triu_indices(len(words), 1)
    for i, j, n in zip(a.tolist(), b.tolist(), ahead(a, b).tolist()):
        assert words[i:i + n] == words[j:j + n]
        assert j + n == len(words) or words[i + n] != words[j + n]


def test_texts_lose_repeated_periods(spark):
    texts = ["x", "", None, "a b " * 5, " one\ttwo\x0bthree  four ", "la " * 2000 + "end", " \n ",
             "q " * 5, "é ü\n" * 4 + "z z z z z z y", "no space " * 6, "a b " * 5]
    rows = [(i, t, i, "own") for i, t in enumerate(texts)] + [(None, "a b " * 5, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string")
    found = {r.doc_id: r for r in find_runs(docs.repartition(3)).collect()}
    assert len(found) == len(rows)
    for i, text, _, _ in rows:
        words = (text or "").encode().split()
        want = plain_runs(words, 4, 6)
        gone = {k for start, length, p in want for k in range(start + p, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert [tuple(r) for r in found[i].runs] == want and found[i].collapsed == left
    top = {r.doc_id: r for r in summarize_runs(docs).collect()}
    assert tuple(top[8])[1:6] == (2, 0, 8, 2, 4000)
    assert top[8].runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n").hexdigest()
    assert tuple(top[2])[1:6] == (0, None, None, None, None)
    assert top[2].collapsed_sha256 == top[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert summarize_runs(docs.limit(0)).count() == 0
