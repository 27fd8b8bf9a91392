"""Planted benchmark items are found exactly or edited; compared with full edit distance."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm.benchmark_leaks import BenchmarkIndex, align, drop_leaked, find_leaks


def plain_distance(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text``, by the whole table."""
    row = [0] * (len(text) + 1)
    for a in item:
        new = [row[0] + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=14), st.integers(0, 5))
def test_alignment_equals_the_whole_table_within_its_edits(item, text, edits):
    numbers = [np.array([ord(c) for c in x], np.uint32) for x in (item, text)]
    got, expected = align(*numbers, edits)[0], plain_distance(item, text)
    assert got == expected if expected <= edits else got > edits


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8)))
                    for _ in range(n))


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        i = rng.randrange(len(chars))
        chars[i:i + 1] = rng.choice([[], ["z"], [chars[i], "z"]])
    return "".join(chars)


def test_every_match_within_the_budget_is_found():
    rng = random.Random(5)
    items = [(i, words(rng, rng.randint(8, 60))) for i in range(40)]
    index = BenchmarkIndex(tuple(items), 0.06)
    texts, planted = [], []
    for k in range(300):
        i = rng.randrange(40)
        n = rng.randint(0, int(index.edits[i]))
        texts.append(words(rng, rng.randint(0, 90)) + " " + edited(rng, items[i][1], n).upper()
                     + "\n" + words(rng, rng.randint(0, 90)))
        planted.append((k, i, n))
    texts += [words(rng, 300) for _ in range(50)]
    found = {(k, i): wrong for k, i, _, wrong in index.find(texts)}
    assert set(found) == {(k, i) for k, i, _ in planted}
    assert all(found[k, i] <= n for k, i, n in planted)


def test_leaks_as_a_job_with_odd_rows(spark):
    rng = random.Random(6)
    items = [(1, words(rng, 30)), (2, words(rng, 25)), (2, words(rng, 25)), (3, None), (4, "short")]
    texts = {10: items[0][1], 11: f"x {items[1][1]} and {items[0][1]}.", 12: None, 13: "",
             14: words(rng, 3000), 15: "short"}
    docs = spark.createDataFrame([(k, v, k) for k, v in texts.items()],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in find_leaks(docs, bench).collect()} == {
        (10, 1, len(items[0][1]), 0), (11, 2, 2 + len(items[1][1]), 0),
        (11, 1, len(texts[11]) - 1, 0)}
    assert {r.doc_id for r in drop_leaked(docs, bench).collect()} == {12, 13, 14, 15}
    assert drop_leaked(docs, bench.limit(0)).count() == 6
    assert find_leaks(docs.limit(0), bench).count() == 0
