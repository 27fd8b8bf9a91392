"""Fingerprints follow edits and order; neighbours and edited texts are those of the rule."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from clickflow.llm.order_fingerprints import compare_edited, likeness, signature


def test_edited_texts_and_neighbours(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgé🙂") for _ in range(4))
    texts = {rng.randrange(10 ** 12): " ".join(word() for _ in range(rng.randint(100, 400)))
             for _ in range(60)}
    texts |= {5: None, 6: "", 7: "one", 8: "same words here", 9: "same words here"}
    df = spark.createDataFrame([(k, v, "x", 0) for k, v in texts.items()],
                               "doc_id long, text string, head string, n_chars int")
    got = {r.doc_id: r for r in compare_edited(df).collect()}
    order = sorted(texts, reverse=True)
    assert set(got) == set(order)
    for k, following in zip(order, order[1:] + order[:1]):
        text, other = texts[k] or "", texts[following] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert got[k].n_chars == len(text)
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(text) > 300:
            assert got[k].near_next <= 0.05 < got[k].near_edited < 0.9
            assert got[k].fingerprint != got[k].edited_fingerprint
    assert got[8].fingerprint == got[9].fingerprint and got[9].near_next == 1
    assert compare_edited(df.limit(0)).count() == 0


def test_order_and_repeats_change_the_likeness(spark):
    words = [f"w{i}" for i in range(600)]
    moved = words[300:] + words[:300]
    few = words[:290] + ["new"] * 3 + words[293:]
    rows = [(" ".join(words), " ".join(x)) for x in (words, few, moved, words * 3)]
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    same, edited, swapped, repeated = [r[0] for r in df.select(
        likeness(signature(F.col("a")), signature(F.col("b")))).collect()]
    assert same == 1 and edited > 0.9 and 0.3 < swapped < 0.8 and repeated < 0.5
