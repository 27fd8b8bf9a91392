"""Source mixes against a plain water-filling, with odd rows among the documents."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from clickflow.llm.mixing import fill_targets, mix_documents, repeat_texts, total_before


def filled(sources, most_epochs):
    """Targets of ``{source: (weight, size)}``, one source held at its limit at a time."""
    target, open_ = {}, dict(sources)
    total = sum(size for _, size in sources.values())
    while open_:
        level = total / (sum(w for w, _ in open_.values()) or 1)
        over = [s for s, (w, size) in open_.items() if w * level > most_epochs * size]
        if not over:
            return target | {s: w * level for s, (w, _) in open_.items()}
        target[over[0]] = most_epochs * open_[over[0]][1]
        total -= most_epochs * open_.pop(over[0])[1]
    return target


def test_targets_equal_plain_water_filling(spark):
    cases = [{"a": (1, 100), "b": (2, 10), "c": (3, 1), "d": (1, 5)},
             {"a": (1, 1), "b": (1, 10), "c": (1, 100), "d": (1, 1000), "e": (1, 10000)},
             {"a": (5, 7)}, {"a": (0, 7), "b": (1, 2)}, {"a": (3, 0), "b": (1, 4), None: (2, 9)}]
    for sources in cases:
        df = spark.createDataFrame([(s, w, n) for s, (w, n) in sources.items()],
                                   "source string, weight int, source_size long")
        got = {r.source: round(r.target, 6) for r in fill_targets(df, 3).collect()}
        assert got == {s: round(t, 6) for s, t in filled(sources, 3).items()}


def test_total_before_spans_ranges(spark):
    rows = [(g, i, (i * 7) % 5) for g in (None, "a", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    got = {(r.g, r.i): r.t for r in total_before(df, ["g"], [F.col("i")], "v", "t").collect()}
    assert got == {(g, i): sum((k * 7) % 5 for k in range(i)) for g, i, _ in rows}


def test_mix_meets_targets_and_repeats_texts(spark):
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(i % 13)), ["big", "big", "mid", None][i % 4], 0)
            for i in range(200)]
    rows += [(900, None, "big", 1), (901, "", "tiny", 1), (902, "\t one\x0btwo x ", "tiny", 1),
             (903, "lone " * 5000, "mid", 1), (904, "unwanted", "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    weights = spark.createDataFrame([("big", 1.0), ("mid", 0.5), (None, 40.0), ("tiny", 9.0)],
                                    "source string, weight double")
    mixed = mix_documents(docs, weights).collect()
    assert sorted(mixed) == sorted(mix_documents(docs.repartition(5), weights).collect())
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    source = {i: s for i, _, s, _ in rows}
    assert {r.doc_id: r["size"] for r in mixed} == size
    of = defaultdict(int)
    for i, n in size.items():
        of[source[i]] += n
    want = filled({s: (w, of[s]) for s, w in
                   [("big", 1), ("mid", .5), (None, 40), ("tiny", 9), ("other", 0)]}, 3)
    taken = defaultdict(int)
    for r in mixed:
        assert r.source_size == of[source[r.doc_id]] and r.taken <= 3 * r["size"]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in of)

    texts = repeat_texts(docs, spark.createDataFrame(mixed)).collect()
    words = defaultdict(int)
    for r in texts:
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == {r.doc_id: r.taken for r in mixed if r.taken}


def test_no_documents_give_no_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix_documents(docs, weights).count() == 0
