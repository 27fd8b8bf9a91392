"""Languages, quality, URL verdicts and license notices on small rows with odd ones among them."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm.language_id import (identify_languages, keep_identified, learn_languages,
                                       phrases, suffix_automaton)
from clickflow.llm.license_notices import find_notices
from clickflow.llm.quality import (bounded_sample, labelled_sample, learn_quality,
                                   score_quality)
from clickflow.llm.url_rules import judge_urls


@settings(max_examples=200, deadline=None)
@given(st.text("ab", max_size=12), st.text("abc", max_size=12))
def test_phrases_are_longest_matches(sample, text):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    assert phrases(suffix_automaton(sample), text) == count


def made(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ein", "ß"],
             "cc": ["ción", "que", "los", "re"]}
    rows = [(i, made(rng, kinds[k], 60), k, 1) for i, k in enumerate(list(kinds) * 40)]
    labelled = spark.createDataFrame(rows[:60] + [(900, None, "aa", 1), (901, "x y", None, 1)],
                                     "doc_id long, text string, lang string, score int")
    samples = learn_languages(labelled)
    texts = spark.createDataFrame(
        [(i, t, None, s) for i, t, _, s in rows[60:]] + [(910, None, "aa", 1), (911, "", "aa", 1),
                                                         (912, "12 !", "aa", 1),
                                                         (913, "½ ² Ⅷ _", "aa", 1)], labelled.schema)
    got = {r.doc_id: r.lang_pred for r in identify_languages(texts, samples).collect()}
    assert got == {i: k for i, _, k, _ in rows[60:]} | dict.fromkeys(range(910, 914), "und")
    kept = {r.doc_id: r.lang for r in keep_identified(texts, samples).collect()}
    assert kept == {i: k for i, _, k, _ in rows[60:]}
    assert {r.lang_pred for r in identify_languages(texts, ()).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    good = lambda: made(rng, ["ka", "to", "mi", "re", "su"], 150)
    bad = lambda: " | ".join(good().upper().split()[:80]) + "!!! " + "buy " * rng.randint(0, 50)
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts, labels = df.select("doc_id", "text"), df.select("doc_id", "quality")
    model = learn_quality(texts.where("doc_id < 300"), labels, dictionary_bytes=8000)
    got = score_quality(df.where("doc_id >= 300"), model, 0.5).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 95
    odd = spark.createDataFrame([(1, None, 1), (2, "", 1)], df.schema)
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert len({r.score for r in score_quality(df, learn_quality(texts, labels.limit(0)))
                .collect()}) == 1


def test_a_labelled_sample_has_each_text_once_and_counts_all_rows(spark):
    rows = [(i, f"text {i % 50}", i % 2) for i in range(2000)]
    odd = [(3000, None, 1), (3001, "no label", None), (None, "no id", 1)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int")
    sample, counts = labelled_sample(df.drop("quality"), df.drop("text"), 100, 6)
    assert [tuple(r) for r in sample] == sorted({(q, t[:6]) for _, t, q in rows})
    assert counts == {0: 1000, 1: 1000}
    fewer, _ = labelled_sample(df.drop("quality"), df.drop("text"), 5, 100)
    assert 2 <= len(fewer) < 40


def test_copies_take_no_other_text_out_of_a_sample(spark):
    rows = [(f"{label} text {i % 40}", label) for label in ("a", "b") for i in range(4000)]
    rows += [(f"c text {i}", "c") for i in range(3)]
    df = spark.createDataFrame(rows, "text string, lang string")
    found = [tuple(r) for r in bounded_sample(df, "lang", 10, 100)]
    assert len(set(found)) == len(found) and {k for k, _ in found} == {"a", "b", "c"}
    assert sum(k == "c" for k, _ in found) == 3
    assert all(3 <= sum(k == label for k, _ in found) <= 25 for label in ("a", "b"))


def test_url_verdicts(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.b", "/x", "block"),
         (None, "/", "block")], "host string, path string, verdict string")
    urls = {1: "http://X.Example.NET/en/1?q=/", 2: "https://example.net/fr/", 3: "ftp://example.net",
            4: "http://notexample.net/en/", 5: None, 6: "no url", 7: "http://a.b/x#t",
            8: "http://a.b/x/y", 9: "http://planet/", 10: "http://u/://net/"}
    pages = spark.createDataFrame([*urls.items(), (1, urls[1])], "page_id long, url string")
    rows = judge_urls(pages, rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 11 and got == {
        1: ("x.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("example.net", "/fr/", "net/", "block"), 3: ("example.net", "", None, "allow"),
        4: ("notexample.net", "/en/", "net/", "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("a.b", "/x", "a.b/x", "block"),
        8: ("a.b", "/x/y", None, "allow"), 9: ("planet", "/", None, "allow"),
        10: ("u", "/://net/", None, "allow")}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_license_notices(spark):
    texts = {1: "a\nreleased UNDER the  MIT license\nb", 2: None, 3: "", 4: "the license is under",
             5: "Licensed under the Apache License, version 2.0, here", 6: "word " * 5000}
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.license for r in find_notices(df).collect()}
    assert got == {1: "MIT", 2: None, 3: None, 4: None, 5: "Apache-2.0", 6: None}
    assert {r.license for r in find_notices(df, []).collect()} == {None}
