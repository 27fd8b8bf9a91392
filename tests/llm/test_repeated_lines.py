"""Repeated runs of lines go, all else stays; compared with a plain search over all lines."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm.repeated_lines import delete_repeated_lines, windows, winnowed


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 6), max_size=25), st.integers(1, 12), st.data())
def test_windows_within_a_run_of_enough_words_hold_all_its_lines(words, least, data):
    found = windows(words, least)
    assert all(sum(words[begin:end]) >= least for begin, end in found)
    first = data.draw(st.integers(0, len(words)))
    last = data.draw(st.integers(first, len(words)))
    held = {i for begin, end in found if first <= begin and end <= last for i in range(begin, end)}
    assert held == (set(range(first, last)) if sum(words[first:last]) >= least else set())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=25), st.integers(1, 9))
def test_equal_windows_select_the_same_line(hashes, least):
    found = windows([h + 1 for h in hashes], least)
    chosen = winnowed(hashes, found)
    assert sorted(k for own in chosen.values() for k in own) == list(range(len(found)))
    selected = {}
    for place, own in chosen.items():
        for begin, end in map(found.__getitem__, own):
            assert hashes[place] == min(hashes[begin:end])
            assert selected.setdefault(tuple(hashes[begin:end]), place - begin) == place - begin


def plain(docs, least):
    """Lines deleted of each document: in a repeated stretch of enough words, by brute force."""
    out, seen = {}, {}
    for k in sorted(docs):
        lines = (docs[k] or "").split("\n")
        for i, line in enumerate(lines):
            if line.strip():
                seen.setdefault(line.strip(), (k, i))
        flags = [bool(x.strip()) and seen[x.strip()] != (k, i) for i, x in enumerate(lines)]
        gone, run = 0, []
        for x, f in [*zip(lines, flags), ("end", False)]:
            if f:
                run.append(x)
            elif x.strip():
                gone += len(run) if sum(len(r.split()) for r in run) >= least else 0
                run = []
        out[k] = gone
    return out


def test_runs_are_deleted_like_brute_force(spark):
    rng = random.Random(3)
    line = lambda: " ".join(rng.choice("amber birch cedar delta ember flint".split())
                            + str(rng.randrange(40)) for _ in range(rng.randint(1, 9)))
    passages = [[line() for _ in range(6)] for _ in range(5)]
    docs = {}
    for k in range(80):
        own = [f"{line()} own{k}x{i}" for i in range(5)]
        docs[k] = "\n".join(own[:2] + rng.choice(passages) + [""] + own[2:])
    docs |= {100: None, 101: "", 102: docs[7], 103: "one two", 104: "word\n" * 200}
    df = spark.createDataFrame([(k, v, "x", 1) for k, v in docs.items()],
                               "doc_id long, text string, row_key string, ranges int")
    got = {r.doc_id: r for r in delete_repeated_lines(df, 12).collect()}
    expected = plain(docs, 12)
    assert {k: got[k].deleted_lines for k in docs if k != 104} == \
        {k: expected[k] for k in docs if k != 104}
    assert got[100].text is None and got[101].text == "" and got[102].text.strip() == ""
    assert got[104].deleted_lines >= 150 and got[3].row_key == "x"
    assert delete_repeated_lines(df.limit(0)).count() == 0


def test_equal_rows_keep_their_text(spark):
    df = spark.createDataFrame([(1, "a b c\nd e f")] * 3, "doc_id long, text string")
    assert [r.text for r in delete_repeated_lines(df, 4).collect()] == ["a b c\nd e f"] * 3


def test_a_passage_goes_though_each_of_its_lines_stood_elsewhere_before(spark):
    passage = [f"{w} one two three" for w in ("amber", "birch", "cedar", "delta")]
    docs = [(k, "\n".join([x] * 3)) for k, x in enumerate(passage)]
    docs += [(10, "\n".join(["ten begins here", *passage])),
             (11, "\n".join([*passage, "eleven ends here"])),
             # Every line came before, but never two of them in this order.
             (12, "\n".join(passage[::-1]))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.text for r in delete_repeated_lines(df, 12).collect()}
    assert got == dict(docs) | {11: "eleven ends here"}
