"""Encoding by parts equals whole-text encoding; packing keeps every token once."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickflow.llm.packing import pack, pack_documents
from clickflow.llm.tokens import TextEncoder, piece_starts, text_encoder, tokenizer_json

PARTS = ["the", "don't", "we'll", " ", "  ", "\n", "\t ", ",", "'s", "É", "²3", "x1", "漢字", "🙂",
         "<|endoftext|>", " ", "...", "'", " '", "\r\n", "a"]


TOKENIZER = Tokenizer.from_str(tokenizer_json())


def plain(texts):
    return [np.array(e.ids, "<u4").tobytes()
            for e in TOKENIZER.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=4))
def test_ids_by_parts_equal_whole_text_ids(texts):
    ids, ends = text_encoder(tokenizer_json()).encode(texts)
    got = [ids[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
    assert got == [ids + bytes(4) for ids in plain(texts)]


def test_an_added_token_inside_a_word_gives_its_id():
    spec = json.loads(tokenizer_json())
    spec["added_tokens"].append(dict(spec["added_tokens"][0], id=50257, content="qzx"))
    whole = Tokenizer.from_str(json.dumps(spec))
    ids, _ = TextEncoder(json.dumps(spec)).encode(["aqzx qzx"])
    assert 50257 in ids
    assert ids.tolist() == whole.encode("aqzx qzx", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize(("text", "parts"), [
    ("End.\nThe end", ["End", ".", "\n", "The", " end"]),
    ("a.\tÉte", ["a", ".", "\t", "Éte"]),
    ("a.\n\nThe", ["a", ".\n\nThe"]),  # of several line ends, the last is a piece of its own
])
def test_words_after_a_line_end_are_parts_of_their_own(text, parts):
    raw = text.encode()
    cuts = [0, *np.flatnonzero(piece_starts(np.frombuffer(raw, np.uint8))).tolist(), len(raw)]
    assert [raw[a:b].decode() for a, b in zip(cuts, cuts[1:])] == parts
    assert text_encoder(tokenizer_json()).encode([text])[0].tobytes() == plain([text])[0] + bytes(4)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 70), max_size=30))
def test_pack_places_each_token_once_without_gaps(sizes):
    rows = pack(sizes, 16)
    docs, sequences = defaultdict(list), defaultdict(list)
    for d, start, n, k, offset in rows:
        docs[d].append((start, n))
        sequences[k].append((offset, n))
    assert sum(n for v in docs.values() for _, n in v) == sum(sizes)
    for pieces in [*docs.values(), *sequences.values()]:
        at = 0
        for start, n in sorted(pieces):
            assert start == at and n > 0
            at += n
    for v in sequences.values():
        total = sum(n for _, n in v)
        assert total <= 16 and total & (total - 1) == 0


def test_packed_documents_match_their_ids(spark):
    texts = {1: "one two, three", 2: None, 3: "", 4: "word " * 900, 5: "one two, three", 7: "x\n y"}
    df = spark.createDataFrame([(k, v, "en", 5) for k, v in texts.items()],
                               "doc_id long, text string, length string, start long")
    ids = dict(zip(texts, plain([t or "" for t in texts.values()])))
    pieces = defaultdict(list)
    for r in pack_documents(df, length=256).collect():
        whole = ids[r.doc_id] + bytes(4)
        assert r.doc_tokens * 4 == len(whole)
        assert r.ids_crc32 == zlib.crc32(whole[4 * r.start:4 * (r.start + r.length)])
        pieces[r.doc_id].append(r.length)
    assert {k: sum(v) for k, v in pieces.items()} == {k: len(v) // 4 + 1 for k, v in ids.items()}
    assert pack_documents(df.limit(0)).count() == 0
