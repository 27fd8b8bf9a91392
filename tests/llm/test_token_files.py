"""Grammar compression and token files give back exactly what went in."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickflow.llm.grammar import compress
from clickflow.llm.token_files import read_token_files, shard_grammar, write_token_files
from clickflow.llm.tokens import tokenizer_json


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=80), st.integers(0, 80), st.integers(0, 80))
def test_any_range_decodes(ids, start, stop):
    grammar = compress(np.array(ids, np.uint32), least_uses=2)
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_repeated_text_becomes_rules():
    grammar = compress(np.array([5, 6, 7, 8] * 1000, np.uint32))
    assert len(grammar.symbols) < 50 and len(grammar.left)
    assert grammar.sizes().sum() == 4000


def test_no_frequent_pair_is_left():
    ids = np.random.default_rng(5).zipf(1.3, 60_000).clip(max=3000).astype(np.uint32)
    grammar = compress(ids)
    assert (grammar.decode() == ids).all()
    pairs = Counter(p for p in zip(grammar.symbols.tolist(), grammar.symbols[1:].tolist())
                    if p[0] != p[1])
    assert max(pairs.values()) < 4


def test_files_hold_the_ids_in_document_order(spark, out_dir):
    texts = {k: " ".join(["river", "stone", str(k)] * (k % 7)) for k in range(300, 0, -1)}
    texts |= {301: None, 302: "", 303: "word " * 5000}
    df = spark.createDataFrame([(k, v, 1) for k, v in texts.items()],
                               "doc_id long, text string, part int")
    write_token_files(df, f"{out_dir}/files", shard_bytes=5000)
    got = {r.doc_id: r for r in read_token_files(spark, f"{out_dir}/files").collect()}
    tokenizer, start = Tokenizer.from_str(tokenizer_json()), 0
    for k in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[k] or "").ids, 0], "<u4")
        assert tuple(got[k]) == (k, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    row = spark.read.parquet(f"{out_dir}/files").where("array_contains(doc_id, 303)").first()
    end = sum(row.doc_tokens[:row.doc_id.index(303) + 1])
    assert shard_grammar(row.asDict()).decode(end - 3, end).tolist() == \
        [*tokenizer.encode("word " * 5000).ids[-2:], 0]


def test_no_documents_give_no_rows(spark, out_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(empty, f"{out_dir}/files")
    assert read_token_files(spark, f"{out_dir}/files").count() == 0
