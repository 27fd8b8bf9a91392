"""The whole pipeline on small made-up documents: what must go goes, the rest is packed."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def test_pipeline_keeps_clean_documents(spark, out_dir):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    clean = {i: text(60) for i in range(30)}
    passage, item = text(70), text(25)
    docs = clean | {100: None, 101: "123", 102: clean[3], 103: f"{text(60)} {item} {text(9)}",
                    104: f"{passage}\n{text(60)}", 105: f"{passage}\n{text(60)}",
                    106: clean[5].replace(clean[5].split()[30], "new")}
    spark.createDataFrame([(k, v, "en" if k % 2 else None, "s", 1) for k, v in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{out_dir}/benchmark.parquet")
    assert len(STAGES) == 5
    tokens = {r.doc_id: r.doc_tokens for r in run(spark, out_dir).collect()}
    assert set(tokens) == set(clean) | {104, 105}
    assert tokens[105] < 0.7 * tokens[104]
