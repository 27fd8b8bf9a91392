"""Model jobs on Spark: scoring and gradients against NumPy, checkpoints, resume."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.operators import model, network
from clickflow.queries import model as model_queries


def _joined(rows, vectors, ckpt, **options):
    """The rows with their vectors attached by joins, apart from the gathering path."""
    return model.attach_embeddings(
        rows, "sparse", list(ckpt.spec.sparse_features), model.embedding_table(vectors),
        model.table_sizes(vectors), ckpt.spec.embedding_dim, **options)


def _numpy_inputs(rows, vectors, ckpt):
    frame = _joined(rows, vectors, ckpt).toPandas()
    dense = np.stack(frame["dense"].to_numpy()).astype(float)
    emb = np.stack([np.stack(frame[f"__e{i}"].to_numpy()) for i in range(26)], axis=1)
    return frame, dense, emb.astype(float)


def test_scores_match_numpy(spark, small_tables):
    rows, ckpt = model_queries.model_inputs(spark, small_tables)
    _, vectors = model_queries.load_saved(spark, small_tables)
    frame, dense, emb = _numpy_inputs(rows, vectors, ckpt)
    expected = network.forward(dense, emb, ckpt.dense, ckpt.final)
    scored = model.apply_model(rows, ckpt, "logit")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"\bExchange|SortMergeJoin", plan)  # the log is never shuffled
    got = scored.toPandas()
    assert np.sort(got["logit"].to_numpy()) == pytest.approx(np.sort(expected), abs=1e-9)
    # Tables beyond the budget are joined instead and give the same scores.
    ckpt.tables = None
    joined = model.with_embeddings(rows, vectors, ckpt, budget_bytes=0)
    assert ckpt.tables is None
    again = model.apply_model(joined, ckpt, "logit").toPandas()
    assert np.sort(again["logit"].to_numpy()) == pytest.approx(np.sort(expected), abs=1e-9)
    z = np.array(model.apply_model(joined, ckpt, "z", ()).toPandas()["z"].tolist())
    v0 = network.dense_tower(dense, ckpt.dense)
    vecs = np.concatenate([v0[:, None], emb], axis=1)
    pairs = [(vecs[:, i] * vecs[:, j]).sum(axis=1) for i in range(27) for j in range(i + 1, 27)]
    plain = np.column_stack([v0, *pairs])
    assert np.sort(z.sum(axis=1)) == pytest.approx(np.sort(plain.sum(axis=1)), abs=1e-6)


def test_gradients_do_not_depend_on_partitioning(spark, small_tables):
    rows, ckpt = model_queries.model_inputs(spark, small_tables)
    one = {(r["tensor"], r["row"]): np.array(r["grad"])
           for r in model.batch_gradients(rows.coalesce(1), ckpt).collect()}
    many = {(r["tensor"], r["row"]): np.array(r["grad"])
            for r in model.batch_gradients(rows.repartition(7), ckpt).collect()}
    assert one.keys() == many.keys()
    assert all(np.allclose(one[k], many[k], rtol=1e-9, atol=1e-12) for k in one)


def test_index_outside_table_fails(spark, small_tables):
    ckpt, vectors = model_queries.load_saved(spark, small_tables)
    rows = spark.createDataFrame([([0.0] * 13, [10 ** 6] * 26, 1)],
                                 "dense array<float>, sparse array<int>, label int")
    for budget in (0, model.TABLE_BUDGET_BYTES):
        ckpt.tables = None
        ready = model.with_embeddings(rows, vectors, ckpt, budget)
        with pytest.raises(Exception, match="index out of range"):
            model.apply_model(ready, ckpt, "logit", ("label",)).collect()


def test_validate_checkpoint_flags_a_bad_tensor(spark, small_tables):
    from clickflow.sources.tables import (
        read_embedding_vectors,
        read_model_spec,
        read_model_weights,
    )

    spec = read_model_spec(spark, f"{small_tables}/model_spec.parquet")
    weights = read_model_weights(spark, f"{small_tables}/model_weights.parquet")
    vectors = read_embedding_vectors(spark, f"{small_tables}/embedding_vectors.parquet")
    assert model.validate_checkpoint(spec, weights, vectors).where("not ok").count() == 0
    broken = weights.where(~((F.col("tensor") == "dense.0.weight") & (F.col("row") == 0)))
    bad = [r["item"] for r in model.validate_checkpoint(spec, broken, vectors)
           .where("not ok").collect()]
    assert bad == ["dense.0.weight"]


def test_vectors_beyond_the_broadcast_budget_are_joined_the_same(spark, small_tables):
    ckpt, vectors = model_queries.load_saved(spark, small_tables)
    rows, _ = model_queries.model_inputs(spark, small_tables)
    features, sizes = ckpt.spec.sparse_features, model.table_sizes(vectors)
    whole = _joined(rows, vectors, ckpt)
    split = _joined(rows, vectors, ckpt, budget_bytes=20_000)
    cols = ["date", "label", "sparse"] + [f"__e{i}" for i in range(len(features))]

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(map(key, whole.select(*cols).collect())) == \
        sorted(map(key, split.select(*cols).collect()))
    from clickflow.operators.encode import broadcast_cut

    budget_rows = 20_000 // (4 * ckpt.spec.embedding_dim + 48)
    assert broadcast_cut(sizes, budget_rows) < max(sizes.values())
