"""Approximate queries keep their stated error bounds against exact counts."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickflow.operators import dictionary as dicts
from clickflow.operators import similarity, sketches
from clickflow.sources.tables import read_typed_log


def _exact_counts(typed):
    return {(r["feature"], r["key"]): r["frequency"] for r in dicts.value_counts(typed).collect()}


def test_distinct_keys_within_bounds(spark, tables):
    typed = read_typed_log(spark, f"{tables}/typed_log.parquet")
    exact = {(r[0], r[1]): r[2] for r in dicts.unpivot_keys(typed, [f"f{i}" for i in range(14, 40)],
                                                             keep=["date"])
             .groupBy("date", "feature").agg(F.count_distinct("key")).collect()}
    got = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_keys(typed).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_heavy_keys_complete_and_close(spark, tables):
    typed = read_typed_log(spark, f"{tables}/typed_log.parquet")
    counts = _exact_counts(typed)
    totals = {}
    for (f, _), c in counts.items():
        totals[f] = totals.get(f, 0) + c
    got = {(r[0], r[1]): r[2] for r in sketches.approx_top_keys(typed, 0.01).collect()}
    for fk, c in counts.items():
        if c >= 0.01 * totals[fk[0]]:
            assert fk in got
    for fk, est in got.items():
        assert counts[fk] >= 0.005 * totals[fk[0]]
        assert abs(est - counts[fk]) <= 0.001 * totals[fk[0]]


def test_misra_gries_bound_on_a_skewed_column():
    rng = np.random.default_rng(0)
    values = np.concatenate([np.zeros(5000, np.int64), rng.integers(1, 10**6, 20000)])
    rng.shuffle(values)
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for chunk in np.array_split(values, 13):
        u, c = np.unique(chunk, return_counts=True)
        keys, counts = sketches._merge(keys, counts, u, c.astype(np.int64))
        keys, counts = sketches.misra_gries_reduce(keys, counts, 100)
    est = dict(zip(keys.tolist(), counts.tolist()))
    assert 5000 - len(values) / 101 <= est[0] <= 5000


def test_quantiles_within_rank_error(spark, tables):
    typed = read_typed_log(spark, f"{tables}/typed_log.parquet")
    frame = pq.read_table(f"{tables}/typed_log.parquet").to_pandas()
    for r in sketches.approx_count_quantiles(typed).collect():
        v = frame[r["column"]].dropna().to_numpy()
        if len(v) == 0:
            assert r["value"] is None
            continue
        lo, hi = (v < r["value"]).sum(), (v <= r["value"]).sum()
        assert lo - 0.01 * len(v) <= r["probability"] * len(v) <= hi + 0.01 * len(v)
        assert r["value"] in set(v.tolist())


def test_approximate_neighbours_recall(spark):
    rng = np.random.default_rng(5)
    n, dim = 400, 8
    # Made-up clustered vectors so that neighbours are meaningful.
    centers = rng.normal(size=(20, dim))
    vecs = centers[rng.integers(0, 20, n)] + 0.3 * rng.normal(size=(n, dim))
    kept = spark.createDataFrame([("f1", 1000 + i, i + 1) for i in range(n)],
                                 "feature string, key bigint, frequency_rank int")
    vectors = spark.createDataFrame(
        [("f1", i + 2, [float(x) for x in vecs[i]]) for i in range(n)],
        "feature string, idx int, vector array<float>")
    exact = similarity.similar_keys(kept, vectors, "f1", queries=n, k=10)
    approx = similarity.approx_similar_keys(kept, vectors, "f1", k=10, block=128)
    assert similarity.recall_at_k(approx, exact) >= 0.9
    assert approx.where(F.col("key") == F.col("neighbor")).count() == 0
    assert approx.groupBy("key", "neighbor").count().where("count > 1").count() == 0


def test_neighbours_of_thousands_of_random_vectors(spark):
    n, dim, k = 3500, 64, 10
    vecs = np.random.default_rng(9).normal(size=(n, dim)).astype(np.float32)
    kept = spark.createDataFrame([("f1", 7 * i, i + 1) for i in range(n)],
                                 "feature string, key bigint, frequency_rank int")
    vectors = spark.createDataFrame([("f1", i + 2, vecs[i].tolist()) for i in range(n)],
                                    "feature string, idx int, vector array<float>")
    unit = vecs / np.linalg.norm(vecs.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    expected = np.argsort(-near, axis=1)[:, :k]
    got = similarity.approx_similar_keys(kept, vectors, "f1", k).toPandas()
    assert len(got) == n * k
    found = {key: set(part) for key, part in got.groupby("key")["neighbor"]}
    hits = sum(len(found[7 * i] & {7 * int(j) for j in expected[i]}) for i in range(n))
    assert hits >= 0.99 * n * k
    assert np.allclose(got["similarity"], near[got["key"] // 7, got["neighbor"] // 7])
