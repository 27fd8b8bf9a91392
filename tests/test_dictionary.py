"""Dictionary ranking, pruning and encoding on small built inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators import dictionary as dicts
from clickflow.operators.encode import broadcast_cut, encode_categoricals, kept_sizes
from clickflow.spec import FeatureSpec

ONE = FeatureSpec(dense=(), sparse=("f14",))

# One categorical column with ties, key 0, the largest 32-bit key and NULLs.
GOLDEN_KEYS = [10, 10, 10, 10, 11, 11, 12, 12, 0, 4294967295, None, None]


def _log(spark, keys):
    return spark.createDataFrame([("2023-01-01", 1, k) for k in keys],
                                 "date string, label int, f14 bigint").withColumn(
        "date", F.col("date").cast("date"))


def _sortable(row):
    return tuple((x is None, x) for x in row)


def test_golden_dictionary(spark):
    d = dicts.build_dictionaries(_log(spark, GOLDEN_KEYS), ONE)
    got = {r["key"]: (r["frequency"], r["frequency_rank"], round(r["frequency_share_pct"], 6),
                      round(r["frequency_cumsum_share_pct"], 6)) for r in d.collect()}
    assert got == {10: (4, 1, 0.4, 0.4), 11: (2, 2, 0.2, 0.6), 12: (2, 3, 0.2, 0.8),
                   0: (1, 4, 0.1, 0.9), 4294967295: (1, 5, 0.1, 1.0)}


@pytest.mark.parametrize("max_rank,max_coverage,expected", [
    (None, None, {10: 2, 11: 3, 12: 4, 0: 5, 4294967295: 6, 99: 1, None: 0}),
    (2, None, {10: 2, 11: 3, 12: 1, 0: 1, 4294967295: 1, 99: 1, None: 0}),
    (None, 0.8, {10: 2, 11: 3, 12: 4, 0: 1, 4294967295: 1, 99: 1, None: 0}),
    (None, 0.3, {10: 1, 11: 1, 12: 1, 0: 1, 4294967295: 1, 99: 1, None: 0}),
])
def test_golden_encoding(spark, max_rank, max_coverage, expected):
    d = dicts.build_dictionaries(_log(spark, GOLDEN_KEYS), ONE)
    kept = dicts.prune_dictionary(d, max_rank, max_coverage)
    probe = _log(spark, [10, 11, 12, 0, 4294967295, 99, None])
    out = encode_categoricals(probe.withColumn("k", F.col("f14")), kept, ONE,
                              passthrough=["date", "label", "k"])
    got = {r["k"]: r["f14_idx"] for r in out.collect()}
    assert got == expected


def test_ranged_rank_equals_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for f in ("a", "b", "c"):
        for _ in range(3000):
            key = rng.choice([rng.randrange(0, 50), rng.randrange(0, 2 ** 40),
                              rng.randrange(0, 300)])
            rows.append((f, key))
    counts = (spark.createDataFrame(rows, "feature string, key bigint")
              .groupBy("feature", "key").agg(F.count(F.lit(1)).alias("frequency")))
    plain = sorted(map(tuple, dicts.rank_counts_with_window(counts).collect()))
    for partitions in (1, 3, 40):
        assert sorted(map(tuple, dicts.rank_counts(counts, partitions).collect())) == plain


def test_ranged_rank_on_the_log(spark, tables):
    from clickflow.sources.tables import read_typed_log

    counts = dicts.value_counts(read_typed_log(spark, f"{tables}/typed_log.parquet"))
    plain = sorted(map(tuple, dicts.rank_counts_with_window(counts).collect()))
    assert sorted(map(tuple, dicts.rank_counts(counts, 4).collect())) == plain


def test_pruning_keeps_a_prefix(spark, tables):
    from clickflow.sources.tables import read_typed_log

    d = dicts.build_dictionaries(read_typed_log(spark, f"{tables}/typed_log.parquet"))
    kept = dicts.prune_dictionary(d, 50, 0.9)
    per = kept.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                      F.max("frequency_rank").alias("m")).collect()
    assert all(r["n"] == r["m"] for r in per)
    last = d.groupBy("feature").agg(F.max("frequency_cumsum_share_pct").alias("c")).collect()
    assert all(abs(r["c"] - 1.0) < 1e-12 for r in last)


def test_split_lookup_equals_broadcast_lookup(spark, tables):
    from clickflow.sources.tables import read_typed_log

    typed = read_typed_log(spark, f"{tables}/typed_log.parquet")
    kept = dicts.prune_dictionary(dicts.build_dictionaries(typed), None, None) \
        .select("feature", "key", "frequency_rank").cache()
    sizes = kept_sizes(kept)
    whole = encode_categoricals(typed, kept, sizes=sizes)
    split = encode_categoricals(typed, kept, sizes=sizes, broadcast_budget=300)
    assert broadcast_cut(sizes, 300) < max(sizes.values())
    assert sorted(map(_sortable, whole.collect())) == sorted(map(_sortable, split.collect()))
    assert whole.count() == typed.count()


def test_broadcast_encoding_never_shuffles_the_log(spark, tables):
    from clickflow.sources.tables import read_typed_log

    typed = read_typed_log(spark, f"{tables}/typed_log.parquet")
    kept = dicts.prune_dictionary(dicts.build_dictionaries(typed)) \
        .select("feature", "key", "frequency_rank")
    plan = encode_categoricals(typed, kept, sizes={f"f{i}": 100 for i in range(14, 40)}) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_broadcast_cut():
    assert broadcast_cut({"a": 10, "b": 20}, 100) == 20
    assert broadcast_cut({"a": 10, "b": 200, "c": 300}, 110) == 50
    assert broadcast_cut({}, 10) == 0


def test_no_task_ranks_a_whole_feature_of_unique_keys(spark, monkeypatch):
    counts = spark.range(40_000).select(
        F.lit("f14").alias("feature"), F.abs(F.xxhash64("id")).alias("key"),
        F.lit(1).cast("bigint").alias("frequency"))
    paths = []
    keep = dicts.scratch_path
    monkeypatch.setattr(dicts, "scratch_path",
                        lambda *args: paths.append(keep(*args)) or paths[-1])
    ranked = dicts.rank_counts(counts, 10)
    in_order = [r["key"] for r in ranked.orderBy("frequency_rank").collect()]
    assert in_order == sorted(in_order) and len(in_order) == 40_000
    sizes = [r["count"] for r in spark.read.parquet(paths[0]).groupBy("__part").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 8_000
