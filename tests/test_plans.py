"""Physical plans: filters reach the scan, partitions are pruned, no Python in preprocessing."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.operators import dictionary as dicts
from clickflow.operators.logs import parse_logs
from clickflow.plans.preprocess import build_dictionaries_job, parse_job
from clickflow.queries import logs as log_queries
from clickflow.sources.tables import filter_date, read_typed_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, small_tables):
    plan = _plan(log_queries.read_one_day(spark, small_tables, 5))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,05)]" in plan


def test_date_filter_prunes_partitions(spark, small_tables, out_dir):
    dst = os.path.join(out_dir, "typed")
    parse_job(spark, f"{small_tables}/click_log.parquet", dst)
    plan = _plan(filter_date(read_typed_log(spark, dst), "2023-01-05"))
    assert "PartitionFilters: [isnotnull(date" in plan


def test_feature_filter_prunes_dictionary_folders(spark, small_tables, out_dir):
    dst = os.path.join(out_dir, "dicts")
    build_dictionaries_job(spark, f"{small_tables}/typed_log.parquet", dst)
    plan = _plan(spark.read.parquet(dst).where(F.col("feature") == "f20").select("key"))
    assert "PartitionFilters: [isnotnull(feature" in plan
    assert "ReadSchema: struct<key:bigint>" in plan


def test_parsing_runs_without_python(spark, small_tables):
    from clickflow.sources.tables import read_click_log

    plan = _plan(parse_logs(read_click_log(spark, f"{small_tables}/click_log.parquet")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]),
                          st.one_of(st.integers(0, 40), st.integers(0, 2 ** 62))),
                min_size=1, max_size=300),
       st.integers(1, 9))
def test_ranged_rank_equals_window(spark, pairs, partitions):
    counts = (spark.createDataFrame(pairs, "feature string, key bigint")
              .groupBy("feature", "key").agg(F.count(F.lit(1)).alias("frequency")))
    assert sorted(map(tuple, dicts.rank_counts(counts, partitions).collect())) == \
        sorted(map(tuple, dicts.rank_counts_with_window(counts).collect()))


def test_each_lookup_broadcasts_only_its_own_features_keys(spark):
    from clickflow.operators.encode import encode_categoricals
    from clickflow.spec import FeatureSpec

    spec = FeatureSpec(dense=(), sparse=("f14", "f15"))
    logs = spark.createDataFrame([(None, 1, 7, 8), (None, 0, 8, None)],
                                 "date date, label int, f14 bigint, f15 bigint")
    kept = spark.createDataFrame([("f14", 7, 1), ("f15", 8, 1), ("f15", 7, 2)],
                                 "feature string, key bigint, frequency_rank bigint")
    encoded = encode_categoricals(logs, kept, spec)
    assert sorted(r[2:] for r in encoded.collect()) == [(1, 0), (2, 2)]
    plan = _plan(encoded)
    for feature in spec.sparse:
        assert f"= {feature})" in plan  # the broadcast side is cut down to one feature
    assert "ReusedExchange" not in plan and "struct(feature" not in plan
