"""Partitioned writes replace only what they write; reruns change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickflow.plans.preprocess import (
    build_dictionaries_job,
    compact_job,
    parse_job,
    repack_job,
)
from clickflow.sources.sinks import sync_partitions
from clickflow.sources.tables import read_click_log, read_dictionary, read_typed_log
from tests.helpers import bag


def _files_per_partition(path):
    counts = {}
    for d in os.listdir(path):
        if "=" in d:
            counts[d] = len([f for f in os.listdir(os.path.join(path, d))
                             if f.endswith(".parquet")])
    return counts


def test_reparse_one_day_keeps_other_dates(spark, small_tables, out_dir):
    src = f"{small_tables}/click_log.parquet"
    dst = os.path.join(out_dir, "typed")
    parse_job(spark, src, dst)
    before = bag(read_typed_log(spark, dst).collect())
    parse_job(spark, src, dst, day="00")
    parse_job(spark, src, dst, day=0)
    assert bag(read_typed_log(spark, dst).collect()) == before
    assert max(_files_per_partition(dst).values()) <= 10


def test_backfill_replaces_only_listed_days(spark, small_tables, out_dir):
    src = f"{small_tables}/log_lines.parquet"
    dst = os.path.join(out_dir, "repacked")
    repack_job(spark, src, dst)
    before = bag(read_click_log(spark, dst).collect())
    repack_job(spark, src, dst, days=[12, 13, "14"])
    assert bag(read_click_log(spark, dst).collect()) == before


def test_rebuild_one_feature_keeps_the_others(spark, small_tables, out_dir):
    src = f"{small_tables}/typed_log.parquet"
    dst = os.path.join(out_dir, "dicts")
    build_dictionaries_job(spark, src, dst)
    before = bag(read_dictionary(spark, dst).collect())
    build_dictionaries_job(spark, src, dst, features=["f20"])
    assert bag(read_dictionary(spark, dst).collect()) == before


def test_compact_bounds_files_and_keeps_rows(spark, small_tables, out_dir):
    src = f"{small_tables}/typed_log.parquet"
    dst = os.path.join(out_dir, "compact")
    out = compact_job(spark, src, dst, files=2)
    assert bag(out.collect()) == bag(read_typed_log(spark, src).collect())
    assert max(_files_per_partition(dst).values()) <= 2


def test_sync_appends_missing_days_once(spark, small_tables, out_dir):
    source = read_click_log(spark, f"{small_tables}/click_log.parquet")
    target = os.path.join(out_dir, "target")
    present = [f"{d:02d}" for d in range(0, 15)]
    # The target starts with days 00..14 already copied.
    source.where(F.col("day").isin(present)).write.partitionBy("day").parquet(target)
    appended = sync_partitions(spark, source, target)
    assert bag(appended.collect()) == bag(source.where(~F.col("day").isin(present)).collect())
    again = sync_partitions(spark, source, target)
    assert again.count() == 0
    assert read_click_log(spark, target).count() == source.count()


def test_parse_limit_is_exact(spark, small_tables, out_dir):
    src = f"{small_tables}/click_log.parquet"
    assert parse_job(spark, src, os.path.join(out_dir, "five"), limit=5).count() == 5
    assert parse_job(spark, src, os.path.join(out_dir, "none"), limit=0).count() == 0


def test_quarantine_splits_lines(spark, small_tables, out_dir):
    from clickflow.operators.logs import quarantine_lines, well_formed_lines
    from clickflow.plans.preprocess import quarantine_job
    from clickflow.sources.tables import read_log_lines

    lines = read_log_lines(spark, f"{small_tables}/log_lines.parquet")
    bad = quarantine_job(spark, f"{small_tables}/log_lines.parquet",
                         os.path.join(out_dir, "q"), os.path.join(out_dir, "clean"))
    assert bag(bad.collect()) == bag(quarantine_lines(lines).collect())
    clean = read_click_log(spark, os.path.join(out_dir, "clean"))
    assert clean.count() == well_formed_lines(lines).count()
    assert clean.count() + bad.count() == lines.count()
    assert clean.where(F.col("_c0") == "label").count() == 0
