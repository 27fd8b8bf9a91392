"""Refreshing landed days replaces those days in every table and nothing else."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickflow.plans.preprocess import merge_dictionary_job, refresh_job
from clickflow.queries.encoding import stored_saved_kept
from clickflow.sources.tables import read_click_log, read_encoded_log, read_typed_log

PARTS = [("repacked", "day", ["03", "04", "05"]),
         ("typed", "date", ["2023-01-04", "2023-01-05", "2023-01-06"]),
         ("encoded", "date", ["2023-01-04", "2023-01-05", "2023-01-06"])]


def files(out_dir):
    found = {}
    for table, column, values in PARTS:
        for folder in os.listdir(f"{out_dir}/{table}"):
            if "=" in folder:
                name = folder.split("=")[1]
                found.setdefault(name in values, set()).update(
                    (table, name, f) for f in os.listdir(f"{out_dir}/{table}/{folder}"))
    return found


def rows(spark, out_dir):
    return [sorted(map(str, read(spark, f"{out_dir}/{table}").collect())) for read, table in
            ((read_click_log, "repacked"), (read_typed_log, "typed"), (read_encoded_log, "encoded"))]


def test_only_landed_days_change(spark, small_tables, out_dir):
    kept = stored_saved_kept(spark, small_tables)
    lines = spark.read.parquet(f"{small_tables}/log_lines.parquet")
    first, now = f"{small_tables}/log_lines.parquet", f"{out_dir}/lines"
    everything = refresh_job(spark, first, f"{out_dir}/t", "2000-01-01 00:00:00 UTC", kept)
    assert everything.count() == lines.where(r"not line rlike '^\r?$'").count()
    before, old = rows(spark, f"{out_dir}/t"), files(f"{out_dir}/t")

    # Day 03 gets a late file, day 04 only blank lines, day 05 loses a line and gets a blank one.
    later = F.lit("2024-01-01 12:00:00 UTC").cast("timestamp")
    extra = lines.where("day = '02'").withColumn("day", F.lit("03")).withColumn("landed_at", later)
    blank = lines.where("day in ('04', '05')").dropDuplicates(["day"]).withColumn(
        "line", F.lit("\r")).withColumn("landed_at", later)
    one = lines.where("day = '05'").exceptAll(lines.where("day = '05'").limit(1))
    (lines.where("day not in ('04', '05')").unionByName(extra).unionByName(blank)
     .unionByName(one).write.parquet(now))

    got = refresh_job(spark, now, f"{out_dir}/t", "2024-01-01 00:00:00 UTC", kept)
    fresh = refresh_job(spark, now, f"{out_dir}/fresh", "2000-01-01 00:00:00 UTC", kept)
    assert {str(r[0]) for r in got.select("date").distinct().collect()} == {
        "2023-01-04", "2023-01-06"}
    assert sorted(map(str, got.collect())) == sorted(map(str, fresh.where(
        "date between '2023-01-04' and '2023-01-06'").collect()))
    after = rows(spark, f"{out_dir}/t")
    assert after == rows(spark, f"{out_dir}/fresh") != before
    assert files(f"{out_dir}/t")[False] == old[False]  # other partitions keep their files

    refresh_job(spark, now, f"{out_dir}/t", "2024-01-01 00:00:00 UTC", kept)
    assert rows(spark, f"{out_dir}/t") == after
    assert refresh_job(spark, now, f"{out_dir}/t", "2030-01-01 00:00:00 UTC", kept).count() == 0
    assert rows(spark, f"{out_dir}/t") == after


def test_merged_features_leave_other_files_alone(spark, small_tables, out_dir):
    saved, typed = (f"{small_tables}/{t}.parquet" for t in ("feature_dictionary", "typed_log"))

    def stored():
        return {d: set(os.listdir(f"{out_dir}/d/{d}")) for d in os.listdir(f"{out_dir}/d")
                if "=" in d}

    first = merge_dictionary_job(spark, saved, typed, f"{out_dir}/d", ["f14"])
    rows, before = sorted(map(str, first.collect())), stored()
    again = merge_dictionary_job(spark, saved, typed, f"{out_dir}/d", ["f14", "f20"])
    after = stored()
    assert {d for d in after if after[d] != before[d]} == {"feature=f14", "feature=f20"}
    others = [r for r in map(str, again.collect()) if "'f20'" not in r]
    assert sorted(others) == [r for r in rows if "'f20'" not in r]
