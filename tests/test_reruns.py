"""A rerun leaves exactly what its source holds now, also where days or rows have gone."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.plans.preprocess import parse_job, preprocess_pipeline, repack_job
from clickflow.queries.logs import SYNCED_DAYS
from clickflow.sources.sinks import sync_partitions
from clickflow.sources.tables import read_click_log, read_tsv_logs, read_typed_log


def test_pipeline_rerun_drops_days_that_are_gone(spark, small_tables, out_dir):
    lines = spark.read.parquet(f"{small_tables}/log_lines.parquet")
    preprocess_pipeline(spark, f"{small_tables}/log_lines.parquet", f"{out_dir}/a")
    lines.where("day < '05'").write.parquet(f"{out_dir}/few")
    again = preprocess_pipeline(spark, f"{out_dir}/few", f"{out_dir}/a")
    fresh = preprocess_pipeline(spark, f"{out_dir}/few", f"{out_dir}/b")
    assert sorted(map(str, again.collect())) == sorted(map(str, fresh.collect()))


def test_reparsing_a_day_without_rows_empties_its_date(spark, small_tables, out_dir):
    source = f"{small_tables}/click_log.parquet"
    total = parse_job(spark, source, f"{out_dir}/typed").count()
    gone = parse_job(spark, source, f"{out_dir}/one", day="00").count()
    spark.read.parquet(source).where("day <> '00'").write.parquet(f"{out_dir}/rest")
    assert parse_job(spark, f"{out_dir}/rest", f"{out_dir}/typed", day="00").count() == 0
    assert read_typed_log(spark, f"{out_dir}/typed").count() == total - gone


def test_backfill_returns_no_old_rows(spark, small_tables, out_dir):
    source = f"{small_tables}/log_lines.parquet"
    old = repack_job(spark, source, f"{out_dir}/raw").where("day = '03'").count()
    spark.read.parquet(source).where("day <> '03'").write.parquet(f"{out_dir}/rest")
    found = repack_job(spark, f"{out_dir}/rest", f"{out_dir}/raw", days=["03", "04"])
    assert {r.day for r in found.select("day").distinct().collect()} == {"04"}
    assert read_click_log(spark, f"{out_dir}/raw").where("day = '03'").count() == old


def test_a_second_sync_appends_nothing(spark, small_tables, out_dir):
    source = read_click_log(spark, f"{small_tables}/click_log.parquet")
    for _ in range(2):
        sync_partitions(spark, source, f"{out_dir}/copy", present=list(SYNCED_DAYS))
    expected = source.where(~F.col("day").isin(*SYNCED_DAYS)).count()
    assert read_click_log(spark, f"{out_dir}/copy").count() == expected


def test_quotes_in_raw_fields_stay(spark, out_dir):
    spark.createDataFrame([('1\t"a\tb\t"',)], "value string").coalesce(1).write.text(
        f"{out_dir}/gz/day=01")
    row = read_tsv_logs(spark, f"{out_dir}/gz").first()
    assert (row[1], row[2], row[3]) == ('"a', "b", '"')
