"""Readers: raw tab-separated files and SQL views."""

from __future__ import annotations

import gzip
import os

from clickflow.operators.logs import repack_lines
from clickflow.sources.tables import read_tsv_logs, register_tables
from tests.helpers import bag


def test_gzip_tsv_reads_like_repacked_lines(spark, out_dir):
    # Made-up log lines: a full row, a short row, a row with extra fields and empty fields.
    full = "\t".join(["1"] + [str(i) for i in range(13)] + [f"{i:08x}" for i in range(26)])
    short = "0\t5\t\t7"
    extra = full + "\tEXTRA\tMORE"
    lines = [full, short, extra]
    folder = os.path.join(out_dir, "gz", "day=05")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "part-0.tsv.gz"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    got = read_tsv_logs(spark, os.path.join(out_dir, "gz"))
    expected = repack_lines(spark.createDataFrame([("05", x) for x in lines], "day string, line string"))
    assert got.columns == expected.columns
    assert bag(got.collect()) == bag(expected.collect())


def test_tables_are_exposed_to_sql(spark, small_tables):
    register_tables(spark, small_tables, ["typed_log"])
    n = spark.sql("SELECT count(*) AS n FROM typed_log").first()["n"]
    assert n == spark.read.parquet(f"{small_tables}/typed_log.parquet").count()


def test_repack_tsv_job_writes_days(spark, out_dir):
    from clickflow.plans.preprocess import repack_tsv_job

    # Made-up rows for two days.
    for day, label in (("00", "1"), ("01", "0")):
        folder = os.path.join(out_dir, "gz", f"day={day}")
        os.makedirs(folder)
        with gzip.open(os.path.join(folder, "part-0.tsv.gz"), "wt") as f:
            f.write(f"{label}\t3\n")
    out = repack_tsv_job(spark, os.path.join(out_dir, "gz"), os.path.join(out_dir, "pq"))
    assert sorted((r["day"], r["_c0"], r["_c1"]) for r in out.collect()) == \
        [("00", "1", "3"), ("01", "0", "3")]
