"""Streams survive restarts: files landing over several runs, late days included."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickflow.operators.logs import repack_lines
from clickflow.sources.tables import read_click_log, read_log_lines
from clickflow.streaming import jobs
from tests.helpers import bag


def _land(spark, lines, landing, files):
    """Write each source file's lines as its own Parquet file in the landing folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(landing, exist_ok=True)
    for name in files:
        rows = lines.where(F.col("source_file") == name).toPandas()
        pq.write_table(pa.Table.from_pandas(rows, preserve_index=False),
                       os.path.join(landing, name.replace("/", "_") + ".parquet"))


def test_repack_stream_resumes_without_loss_or_repeats(spark, small_tables, out_dir):
    lines = read_log_lines(spark, f"{small_tables}/log_lines.parquet")
    files = [r[0] for r in lines.groupBy("source_file").agg(F.max("landed_at").alias("t"))
             .orderBy("t", "source_file").select("source_file").collect()]
    landing = os.path.join(out_dir, "landing")
    target, checkpoint = os.path.join(out_dir, "repacked"), os.path.join(out_dir, "ck")
    half = len(files) // 2
    # Land the first half, run, then land the rest (late files included) and run again.
    _land(spark, lines, landing, files[:half])
    jobs.stream_repack(spark, landing, target, checkpoint, files_per_batch=2)
    first = read_click_log(spark, target).count()
    _land(spark, lines, landing, files[half:])
    jobs.stream_repack(spark, landing, target, checkpoint, files_per_batch=3)
    # A third run with nothing new changes nothing.
    jobs.stream_repack(spark, landing, target, checkpoint)
    got = read_click_log(spark, target)
    expected = repack_lines(lines)
    assert 0 < first < got.count()
    assert bag(got.collect()) == bag(expected.select(*got.columns).collect())


def test_key_count_stream_resumes_without_double_counting(spark, small_tables, out_dir):
    from clickflow.operators.dictionary import value_counts
    from clickflow.spec import DEFAULT_SPEC

    import pyarrow.parquet as pq

    source = f"{small_tables}/typed_log.parquet"
    typed = spark.read.parquet(source)
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    table = pq.read_table(source)
    half = table.num_rows // 2
    parts = [table.slice(0, half), table.slice(half)]
    target, checkpoint = os.path.join(out_dir, "counts"), os.path.join(out_dir, "ck")
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(landing, f"part{i}.parquet"))
        stream = jobs.read_landing(spark, landing, DEFAULT_SPEC.typed_schema())
        jobs.stream_running_counts(jobs.key_count_updates(stream), target, checkpoint)
    got = jobs.latest_values(spark, target, ["feature", "key"],
                             "feature string, key bigint, frequency bigint")
    assert bag(got.collect()) == bag(value_counts(typed).collect())


def _as_folder(out_dir, name, rows, *partition_by):
    """A tables' folder in which the table ``name`` is a folder of several files."""
    folder = os.path.join(out_dir, "tables")
    rows.repartition(3).write.partitionBy(*partition_by).parquet(f"{folder}/{name}.parquet")
    return folder


def test_click_rates_by_day_of_a_table_in_several_files(spark, small_tables, out_dir):
    from clickflow.queries.streams import stream_click_rate_by_day

    lines = read_log_lines(spark, f"{small_tables}/log_lines.parquet")
    folder = _as_folder(out_dir, "log_lines", lines)
    got = bag(stream_click_rate_by_day(spark, folder).collect())
    assert got and got == bag(stream_click_rate_by_day(spark, small_tables).collect())


def test_key_counts_of_a_table_in_folders_by_date(spark, small_tables, out_dir):
    from clickflow.operators.dictionary import value_counts
    from clickflow.queries.streams import stream_key_counts, stream_parse_logs
    from clickflow.sources.tables import read_typed_log

    typed = read_typed_log(spark, f"{small_tables}/typed_log.parquet")
    folder = _as_folder(out_dir, "typed_log", typed, "date")
    got = bag(stream_key_counts(spark, folder).collect())
    assert got and got == bag(value_counts(typed).collect())
    # Partition columns are rows' values too.
    clicks = spark.read.parquet(f"{small_tables}/click_log.parquet")
    _as_folder(out_dir, "click_log", clicks, "day")
    parsed = stream_parse_logs(spark, folder)
    expected = stream_parse_logs(spark, small_tables)
    assert bag(parsed.collect()) == bag(expected.collect())


def test_running_counts_keep_their_state_on_disk(spark, small_tables, out_dir):
    from clickflow.spec import DEFAULT_SPEC

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    rows = jobs.read_landing(spark, small_tables, DEFAULT_SPEC.typed_schema(), "typed_log*.parquet")
    query = jobs.stream_running_counts(jobs.key_count_updates(rows), f"{out_dir}/counts",
                                       f"{out_dir}/ck")
    state = query.recentProgress[0].stateOperators[0]
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
