"""Preprocessing jobs: paths in, partitioned Parquet tables out.

Every job takes its source and target paths as arguments and writes with
dynamic partition overwrite, so rerunning a job for some days, dates or
features replaces exactly those partitions and keeps the rest of the target.
Jobs return a DataFrame over what they wrote, read back from the target.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.parsing import date_to_day_label, day_label
from clickflow.operators import dictionary as dicts
from clickflow.operators.encode import (
    DEFAULT_BROADCAST_BUDGET,
    bounded_sizes,
    encode_categoricals,
)
from clickflow.operators.logs import parse_logs, quarantine_lines, repack_lines, well_formed_lines
from clickflow.sources.sinks import (
    existing_partition_values,
    replace_partitions,
    spread_over_files,
    write_one_partition,
    write_partitioned,
    write_whole_table,
)
from clickflow.sources.tables import (
    encoded_schema,
    filter_date,
    filter_day,
    read_click_log,
    read_dictionary,
    read_encoded_log,
    read_log_lines,
    read_tsv_logs,
    read_typed_log,
)
from clickflow.spec import DEFAULT_MAX_COVERAGE, DEFAULT_MAX_RANK, DEFAULT_SPEC, FeatureSpec

DEFAULT_FILES_PER_PARTITION = 10


def repack_job(spark: SparkSession, src_path: str, dst_path: str,
               days: Sequence[str | int] | None = None, mode: str = "overwrite",
               spec: FeatureSpec = DEFAULT_SPEC,
               files: int | None = None) -> DataFrame:
    """Landed raw lines to the repacked log, partitioned by ``day``.

    With ``days=None`` every day is repacked and the whole target replaced.
    With a list of days, one scan reads just those days and only their
    partitions are replaced; other days of the target stay as they are.
    """
    lines = read_log_lines(spark, src_path)
    if days is not None:
        labels = [day_label(d) for d in days]
        lines = lines.where(F.col("day").isin(labels))
    raw = repack_lines(lines, spec)
    if days is None and mode == "overwrite":
        write_whole_table(raw, dst_path, spec.day_col, files)
    else:
        write_partitioned(raw, dst_path, spec.day_col, mode, files)
    repacked = read_click_log(spark, dst_path, spec)
    if days is not None:
        # A listed day without lines keeps its old partition, which isn't part of the result.
        landed = [r[0] for r in lines.select("day").distinct().collect()]
        repacked = repacked.where(F.col(spec.day_col).isin(landed))
    return repacked


def repack_tsv_job(spark: SparkSession, src_path: str, dst_path: str,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw gzip TSV files under ``day=DD`` folders to the repacked Parquet log.

    Values are kept unchanged; the whole target is replaced.  Each gzip file
    is read by one task, so the rows are spread before writing.
    """
    raw = read_tsv_logs(spark, src_path, spec)
    (spread_over_files(raw, spec.day_col, None)
     .write.mode("overwrite").partitionBy(spec.day_col).parquet(dst_path))
    return read_click_log(spark, dst_path, spec)


def quarantine_job(spark: SparkSession, src_path: str, quarantine_path: str,
                   clean_path: str | None = None,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Write malformed raw lines to their own table; repack well-formed ones.

    Returns the quarantined lines.  With ``clean_path`` the well-formed lines
    are repacked there, partitioned by day.
    """
    lines = read_log_lines(spark, src_path)
    (spread_over_files(quarantine_lines(lines, spec), "day", None)
     .write.mode("overwrite").partitionBy("day").parquet(quarantine_path))
    if clean_path is not None:
        (spread_over_files(repack_lines(well_formed_lines(lines, spec), spec),
                           spec.day_col, None)
         .write.mode("overwrite").partitionBy(spec.day_col).parquet(clean_path))
    schema = "source_file string, line_no bigint, day string, reason string, line string"
    return spark.read.schema(schema).parquet(quarantine_path).select(
        "source_file", "line_no", "day", "reason", "line")


def parse_job(spark: SparkSession, src_path: str, dst_path: str,
              day: str | int | None = None, limit: int | None = None,
              files: int | None = DEFAULT_FILES_PER_PARTITION,
              mode: str = "overwrite", spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Repacked log to the typed log, partitioned by ``date``.

    ``day`` restricts the run to one day (day 0 included); ``limit`` keeps
    at most that many rows (only ``None`` means no limit).  A run over all days
    replaces the whole target, a run over one day that date, even if it has no
    rows any more; at most ``files`` files are written per date.
    """
    raw = filter_day(read_click_log(spark, src_path, spec), day, spec.day_col)
    typed = parse_logs(raw, spec)
    if limit is not None:
        typed = typed.limit(int(limit))
    if mode != "overwrite" or limit is not None:
        write_partitioned(typed, dst_path, spec.date_col, mode, files)
    elif day is None:
        write_whole_table(typed, dst_path, spec.date_col, files)
    date = None
    if day is not None:
        date = dt.date.fromisoformat(str(spec.base_date)) + dt.timedelta(int(day_label(day)))
        if mode == "overwrite" and limit is None:
            write_one_partition(typed, dst_path, spec.date_col, str(date), files)
    return filter_date(read_typed_log(spark, dst_path, spec), date, spec.date_col)


def compact_job(spark: SparkSession, src_path: str, dst_path: str,
                files: int = DEFAULT_FILES_PER_PARTITION,
                spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rewrite the typed log by date into at most ``files`` files per date."""
    typed = read_typed_log(spark, src_path, spec)
    (spread_over_files(typed, spec.date_col, files)
     .write.mode("overwrite").partitionBy(spec.date_col).parquet(dst_path))
    return read_typed_log(spark, dst_path, spec)


def write_dictionary(dictionary: DataFrame, dst_path: str, mode: str = "overwrite",
                     whole: bool = False) -> None:
    """Store a dictionary partitioned by feature, each file in rank order.

    With ``whole`` the target is replaced, otherwise only the features given.

    The rebalance hint lets adaptive execution size the write tasks (a
    feature with very many keys is split over several files, small ones are
    combined); sorting within files by rank lets a rank filter skip whole
    row groups on read.
    """
    (dictionary.select(*dicts.DICTIONARY_COLUMNS)
     .hint("rebalance", "feature")
     .sortWithinPartitions("feature", "frequency_rank")
     .write.mode(mode).option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("feature").parquet(dst_path))


def build_dictionaries_job(spark: SparkSession, src_path: str, dst_path: str,
                           features: Sequence[str] | None = None,
                           spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Build the dictionaries of ``features`` (default all) from one scan.

    Only the features built are replaced in the target store.
    """
    typed = read_typed_log(spark, src_path, spec)
    dictionary = dicts.build_dictionaries(typed, spec, features)
    write_dictionary(dictionary, dst_path, whole=features is None)
    out = read_dictionary(spark, dst_path)
    if features is not None:
        out = out.where(F.col("feature").isin(list(features)))
    return out


def merge_dictionary_job(spark: SparkSession, saved_path: str, typed_path: str,
                         dst_path: str, features: Sequence[str] = ("f14",),
                         spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Replace chosen features of a dictionary store with fresh builds.

    ``dst_path`` is partitioned by feature.  Features it lacks are first taken from the
    saved dictionary, exact repeats once; a kept feature with two different rows for one
    key fails the job.  Those it has already, apart from the chosen ones, are not touched.
    """
    features = list(features)
    stored = existing_partition_values(spark, dst_path, "feature")
    saved = read_dictionary(spark, saved_path)
    kept = dicts.trusted_dictionary(saved.where(~F.col("feature").isin(features)))
    if stored:
        kept = kept.where(~F.col("feature").isin(stored))
    write_dictionary(kept, dst_path)
    fresh = dicts.build_dictionaries(read_typed_log(spark, typed_path, spec), spec, features)
    replace_partitions(fresh, dst_path, "feature", features, sort_cols=["frequency_rank"])
    return read_dictionary(spark, dst_path)


def kept_dictionary(dictionary: DataFrame, max_rank: int | None,
                    max_coverage: float | None) -> DataFrame:
    """The kept ``(feature, key, frequency_rank)`` rows of a stored dictionary."""
    return (dicts.prune_dictionary(dictionary, max_rank, max_coverage)
            .select("feature", "key", "frequency_rank"))


def encode_job(spark: SparkSession, logs_path: str, dicts_path: str, dst_path: str,
               date=None, max_rank: int | None = DEFAULT_MAX_RANK,
               max_coverage: float | None = DEFAULT_MAX_COVERAGE,
               files: int | None = None, build: bool = True,
               spec: FeatureSpec = DEFAULT_SPEC,
               broadcast_budget: int = DEFAULT_BROADCAST_BUDGET) -> DataFrame:
    """Encode the typed log with its pruned dictionary, by date.

    With ``build=True`` the dictionary is first built over all dates and
    stored at ``dicts_path`` by feature; the lookups then read that stored
    table.  ``date`` encodes one date and replaces it, even if it has no rows any
    more; otherwise the whole target is replaced.
    """
    if build:
        build_dictionaries_job(spark, logs_path, dicts_path, spec=spec)
    kept = kept_dictionary(read_dictionary(spark, dicts_path), max_rank, max_coverage)
    logs = filter_date(read_typed_log(spark, logs_path, spec), date, spec.date_col)
    sizes = bounded_sizes(kept, max_rank, spec.sparse, broadcast_budget)
    encoded = encode_categoricals(logs, kept, spec, sizes, broadcast_budget)
    if date is None:
        write_whole_table(encoded, dst_path, spec.date_col, files)
    else:
        write_one_partition(encoded, dst_path, spec.date_col, str(date), files)
    return filter_date(read_encoded_log(spark, dst_path, spec), date, spec.date_col)


def preprocess_pipeline(spark: SparkSession, lines_path: str, out_dir: str,
                        max_rank: int | None = DEFAULT_MAX_RANK,
                        max_coverage: float | None = DEFAULT_MAX_COVERAGE,
                        files: int | None = DEFAULT_FILES_PER_PARTITION,
                        spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw landed lines to the encoded table, each stage reading the previous one.

    Writes ``repacked/`` by day, ``typed/`` by date, ``dicts/`` by feature
    and ``encoded/`` by date under ``out_dir``; a rerun replaces them.
    """
    out_dir = out_dir.rstrip("/")
    repack_job(spark, lines_path, f"{out_dir}/repacked", spec=spec)
    parse_job(spark, f"{out_dir}/repacked", f"{out_dir}/typed", files=files, spec=spec)
    return encode_job(spark, f"{out_dir}/typed", f"{out_dir}/dicts", f"{out_dir}/encoded",
                      max_rank=max_rank, max_coverage=max_coverage, spec=spec)


def landed_days(lines: DataFrame, since) -> list[str]:
    """Days with a line that landed after ``since``, a timestamp or its text with a time zone."""
    late = lines.where(F.col("landed_at") > F.lit(since).cast("timestamp"))
    return sorted(r[0] for r in late.select("day").distinct().collect())


def refresh_job(spark: SparkSession, lines_path: str, out_dir: str, since, kept: DataFrame,
                max_rank: int | None = DEFAULT_MAX_RANK, files: int | None = None,
                spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Process again every day that got a line after ``since``; leave other days alone.

    All lines of such a day are read, so a file that lands late is added to the ones that
    came before.  Its partitions are replaced in ``repacked/``, ``typed/`` and
    ``encoded/`` under ``out_dir``, each read by the next stage, and are left empty if the
    day has only blank lines.  A run that broke off can be repeated with the same
    ``since``.  ``kept`` holds the kept keys ``(feature, key, frequency_rank)`` of the
    dictionary to encode with.  Returns the encoded rows of the refreshed days.
    """
    out_dir = out_dir.rstrip("/")
    lines = read_log_lines(spark, lines_path)
    days = landed_days(lines, since)
    dates = [str(dt.date.fromisoformat(str(spec.base_date)) + dt.timedelta(int(d))) for d in days]

    repacked = repack_lines(lines.where(F.col("day").isin(days)), spec)
    replace_partitions(repacked, f"{out_dir}/repacked", spec.day_col, days, files)
    if not days:
        return spark.createDataFrame([], encoded_schema(spec))
    raw = read_click_log(spark, f"{out_dir}/repacked", spec).where(
        F.col(spec.day_col).isin(days))
    replace_partitions(parse_logs(raw, spec), f"{out_dir}/typed", spec.date_col, dates, files)
    fresh = F.col(spec.date_col).isin([dt.date.fromisoformat(d) for d in dates])
    typed = read_typed_log(spark, f"{out_dir}/typed", spec).where(fresh)
    encoded = encode_categoricals(typed, kept, spec, bounded_sizes(kept, max_rank, spec.sparse))
    replace_partitions(encoded, f"{out_dir}/encoded", spec.date_col, dates, files)
    return read_encoded_log(spark, f"{out_dir}/encoded", spec).where(fresh)


def reencode_date_job(spark: SparkSession, logs_path: str, dicts_path: str,
                      dst_path: str, date, max_rank: int | None = DEFAULT_MAX_RANK,
                      max_coverage: float | None = DEFAULT_MAX_COVERAGE,
                      spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Re-encode one date with the stored dictionary; other dates stay."""
    return encode_job(spark, logs_path, dicts_path, dst_path, date=date,
                      max_rank=max_rank, max_coverage=max_coverage, build=False,
                      spec=spec)


def reparse_day_job(spark: SparkSession, src_path: str, dst_path: str, day,
                    spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Parse one day again, replacing that date of the typed table only."""
    return parse_job(spark, src_path, dst_path, day=day, spec=spec)


__all__ = [
    "repack_job", "quarantine_job", "parse_job", "compact_job", "write_dictionary",
    "build_dictionaries_job", "merge_dictionary_job", "kept_dictionary", "encode_job",
    "preprocess_pipeline", "refresh_job", "reencode_date_job", "reparse_day_job", "date_to_day_label",
]
