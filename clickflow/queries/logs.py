"""Log ingestion queries: landed lines to repacked, typed and encoded tables.

Each function takes a Spark session and the folder holding the tables.
Jobs that write run into a fresh folder under the session's checkpoint
root and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.logs import parse_error_report as error_report_of
from clickflow.operators.model import select_spec_row
from clickflow.operators.reports import late_file_report as late_report_of
from clickflow.plans.preprocess import (
    compact_job,
    parse_job,
    preprocess_pipeline,
    quarantine_job,
    refresh_job,
    repack_job,
    reparse_day_job,
)
from clickflow.queries.encoding import SAVED_KEPT_SQL, stored_saved_kept
from clickflow.queries.sql_parts import (
    RAW,
    count_sql,
    encoded_select,
    hex_sql,
    kept_fresh_sql,
    parsed_select,
    repacked_select,
)
from clickflow.session import scratch_path, table_path
from clickflow.sources.sinks import sync_partitions as sync_days
from clickflow.sources.tables import (
    filter_day,
    read_click_log,
    read_log_lines,
    read_model_spec,
)

DEFAULT_BACKFILL_DAYS = tuple(f"{d:02d}" for d in range(12, 20))

REPACK_RAW_LOGS_SQL = repacked_select("SELECT * FROM log_lines")


def repack_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repack every landed line into positional string columns by day."""
    return repack_job(spark, table_path(tables_dir, "log_lines"), scratch_path(spark, "repacked"))


BACKFILL_DAYS_SQL = repacked_select(
    "SELECT * FROM log_lines WHERE day IN ("
    + ", ".join(f"'{d}'" for d in DEFAULT_BACKFILL_DAYS) + ")")


def backfill_days(spark: SparkSession, tables_dir: str,
                  days: Sequence[str | int] = DEFAULT_BACKFILL_DAYS) -> DataFrame:
    """Repack a range of days in one scan, replacing only those day partitions."""
    return repack_job(spark, table_path(tables_dir, "log_lines"),
                      scratch_path(spark, "repacked"), days=list(days))


PARSE_LOGS_SQL = parsed_select("SELECT * FROM click_log")


def parse_logs(spark: SparkSession, tables_dir: str, day=None,
               limit: int | None = None) -> DataFrame:
    """Type the repacked log (all days unless ``day``), written by date."""
    return parse_job(spark, table_path(tables_dir, "click_log"), scratch_path(spark, "typed"),
                     day=day, limit=limit)


REPARSE_DAY_SQL = parsed_select("SELECT * FROM click_log WHERE day = '00'")


def reparse_day(spark: SparkSession, tables_dir: str, day: str = "00") -> DataFrame:
    """Parse one day again, replacing that date of the typed table."""
    return reparse_day_job(spark, table_path(tables_dir, "click_log"),
                           scratch_path(spark, "typed"), day)


READ_ONE_DAY_SQL = "SELECT * FROM click_log WHERE day = '00'"


def read_one_day(spark: SparkSession, tables_dir: str, day: str | int = "00") -> DataFrame:
    """One day of the repacked log; an integer day is zero-padded to two digits."""
    return filter_day(read_click_log(spark, table_path(tables_dir, "click_log")), day)


#: Days that the target of a sync holds already.
SYNCED_DAYS = tuple(f"{d:02d}" for d in range(15))

SYNC_PARTITIONS_SQL = ("SELECT * FROM click_log WHERE day NOT IN ("
                       + ", ".join(f"'{d}'" for d in SYNCED_DAYS) + ")")


def sync_partitions(spark: SparkSession, tables_dir: str,
                    present: Sequence[str] = SYNCED_DAYS) -> DataFrame:
    """Copy only the days that the target lacks; days in ``present`` are never read."""
    target = scratch_path(spark, "synced")
    sync_days(spark, read_click_log(spark, table_path(tables_dir, "click_log")), target,
              present=list(present))
    return read_click_log(spark, target)


_COUNT_COLUMNS = ", ".join(f"'{c}'" for c in RAW[:14])
PARSE_ERROR_REPORT_SQL = f"""
    WITH l AS (
        SELECT day, col, value FROM (
            UNPIVOT (SELECT day, {", ".join(RAW)} FROM click_log)
            ON {", ".join(RAW)} INTO NAME col VALUE value)),
    p AS (
        SELECT day, col, value,
            CASE WHEN col IN ({_COUNT_COLUMNS}) THEN {count_sql('value')} IS NULL
                 ELSE {hex_sql('value')} IS NULL END AS bad
        FROM l)
    SELECT day, col AS "column", count(*)::BIGINT AS present,
        count(*) FILTER (WHERE bad)::BIGINT AS bad,
        list_sort(list(DISTINCT value) FILTER (WHERE bad))[1:3] AS examples
    FROM p GROUP BY day, col HAVING count(*) FILTER (WHERE bad) > 0"""


def parse_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and rejected values per day and raw column, with examples."""
    return error_report_of(read_click_log(spark, table_path(tables_dir, "click_log")))


QUARANTINE_BAD_LINES_SQL = r"""
    SELECT source_file, line_no, day, reason, line FROM (
        SELECT source_file, line_no, day, line,
            CASE WHEN t = '' THEN 'blank'
                 WHEN string_split(t, chr(9))[1] = 'label' THEN 'header'
                 WHEN len(string_split(t, chr(9))) < 40 THEN 'short'
                 WHEN len(string_split(t, chr(9))) > 40 THEN 'long' END AS reason
        FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM log_lines))
    WHERE reason IS NOT NULL"""


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed landed lines with a reason, written to their own table."""
    return quarantine_job(spark, table_path(tables_dir, "log_lines"),
                          scratch_path(spark, "quarantine"), scratch_path(spark, "repacked"))


COMPACT_PARTITIONS_SQL = "SELECT * FROM typed_log"


def compact_partitions(spark: SparkSession, tables_dir: str, files: int = 10) -> DataFrame:
    """Rewrite the typed log by date into at most ``files`` files per date."""
    return compact_job(spark, table_path(tables_dir, "typed_log"),
                       scratch_path(spark, "compacted"), files)


LATE_FILE_REPORT_SQL = r"""
    WITH f AS (
        SELECT day, source_file, max(landed_at) AS landed_at, count(*) AS lines,
            count(*) FILTER (WHERE regexp_replace(line, '\r$', '') = '') AS blank,
            count(*) FILTER (WHERE string_split(regexp_replace(line, '\r$', ''), chr(9))[1]
                             = 'label') AS header,
            count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf
        FROM log_lines GROUP BY day, source_file),
    d AS (
        SELECT *, (epoch(landed_at)
                   - epoch(DATE '2023-01-01' + (TRY_CAST(day AS INTEGER) + 1))) / 3600.0
                  AS delay_hours
        FROM f)
    SELECT day, count(*)::BIGINT AS files, sum(lines)::BIGINT AS lines,
        sum(blank)::BIGINT AS blank_lines, sum(header)::BIGINT AS header_lines,
        sum(crlf)::BIGINT AS crlf_lines,
        count(*) FILTER (WHERE delay_hours > 24)::BIGINT AS late_files,
        max(delay_hours)::DOUBLE AS max_delay_hours
    FROM d GROUP BY day"""


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files per day: lines, headers, CRLF endings and lateness."""
    return late_report_of(read_log_lines(spark, table_path(tables_dir, "log_lines")))


_TYPED_FROM_LINES = parsed_select(repacked_select("SELECT * FROM log_lines"))
PREPROCESS_END_TO_END_SQL = encoded_select(_TYPED_FROM_LINES, kept_fresh_sql(_TYPED_FROM_LINES))


def preprocess_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines to repacked, typed, dictionary and encoded tables, in order."""
    return preprocess_pipeline(spark, table_path(tables_dir, "log_lines"),
                               scratch_path(spark, "pipeline"))


REFRESHED_SINCE = "2023-01-25 00:00:00"

REFRESH_LANDED_DAYS_SQL = encoded_select(parsed_select(repacked_select(f"""
    SELECT * FROM log_lines WHERE day IN (
        SELECT day FROM log_lines WHERE landed_at > TIMESTAMP '{REFRESHED_SINCE}')""")),
    SAVED_KEPT_SQL)


def refresh_landed_days(spark: SparkSession, tables_dir: str,
                        since: str = f"{REFRESHED_SINCE} UTC",
                        out_dir: str | None = None) -> DataFrame:
    """Encoded rows of the days that got a file after ``since``, replaced in all three tables.

    ``out_dir`` holds the repacked, typed and encoded tables; by default they are new.
    """
    model = select_spec_row(read_model_spec(spark, table_path(tables_dir, "model_spec")))
    return refresh_job(spark, table_path(tables_dir, "log_lines"),
                       out_dir or scratch_path(spark, "refreshed"), since,
                       stored_saved_kept(spark, tables_dir), model["max_rank"])
