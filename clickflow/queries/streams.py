"""Streaming queries: each reads its input table's files as a landing folder.

Every function runs its stream until it has processed all files that landed,
with progress checkpointed under the session's checkpoint root, and returns
the resulting table.  New files matching the table's name that land later
are picked up by the next run of the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.model import apply_model
from clickflow.queries import logs as log_queries
from clickflow.queries.encoding import ENCODE_WITH_SAVED_DICTIONARY_SQL, encode_saved
from clickflow.queries.model import model_inputs
from clickflow.queries.sql_parts import long_keys_sql
from clickflow.session import scratch_path
from clickflow.sources.tables import (
    LOG_LINES_SCHEMA,
    read_click_log,
    read_encoded_log,
    read_typed_log,
)
from clickflow.spec import DEFAULT_SPEC
from clickflow.streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


STREAM_REPACK_LINES_SQL = log_queries.REPACK_RAW_LOGS_SQL


def stream_repack_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repack landed raw lines as they arrive, each into its own day."""
    target, checkpoint = _paths(spark, "stream-repack")
    jobs.stream_repack(spark, tables_dir, target, checkpoint, pattern="log_lines*.parquet")
    return read_click_log(spark, target)


STREAM_PARSE_LOGS_SQL = log_queries.PARSE_LOGS_SQL


def stream_parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse repacked rows as they arrive, each into its own date."""
    target, checkpoint = _paths(spark, "stream-parse")
    jobs.stream_parse(spark, tables_dir, target, checkpoint, pattern="click_log*.parquet")
    return read_typed_log(spark, target)


STREAM_ENCODE_LOGS_SQL = ENCODE_WITH_SAVED_DICTIONARY_SQL


def stream_encode_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode typed rows as they arrive with the fixed saved dictionary.

    The dictionary is checked and materialized once when the stream starts.
    """
    target, checkpoint = _paths(spark, "stream-encode")
    schema = DEFAULT_SPEC.typed_schema()
    jobs.stream_map(spark, tables_dir, schema,
                    lambda rows: encode_saved(spark, tables_dir, rows),
                    target, checkpoint, pattern="typed_log*.parquet")
    return read_encoded_log(spark, target)


STREAM_KEY_COUNTS_SQL = f"""
    SELECT feature, key::BIGINT AS key, count(*)::BIGINT AS frequency
    FROM ({long_keys_sql()}) GROUP BY feature, key"""


def stream_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-key counts of every categorical feature."""
    target, checkpoint = _paths(spark, "stream-key-counts")
    typed = jobs.read_landing(spark, tables_dir, DEFAULT_SPEC.typed_schema(),
                              "typed_log*.parquet")
    jobs.stream_running_counts(jobs.key_count_updates(typed), target, checkpoint)
    return jobs.latest_values(spark, target, ["feature", "key"],
                              "feature string, key bigint, frequency bigint")


STREAM_CLICK_RATE_BY_DAY_SQL = r"""
    WITH l AS (
        SELECT day, string_split(regexp_replace(line, '\r$', ''), chr(9))[1] AS first
        FROM log_lines WHERE regexp_replace(line, '\r$', '') <> ''),
    p AS (
        SELECT day, CASE WHEN regexp_full_match(trim(first, ' '), '-?[0-9]+')
                         THEN TRY_CAST(trim(first, ' ') AS INTEGER) END AS label
        FROM l)
    SELECT day, count(*)::BIGINT AS rows, count(label)::BIGINT AS labelled,
        count(*) FILTER (WHERE label = 1)::BIGINT AS clicks,
        CASE WHEN count(label) > 0
             THEN (count(*) FILTER (WHERE label = 1))::DOUBLE / count(label) END AS ctr
    FROM p GROUP BY day"""


def stream_click_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running click-through rate per day of landed lines; late files update their day."""
    target, checkpoint = _paths(spark, "stream-click-rate")
    lines = jobs.read_landing(spark, tables_dir, LOG_LINES_SCHEMA, "log_lines*.parquet")
    jobs.stream_running_counts(jobs.day_click_updates(lines), target, checkpoint)
    counts = jobs.latest_values(spark, target, ["day"],
                                "day string, rows bigint, labelled bigint, clicks bigint")
    return counts.select("day", "rows", "labelled", "clicks",
                         F.when(F.col("labelled") > 0,
                                F.col("clicks") / F.col("labelled")).alias("ctr"))


def stream_score_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score typed rows as they arrive with the saved model, loaded once."""
    target, checkpoint = _paths(spark, "stream-score")

    def score(rows):
        inputs, ckpt = model_inputs(spark, tables_dir, rows)
        return apply_model(inputs, ckpt, "logit")

    jobs.stream_map(spark, tables_dir, DEFAULT_SPEC.typed_schema(), score, target,
                    checkpoint, pattern="typed_log*.parquet")
    return spark.read.schema("date date, label int, logit double").parquet(target).select(
        "date", "label", "logit")
