"""Readers for every table of the pipeline.

Each reader declares its schema instead of inferring it.  For a table stored
as partition folders (``day=05/``, ``date=2023-01-06/``, ``feature=f14/``) the
declared type also fixes the partition column's type, so a ``day`` label keeps
its zero padding and a filter on it prunes folders instead of scanning them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.spec import DEFAULT_SPEC, DICTIONARY_SCHEMA, FeatureSpec

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

MODEL_SPEC_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("embedding_dim", T.IntegerType()),
    T.StructField("dense_in", T.IntegerType()),
    T.StructField("dense_layers", T.ArrayType(T.IntegerType())),
    T.StructField("final_layers", T.ArrayType(T.IntegerType())),
    T.StructField("sparse_features", T.ArrayType(T.StringType())),
    T.StructField("max_rank", T.IntegerType()),
    T.StructField("max_coverage", T.DoubleType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("train_embeddings", T.BooleanType()),
    T.StructField("saved_at", T.TimestampType()),
])

MODEL_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("adam_m", T.ArrayType(T.FloatType())),
    T.StructField("adam_v", T.ArrayType(T.FloatType())),
])

EMBEDDING_VECTORS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

LOSS_HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])


def _read(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Parquet with a declared schema, columns in the schema's order.

    A partition column comes back last from a folder-partitioned table; the
    final projection restores the declared order (it is free at run time).
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw text: one row per line of a landed file."""
    return _read(spark, LOG_LINES_SCHEMA, path)


def read_click_log(spark: SparkSession, path: str,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Repacked log: positional string columns and a string ``day``."""
    return _read(spark, spec.raw_schema(), path)


def read_typed_log(spark: SparkSession, path: str,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed log: ``date``, label, int counts and bigint keys."""
    return _read(spark, spec.typed_schema(), path)


def encoded_schema(spec: FeatureSpec = DEFAULT_SPEC) -> T.StructType:
    """``date``, label, int counts and int category indices."""
    fields = [T.StructField(spec.date_col, T.DateType()),
              T.StructField(spec.label, T.IntegerType())]
    fields += [T.StructField(c, T.IntegerType()) for c in spec.dense]
    fields += [T.StructField(c, T.IntegerType()) for c in spec.index_columns]
    return T.StructType(fields)


def read_encoded_log(spark: SparkSession, path: str,
                     spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Encoded log, as :func:`encoded_schema` describes it."""
    return _read(spark, encoded_schema(spec), path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Long-form dictionary of every feature's keys, ranks and shares."""
    return _read(spark, DICTIONARY_SCHEMA, path)


def read_model_spec(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, MODEL_SPEC_SCHEMA, path)


def read_model_weights(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, MODEL_WEIGHTS_SCHEMA, path)


def read_embedding_vectors(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, EMBEDDING_VECTORS_SCHEMA, path)


def read_loss_history(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, LOSS_HISTORY_SCHEMA, path)


def filter_day(df: DataFrame, day: str | int | None, day_col: str = "day") -> DataFrame:
    """Rows of one day label; ``None`` keeps every day and day 0 is valid."""
    from clickflow.functions.parsing import day_label

    if day is None:
        return df
    return df.where(F.col(day_col) == F.lit(day_label(day)))


def filter_date(df: DataFrame, date, date_col: str = "date") -> DataFrame:
    """Rows of one date; ``None`` keeps every date."""
    if date is None:
        return df
    return df.where(F.col(date_col) == F.lit(str(date)).cast("date"))


def count_rows(df: DataFrame, date=None, date_col: str = "date") -> DataFrame:
    """One row: the date filter (NULL when none) and the matching row count."""
    filtered = filter_date(df, date, date_col)
    date_value = F.lit(None).cast("date") if date is None else F.lit(str(date)).cast("date")
    return filtered.agg(F.count(F.lit(1)).alias("rows")).select(
        date_value.alias(date_col), "rows")


def preview_rows(df: DataFrame, date=None, n: int = 10, date_col: str = "date") -> DataFrame:
    """At most ``n`` unchanged rows of one date (any ``n`` rows; a quick look)."""
    return filter_date(df, date, date_col).limit(n)


def read_tsv_logs(spark: SparkSession, path: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw headerless tab-separated logs (gzip or plain) as positional strings.

    Every field is a string; an empty field is NULL, missing trailing fields
    are NULL and extra fields are dropped.  Files stored under ``day=DD``
    folders keep ``day`` as a zero-padded string.  Gzip files cannot be
    split, so each file is one task: repack them to Parquet once.
    """
    return (spark.read.schema(spec.raw_schema())
            .option("sep", "\t").option("header", "false").option("quote", "")
            .option("mode", "PERMISSIVE")
            .csv(path).select(*spec.raw_schema().fieldNames()))


def register_tables(spark: SparkSession, tables_dir: str, names) -> None:
    """Expose ``<tables_dir>/<name>.parquet`` tables to SQL under their names."""
    for name in names:
        spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") \
            .createOrReplaceTempView(name)
