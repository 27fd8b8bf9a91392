"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return documents with the columns they got.  ``run`` stores every
stage's rows in the session's checkpoint folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.benchmark_leaks import drop_leaked
from clickflow.llm.language_id import keep_identified, learn_languages
from clickflow.llm.near_duplicates import group_near_duplicates
from clickflow.llm.packing import pack_documents
from clickflow.llm.repeated_lines import delete_repeated_lines
from clickflow.session import scratch_path, table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; a missing ``lang`` is filled in."""
    return keep_identified(docs, learn_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that came before; one that has nothing else goes."""
    found = delete_repeated_lines(docs, count_column="_deleted_lines")
    text = F.col("text")
    return (found.where((F.col("_deleted_lines") == 0) | text.rlike(r"\S"))
            .withColumn("n_chars", F.when(F.col("_deleted_lines") > 0, F.length(text))
                        .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    gone = group_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the last one's rows."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
