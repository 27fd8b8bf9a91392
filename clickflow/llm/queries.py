"""Corpus queries over the stored tables, ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import language_id, mixing, packing, quality, token_files, url_rules
from clickflow.llm import benchmark_leaks as leaks
from clickflow.llm import collocations as phrases
from clickflow.llm import license_notices as notices
from clickflow.llm import near_duplicates as near
from clickflow.llm import order_fingerprints as fingerprints
from clickflow.llm import repeated_lines as lines
from clickflow.session import scratch_path, table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def compressed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, written to grammar-compressed files and read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), path)
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    held = quality.id_remainder(5) == 0
    model = quality.learn_quality(docs.where(~held), labels)
    return quality.score_quality(docs, model).select("doc_id", held.alias("held_out"),
                                                     "score", "predicted")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, tables_dir)
    held = quality.id_remainder(4) == 2
    samples = language_id.learn_languages(docs.where(~held))
    return language_id.identify_languages(docs, samples).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notice in each document, if any."""
    return notices.find_notices(documents(spark, tables_dir))


#: Hosts and paths with their verdicts.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the block and allow rules."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return lines.delete_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return leaks.find_leaks(documents(spark, tables_dir), benchmark)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their three-word shingles."""
    return near.group_near_duplicates(documents(spark, tables_dir), width=3, percent=85)


def order_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document, compared with an edited text."""
    return fingerprints.compare_edited(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with weights 1, 2 and 3 for their sources in turn, 3 times at most."""
    docs = documents(spark, tables_dir)
    names = docs.select(F.col("source").cast("string").alias("source"),
                        F.lit(1).alias("one")).distinct()
    ranked = mixing.total_before(names, [], [F.asc_nulls_last("source")], "one", "rank")
    weights = ranked.select("source", (F.col("rank") % 3 + 1).alias("weight"))
    return mixing.mix_documents(docs, weights, most_epochs=3)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.find_collocations(documents(spark, tables_dir))
