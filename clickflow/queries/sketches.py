"""Approximate summaries, similar keys and batch scans over the tables.

Each function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import sketches, similarity
from clickflow.operators.batches import batch_summary, map_batches
from clickflow.operators.model import select_spec_row
from clickflow.queries.encoding import encode_fresh, stored_saved_kept
from clickflow.session import ship_package, table_path
from clickflow.sources.tables import read_embedding_vectors, read_model_spec, read_typed_log
from pyspark.sql import functions as F


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed_log(spark, table_path(tables_dir, "typed_log"))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per date and feature (Theta sketches)."""
    return sketches.approx_distinct_keys(_typed(spark, tables_dir))


def approx_top_keys(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their feature's rows, in bounded memory."""
    return sketches.approx_top_keys(_typed(spark, tables_dir), share)


def approx_dictionary(spark: SparkSession, tables_dir: str, max_rank: int = 100_000) -> DataFrame:
    """A pruned dictionary from approximate counts."""
    return sketches.approx_dictionary(_typed(spark, tables_dir), max_rank)


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of every count column."""
    return sketches.approx_count_quantiles(_typed(spark, tables_dir))


def _saved_vectors(spark: SparkSession, tables_dir: str, model_id: int | None):
    row = select_spec_row(read_model_spec(spark, table_path(tables_dir, "model_spec")), model_id)
    kept = stored_saved_kept(spark, tables_dir, row["model_id"])
    vectors = read_embedding_vectors(spark, table_path(tables_dir, "embedding_vectors")) \
        .where(F.col("model_id") == F.lit(row["model_id"]))
    return kept, vectors


def similar_keys(spark: SparkSession, tables_dir: str, feature: str = "f14", queries: int = 20,
                 k: int = 10, model_id: int | None = None) -> DataFrame:
    """Most similar kept keys of a feature's most frequent keys."""
    kept, vectors = _saved_vectors(spark, tables_dir, model_id)
    return similarity.similar_keys(kept, vectors, feature, queries, k)


def approx_similar_keys(spark: SparkSession, tables_dir: str, feature: str = "f14",
                        k: int = 10, model_id: int | None = None) -> DataFrame:
    """Most similar kept keys for every kept key of a feature."""
    ship_package(spark)
    kept, vectors = _saved_vectors(spark, tables_dir, model_id)
    return similarity.approx_similar_keys(kept, vectors, feature, k)


def map_log_batches(spark: SparkSession, tables_dir: str, where=None,
                    limit: int | None = None) -> DataFrame:
    """Per-batch summary (rows, labelled, clicks) over the encoded log, in batches of 10,000."""
    ship_package(spark)
    return map_batches(encode_fresh(spark, tables_dir), batch_summary,
                       "batch_rows bigint, labelled bigint, clicks bigint", where, limit)
