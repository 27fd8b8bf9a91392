"""Keep the saved click model usable as its dictionary and the traffic change.

Each function takes a Spark session and the folder holding the tables.  Models are
saved as folders of tables, which the functions of :mod:`clickflow.queries.model`
read like the folder they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import training
from clickflow.operators.dictionary import trusted_dictionary
from clickflow.operators.model import embedding_arrays, select_spec_row
from clickflow.operators.remap import index_moves, move_vectors
from clickflow.plans.preprocess import build_dictionaries_job, kept_dictionary, write_dictionary
from clickflow.queries.encoding import SAVED_KEPT_SQL, encode_saved, stored_saved_kept
from clickflow.queries.model import load_saved
from clickflow.queries.sql_parts import FRESH_DICTIONARY_SQL
from clickflow.queries.training import earlier_history, training_rows
from clickflow.session import scratch_path, table_path
from clickflow.sources.tables import (
    read_dictionary,
    read_embedding_vectors,
    read_model_spec,
    read_model_weights,
)

MOVE_MODEL_TO_NEW_DICTIONARY_SQL = f"""
    WITH fresh AS (
        SELECT d.feature, d.key, d.frequency_rank
        FROM ({FRESH_DICTIONARY_SQL}) d CROSS JOIN model_spec m
        WHERE d.frequency_rank <= m.max_rank AND d.frequency_cumsum_share_pct <= m.max_coverage),
    saved AS ({SAVED_KEPT_SQL}),
    moves AS (
        SELECT f.feature, f.frequency_rank + 1 AS idx, f.key,
            coalesce(s.frequency_rank + 1, 1) AS old_idx
        FROM fresh f LEFT JOIN saved s ON f.feature = s.feature AND f.key = s.key
        UNION ALL
        SELECT feature, i, NULL, i
        FROM (SELECT unnest(sparse_features) AS feature FROM model_spec) CROSS JOIN range(2) t(i))
    SELECT m.feature, m.idx::INTEGER AS idx, m.key, m.old_idx::INTEGER AS old_idx, v.vector
    FROM moves m LEFT JOIN embedding_vectors v ON v.feature = m.feature AND v.idx = m.old_idx"""


def move_model_to_new_dictionary(spark: SparkSession, tables_dir: str,
                                 model_id: int | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    """Number the saved model's vectors by a dictionary built from today's typed log.

    ``out_dir`` (by default new) gets the moved vectors, the fresh dictionary, the unchanged
    layer weights and, last of all, the spec, as one model that can be loaded and that
    scores as before, except for keys that are no longer kept.
    """
    specs = read_model_spec(spark, table_path(tables_dir, "model_spec"))
    row = select_spec_row(specs, model_id)
    own = F.col("model_id") == F.lit(row["model_id"])
    out = out_dir or scratch_path(spark, "moved-model")

    saved = stored_saved_kept(spark, tables_dir, row["model_id"])
    dictionary = table_path(out, "feature_dictionary")
    build_dictionaries_job(spark, table_path(tables_dir, "typed_log"), dictionary)
    fresh = kept_dictionary(read_dictionary(spark, dictionary), row["max_rank"],
                            row["max_coverage"])
    vectors = read_embedding_vectors(spark, table_path(tables_dir, "embedding_vectors"))
    moved = move_vectors(index_moves(saved, fresh, row["sparse_features"]), vectors.where(own))
    moves = f"{out}/index_moves"
    moved.write.mode("overwrite").parquet(moves)
    moved = spark.read.schema(moved.schema).parquet(moves)

    (moved.select(F.lit(row["model_id"]).alias("model_id"), "feature", "idx", "vector")
     .write.mode("overwrite").parquet(table_path(out, "embedding_vectors")))
    (read_model_weights(spark, table_path(tables_dir, "model_weights")).where(own)
     .write.mode("overwrite").parquet(table_path(out, "model_weights")))
    specs.where(own).write.mode("overwrite").parquet(table_path(out, "model_spec"))
    return moved


def update_model_daily(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                       steps_per_date: int = 2, seed: int = 0,
                       out_dir: str | None = None) -> DataFrame:
    """Test the saved model on each date, then train it on that date, in date order.

    Returns ``date``, ``rows`` and the mean ``loss`` of the date's rows before the model has seen
    them.  Adam's state goes on from the checkpoint and from date to date; every row belongs
    to one of its date's ``steps_per_date`` steps.  Dictionary and vectors stay as they are.
    ``out_dir`` (by default new) gets the updated model and the run's whole loss history.
    """
    ckpt, vectors = load_saved(spark, tables_dir, model_id)
    out = out_dir or scratch_path(spark, "updated-model")
    rows = training_rows(encode_saved(spark, tables_dir, model_id=ckpt.model_id), ckpt.spec, "date")
    training.write_steps(training.assign_steps(rows.where("date is not null"), steps_per_date, seed),
                         f"{out}/batches", "date", "step")
    batches = spark.read.parquet(f"{out}/batches")
    history = table_path(out, "loss_history")
    earlier_history(spark, tables_dir, ckpt).write.parquet(history)

    tables = embedding_arrays(vectors, list(ckpt.spec.sparse_features), ckpt.spec.embedding_dim)
    state = training.TrainState.from_checkpoint(ckpt, tables)
    shared = spark.sparkContext.broadcast(tables)
    log = []
    for date in sorted(r[0] for r in batches.select("date").distinct().collect()):
        own = batches.where(F.col("date") == F.lit(date))
        log.append((date, *training.mean_loss(own, state, shared)))
        for step in range(1, steps_per_date + 1):
            n, loss = training.take_step(own.where(F.col("step") == step), state, shared)
            if n:
                training.append_history(spark, ckpt.run_id, state.step, loss, history)
    stored_saved_dictionary(spark, tables_dir, table_path(out, "feature_dictionary"))
    training.save_model(spark, state, out, ckpt.model_id, ckpt.run_id, vectors)
    return spark.createDataFrame(log, "date date, rows bigint, loss double")


def stored_saved_dictionary(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Copy the saved dictionary, so that a model stored beside it can be loaded."""
    write_dictionary(trusted_dictionary(
        read_dictionary(spark, table_path(tables_dir, "feature_dictionary"))), path)
