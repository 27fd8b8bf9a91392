"""Queries that apply the saved click model to the typed or repacked log.

Each function takes a Spark session and the folder holding the tables.  The
saved dictionary (checked, pruned with the model's thresholds) encodes the
rows, and the saved layers and embedding tables are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import evaluation, model
from clickflow.operators.ablation import feature_ablation as ablate
from clickflow.functions.model_math import dense_vector
from clickflow.operators.logs import parse_logs
from clickflow.queries.encoding import ENCODE_WITH_SAVED_DICTIONARY_SQL, encode_saved
from clickflow.session import scratch_path, table_path
from clickflow.spec import DEFAULT_SPEC
from clickflow.sources.sinks import write_partitioned
from clickflow.sources.tables import (
    read_click_log,
    read_embedding_vectors,
    read_model_spec,
    read_model_weights,
    read_typed_log,
)


def load_saved(spark: SparkSession, tables_dir: str, model_id: int | None = None):
    """The saved model's layers and its embedding vectors."""
    ckpt = model.load_checkpoint(read_model_spec(spark, table_path(tables_dir, "model_spec")),
                                 read_model_weights(spark, table_path(tables_dir,
                                                                      "model_weights")),
                                 model_id)
    vectors = read_embedding_vectors(spark, table_path(tables_dir, "embedding_vectors"))
    return ckpt, vectors.where(F.col("model_id") == F.lit(ckpt.model_id))


def model_inputs(spark: SparkSession, tables_dir: str, logs: DataFrame | None = None,
                 model_id: int | None = None):
    """Featurized rows and the checkpoint, ready for the jobs of ``operators.model``."""
    ckpt, vectors = load_saved(spark, tables_dir, model_id)
    encoded = encode_saved(spark, tables_dir, logs, ckpt.model_id)
    rows = encoded.select(
        "date", "label", dense_vector(DEFAULT_SPEC.dense).alias("dense"),
        F.array(*[F.col(f"{f}_idx") for f in ckpt.spec.sparse_features]).alias("sparse"))
    return model.with_embeddings(rows, vectors, ckpt), ckpt


def score(spark: SparkSession, tables_dir: str, logs: DataFrame | None = None,
          model_id: int | None = None) -> DataFrame:
    """``date, label, logit`` for every row (lazy)."""
    rows, ckpt = model_inputs(spark, tables_dir, logs, model_id)
    return model.apply_model(rows, ckpt, "logit")


def score_clicks(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Score every impression of the typed log; the scores are written by date."""
    dst = scratch_path(spark, "scores")
    write_partitioned(score(spark, tables_dir, model_id=model_id), dst, "date", files=None)
    return spark.read.schema("date date, label int, logit double").parquet(dst).select(
        "date", "label", "logit")


def dense_tower(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """The dense tower's output vector for every row."""
    ckpt, _ = load_saved(spark, tables_dir, model_id)
    typed = read_typed_log(spark, table_path(tables_dir, "typed_log"))
    rows = typed.select("date", "label",
                                     dense_vector(DEFAULT_SPEC.dense).alias("dense"))
    return model.apply_model(rows, ckpt, "v0")


_FEATURES = [f"f{i}" for i in range(14, 40)]
LOOKUP_EMBEDDINGS_SQL = (
    "WITH e AS (" + ENCODE_WITH_SAVED_DICTIONARY_SQL + "),\n"
    "v AS (SELECT feature, idx, vector FROM embedding_vectors\n"
    "      WHERE model_id = (SELECT model_id FROM model_spec))\n"
    "SELECT e.date, e.label, ["
    + ", ".join(f"e.{f}_idx" for f in _FEATURES) + "]::INTEGER[] AS sparse, ["
    + ", ".join(f"v_{f}.vector" for f in _FEATURES) + "] AS embedded\nFROM e\n"
    + "\n".join(f"LEFT JOIN v v_{f} ON v_{f}.feature = '{f}' AND v_{f}.idx = e.{f}_idx"
                for f in _FEATURES))


def lookup_embeddings(spark: SparkSession, tables_dir: str,
                      model_id: int | None = None) -> DataFrame:
    """The 26 indices of every row and their embedding vectors, in feature order."""
    rows, ckpt = model_inputs(spark, tables_dir, model_id=model_id)
    return model.apply_model(rows, ckpt, "embedded", ("date", "label", "sparse"))


def pairwise_interactions(spark: SparkSession, tables_dir: str,
                          model_id: int | None = None) -> DataFrame:
    """Dense vector followed by all pairwise dot products, for every row."""
    rows, ckpt = model_inputs(spark, tables_dir, model_id=model_id)
    return model.apply_model(rows, ckpt, "z")


def score_raw_logs(spark: SparkSession, tables_dir: str,
                   model_id: int | None = None) -> DataFrame:
    """Parse the repacked log and score it with the saved dictionary and model."""
    typed = parse_logs(read_click_log(spark, table_path(tables_dir, "click_log")))
    return score(spark, tables_dir, typed, model_id)


def evaluate_log_loss(spark: SparkSession, tables_dir: str,
                      model_id: int | None = None) -> DataFrame:
    """Mean log loss of the saved model per date and overall."""
    return evaluation.evaluate_log_loss(score(spark, tables_dir, model_id=model_id))


def feature_ablation(spark: SparkSession, tables_dir: str,
                     model_id: int | None = None) -> DataFrame:
    """The saved model's log loss with each of the 39 features missing, and with none."""
    _, vectors = load_saved(spark, tables_dir, model_id)
    rows, ckpt = model_inputs(spark, tables_dir, model_id=model_id)
    return ablate(rows, vectors, ckpt, list(DEFAULT_SPEC.dense))


def auc_by_date(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Area under the ROC curve of the saved model per date."""
    return evaluation.auc_by_date(score(spark, tables_dir, model_id=model_id))


def calibration_table(spark: SparkSession, tables_dir: str,
                      model_id: int | None = None) -> DataFrame:
    """Predicted against observed click rates in ten probability bands."""
    return evaluation.calibration_table(score(spark, tables_dir, model_id=model_id))


INSPECT_EMBEDDINGS_SQL = """
    SELECT feature, idx, vector FROM embedding_vectors WHERE feature = 'f14' AND idx = 0"""


def inspect_embeddings(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                       pairs: Sequence[tuple[str, int]] = (("f14", 0),)) -> DataFrame:
    """Stored vectors of chosen (feature, idx) pairs of a saved model."""
    ckpt_row = model.select_spec_row(read_model_spec(spark, table_path(tables_dir,
                                                                       "model_spec")),
                                     model_id)
    vectors = read_embedding_vectors(spark, table_path(tables_dir, "embedding_vectors"))
    wanted = F.lit(False)
    for feature, idx in pairs:
        wanted = wanted | ((F.col("feature") == F.lit(feature)) & (F.col("idx") == F.lit(idx)))
    return (vectors.where((F.col("model_id") == F.lit(ckpt_row["model_id"])) & wanted)
            .select("feature", "idx", "vector"))


def batch_gradients(spark: SparkSession, tables_dir: str, date=None,
                    model_id: int | None = None) -> DataFrame:
    """Mean loss gradient of every layer weight row over one date (or all rows)."""
    from clickflow.sources.tables import filter_date

    typed = filter_date(read_typed_log(spark, table_path(tables_dir, "typed_log")), date)
    rows, ckpt = model_inputs(spark, tables_dir, typed, model_id)
    return model.batch_gradients(rows, ckpt)


VALIDATE_CHECKPOINT_SQL = """
    WITH layers AS (
        SELECT model_id, 'dense' AS stack, i - 1 AS l, dense_layers[i] AS o,
            CASE WHEN i = 1 THEN dense_in ELSE dense_layers[i - 1] END AS n_in
        FROM (SELECT *, unnest(generate_series(1, len(dense_layers))) AS i FROM model_spec)
        UNION ALL
        SELECT model_id, 'final' AS stack, i - 1 AS l, final_layers[i] AS o,
            CASE WHEN i = 1
                 THEN embedding_dim + (len(sparse_features) + 1) * len(sparse_features) // 2
                 ELSE final_layers[i - 1] END AS n_in
        FROM (SELECT *, unnest(generate_series(1, len(final_layers))) AS i FROM model_spec)),
    expected AS (
        SELECT model_id, stack || '.' || l || '.weight' AS tensor, o AS n_rows, n_in AS width
        FROM layers
        UNION ALL
        SELECT model_id, stack || '.' || l || '.bias', 1, o FROM layers),
    present AS (
        SELECT model_id, tensor, count(*) AS n, count(DISTINCT "row") AS d,
            min("row") AS lo, max("row") AS hi, min(len(weights)) AS wmin,
            max(len(weights)) AS wmax,
            count(*) FILTER (WHERE len(adam_m) <> len(weights)
                             OR len(adam_v) <> len(weights)) AS bad
        FROM model_weights WHERE model_id IN (SELECT model_id FROM model_spec)
        GROUP BY model_id, tensor),
    tensors AS (
        SELECT coalesce(e.model_id, p.model_id) AS model_id,
            coalesce(e.tensor, p.tensor) AS item,
            coalesce(e.n_rows IS NOT NULL AND p.n IS NOT NULL AND p.n = e.n_rows
                AND p.d = e.n_rows AND p.lo = 0 AND p.hi = e.n_rows - 1
                AND p.wmin = e.width AND p.wmax = e.width AND p.bad = 0, false) AS ok
        FROM expected e FULL OUTER JOIN present p
            ON e.model_id = p.model_id AND e.tensor = p.tensor),
    tables AS (
        SELECT model_id, feature, count(*) AS n, count(DISTINCT idx) AS d, min(idx) AS lo,
            max(idx) AS hi, min(len(vector)) AS vmin, max(len(vector)) AS vmax
        FROM embedding_vectors GROUP BY model_id, feature),
    features AS (
        SELECT model_id, embedding_dim, unnest(sparse_features) AS feature FROM model_spec)
    SELECT model_id, item, ok FROM tensors
    UNION ALL
    SELECT model_id, 'spec',
        coalesce(dense_layers[-1] = embedding_dim AND final_layers[-1] = 1, false)
    FROM model_spec
    UNION ALL
    SELECT f.model_id, 'embedding.' || f.feature,
        coalesce(t.lo = 0 AND t.hi = t.n - 1 AND t.d = t.n AND t.vmin = f.embedding_dim
                 AND t.vmax = f.embedding_dim, false)
    FROM features f LEFT JOIN tables t ON f.model_id = t.model_id AND f.feature = t.feature"""


def validate_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape check of every saved model's tensors and embedding tables."""
    return model.validate_checkpoint(
        read_model_spec(spark, table_path(tables_dir, "model_spec")),
        read_model_weights(spark, table_path(tables_dir, "model_weights")),
        read_embedding_vectors(spark, table_path(tables_dir, "embedding_vectors")))


def init_embeddings(spark: SparkSession, tables_dir: str, dim: int = 64,
                    seed: int = 0) -> DataFrame:
    """Seeded standard normal starting tables sized from the encoded log."""
    from clickflow.operators.features import embedding_sizes
    from clickflow.operators.training import embedding_init
    from clickflow.queries.encoding import encode_fresh

    return embedding_init(embedding_sizes(encode_fresh(spark, tables_dir)), dim, seed)
