"""How much the click model relies on each feature: its loss when the feature is missing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.model_math import MISSING_INDEX
from clickflow.operators import network
from clickflow.operators.model import (
    Checkpoint,
    _chunks,
    _floats,
    _model_columns,
    _vectors,
    broadcast_layers,
)
from clickflow.session import ship_package


def ablated_logits(dense: np.ndarray, embedded: np.ndarray, missing: np.ndarray, layers):
    """Logits of a batch as it is, then with each dense and each embedded feature missing.

    ``missing`` has the vector of each embedded feature's missing index.  A missing count
    is 0 after the transform.  Only the parts of the interactions that involve the feature
    are worked out again, before the final tower.
    """
    dense_layers, final_layers = layers
    v0 = network.dense_tower(dense, dense_layers)
    z, stacked = network.interactions(v0, embedded)
    first, second = network.pair_indices(stacked.shape[1])
    width = v0.shape[1]
    yield network.final_tower(z, final_layers)
    for j in range(dense.shape[1]):
        without = dense.copy()
        without[:, j] = 0.0
        changed = network.dense_tower(without, dense_layers)
        dots = np.einsum("bd,bfd->bf", changed, embedded)
        yield network.final_tower(
            np.concatenate([changed, dots, z[:, width + embedded.shape[1]:]], axis=1), final_layers)
    for i, vector in enumerate(missing):
        own = (first == i + 1) | (second == i + 1)
        other = np.where(first == i + 1, second, first)[own]
        changed = z.copy()
        changed[:, width + np.flatnonzero(own)] = stacked[:, other] @ vector
        yield network.final_tower(changed, final_layers)


def feature_ablation(rows: DataFrame, vectors: DataFrame, ckpt: Checkpoint,
                     dense_names: list[str]) -> DataFrame:
    """``feature, rows, mean_loss`` with each feature missing from every labelled row.

    The row with feature NULL has the loss with nothing changed.  One pass over ``rows``,
    which :func:`clickflow.operators.model.with_embeddings` prepared, scores all of them.
    """
    spark = rows.sparkSession
    ship_package(spark)
    features = list(ckpt.spec.sparse_features)
    stored = {r.feature: r.vector for r in
              vectors.where(F.col("idx") == MISSING_INDEX).select("feature", "vector").collect()}
    missing = np.array([stored[f] for f in features], np.float64)
    layers_bc, tables = broadcast_layers(spark, ckpt), ckpt.tables

    def run(batches):
        total, losses = 0, 0.0
        for chunk in _chunks(batches):
            label = np.asarray(chunk.column("label").to_numpy(zero_copy_only=False), np.float64)
            losses = losses + np.array([network.log_loss(logit, label).sum() for logit in
                                        ablated_logits(_floats(chunk, "dense"),
                                                       _vectors(chunk, tables, len(features)),
                                                       missing, layers_bc.value)])
            total += chunk.num_rows
        if total:
            n = len(losses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(n), pa.int32()), pa.array([total] * n), pa.array(losses)],
                ["place", "rows", "loss"])

    sums = (_model_columns(rows.where(F.col("label").isNotNull()), ckpt, ["label"])
            .mapInArrow(run, "place int, rows bigint, loss double")
            .groupBy("place").agg(F.sum("rows").alias("rows"), F.sum("loss").alias("loss")))
    names = spark.createDataFrame(list(enumerate([None, *dense_names, *features])),
                                  "place int, feature string")
    return names.join(sums, "place", "left").select(
        "feature", F.coalesce("rows", F.lit(0)).alias("rows"),
        (F.col("loss") / F.col("rows")).alias("mean_loss"))
