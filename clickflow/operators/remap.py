"""Carry a model's embedding vectors over to a dictionary that numbers the keys anew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.model_math import MISSING_INDEX, UNKNOWN_INDEX


def index_moves(saved: DataFrame, fresh: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, idx, key, old_idx`` of every index under the fresh dictionary.

    ``saved`` and ``fresh`` hold the kept keys ``(feature, key, frequency_rank)`` of both.
    A key that the saved one didn't keep was scored as unknown, so it comes from there.
    """
    spark = fresh.sparkSession
    old = saved.select("feature", "key", (F.col("frequency_rank") + 1).alias("old_idx"))
    keys = (fresh.where(F.col("feature").isin(list(features))).join(old, ["feature", "key"], "left")
            .select("feature", (F.col("frequency_rank") + 1).cast("int").alias("idx"), "key",
                    F.coalesce("old_idx", F.lit(UNKNOWN_INDEX)).cast("int").alias("old_idx")))
    fixed = spark.createDataFrame(
        [(f, i, None, i) for f in features for i in (MISSING_INDEX, UNKNOWN_INDEX)], keys.schema)
    return keys.unionByName(fixed)


def move_vectors(moves: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the ``vector`` that ``old_idx`` had to each row; fail if there is none.

    The missing and the unknown index, from which most new keys come, have two vectors a
    feature and are broadcast.  Each other vector goes to one key at most.
    """
    old = vectors.select("feature", F.col("idx").alias("old_idx"), "vector")
    shared = F.col("old_idx") <= UNKNOWN_INDEX
    found = (moves.where(shared).join(F.broadcast(old.where(shared)), ["feature", "old_idx"], "left")
             .unionByName(moves.where(~shared).join(old.where(~shared), ["feature", "old_idx"],
                                                    "left")))
    missing = F.concat(F.lit("no vector for "), "feature", F.lit(" at "), F.col("old_idx"))
    return found.select("feature", "idx", "key", "old_idx",
                        F.when(F.col("vector").isNull(), F.raise_error(missing))
                        .otherwise(F.col("vector")).alias("vector"))
