"""Keys whose embedding vectors are most alike, by cosine similarity.

``similar_keys`` answers for a few query keys (the most frequent ones): their
normalized vectors, bounded by the number of queries, travel with the plan
as a literal, and every candidate key computes its similarity to each of
them; a per-query top-k window keeps the best (limited per partition before
the shuffle).

``approx_similar_keys`` answers for every kept key.  Keys are packed into
blocks, each pair of blocks is compared in one matrix product, and only the
best few of a key in each block leave the task.  Pruning bounds the kept keys
of a feature, so the work does not grow with the log.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _unit(v: Column) -> Column:
    norm = F.sqrt(_dot(v, v))
    return F.transform(v, lambda x: x.cast("double") / norm)


def key_vectors(kept: DataFrame, vectors: DataFrame, feature: str) -> DataFrame:
    """``(key, frequency_rank, unit)``: each kept key's normalized vector.

    A key's vector sits at index ``rank + 1`` of its feature's table.
    """
    keys = kept.where(F.col("feature") == F.lit(feature)).select(
        "key", "frequency_rank", (F.col("frequency_rank") + 1).alias("idx"))
    table = vectors.where(F.col("feature") == F.lit(feature)).select("idx", "vector")
    return (keys.join(table, "idx").select("key", "frequency_rank",
                                          _unit(F.col("vector")).alias("unit")))


def _top_k(pairs: DataFrame, feature: str, k: int) -> DataFrame:
    best = Window.partitionBy("key").orderBy(F.desc("similarity"), "neighbor")
    return (pairs.withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= k)
            .select(F.lit(feature).alias("feature"), "key", "position", "neighbor",
                    "similarity"))


SIMILAR_SCHEMA = "feature string, key bigint, position int, neighbor bigint, similarity double"


def _empty(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], SIMILAR_SCHEMA)


def similar_keys(kept: DataFrame, vectors: DataFrame, feature: str = "f14",
                 queries: int = 20, k: int = 10) -> DataFrame:
    """For each kept key ranked at most ``queries``, its ``k`` most similar kept keys."""
    keyed = key_vectors(kept, vectors, feature)
    probes = keyed.where(F.col("frequency_rank") <= queries).select("key", "unit").collect()
    if not probes:
        return _empty(kept)
    probe_array = F.array(*[F.struct(F.lit(int(r["key"])).alias("q"),
                                     F.array(*[F.lit(float(x)) for x in r["unit"]]).alias("u"))
                            for r in probes])
    pairs = (keyed.select(F.col("key").alias("neighbor"), "unit",
                          F.explode(probe_array).alias("p"))
             .where(F.col("p.q") != F.col("neighbor"))
             .select(F.col("p.q").alias("key"), "neighbor",
                     _dot(F.col("p.u"), F.col("unit")).alias("similarity")))
    return _top_k(pairs, feature, k)


def _best_in_block(k: int):
    """mapInArrow function: for each key of a block, its ``k`` most similar keys of another."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                keys, units, others, other_units = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False)
                    for c in ("keys", "units", "others", "other_units"))
                near = units.reshape(len(keys), -1) @ other_units.reshape(len(others), -1).T
                near[keys[:, None] == others[None, :]] = -np.inf
                top = min(k, len(others))
                place = np.argpartition(-near, top - 1, axis=1)[:, :top]
                value = np.take_along_axis(near, place, axis=1).ravel()
                real = np.isfinite(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys, top)[real]), pa.array(others[place].ravel()[real]),
                     pa.array(value[real])], ["key", "neighbor", "similarity"])

    return run


def approx_similar_keys(kept: DataFrame, vectors: DataFrame, feature: str = "f14",
                        k: int = 10, block: int = 2048) -> DataFrame:
    """For every kept key, its ``k`` most similar kept keys.

    A block has ``block`` consecutive ranks.  Among neighbours that are equally
    similar any may be returned; a vector of zeros has no neighbours.
    """
    blocks = (key_vectors(kept, vectors, feature).where(F.col("unit")[0].isNotNull())
              .groupBy(F.floor((F.col("frequency_rank") - 1) / block).alias("block"))
              .agg(F.collect_list(F.struct("key", "unit")).alias("rows"))
              .select("block", F.col("rows.key").alias("keys"),
                      F.flatten("rows.unit").alias("units")))
    last = kept.where(F.col("feature") == F.lit(feature)).agg(
        F.floor((F.max("frequency_rank") - 1) / block)).first()[0]
    if last is None:
        return _empty(kept)
    pairs = (blocks.select("keys", "units", F.explode(F.sequence(F.lit(0), F.lit(last)))
                           .alias("block"))
             .join(blocks.select(F.col("block").cast("bigint"), F.col("keys").alias("others"),
                                 F.col("units").alias("other_units")), "block"))
    best = pairs.drop("block").mapInArrow(_best_in_block(k),
                                          "key bigint, neighbor bigint, similarity double")
    return _top_k(best, feature, k)


def recall_at_k(approx: DataFrame, exact: DataFrame) -> float:
    """Mean share of each key's exact neighbours that the approximation returns."""
    a = approx.select("key", "neighbor").withColumn("hit", F.lit(1))
    joined = exact.select("key", "neighbor").join(a, ["key", "neighbor"], "left")
    per_key = joined.groupBy("key").agg(
        (F.count("hit") / F.count(F.lit(1))).alias("r"))
    value = per_key.agg(F.avg("r")).first()[0]
    return float(value) if value is not None and not math.isnan(value) else 1.0
