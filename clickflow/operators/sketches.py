"""Bounded-memory summaries of the categorical keys and counts.

* Distinct keys per (date, feature): Theta sketches, built per task and
  merged (exact while a group holds fewer distinct keys than the sketch's
  nominal size).
* Heavy keys: Misra-Gries summaries of ``capacity`` counters per feature,
  built per partition over Arrow batches in NumPy, then added together and
  reduced again.  An estimate never exceeds the true count and falls short
  by at most ``N / (capacity + 1)``, N being the feature's non-NULL rows
  (Agarwal et al., "Mergeable summaries", 2012).
* Quantiles of the counts: Spark's ``percentile_approx`` (relative rank
  error ``1 / accuracy``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.dictionary import unpivot_keys
from clickflow.spec import DEFAULT_SPEC, FeatureSpec

# Theta sketch nominal entries (2**14): exact below 16,384 distinct keys per
# group, relative standard error about 0.8% above it.
THETA_LG_NOMINAL_ENTRIES = 14


def approx_distinct_keys(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                         lg_nominal_entries: int = THETA_LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated distinct non-NULL keys per date and feature."""
    long = unpivot_keys(typed, spec.sparse, keep=[spec.date_col])
    return (long.groupBy(spec.date_col, "feature")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("key", lg_nominal_entries))
                 .cast("bigint").alias("distinct_keys")))


def misra_gries_reduce(keys: np.ndarray, counts: np.ndarray, capacity: int):
    """Keep at most ``capacity`` counters by subtracting the (capacity+1)-th largest."""
    if len(keys) <= capacity:
        return keys, counts
    cut = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
    counts = counts - cut
    keep = counts > 0
    return keys[keep], counts[keep]


def _merge(keys_a, counts_a, keys_b, counts_b):
    keys = np.concatenate([keys_a, keys_b])
    counts = np.concatenate([counts_a, counts_b])
    uniq, inv = np.unique(keys, return_inverse=True)
    return uniq, np.bincount(inv, weights=counts).astype(np.int64)


def _summaries(features: list[str], capacity: int):
    """mapInArrow function: one Misra-Gries summary per feature per partition."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        state = {f: (np.empty(0, np.int64), np.empty(0, np.int64)) for f in features}
        seen = {f: 0 for f in features}
        for batch in batches:
            for f in features:
                col = batch.column(batch.schema.names.index(f)).drop_null()
                if len(col) == 0:
                    continue
                values = col.to_numpy(zero_copy_only=False).astype(np.int64)
                seen[f] += len(values)
                uniq, cnt = np.unique(values, return_counts=True)
                keys, counts = _merge(*state[f], uniq, cnt.astype(np.int64))
                state[f] = misra_gries_reduce(keys, counts, capacity)
        out_f, out_k, out_c, out_n = [], [], [], []
        for f in features:
            keys, counts = state[f]
            out_f += [f] * len(keys)
            out_k += keys.tolist()
            out_c += counts.tolist()
            out_n += [0] * len(keys)
            # One row per feature carries the partition's non-NULL row count.
            out_f.append(f)
            out_k.append(None)
            out_c.append(0)
            out_n.append(seen[f])
        yield pa.RecordBatch.from_pydict(
            {"feature": out_f, "key": out_k, "counter": out_c, "rows": out_n},
            schema=pa.schema([("feature", pa.string()), ("key", pa.int64()),
                              ("counter", pa.int64()), ("rows", pa.int64())]))

    return run


def heavy_key_counters(typed: DataFrame, capacity: int,
                       spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Merged Misra-Gries counters ``(feature, key, counter, total, error)``.

    ``counter <= true count <= counter + error`` for every key kept, and a
    key missing has a true count of at most ``error`` (= total / (capacity + 1)).
    """
    from clickflow.session import scratch_path, ship_package

    ship_package(typed.sparkSession)
    features = list(spec.sparse)
    # Stored, as the counters below read the summaries several times.
    path, columns = (scratch_path(typed.sparkSession, "key-summaries"),
                     "feature string, key bigint, counter bigint, rows bigint")
    typed.select(*features).mapInArrow(_summaries(features, capacity), columns).write.parquet(path)
    parts = typed.sparkSession.read.schema(columns).parquet(path)
    totals = (parts.where(F.col("key").isNull()).groupBy("feature")
              .agg(F.sum("rows").alias("total")))
    merged = (parts.where(F.col("key").isNotNull()).groupBy("feature", "key")
              .agg(F.sum("counter").alias("counter")))
    # Reduce the merged counters back to ``capacity`` per feature: subtract
    # the (capacity+1)-th largest counter, as a single summary would.  The
    # cut is found on the histogram of counter values, which is far smaller
    # than the counters themselves.
    hist = merged.groupBy("feature", "counter").agg(F.count(F.lit(1)).alias("__n"))
    running = (Window.partitionBy("feature").orderBy(F.desc("counter"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = (hist.withColumn("__above", F.sum("__n").over(running))
           .where(F.col("__above") >= capacity + 1)
           .groupBy("feature").agg(F.max("counter").alias("__cut")))
    reduced = (merged.join(F.broadcast(cut), "feature", "left")
               .withColumn("counter", F.col("counter") - F.coalesce("__cut", F.lit(0)))
               .where(F.col("counter") > 0).drop("__cut"))
    return (reduced.join(F.broadcast(totals), "feature")
            .withColumn("error", F.col("total") / F.lit(capacity + 1)))


def approx_top_keys(typed: DataFrame, share: float = 0.01, tolerance: float = 0.001,
                    spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys with at least ``share`` of a feature's rows, with estimated counts.

    Every key at or above ``share`` is listed, none below ``share / 2``, and
    the estimate (middle of the counter's bounds) is within ``tolerance``
    of the feature's rows.
    """
    capacity = max(int(np.ceil(1.0 / tolerance)), int(np.ceil(2.0 / share)))
    counters = heavy_key_counters(typed, capacity, spec)
    upper = F.col("counter") + F.col("error")
    return (counters.where(upper >= F.lit(share) * F.col("total"))
            .select("feature", "key",
                    F.round(F.col("counter") + F.col("error") / 2).cast("bigint")
                    .alias("estimated_frequency")))


def approx_dictionary(typed: DataFrame, max_rank: int = 100_000,
                      tolerance: float = 0.0001,
                      spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Up to ``max_rank`` keys per feature ranked by estimated count.

    Every key with more than ``2 N / max_rank`` rows is listed and every
    estimate is within ``tolerance * N``.
    """
    from clickflow.operators.dictionary import rank_counts

    capacity = max(int(np.ceil(1.0 / tolerance)), max_rank)
    counters = heavy_key_counters(typed, capacity, spec)
    estimates = counters.select(
        "feature", "key",
        F.round(F.col("counter") + F.col("error") / 2).cast("bigint").alias("frequency"))
    ranked = rank_counts(estimates)
    return (ranked.where(F.col("frequency_rank") <= max_rank)
            .select("feature", "key", "frequency", "frequency_rank"))


def approx_count_quantiles(typed: DataFrame,
                           probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                           accuracy: int = 10_000,
                           spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Approximate quantiles of every count column, in one aggregate."""
    probs = [float(p) for p in probabilities]
    row = typed.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in spec.dense])
    structs = [F.struct(F.lit(c).alias("column"), F.lit(p).alias("probability"),
                        F.col(c)[i].cast("int").alias("value"))
               for c in spec.dense for i, p in enumerate(probs)]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
