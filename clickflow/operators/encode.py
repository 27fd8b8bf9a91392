"""Categorical encoding: every key becomes its dictionary index.

The index of a value is 0 when it is NULL, 1 when its key is unknown or
pruned, and ``rank + 1`` for a kept key.  Each feature is one left lookup of
the log against that feature's kept keys:

* The most frequent kept keys of every feature, up to a fixed total number
  of rows (``broadcast_budget``), are broadcast, each feature's as a table
  of its own keyed by the plain number.  Every lookup runs inside the scan's
  stage and holds only its own feature's keys: no shuffle of the log at all.
  With the default ``max_rank`` every kept key fits.
* A feature with more kept keys than its share of the budget looks up the
  rest with a shuffle join.  Those keys are each at most as frequent as the
  last broadcast key, so no hot key reaches the shuffle; rows that are NULL
  or already matched take a spread-out probe slot that matches nothing, so
  NULLs do not pile up in one partition either.

The dictionary must be materialized before encoding; otherwise every lookup
would recompute it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.model_math import category_index
from clickflow.spec import DEFAULT_SPEC, FeatureSpec

# Kept keys broadcast in total, over all features: about 40 bytes each in
# the executors' hash table, so ~160 MB at most.  The default pruning
# (100,000 keys for 26 features) stays below it.
DEFAULT_BROADCAST_BUDGET = 4_000_000

# Probe slots that spread non-matching rows in a shuffled lookup.
PROBE_SLOTS = 4096


def kept_sizes(kept: DataFrame) -> dict[str, int]:
    """Number of kept keys per feature (one small aggregate over the dictionary)."""
    return {r["feature"]: int(r["n"]) for r in
            kept.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}


def bounded_sizes(kept: DataFrame, max_rank: int | None, features,
                  budget: int = DEFAULT_BROADCAST_BUDGET) -> dict[str, int]:
    """Kept keys per feature, or their proven bound when that already fits.

    With ``max_rank`` set and ``features * max_rank`` within the broadcast
    budget, the rank bound alone proves every kept table broadcastable, so
    no counting job is needed; otherwise the kept keys are counted.
    """
    features = list(features)
    if max_rank is not None and len(features) * int(max_rank) <= budget:
        return {f: int(max_rank) for f in features}
    return kept_sizes(kept)


def broadcast_cut(sizes: Mapping[str, int], budget: int = DEFAULT_BROADCAST_BUDGET) -> int:
    """Largest rank cut ``c`` with ``sum(min(size, c))`` within ``budget``.

    Keys ranked at most ``c`` are broadcast; a feature with more kept keys
    than ``c`` looks up the rest with a shuffle join.
    """
    values = sorted(v for v in sizes.values() if v > 0)
    if sum(values) <= budget:
        return max(values, default=0)
    used, n = 0, len(values)
    for i, v in enumerate(values):
        # Every remaining feature is at least v, so cutting at c costs c each.
        if used + v * (n - i) > budget:
            return max(1, (budget - used) // (n - i))
        used += v
    return max(values)


def keyed_lookup(df: DataFrame, lookups: Sequence[tuple[str, str, str]], table: DataFrame,
                 sizes: Mapping[str, int], budget_rows: int,
                 row_hash: str | None = None, key_is_order: bool = False) -> DataFrame:
    """Left lookups of several key columns in one long ``(feature, key)`` table.

    ``lookups`` lists ``(feature, key column, output column)``; ``table``
    holds ``feature, key, value, order`` with ``(feature, key)`` unique and
    ``order`` ranking keys from hot (1) to cold.  Keys with ``order`` up to a
    cut chosen from ``sizes`` and ``budget_rows`` are broadcast, feature by
    feature; colder keys of a larger feature are shuffle-joined, with rows that
    need no probe spread over many slots.  An output is NULL when the key is
    NULL or absent.

    With ``key_is_order`` (the key is its own order, as an embedding index
    is) a row knows whether it needs the shuffled lookup before any join, so
    the shuffled lookups run first, while rows carry no looked-up values yet.
    """
    cut = broadcast_cut(sizes, budget_rows)
    split = [f for f, _, _ in lookups if sizes.get(f, 0) > cut]
    out = df
    hash_col = row_hash
    if split and hash_col is None:
        hash_col = "__row_hash"
        out = out.withColumn(hash_col, F.xxhash64(*[F.col(c) for c in df.columns]))

    def hot(feature: str) -> DataFrame:
        own = table.where((F.col("feature") == F.lit(feature)) & (F.col("order") <= F.lit(cut)))
        return F.broadcast(own.select(F.col("key").alias("__fk"), F.col("value").alias("__v")))

    if key_is_order:
        for feature, key_col, out_col in lookups:
            if feature in split:
                rest = table.where((F.col("feature") == F.lit(feature))
                                   & (F.col("order") > F.lit(cut)))
                needs = F.col(key_col).isNotNull() & (F.col(key_col) > F.lit(cut))
                out = _shuffled_rest(out.withColumn(out_col, F.lit(None).cast(
                    table.schema["value"].dataType)), key_col, rest, out_col, hash_col, needs)
        for feature, key_col, out_col in lookups:
            if sizes.get(feature, 0) == 0:
                if feature not in split:
                    out = out.withColumn(out_col, F.lit(None).cast(
                        table.schema["value"].dataType))
                continue
            joined = out.join(hot(feature), F.col(key_col) == F.col("__fk"), "left")
            value = (F.coalesce(F.col(out_col), F.col("__v")) if feature in split
                     else F.col("__v"))
            out = joined.withColumn(out_col, value).drop("__fk", "__v")
        if hash_col is not None and row_hash is None:
            out = out.drop(hash_col)
        return out
    for feature, key_col, out_col in lookups:
        if sizes.get(feature, 0) == 0:
            out = out.withColumn(out_col, F.lit(None).cast(table.schema["value"].dataType))
            continue
        out = (out.join(hot(feature), F.col(key_col) == F.col("__fk"), "left")
               .drop("__fk").withColumnRenamed("__v", out_col))
        if feature in split:
            rest = table.where((F.col("feature") == F.lit(feature))
                               & (F.col("order") > F.lit(cut)))
            out = _shuffled_rest(out, key_col, rest, out_col, hash_col)
    if hash_col is not None and row_hash is None:
        out = out.drop(hash_col)
    return out


def _shuffled_rest(df: DataFrame, key_col: str, rest: DataFrame, found: str,
                   row_hash: str, needs_probe=None) -> DataFrame:
    """Look up keys not found in the broadcast table with a shuffle join.

    Rows that need no probe get a spread-out slot that matches nothing.
    """
    if needs_probe is None:
        needs_probe = F.col(key_col).isNotNull() & F.col(found).isNull()
    slot = F.when(needs_probe, F.lit(0)).otherwise(
        F.lit(1) + F.pmod(F.col(row_hash), F.lit(PROBE_SLOTS))).cast("int")
    cold = rest.select(F.col("key").alias("__kc"), F.col("value").alias("__vc"),
                       F.lit(0).alias("__slot_c"))
    joined = df.withColumn("__slot", slot).join(
        cold, (F.col(key_col) == F.col("__kc")) & (F.col("__slot") == F.col("__slot_c")),
        "left")
    return (joined.withColumn(found, F.coalesce(F.col(found), F.col("__vc")))
            .drop("__kc", "__vc", "__slot", "__slot_c"))


def encode_categoricals(logs: DataFrame, kept: DataFrame,
                        spec: FeatureSpec = DEFAULT_SPEC,
                        sizes: Mapping[str, int] | None = None,
                        broadcast_budget: int = DEFAULT_BROADCAST_BUDGET,
                        passthrough: Sequence[str] | None = None) -> DataFrame:
    """Encoded log: passthrough columns and ``fN_idx`` for every sparse feature.

    ``kept`` is the pruned, materialized dictionary ``(feature, key,
    frequency_rank, ...)``.  ``sizes`` (kept keys per feature) decides what
    is broadcast; it is computed when not given.
    """
    if sizes is None:
        sizes = kept_sizes(kept)
    if passthrough is None:
        passthrough = [spec.date_col, spec.label, *spec.dense]
    sizes = {f: sizes.get(f, 0) for f in spec.sparse}
    table = kept.select("feature", "key",
                        (F.col("frequency_rank") + 1).cast("int").alias("value"),
                        F.col("frequency_rank").alias("order"))
    out = logs.select(*passthrough, *spec.sparse)
    lookups = [(f, f, f"__i_{f}") for f in spec.sparse]
    out = keyed_lookup(out, lookups, table, sizes, broadcast_budget)
    return out.select(*passthrough, *[category_index(f, f"__i_{f}").alias(f"{f}_idx")
                                      for f in spec.sparse])


def lookup_feature_keys(logs: DataFrame, kept: DataFrame, feature: str,
                        spec: FeatureSpec = DEFAULT_SPEC,
                        size: int | None = None,
                        broadcast_budget: int = DEFAULT_BROADCAST_BUDGET) -> DataFrame:
    """One feature's lookup: ``date, label, key, idx`` per log row."""
    kept_f = kept.where(F.col("feature") == F.lit(feature))
    if size is None:
        size = kept_f.count()
    one = FeatureSpec(label=spec.label, dense=(), sparse=(feature,),
                      date_col=spec.date_col, day_col=spec.day_col,
                      base_date=spec.base_date)
    base = logs.select(spec.date_col, spec.label, F.col(feature).alias("key"), feature)
    out = encode_categoricals(base, kept_f, one, {feature: size}, broadcast_budget,
                              passthrough=[spec.date_col, spec.label, "key"])
    return out.select(spec.date_col, spec.label, "key", F.col(f"{feature}_idx").alias("idx"))
