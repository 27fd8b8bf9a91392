"""Frequency-ranked dictionaries of categorical keys.

A dictionary has one row per ``(feature, key)``: how often the key occurs,
its rank (1 = most frequent, ties by key ascending), its share of the
feature's non-NULL occurrences and the running share up to and including it.
NULL is no key and stays outside the totals; key 0 is an ordinary key.

Ranking all keys of a feature with one window would sort the whole feature
in one task.  :func:`rank_counts` stores the counts in ranges of their order
instead, ranks within each range and adds what the earlier ranges hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import scratch_path
from clickflow.spec import DEFAULT_SPEC, FeatureSpec

DICTIONARY_COLUMNS = ["feature", "key", "frequency", "frequency_rank",
                      "frequency_share_pct", "frequency_cumsum_share_pct"]


def unpivot_keys(logs: DataFrame, features: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(*keep, feature, key)`` of the non-NULL keys of ``features``."""
    return (logs.select(*keep, *features)
            .unpivot(list(keep), list(features), "feature", "key")
            .where(F.col("key").isNotNull()))


def value_counts(logs: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                 features: Sequence[str] | None = None) -> DataFrame:
    """``(feature, key, frequency)`` over all rows; repeats count, NULLs do not.

    One scan for every feature; the count is combined map-side before the
    shuffle, so a key holding a large share of rows costs one partial count
    per task.
    """
    features = list(features or spec.sparse)
    return (unpivot_keys(logs, features)
            .groupBy("feature", "key")
            .agg(F.count(F.lit(1)).alias("frequency")))


def rank_counts(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dictionary rows from ``(feature, key, frequency)`` counts.

    Rank is by frequency descending, then key ascending, gapless from 1.  The
    ranges are balanced by sampling, so no task holds more than its share of
    the rows, however many keys a feature or a frequency has.  They are stored
    once under the checkpoint folder, because every evaluation would draw other
    range bounds.
    """
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "ranged-counts")
    (counts.select("feature", "key", F.col("frequency").cast("bigint").alias("frequency"))
     .repartitionByRange(n, "feature", F.desc("frequency"), "key")
     .withColumn("__part", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.schema(
        "feature string, key bigint, frequency bigint, __part int").parquet(path)

    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("feature", "__part")
               .agg(F.count(F.lit(1)).alias("__n"), F.sum("frequency").alias("__occ"))
               .select("feature", "__part",
                       F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__keys_before"),
                       F.coalesce(F.sum("__occ").over(earlier), F.lit(0)).alias("__occ_before"),
                       F.sum("__occ").over(feature).alias("__total")))

    # Features lie in few ranges each: offsets has at most features + ranges rows.
    within = Window.partitionBy("feature", "__part").orderBy(F.desc("frequency"), "key")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("__i", F.row_number().over(within))
            .withColumn("__run", F.sum("frequency").over(running))
            .join(F.broadcast(offsets), ["feature", "__part"])
            .select("feature", "key", "frequency",
                    (F.col("__keys_before") + F.col("__i")).cast("int").alias("frequency_rank"),
                    (F.col("frequency") / F.col("__total")).alias("frequency_share_pct"),
                    ((F.col("__occ_before") + F.col("__run")) / F.col("__total"))
                    .alias("frequency_cumsum_share_pct")))


def rank_counts_with_window(counts: DataFrame) -> DataFrame:
    """Dictionary rows ranked by one window per feature.

    Equal to :func:`rank_counts`; kept as the plain statement of the
    ranking rules.  Each feature is sorted in a single task, so use it only
    for small dictionaries.
    """
    order = Window.partitionBy("feature").orderBy(F.desc("frequency"), "key")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("frequency").over(Window.partitionBy("feature"))
    return counts.select(
        "feature", "key", "frequency",
        F.row_number().over(order).cast("int").alias("frequency_rank"),
        (F.col("frequency") / total).alias("frequency_share_pct"),
        (F.sum("frequency").over(running) / total).alias("frequency_cumsum_share_pct"))


def build_dictionaries(logs: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                       features: Sequence[str] | None = None) -> DataFrame:
    """Frequency-ranked dictionary of every categorical feature, from one scan."""
    return rank_counts(value_counts(logs, spec, features))


def distinct_rows(dictionary: DataFrame) -> DataFrame:
    """The dictionary with exact repeated rows kept once."""
    return dictionary.select(*DICTIONARY_COLUMNS).dropDuplicates()


def conflicting_keys(dictionary: DataFrame) -> DataFrame:
    """``(feature, key, rows)`` of keys with two or more different rows."""
    return (distinct_rows(dictionary).groupBy("feature", "key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def trusted_dictionary(dictionary: DataFrame) -> DataFrame:
    """Distinct dictionary rows, failing if any key has conflicting rows.

    Appended copies of a feature are harmless once repeats are dropped; two
    different rows for one key would multiply log rows in a lookup, so they
    stop the job.
    """
    bad = conflicting_keys(dictionary).limit(5).collect()
    if bad:
        listed = ", ".join(f"{r['feature']}:{r['key']}" for r in bad)
        raise ValueError(f"dictionary has conflicting rows for keys {listed}")
    return distinct_rows(dictionary)


def keep_condition(max_rank: int | None, max_coverage: float | None):
    """Predicate of kept keys: rank and running share within their bounds."""
    cond = F.lit(True)
    if max_rank is not None:
        cond = cond & (F.col("frequency_rank") <= F.lit(int(max_rank)))
    if max_coverage is not None:
        cond = cond & (F.col("frequency_cumsum_share_pct") <= F.lit(float(max_coverage)))
    return cond


def prune_dictionary(dictionary: DataFrame, max_rank: int | None = 100_000,
                     max_coverage: float | None = 0.95) -> DataFrame:
    """Each feature's most frequent keys, capped by rank and by running share.

    The key whose running share crosses ``max_coverage`` is dropped, so a
    feature whose top key alone exceeds it keeps nothing.  ``max_rank`` caps
    the rank; it is not a minimum count.  An unset bound keeps everything.
    """
    return dictionary.where(keep_condition(max_rank, max_coverage))


def validate_dictionary(dictionary: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per feature: repeated and conflicting keys, rank gaps and share consistency.

    Checks run on the distinct rows.  Ranks must be exactly 1..keys in
    frequency-descending, key-ascending order; shares must equal the values
    recomputed from the stored frequencies within ``tolerance``.
    """
    stored = dictionary.groupBy("feature").agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct_rows(dictionary)
    conflicts = (conflicting_keys(dictionary).groupBy("feature")
                 .agg(F.count(F.lit(1)).alias("conflicting_keys")))

    # Recompute ranks and shares from the stored frequencies and compare.
    expected = rank_counts(distinct.select("feature", "key", "frequency").distinct())
    compared = distinct.join(
        expected.select("feature", "key", "frequency",
                        F.col("frequency_rank").alias("__rank"),
                        F.col("frequency_share_pct").alias("__share"),
                        F.col("frequency_cumsum_share_pct").alias("__cum")),
        ["feature", "key", "frequency"])
    share_close = ((F.abs(F.col("frequency_share_pct") - F.col("__share")) <= tolerance)
                   & (F.abs(F.col("frequency_cumsum_share_pct") - F.col("__cum"))
                      <= tolerance))
    checks = compared.groupBy("feature").agg(
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.count_distinct("key").alias("keys"),
        F.count(F.when(F.col("frequency_rank") != F.col("__rank"), 1)).alias("__rank_bad"),
        F.count(F.when(~share_close, 1)).alias("__share_bad"))
    out = stored.join(checks, "feature").join(conflicts, "feature", "left")
    conflicting = F.coalesce(F.col("conflicting_keys"), F.lit(0)).cast("bigint")
    rank_ok = (F.col("__rank_bad") == 0) & (F.col("__distinct_rows") == F.col("keys"))
    shares_ok = F.col("__share_bad") == 0
    return out.select(
        "feature", F.col("rows").cast("bigint"), F.col("keys").cast("bigint"),
        (F.col("rows") - F.col("__distinct_rows")).cast("bigint").alias("repeated_rows"),
        conflicting.alias("conflicting_keys"),
        rank_ok.alias("rank_ok"), shares_ok.alias("shares_ok"),
        ((conflicting == 0) & rank_ok & shares_ok).alias("valid"))


def top_keys(dictionary: DataFrame, k: int = 10) -> DataFrame:
    """Each feature's ``k`` most frequent keys (all keys if it has fewer)."""
    return dictionary.where(F.col("frequency_rank") <= F.lit(k))


def coverage_curve(dictionary: DataFrame,
                   levels: Sequence[float] = (0.5, 0.8, 0.9, 0.95, 0.99)) -> DataFrame:
    """Per feature and coverage level: keys needed and keys kept at that level.

    ``keys_needed`` is the smallest rank whose running share reaches the
    level; ``kept_at_level`` counts keys whose running share stays within
    it.  One aggregate over the dictionary crossed with the few levels.
    """
    level = F.explode(F.array(*[F.lit(float(x)) for x in levels])).alias("level")
    per_level = (dictionary.select("feature", "frequency", "frequency_rank",
                                   "frequency_cumsum_share_pct", level)
                 .groupBy("feature", "level")
                 .agg(F.min(F.when(F.col("frequency_cumsum_share_pct") >= F.col("level"),
                                   F.col("frequency_rank"))).alias("keys_needed"),
                      F.count(F.when(F.col("frequency_cumsum_share_pct") <= F.col("level"),
                                     F.lit(1))).cast("int").alias("kept_at_level"),
                      F.count(F.lit(1)).alias("distinct_keys"),
                      F.sum("frequency").alias("total")))
    return per_level.select("feature", "level", F.col("keys_needed").cast("int"),
                            "kept_at_level", F.col("distinct_keys").cast("bigint"),
                            F.col("total").cast("bigint"))


def pruning_sweep(dictionary: DataFrame,
                  max_ranks: Sequence[int] = (1000, 10000, 100000),
                  max_coverages: Sequence[float] = (0.8, 0.9, 0.95, 1.0),
                  headroom: int = 100, embedding_dim: int = 64,
                  bytes_per_value: int = 4) -> DataFrame:
    """Per feature and threshold pair: kept keys, covered share and table size.

    Kept keys are a prefix of the ranks, so the share they cover is the
    running share of the last kept key.

    ``table_rows`` adds the missing and unknown rows plus the headroom the
    model reserves to the kept keys.
    """
    grid = F.explode(F.array(*[
        F.struct(F.lit(int(r)).alias("max_rank"), F.lit(float(c)).alias("max_coverage"))
        for r in max_ranks for c in max_coverages])).alias("g")
    kept = ((F.col("frequency_rank") <= F.col("max_rank"))
            & (F.col("frequency_cumsum_share_pct") <= F.col("max_coverage")))
    # Every feature gets every threshold pair, also pairs that keep nothing.
    full = (dictionary.select("feature").distinct()
            .select("feature", grid).select("feature", "g.*"))
    sweep = (dictionary.select("feature", "frequency_rank", "frequency_cumsum_share_pct",
                               "frequency_share_pct", grid)
             .select("*", "g.*").where(kept)
             .groupBy("feature", "max_rank", "max_coverage")
             .agg(F.count(F.lit(1)).cast("int").alias("kept"),
                  F.max("frequency_cumsum_share_pct").alias("covered")))
    out = full.join(sweep, ["feature", "max_rank", "max_coverage"], "left")
    kept_n = F.coalesce(F.col("kept"), F.lit(0))
    rows = (kept_n + F.lit(1 + headroom)).cast("bigint")
    return out.select(
        "feature", "max_rank", "max_coverage", kept_n.cast("int").alias("kept"),
        F.coalesce(F.col("covered"), F.lit(0.0)).alias("covered"),
        rows.alias("table_rows"),
        (rows * F.lit(embedding_dim * bytes_per_value)).cast("bigint").alias("table_bytes"))


def dictionary_drift(saved: DataFrame, counts: DataFrame,
                     max_rank: int | None = 100_000,
                     max_coverage: float | None = 0.95) -> DataFrame:
    """Saved versus fresh dictionary per feature: key overlap and coverage.

    ``saved`` holds the saved dictionary rows and ``counts`` the fresh
    ``(feature, key, frequency)`` counts of the log.  ``fresh_covered`` is
    the share of the feature's fresh occurrences whose key the saved
    dictionary keeps under its pruning.
    """
    cond = keep_condition(max_rank, max_coverage)
    saved_keys = saved.groupBy("feature", "key").agg(F.bool_or(cond).alias("kept"))
    fresh = counts.select("feature", "key")
    both = (saved_keys.withColumn("in_saved", F.lit(True))
            .join(fresh.withColumn("in_fresh", F.lit(True)), ["feature", "key"], "full_outer"))
    overlap = both.groupBy("feature").agg(
        F.count(F.when(F.col("in_saved"), 1)).alias("saved_keys"),
        F.count(F.when(F.col("in_fresh"), 1)).alias("fresh_keys"),
        F.count(F.when(F.col("in_saved") & F.col("in_fresh"), 1)).alias("common_keys"),
        F.count(F.when(F.col("in_fresh") & F.col("in_saved").isNull(), 1)).alias("new_keys"),
        F.count(F.when(F.col("in_saved") & F.col("in_fresh").isNull(), 1)).alias("gone_keys"))
    kept = saved_keys.where("kept").select("feature", "key", "kept")
    covered = (counts.join(kept, ["feature", "key"], "left")
               .groupBy("feature")
               .agg((F.sum(F.when(F.col("kept"), F.col("frequency")).otherwise(0))
                     / F.sum("frequency")).alias("fresh_covered")))
    cols = ["saved_keys", "fresh_keys", "common_keys", "new_keys", "gone_keys"]
    return (overlap.join(covered, "feature", "left")
            .select("feature", *[F.col(c).cast("bigint") for c in cols],
                    F.coalesce(F.col("fresh_covered"), F.lit(0.0)).alias("fresh_covered")))


def top_key_rank_changes(saved: DataFrame, fresh: DataFrame, top: int = 100) -> DataFrame:
    """Keys in the top ``top`` of either dictionary, with both ranks."""
    s = saved.select("feature", "key", F.col("frequency_rank").alias("saved_rank"))
    f = fresh.select("feature", "key", F.col("frequency_rank").alias("fresh_rank"))
    s_top = s.where(F.col("saved_rank") <= top).select("feature", "key")
    f_top = f.where(F.col("fresh_rank") <= top).select("feature", "key")
    keys = s_top.union(f_top).distinct()
    return (keys.join(s, ["feature", "key"], "left")
            .join(f, ["feature", "key"], "left")
            .select("feature", "key", F.col("saved_rank").cast("int"),
                    F.col("fresh_rank").cast("int"),
                    (F.col("saved_rank") - F.col("fresh_rank")).cast("int")
                    .alias("rank_change")))
