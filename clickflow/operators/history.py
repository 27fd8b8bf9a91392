"""What earlier dates tell about each impression's keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.dictionary import unpivot_keys
from clickflow.spec import DEFAULT_SPEC, FeatureSpec


def key_history(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled rows and clicks of each feature's key before each date on which it occurs.

    Keys without labelled rows before a date have no row for it.  Rows are
    counted per date before they are shuffled, so the running sums go over a
    key's dates, not over its rows.
    """
    d = spec.date_col
    daily = (unpivot_keys(typed, spec.sparse, keep=[d, spec.label])
             .groupBy("feature", "key", d)
             .agg(F.count(spec.label).alias("rows"),
                  F.count(F.when(F.col(spec.label) == 1, 1)).alias("clicks")))
    earlier = Window.partitionBy("feature", "key").orderBy(d).rowsBetween(
        Window.unboundedPreceding, -1)
    return (daily.select("feature", "key", d, F.sum("rows").over(earlier).alias("past_rows"),
                         F.sum("clicks").over(earlier).alias("past_clicks"))
            .where("past_rows > 0"))


def add_past_click_rates(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Every row with ``past_rows``, ``past_clicks`` and ``past_ctr`` of its keys, in feature order.

    Only labelled rows of earlier dates count, so no entry reveals a label of
    the row's own date.  A missing or new key has 0, 0 and NULL.  The keys of
    all features are looked up in one join, whatever their number; rows with
    equal date and keys share one result, known by a 128-bit hash of these.
    """
    d, n = spec.date_col, len(spec.sparse)
    own = [d, *spec.sparse]
    # Hashes skip NULLs, so the places of a row's keys are hashed with them.
    present = F.concat_ws("", *[F.col(c).isNotNull().cast("int").cast("string")
                                for c in spec.sparse])
    marks = {"_mark": F.xxhash64(present, *own), "_mark2": F.xxhash64(F.lit(1), present, *own)}
    marked = typed.withColumns(marks)
    place = F.array_position(F.array(*map(F.lit, spec.sparse)), F.col("feature")).cast("int")
    found = (unpivot_keys(marked, spec.sparse, keep=[*marks, d])
             .join(key_history(typed, spec), ["feature", "key", d])
             .groupBy(*marks)
             .agg(F.map_from_entries(F.collect_set(F.struct(
                 place, F.struct("past_rows", "past_clicks")))).alias("_past")))

    def entries(name: str):
        return F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.coalesce(
            F.try_element_at("_past", i)[name], F.lit(0).cast("bigint")))

    return (marked.join(found, [*marks], "left")
            .select(*typed.columns, entries("past_rows").alias("past_rows"),
                    entries("past_clicks").alias("past_clicks"))
            .withColumn("past_ctr", F.zip_with("past_clicks", "past_rows",
                                               lambda c, r: F.when(r > 0, c / r))))
