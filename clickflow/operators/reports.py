"""Monitoring reports over the typed log, the landed lines and the loss log.

Reports that cover many columns aggregate once per date with one
conditional aggregate per column and only then turn the columns into rows,
so the log itself is never multiplied by the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.model_math import log_count
from clickflow.functions.parsing import split_fields, strip_carriage_return
from clickflow.operators.dictionary import unpivot_keys
from clickflow.operators.logs import HEADER_FIRST_FIELD
from clickflow.spec import DEFAULT_SPEC, FeatureSpec


def _rows_from_structs(df: DataFrame, keep: list[str], structs: list) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*structs)).alias("s")).select(*keep, "s.*")


def click_rate_by_date(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Impressions, labelled rows, clicks and click-through rate per date."""
    label = F.col(spec.label)
    out = typed.groupBy(spec.date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labelled"),
        F.count(F.when(label == 1, 1)).alias("clicks"))
    return out.select(spec.date_col, "rows", "labelled", "clicks",
                      F.when(F.col("labelled") > 0,
                             F.col("clicks") / F.col("labelled")).alias("ctr"))


def key_click_rates(typed: DataFrame, min_rows: int = 100,
                    spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Click-through rate per (feature, key) with at least ``min_rows`` rows."""
    label = F.col(spec.label)
    out = (unpivot_keys(typed, spec.sparse, keep=[spec.label])
           .groupBy("feature", "key")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count(label).alias("labelled"),
                F.count(F.when(label == 1, 1)).alias("clicks")))
    return (out.where(F.col("rows") >= min_rows)
            .select("feature", "key", "rows", "labelled", "clicks",
                    F.when(F.col("labelled") > 0,
                           F.col("clicks") / F.col("labelled")).alias("ctr")))


def null_profile(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Missing values per date and column (label and every feature)."""
    columns = [spec.label, *spec.dense, *spec.sparse]
    per_date = typed.groupBy(spec.date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls") for c in columns])
    long = _rows_from_structs(per_date, [spec.date_col, "rows"], [
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls"))
        for c in columns])
    return long.select(spec.date_col, "column", "rows", "nulls",
                       (F.col("nulls") / F.col("rows")).alias("null_share"))


def dense_feature_profile(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Each count column per date: presence, negatives, range, mean after transform."""
    aggs = []
    for c in spec.dense:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__present"),
                 F.count(F.when(x < 0, 1)).alias(f"{c}__neg"),
                 F.count(F.when(x <= -3, 1)).alias(f"{c}__m3"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.avg(log_count(x)).alias(f"{c}__mean")]
    per_date = typed.groupBy(spec.date_col).agg(*aggs)
    return _rows_from_structs(per_date, [spec.date_col], [
        F.struct(F.lit(c).alias("column"),
                 F.col(f"{c}__present").alias("present"),
                 F.col(f"{c}__neg").alias("negative"),
                 F.col(f"{c}__m3").alias("at_or_below_minus3"),
                 F.col(f"{c}__min").cast("int").alias("min_value"),
                 F.col(f"{c}__max").cast("int").alias("max_value"),
                 F.col(f"{c}__mean").alias("mean_transformed"))
        for c in spec.dense])


def daily_key_counts(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Occurrences of every non-NULL key per date and feature."""
    return (unpivot_keys(typed, spec.sparse, keep=[spec.date_col])
            .groupBy(spec.date_col, "feature", "key")
            .agg(F.count(F.lit(1)).alias("frequency")))


def vocabulary_growth(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct, new and cumulative keys per feature and date.

    A key is new on the first date it occurs.  The running total is a window
    over one feature's dates only, so it stays small however many keys.
    """
    d = spec.date_col
    daily = unpivot_keys(typed, spec.sparse, keep=[d]).select("feature", d, "key").distinct()
    distinct = daily.groupBy("feature", d).agg(F.count(F.lit(1)).alias("distinct_keys"))
    new = (daily.groupBy("feature", "key").agg(F.min(d).alias(d))
           .groupBy("feature", d).agg(F.count(F.lit(1)).alias("new_keys")))
    joined = distinct.join(new, ["feature", d], "left").fillna(0, ["new_keys"])
    running = Window.partitionBy("feature").orderBy(d).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.select("feature", d, F.col("distinct_keys").cast("bigint"),
                         F.col("new_keys").cast("bigint"),
                         F.sum("new_keys").over(running).cast("bigint")
                         .alias("cumulative_keys"))


def duplicate_row_report(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Repeated identical rows per date; repeats are reported, never removed.

    Rows are grouped on every column (NULL equal to NULL); the per-row
    count is combined map-side, so a row repeated very often stays cheap.
    """
    copies = typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("copies"))
    out = copies.groupBy(spec.date_col).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").alias("max_copies"))
    return out.select(spec.date_col, F.col("rows").cast("bigint"),
                      F.col("distinct_rows").cast("bigint"),
                      (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
                      F.col("max_copies").cast("bigint"))


def key_frequency_by_label(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Counts of every key split by click label (NULL labels left out)."""
    labelled = typed.where(F.col(spec.label).isNotNull())
    return (unpivot_keys(labelled, spec.sparse, keep=[spec.label])
            .groupBy("feature", "key", spec.label)
            .agg(F.count(F.lit(1)).alias("frequency"))
            .select("feature", "key", F.col(spec.label).cast("int").alias("label"),
                    "frequency"))


def base_rate_loss(typed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Log loss per date of always predicting the overall click rate.

    The overall rate comes from the per-date totals (one row per date), so
    the window that sums them is tiny.
    """
    label = F.col(spec.label)
    per_date = (typed.where(label.isNotNull()).groupBy(spec.date_col)
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count(F.when(label == 1, 1)).alias("clicks")))
    everything = Window.partitionBy()
    p = F.sum("clicks").over(everything) / F.sum("rows").over(everything)
    out = per_date.select(spec.date_col, "rows", (F.col("clicks") / F.col("rows")).alias("ctr"),
                          p.alias("__p"))
    loss = -(F.col("ctr") * F.log(F.col("__p"))
             + (F.lit(1.0) - F.col("ctr")) * F.log(F.lit(1.0) - F.col("__p")))
    return out.select(spec.date_col, F.col("rows").cast("bigint"), "ctr",
                      F.when((F.col("__p") > 0) & (F.col("__p") < 1), loss).alias("loss"))


def loss_curve(history: DataFrame, tag: str = "loss/train", window: int = 10) -> DataFrame:
    """One loss value per run and step, re-logged steps resolved to the latest.

    ``smoothed`` is the mean of the resolved values of the last ``window``
    steps (``step - window + 1 .. step``) of the same run that exist.
    """
    resolved = (history.where(F.col("tag") == F.lit(tag))
                .groupBy("run_id", "step")
                .agg(F.max_by(F.struct("value", "logged_at"), "logged_at").alias("latest"),
                     F.count(F.lit(1)).alias("attempts"))
                .select("run_id", "step", "latest.value", "latest.logged_at", "attempts"))
    recent = Window.partitionBy("run_id").orderBy("step").rangeBetween(-(window - 1), 0)
    return resolved.select("run_id", "step", "value", "logged_at",
                           F.col("attempts").cast("bigint"),
                           F.avg("value").over(recent).alias("smoothed"))


def late_file_report(lines: DataFrame, base_date: str = "2023-01-01",
                     late_hours: float = 24.0) -> DataFrame:
    """Landed files per day: lines, blanks, headers, CRLF endings and lateness.

    A day ends at ``base_date + day + 1`` (UTC midnight); a file is late when
    it landed more than ``late_hours`` after its day ended.
    """
    text = strip_carriage_return("line")
    first = F.get(split_fields(text), F.lit(0))
    per_file = lines.groupBy("day", "source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(text == F.lit(""), 1)).alias("blank"),
        F.count(F.when(first == F.lit(HEADER_FIRST_FIELD), 1)).alias("header"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("crlf"))
    day_end_days = F.unix_date(F.lit(base_date).cast("date")) + F.col("day").try_cast("int") + 1
    delay_hours = ((F.unix_micros("landed_at") / F.lit(1e6)
                    - day_end_days.cast("double") * F.lit(86400.0)) / F.lit(3600.0))
    per_file = per_file.withColumn("delay_hours", delay_hours)
    return per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("blank").cast("bigint").alias("blank_lines"),
        F.sum("header").cast("bigint").alias("header_lines"),
        F.sum("crlf").cast("bigint").alias("crlf_lines"),
        F.count(F.when(F.col("delay_hours") > late_hours, 1)).alias("late_files"),
        F.max("delay_hours").alias("max_delay_hours"))
