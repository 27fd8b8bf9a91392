"""Quality of scored rows ``(date, label, logit)``: loss, ranking, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.model_math import log_loss, sigmoid
from clickflow.session import scratch_path


def evaluate_log_loss(scored: DataFrame) -> DataFrame:
    """Mean log loss per date, plus one row with date NULL over all rows."""
    labelled = scored.where(F.col("label").isNotNull())
    out = (labelled.withColumn("__loss", log_loss("logit", "label"))
           .rollup("date")
           .agg(F.count(F.lit(1)).alias("rows"), F.avg("__loss").alias("mean_loss")))
    return out.select("date", F.col("rows").cast("bigint"), "mean_loss")


def auc_by_date(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """Area under the ROC curve per date, ties counting one half.

    Exact rank statistic with a distributed prefix sum, so no task sorts a
    whole date: rows are first counted per distinct logit, the counts are
    range-partitioned on ``(date, logit)`` (balanced by sampling), each range
    partition's negatives are totalled, a small window over those totals gives
    the negatives before each partition, and a window within each partition
    gives the negatives below each logit.
    """
    labelled = scored.where(F.col("label").isNotNull())
    per_logit = labelled.groupBy("date", "logit").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("neg"))
    n = partitions or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: each evaluation would sample its own range bounds, and the
    # partition numbers of the two branches below would not match.
    path = scratch_path(scored.sparkSession, "ranged-logits")
    (per_logit.repartitionByRange(n, "date", "logit")
     .withColumn("__part", F.spark_partition_id()).write.parquet(path))
    ranged = scored.sparkSession.read.parquet(path)
    before_part = (Window.partitionBy("date").orderBy("__part")
                   .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (ranged.groupBy("date", "__part").agg(F.sum("neg").alias("__neg_part"))
               .select("date", "__part",
                       F.coalesce(F.sum("__neg_part").over(before_part), F.lit(0))
                       .alias("__neg_before_part")))
    before_logit = (Window.partitionBy("date", "__part").orderBy("logit")
                    .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (ranged.withColumn("__neg_within",
                                F.coalesce(F.sum("neg").over(before_logit), F.lit(0)))
              .join(offsets, ["date", "__part"])
              .withColumn("__neg_below", F.col("__neg_before_part") + F.col("__neg_within")))
    per_date = ranked.groupBy("date").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("__neg_below") + F.lit(0.5) * F.col("neg")))
        .alias("__wins"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return per_date.select(
        "date", F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
        F.when(both, F.col("__wins") / (F.col("positives") * F.col("negatives")))
        .alias("auc"))


def calibration_table(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted probability against observed click rate in ``bands`` bands."""
    p = sigmoid("logit")
    labelled = scored.where(F.col("label").isNotNull()).select(
        p.alias("p"), F.col("label"))
    band = F.least(F.floor(F.col("p") * bands), F.lit(bands - 1)).cast("int")
    return (labelled.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_predicted"),
                 F.avg((F.col("label") == 1).cast("double")).alias("ctr"))
            .select("band", F.col("rows").cast("bigint"), "mean_predicted", "ctr"))
