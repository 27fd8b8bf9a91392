"""Losses with a feature missing equal those of plain runs over changed logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.functions.model_math import log_loss
from clickflow.operators import model as operators
from clickflow.operators.ablation import feature_ablation
from clickflow.queries import model
from clickflow.sources.tables import read_typed_log
from clickflow.spec import DEFAULT_SPEC


def test_each_missing_feature_equals_a_run_without_it(spark, small_tables):
    got = {r.feature: r for r in model.feature_ablation(spark, small_tables).collect()}
    typed = read_typed_log(spark, f"{small_tables}/typed_log.parquet")
    assert set(got) == {None, *DEFAULT_SPEC.dense, *DEFAULT_SPEC.sparse}
    # All 40 runs at once: the log once for each feature, which is NULL in its copy.
    names = [None, *DEFAULT_SPEC.dense, *DEFAULT_SPEC.sparse]
    copies = typed.withColumn("without", F.explode(F.array(*[F.lit(n or "none") for n in names])))
    for name in names[1:]:
        copies = copies.withColumn(name, F.when(F.col("without") != name, F.col(name)))
    # The date carries the copy's number through scoring.
    number = F.array_position(F.array(*[F.lit(n or "none") for n in names]), F.col("without"))
    copies = copies.withColumn("date", F.date_add(F.lit("2000-01-01"), number.cast("int")))
    plain = {r.date.timetuple().tm_yday - 2: r for r in
             model.score(spark, small_tables, copies.drop("without")).where("label is not null")
             .groupBy("date").agg(F.count("*").alias("rows"),
                                  F.avg(log_loss("logit", "label")).alias("loss")).collect()}
    for i, name in enumerate(names):
        assert got[name].rows == plain[i].rows
        assert got[name].mean_loss == pytest.approx(plain[i].loss, rel=1e-9)


def test_no_labelled_rows_give_forty_rows(spark, small_tables):
    ckpt, vectors = model.load_saved(spark, small_tables)
    rows, ckpt = model.model_inputs(spark, small_tables)
    got = feature_ablation(rows.where("label > 5"), vectors, ckpt, list(DEFAULT_SPEC.dense))
    assert [(r.rows, r.mean_loss) for r in got.collect()] == [(0, None)] * 40
    ckpt.tables = None  # joined vectors give the same losses
    joined = operators.with_embeddings(rows, vectors, ckpt, budget_bytes=0)
    few = feature_ablation(joined, vectors, ckpt, list(DEFAULT_SPEC.dense))
    whole = {r.feature: r.mean_loss for r in model.feature_ablation(spark, small_tables).collect()}
    assert {r.feature: pytest.approx(r.mean_loss, rel=1e-9) for r in few.collect()} == whole
