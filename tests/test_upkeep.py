"""A model carried over to another dictionary, and one that learns date by date."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.operators.remap import index_moves, move_vectors
from clickflow.queries import model, upkeep
from clickflow.queries.encoding import stored_saved_kept
from clickflow.sources.tables import read_dictionary, read_typed_log
from clickflow.spec import DEFAULT_SPEC


def test_moved_model_scores_rows_of_kept_keys_as_before(spark, small_tables, out_dir):
    moves = upkeep.move_model_to_new_dictionary(spark, small_tables, out_dir=out_dir)
    sizes = moves.groupBy("feature").agg(F.min("idx").alias("low"), F.max("idx").alias("high"),
                                         F.count_distinct("idx").alias("n")).collect()
    assert len(sizes) == 26 and all(r.low == 0 and r.high == r.n - 1 for r in sizes)

    # One long row for each key that was kept and no longer is.
    lost = (stored_saved_kept(spark, small_tables).join(
        moves.where("key is not null"), ["feature", "key"], "left_anti")
        .groupBy("feature").agg(F.collect_set("key").alias("k")).collect())
    typed = read_typed_log(spark, f"{small_tables}/typed_log.parquet")
    same = F.lit(True)
    for r in lost:
        same &= ~F.coalesce(F.col(r.feature).isin(r.k), F.lit(False))
    kept = typed.where(same)
    assert 0 < kept.count()
    before = [r.logit for r in model.score(spark, small_tables, kept).collect()]
    after = [r.logit for r in model.score(spark, out_dir, kept).collect()]
    assert sorted(before) == sorted(after)
    stored = read_dictionary(spark, f"{out_dir}/feature_dictionary.parquet")
    assert {r[0] for r in stored.select("feature").distinct().collect()} == set(DEFAULT_SPEC.sparse)


def test_a_missing_vector_fails_the_move(spark):
    kept = "feature string, key long, frequency_rank int"
    saved = spark.createDataFrame([("a", 5, 1), ("a", 6, 2)], kept)
    fresh = spark.createDataFrame([("a", 7, 1), ("a", 6, 2), ("x", 1, 1)], kept)
    moves = index_moves(saved, fresh, ["a", "b"])
    assert sorted(map(tuple, moves.collect()), key=str) == sorted(
        [("a", 2, 7, 1), ("a", 3, 6, 3), ("a", 0, None, 0), ("a", 1, None, 1),
         ("b", 0, None, 0), ("b", 1, None, 1)], key=str)
    vectors = [(f, i, [float(i)]) for f in "ab" for i in range(4)]
    schema = "feature string, idx int, vector array<float>"
    moved = move_vectors(moves, spark.createDataFrame(vectors, schema)).collect()
    assert all(r.vector == [r.old_idx] for r in moved)
    with pytest.raises(Exception, match="no vector for a at 3"):
        move_vectors(moves, spark.createDataFrame(vectors[:3] + vectors[4:], schema)).collect()


def first_dates(spark, tables_dir, out_dir, n):
    """The same tables with only the first dates of the typed log."""
    os.makedirs(out_dir)
    for name in os.listdir(tables_dir):
        if name != "typed_log.parquet":
            os.symlink(f"{tables_dir}/{name}", f"{out_dir}/{name}")
    typed = spark.read.parquet(f"{tables_dir}/typed_log.parquet")
    typed.where(f"date < '2023-01-{n + 1:02d}'").write.parquet(f"{out_dir}/typed_log.parquet")
    return out_dir


def test_daily_updates_test_before_they_train(spark, small_tables, out_dir):
    few, more = (first_dates(spark, small_tables, f"{out_dir}/{n}", n) for n in (2, 3))
    got = [sorted(map(tuple, upkeep.update_model_daily(spark, d, out_dir=f"{d}/new").collect()))
           for d in (few, more)]
    assert len(got[1]) == 3
    for a, b in zip(*got):  # later dates change no earlier row
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2], rel=1e-6)
    saved = {r.date: r for r in model.evaluate_log_loss(spark, more).collect()}
    date, rows, loss = got[1][0]
    assert rows == saved[date].rows and loss == pytest.approx(saved[date].mean_loss, rel=1e-9)
    assert got[1][2][2] != pytest.approx(saved[got[1][2][0]].mean_loss, rel=1e-6)

    old, new = (model.load_saved(spark, d)[0] for d in (more, f"{more}/new"))
    assert new.run_id == old.run_id and new.step == old.step + 6
    logged = spark.read.parquet(f"{more}/new/loss_history.parquet").where(
        (F.col("run_id") == new.run_id) & (F.col("step") > old.step))
    assert 3 <= logged.count() <= 6
    typed = read_typed_log(spark, f"{more}/typed_log.parquet")
    assert model.score(spark, f"{more}/new", typed).count() == typed.count()
