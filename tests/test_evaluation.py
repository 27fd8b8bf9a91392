"""Evaluation reports against direct computations on small built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickflow.operators.evaluation import auc_by_date, calibration_table, evaluate_log_loss


def _auc(pairs):
    pos = [z for z, y in pairs if y == 1]
    neg = [z for z, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for d in range(4):
        date = dt.date(2023, 1, 1) + dt.timedelta(days=d)
        for _ in range(300):
            z = round(rng.gauss(0, 1), 1)   # coarse values, so there are many ties
            y = 1 if rng.random() < 1 / (1 + 2.718 ** -z) else 0
            rows.append((date, y, z))
        rows.append((date, None, 0.5))
    day_one = dt.date(2023, 2, 1)
    rows += [(day_one, 1, 0.3), (day_one, 1, 0.4)]   # a date with no negatives
    return rows


def test_auc_matches_pairwise_count(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "date date, label int, logit double")
    for partitions in (1, 3, 16):
        got = {r["date"]: r["auc"] for r in auc_by_date(df, partitions).collect()}
        for d in {r[0] for r in rows}:
            expected = _auc([(z, y) for dd, y, z in rows if dd == d and y is not None])
            assert got[d] == (None if expected is None else pytest.approx(expected, abs=1e-12))


def test_log_loss_and_calibration(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "date date, label int, logit double")
    import math

    labelled = [(d, y, z) for d, y, z in rows if y is not None]
    overall = sum(max(z, 0) - z * y + math.log1p(math.exp(-abs(z))) for _, y, z in labelled)
    got = {r["date"]: (r["rows"], r["mean_loss"]) for r in evaluate_log_loss(df).collect()}
    assert got[None][0] == len(labelled)
    assert got[None][1] == pytest.approx(overall / len(labelled))
    bands = calibration_table(df).collect()
    assert sum(r["rows"] for r in bands) == len(labelled)
    assert all(0 <= r["band"] <= 9 for r in bands)


def test_auc_of_many_distinct_logits_for_any_partition_count(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from clickflow.operators.evaluation import auc_by_date

    rng = np.random.default_rng(4)
    n = 60_000
    logit = np.round(rng.normal(size=n), 5)
    day = rng.integers(0, 4, n)
    label = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = spark.createDataFrame(
        [(int(d), int(y), float(z)) for d, y, z in zip(day, label, logit)],
        "day int, label int, logit double").select(
        F.date_add(F.lit("2023-01-01").cast("date"), F.col("day")).alias("date"), "label", "logit")
    expected = {}
    for d in range(4):
        clicked = np.sort(logit[(day == d) & (label == 1)])
        other = np.sort(logit[(day == d) & (label == 0)])
        wins = (np.searchsorted(other, clicked, "left") + np.searchsorted(other, clicked, "right"))
        expected[d + 1] = (len(clicked), len(other), wins.sum() / 2 / len(clicked) / len(other))
    for partitions in (1, 7, 20):
        got = {r.date.day: (r.positives, r.negatives, r.auc)
               for r in auc_by_date(rows, partitions).collect()}
        assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
        assert all(abs(got[k][2] - expected[k][2]) < 1e-9 for k in expected)
