"""Golden cases of the column expressions: parsing, index, transform, loss."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickflow.functions import (
    category_index,
    day_label,
    day_to_date,
    log_count,
    log_loss,
    parse_count,
    parse_hex_key,
)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_counts_parse_strictly(spark):
    values = ["5", "-2", "", "x", "1.5", "3000000000", " 7", "7 ", "--1", "-", "1e3",
              "NaN", "٣", "７", "+5", None, "2147483647", "-0"]
    expected = [5, -2, None, None, None, None, 7, 7, None, None, None, None, None, None,
                None, None, 2147483647, 0]
    assert _one_column(spark, values, parse_count) == expected


def test_hex_keys_parse_strictly(spark):
    values = ["0000000a", "00000000", "ffffffff", "", "zz", "12zz", "ffffffffffffffff",
              "1ffffffffffffffff", "0x1a2b", " 0000000a", "FFFFFFFF", "g0000000",
              "7fffffffffffffff", None, "C1"]
    expected = [10, 0, 4294967295, None, None, None, None, None, None, None, 4294967295,
                None, 9223372036854775807, None, 193]
    assert _one_column(spark, values, parse_hex_key) == expected


def test_day_to_date(spark):
    got = _one_column(spark, ["00", "30", "31", "xx"], day_to_date)
    assert [str(d) if d else None for d in got] == ["2023-01-01", "2023-01-31",
                                                    "2023-02-01", None]


def test_day_label_pads_to_two_digits():
    assert [day_label(5), day_label(100), day_label("05"), day_label(0)] == \
        ["05", "100", "05", "00"]


def test_log_count_golden(spark):
    values = [None, -4, -3, -2, -1, 0, 7, 2147483647]
    got = _one_column(spark, values, log_count, "int")
    expected = [0, 0, 0, 0, 0.693147, 1.098612, 2.302585, 21.487563]
    assert got == pytest.approx(expected, abs=1e-6)


def test_log_loss_golden(spark):
    df = spark.createDataFrame([(0.0, 1), (2.0, 1), (2.0, 0), (1000.0, 0), (-1000.0, 0)],
                               "z double, y int")
    got = [r[0] for r in df.select(log_loss("z", "y")).collect()]
    assert got == pytest.approx([0.693147, 0.126928, 2.126928, 1000.0, 0.0], abs=1e-6)
    assert all(math.isfinite(v) for v in got)


def test_category_index(spark):
    df = spark.createDataFrame([(None, None), (5, None), (5, 7)], "k bigint, i int")
    assert [r[0] for r in df.select(category_index("k", "i")).collect()] == [0, 1, 7]
