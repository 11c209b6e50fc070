import math

import pytest
from pyspark.sql import functions as F

from quarry.functions import chi_square_upper_tail, round_half_up
from quarry.operators.words import word_rows
from tests.bruteforce import chi_square_sf_series


def test_round_half_up_matches_scaled_floor(spark):
    df = spark.createDataFrame([(0.575,), (1.005,), (-0.125,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [0.57, 1.0, -0.12, 2.5, None]


def test_tokens_split_only_on_ascii_whitespace(spark):
    # U+3000 is an ideographic space and belongs to words
    df = spark.createDataFrame([(" a  b ",), ("",), ("A a,",), ("x　y\tz\x0bw",)], "value string")
    words = [tuple(r) for r in word_rows(df, "value", "value").collect()]
    got = [[word for value, word in words if value == row.value] for row in df.collect()]
    assert got == [["a", "b"], [], ["A", "a,"], ["x　y", "z", "w"]]


CASES = [(10.0, 2), (3.84, 1), (52.217216, 75), (0.5, 7), (250.0, 200), (1e-3, 3), (80.0, 100),
         (1000.0, 900), (5000.0, 2001)]


def test_chi_square_tail_agrees_with_independent_series(spark):
    df = spark.createDataFrame(CASES, "s double, k int")
    got = [r[0] for r in df.select(chi_square_upper_tail(F.col("s"), F.col("k"))).collect()]
    for (x, k), p in zip(CASES, got):
        assert p == pytest.approx(chi_square_sf_series(x, k), abs=1e-10)


def test_chi_square_tail_edges(spark):
    rows = [(10.0, 2), (0.0, 3), (-1.0, 3), (float("inf"), 3), (float("nan"), 3), (None, 2), (1.0, 0),
            (1.0, None)]
    df = spark.createDataFrame(rows, "s double, k int")
    got = [r[0] for r in df.select(chi_square_upper_tail(F.col("s"), F.col("k"))).collect()]
    assert got[0] == pytest.approx(math.exp(-5))
    assert got[1:4] == [1.0, 1.0, 0.0]
    assert got[4:] == [None, None, None, None]
