"""Pairs of products, ranks of a whole table and the two-sample test on small rows made up for the tests."""

import collections
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.functions.stats import kolmogorov_upper_tail
from quarry.operators import baskets, calls, ranking


@pytest.mark.parametrize("block", [1000, 4])
def test_pairs_equal_brute_force_with_a_large_order(spark, block):
    rng = random.Random(1)
    orders = {o: set(rng.sample(range(60), rng.randrange(1, 8))) for o in range(50)} | {99: set(range(60))}
    df = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id long, product_id long")
    expected = collections.Counter(pair for ps in orders.values() for pair in itertools.combinations(sorted(ps), 2))
    assert {(r.first, r.second): r.orders for r in baskets.pair_counts(df, block).collect()} == expected
    best = baskets.bought_together(df, 3, block).where("product_id = 7").orderBy("rank").collect()
    ranked = sorted(((-n, *(set(pair) - {7})) for pair, n in expected.items() if 7 in pair))[:3]
    assert [(-r.orders, r.companion_id) for r in best] == ranked


def test_a_large_order_is_dealt_to_many_groups(spark):
    df = spark.range(3000).select(F.lit(1).alias("order_id"), F.col("id").alias("product_id"))
    assert baskets.pair_counts(df, 100).agg(F.count("*"), F.max("orders")).first() == (3000 * 2999 // 2, 1)


def test_smaller_rows_equal_brute_force(spark):
    values = [None, None, 3, 3, 3, 1, 9] + list(range(20, 400, 3))
    found = {r.value: (r.rows, r.smaller) for r in ranking.smaller_rows(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()}
    keys = [-1 if v is None else v for v in values]
    assert found == {v: (values.count(v), sum(k < (-1 if v is None else v) for k in keys)) for v in values}


def test_group_starts_of_few_values_and_no_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "v int")
    assert ranking.group_starts(df, "v", 5).first().starts == [2, 2, 2, None]
    assert ranking.group_starts(df.limit(0), "v", 5).first().starts == [None] * 4


def test_kolmogorov_tail_equals_its_series(spark):
    points = [0.05, 0.2, 0.5, 0.99, 1.0, 1.5, 4.0]
    found = spark.createDataFrame([(x,) for x in points], "x double").select("x", kolmogorov_upper_tail(F.col("x")).alias("p")).collect()
    for row in found:
        series = 2 * math.fsum((-1) ** (k - 1) * math.exp(-2 * (k * row.x) ** 2) for k in range(1, 2000))
        assert abs(row.p - series) < 1e-12


def test_numbers_and_regions_get_one_spelling(spark):
    numbers = ["+999 25 438 73 44", "+999254387344", "8 025 438 73 44", "80254387344", "802543873441", "", None, "\t8 0"]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select(calls.clean_number("n")).collect()
    assert [r[0] for r in rows] == ["+999254387344"] * 4 + ["802543873441", "", None, "80"]
    assert spark.range(1).select(calls.clean_region(F.lit("\n Norvale\t "))).first()[0] == "norvale"
