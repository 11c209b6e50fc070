"""Merges of batches that arrive late, early or twice."""

import itertools
import os

import pytest

from quarry.operators import merge
from quarry.sources import versioned

CALLS = "`from` string, region string, duration int"


@pytest.mark.parametrize("order", [(0, 1, 2), (0, 2, 1), (2, 0, 1, 2, 0)])
def test_caller_totals_do_not_depend_on_batch_order(spark, tmp_dir, order):
    batches = {0: 1, 1: 10, 2: 100}
    applied = [merge.merge_caller_totals(spark, spark.createDataFrame([("a", "north", batches[b])], CALLS), b, tmp_dir)
               for b in order]
    assert applied == [b not in order[:i] for i, b in enumerate(order)]
    assert [tuple(r) for r in merge.read_caller_totals(spark, tmp_dir).collect()] == [("a", "north", 111)]


def test_product_revenue_does_not_depend_on_batch_order(spark, tmp_dir):
    orders = {0: [1], 1: [2, 2], 2: []}
    lines = {0: [(2, 7, 3, 1.5)], 1: [(1, 7, 1, 2.0)], 2: [(2, 8, 1, 4.0), (9, 8, 1, 5.0)]}
    found = set()
    for order in itertools.islice(itertools.permutations(range(3)), 0, None, 2):
        root = f"{tmp_dir}/{''.join(map(str, order))}"
        for b in order:
            merge.merge_product_revenue(
                spark, spark.createDataFrame([(o,) for o in orders[b]], "order_id long"),
                spark.createDataFrame(lines[b], "order_id long, product_id long, qty long, cost double"), b, root)
        found.add(tuple(sorted((r.product_id, float(r.revenue)) for r in merge.read_product_revenue(spark, root).collect())))
    assert found == {((7, 11.0), (8, 8.0))}


def test_a_batch_writes_only_the_parts_that_hold_its_keys(spark, tmp_dir):
    many = spark.range(500).selectExpr("cast(id as string) `from`", "'north' region", "1 duration")
    merge.merge_caller_totals(spark, many, 0, tmp_dir)
    merge.merge_caller_totals(spark, spark.createDataFrame([("7", "north", 5)], CALLS), 1, tmp_dir)
    written = [len([name for name in os.listdir(f"{versioned.version_path(tmp_dir, v)}/data") if name.startswith("part=")])
               for v in (0, 1)]
    assert written == [versioned.PARTS, 1]
    totals = {r["from"]: r["sum_duration"] for r in merge.read_caller_totals(spark, tmp_dir).collect()}
    assert totals == {str(i): 6 if i == 7 else 1 for i in range(500)}


def test_a_merge_writes_each_part_as_one_file(spark, tmp_dir):
    many = spark.range(500).selectExpr("nullif(cast(id as string), '3') `from`", "'north' region", "1 duration")
    # Small shuffles would otherwise end in one task, which writes one file in any case.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for batch in range(2):
            merge.merge_caller_totals(spark, many, batch, tmp_dir)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for version in range(2):
        data = f"{versioned.version_path(tmp_dir, version)}/data"
        files = [len([name for name in os.listdir(f"{data}/{part}") if name.endswith(".parquet")])
                 for part in os.listdir(data) if part.startswith("part=")]
        assert files == [1] * versioned.PARTS
    assert {r["from"]: r["sum_duration"] for r in merge.read_caller_totals(spark, tmp_dir).collect()} == {
        None if i == 3 else str(i): 2 for i in range(500)}


def test_a_crashed_merge_is_applied_again(spark, tmp_dir):
    batch = spark.createDataFrame([("a", "north", 1), (None, None, 2)], CALLS)
    merge.merge_caller_totals(spark, batch, 0, tmp_dir)
    merge.merge_caller_totals(spark, batch, 1, tmp_dir)
    # Without its commit marker a version looks as a crashed write leaves it.
    os.remove(f"{versioned.version_path(tmp_dir, 1)}/data/_SUCCESS")
    assert merge.merge_caller_totals(spark, batch, 1, tmp_dir)
    assert not merge.merge_caller_totals(spark, batch, 1, tmp_dir)
    got = {tuple(r) for r in merge.read_caller_totals(spark, tmp_dir).collect()}
    assert got == {("a", "north", 2), (None, None, 4)}


def test_an_empty_batch_counts_as_applied(spark, tmp_dir):
    empty = spark.createDataFrame([], CALLS)
    assert merge.merge_caller_totals(spark, empty, 0, tmp_dir)
    assert not merge.merge_caller_totals(spark, empty, 0, tmp_dir)
    assert merge.read_caller_totals(spark, tmp_dir).collect() == []
