"""Joins whose key holds half of all rows are split by adaptive execution."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import sales, validation

SETTINGS = {
    # Spark splits a large partition between the tasks that wrote it, so there must be several.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture()
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _lines(spark, hot):
    half = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id"))
    other = F.col("id") % 500
    return spark.range(0, 60_000, numPartitions=8).select(
        F.col("id").alias("item_id"), (half if hot == "order_id" else other).alias("order_id"),
        (half if hot == "product_id" else other).alias("product_id"), F.lit(1).cast("long").alias("qty"),
        F.rand(1).alias("cost"))


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_order_is_split_in_revenue_join(spark, small_partitions):
    orders = spark.range(60_000).select(F.col("id").alias("order_id"))
    assert "skew=true" in _final_plan(sales.matched_line_amounts(orders, _lines(spark, "order_id")))


@pytest.mark.parametrize("hot", ["order_id", "product_id"])
def test_hot_keys_are_split_in_line_checks(spark, small_partitions, hot):
    orders = spark.range(60_000).select(F.col("id").alias("order_id"))
    products = spark.range(60_000).select(F.col("id").alias("product_id"))
    assert "skew=true" in _final_plan(validation.check_order_items(_lines(spark, hot), orders, products))
