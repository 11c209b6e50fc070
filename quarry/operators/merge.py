"""Idempotent, restartable merges of new batches into lasting tables.

Each lasting table is a keyed, versioned Parquet table (:mod:`quarry.sources.versioned`)
that records which batches each version includes.  Batches may arrive in any order; one that
has been applied changes nothing when it comes again.  A merge reads and writes only the parts of the table
that hold keys of the batch: readers always see a complete version, and a crash mid-write leaves the previous one current.

Merging is a union with the earlier rows followed by a keyed sum, which
keeps Spark's null rules (null adds nothing; only nulls give null) and treats
a null key as one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from quarry.operators.calls import caller_region_duration
from quarry.operators.sales import REVENUE_TYPE, line_amount
from quarry.sources import versioned

CALLER_TOTALS = StructType([StructField("from", StringType()), StructField("region", StringType()),
                            StructField("sum_duration", LongType())])
PRODUCT_REVENUE = StructType([StructField("product_id", LongType()),
                              StructField("revenue", DecimalType(38, 2))])
_ORDER_LOG = StructType([StructField("order_id", LongType()), StructField("batch", LongType())])
_LINE_LOG = StructType([StructField("order_id", LongType()), StructField("product_id", LongType()),
                        StructField("amount", DecimalType(38, 2)), StructField("batch", LongType())])


def merge_sums(delta: DataFrame, keys: list[str], value: str, root: str,
               schema: StructType, batch_id: int, value_type: str) -> bool:
    """Add ``delta``'s keyed sums into the versioned table at ``root``, once per ``batch_id``."""
    return versioned.merge_version(delta, root, schema, keys, F.sum(value).cast(value_type).alias(value), batch_id)


def merge_caller_totals(spark: SparkSession, calls_batch: DataFrame, batch_id: int,
                        target: str) -> bool:
    """Add a batch of call records to the (from, region, sum_duration) table at ``target``.

    Returns whether the batch was applied (False when it already had been).
    The batch is pre-aggregated per (from, region) before it meets the table.
    """
    return merge_sums(caller_region_duration(calls_batch), ["from", "region"],
                      "sum_duration", target, CALLER_TOTALS, batch_id, "bigint")


def read_caller_totals(spark: SparkSession, target: str) -> DataFrame:
    return versioned.read_latest(spark, target, CALLER_TOTALS)


def _append_log(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def merge_product_revenue(spark: SparkSession, orders_batch: DataFrame, items_batch: DataFrame,
                          batch_id: int, root: str) -> bool:
    """Add the revenue that a batch of orders and order lines completes.

    Orders and lines may arrive in different batches.  Both are kept in
    append-only logs partitioned by batch (``<root>/orders``, ``<root>/lines``);
    the revenue added by a batch is

        new lines x orders so far, new ones included  +  earlier lines x new orders,

    so every line counts once per order row with its id, whichever came
    first.  The delta is summed per product and merged into the versioned
    table ``<root>/revenue``.  Earlier partitions are only joined against the
    new side: order history is narrowed to the ids of the new lines before
    its copies are counted, and line history meets the new orders' copies.
    """
    revenue_root = f"{root}/revenue"
    applied = versioned.applied_batches(spark, revenue_root)
    if batch_id in applied:
        return False
    _append_log(orders_batch.select("order_id"), f"{root}/orders", batch_id)
    _append_log(items_batch.select("order_id", "product_id", line_amount().alias("amount")),
                f"{root}/lines", batch_id)
    orders = spark.read.schema(_ORDER_LOG).parquet(f"{root}/orders")
    lines = spark.read.schema(_LINE_LOG).parquet(f"{root}/lines")
    upto = F.col("batch").isin([*applied, batch_id])
    this = F.col("batch") == F.lit(batch_id)
    before = F.col("batch").isin(applied)

    def copies(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))

    batch_lines = lines.where(this)
    # Only orders that the new lines refer to are counted, so the order
    # history is filtered by a semi-join before anything of it is shuffled.
    wanted = orders.where(upto).join(batch_lines.select("order_id").distinct(), "order_id",
                                     "left_semi")
    new_lines = batch_lines.join(copies(wanted), "order_id")
    old_lines = lines.where(before).join(copies(orders.where(this)), "order_id")
    delta = (new_lines.unionByName(old_lines)
             .select("product_id", (F.col("amount") * F.col("copies")).cast(REVENUE_TYPE).alias("amount"))
             .groupBy("product_id").agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue")))
    return merge_sums(delta, ["product_id"], "revenue", revenue_root, PRODUCT_REVENUE,
                      batch_id, REVENUE_TYPE)


def read_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_latest(spark, f"{root}/revenue", PRODUCT_REVENUE)
