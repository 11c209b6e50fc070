"""Products that meet in the same orders.

Every two products of an order are one purchase of the pair, so the work grows with the square of an order.  Each pair is made
once, with the smaller id first, and counted in the task that makes it.  The products of a large order are cut into
blocks: each block meets all products of the order in a group of its own, so no task holds all pairs of a
wholesale order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group
from quarry.session import materialize

#: Products of one order that meet all its products in one group.
BLOCK_PRODUCTS = 1000


def purchases(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) with at least one line of a positive quantity, known orders and products only."""
    return (items.where("qty > 0").select("order_id", "product_id")
            .join(orders.select("order_id"), "order_id", "left_semi")
            .join(products.select("product_id"), "product_id", "left_semi")
            .select("order_id", "product_id").distinct())


def pair_counts(baskets: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """(first, second, orders): how many orders hold both products, with the smaller id first."""
    baskets = materialize(baskets)
    blocks = F.ceil(F.col("size") / F.lit(block)).cast("int")
    large = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block).select(
        "order_id", blocks.alias("blocks"))
    dealt = baskets.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    first = dealt.select("order_id", F.pmod(F.xxhash64("product_id"), "blocks").cast("int").alias("block"),
                         F.col("product_id").alias("first"))
    second = dealt.select("order_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                          F.col("product_id").alias("second"))
    return (first.join(second, ["order_id", "block"]).where("first < second")
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("orders")))


def bought_together(baskets: DataFrame, n: int = 5, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """(product_id, companion_id, orders, rank): the ``n`` products most often in the same orders, ties to the smaller id."""
    both = F.explode(F.array(F.struct(F.col("first").alias("product_id"), F.col("second").alias("companion_id")),
                             F.struct(F.col("second").alias("product_id"), F.col("first").alias("companion_id"))))
    companions = pair_counts(baskets, block).select(both.alias("pair"), "orders").select("pair.*", "orders")
    ranked = top_n_per_group(companions, ["product_id"], [F.col("orders").desc(), F.col("companion_id")], n)
    return ranked.select("product_id", "companion_id", "orders", F.col("rank").cast("int"))
