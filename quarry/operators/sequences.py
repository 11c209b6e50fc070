"""Products that many customers buy one after another.

Sequences grow by one product at a time.  For each frequent sequence and customer only the earliest day on which the customer
has completed it is kept: whatever can follow a later day can follow the earliest one too.  A longer sequence is
tried only if it is frequent without its first product, since leaving products out never lowers the number of customers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.customers import DATE_FORMAT
from quarry.session import materialize


def purchase_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id, day) of lines with a positive quantity in orders with a readable day."""
    day = F.to_date(F.try_to_timestamp("creation_tmst", F.lit(DATE_FORMAT)))
    placed = orders.select("order_id", "customer_id", day.alias("day")).where("day is not null")
    return (items.where("qty > 0").select("order_id", "product_id").join(placed, "order_id")
            .select("customer_id", "product_id", "day").distinct())


def frequent_sequences(purchases: DataFrame, customers: int, support: float) -> DataFrame:
    """(products, customers, support) of every sequence of two or more products that enough customers follow.

    ``purchases`` holds (customer_id, product_id, day).  A customer follows a sequence by buying its products in
    order, each on a later day than the one before.  ``support`` is the smallest share of all ``customers``.
    """
    enough = F.col("customers") / F.lit(max(customers, 1)) >= support

    def frequent(ends: DataFrame) -> DataFrame:
        return materialize(ends.groupBy("products").agg(F.count(F.lit(1)).alias("customers")).where(enough))

    purchases = materialize(purchases)
    single = frequent(purchases.select("customer_id", F.array("product_id").alias("products")).distinct())
    bought = materialize(purchases.join(single.select(F.col("products")[0].alias("product_id")), "product_id", "left_semi"))
    ends = bought.groupBy("customer_id", F.array("product_id").alias("products")).agg(F.min("day").alias("end"))
    found, latest = [single.limit(0)], single
    while not latest.isEmpty():
        longer = F.concat("products", F.array("product_id"))
        grown = (ends.join(bought, "customer_id").where("day > end")
                 .select("customer_id", longer.alias("products"), "day")
                 .withColumn("rest", F.slice("products", 2, F.size("products") - 1))
                 .join(latest.select(F.col("products").alias("rest")), "rest", "left_semi")
                 .groupBy("customer_id", "products").agg(F.min("day").alias("end")))
        grown = materialize(grown)
        latest = frequent(grown)
        found.append(latest)
        ends = grown.join(latest.select("products"), "products", "left_semi")
    return reduce(DataFrame.union, found).select(
        "products", "customers", (F.col("customers") / F.lit(max(customers, 1))).alias("support"))
