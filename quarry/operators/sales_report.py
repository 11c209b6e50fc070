"""Daily sales by category, with totals per day and over everything.

Lines are summed per order and category first.  Each order is then one row per category, and one of these rows is marked, so
orders are counted by adding up marks.  Customers are counted the same way, after one grouping by customer: no
step needs a distinct count, and no day or total passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import BLANKS
from quarry.operators.customers import DATE_FORMAT
from quarry.operators.sales import REVENUE_TYPE, line_amount

#: Level of a row by the number that Spark gives to its set of grouping columns.
LEVELS = {0: "category", 1: "day", 3: "total"}


def daily_report(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(level, day, category, orders, customers, units, revenue) per day and category, per day and in total.

    Rows that repeat an order or line id count once, and lines without an order are left out.  An unreadable day and a missing
    category are null and form groups of their own.  Categories are compared in lower case without white space around them.
    """
    day = F.to_date(F.try_to_timestamp("creation_tmst", F.lit(DATE_FORMAT)))
    placed = orders.select("order_id", "customer_id", day.alias("day")).dropDuplicates(["order_id"])
    catalogue = products.select("product_id", F.lower(F.trim("category_id", F.lit(BLANKS))).alias("category"))
    lines = (items.select("item_id", "order_id", "product_id", "qty", line_amount().alias("amount"))
             .dropDuplicates(["item_id"]).join(catalogue, "product_id", "left")
             .groupBy("order_id", "category").agg(F.sum("qty").alias("units"), F.sum("amount").alias("revenue")))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    sold = lines.withColumn("first", first.cast("long")).join(placed, "order_id")
    day, category, customer = F.col("day"), F.col("category"), F.col("customer_id")
    per_customer = (sold.groupingSets([[day, category, customer], [day, customer], [customer]], day, category, customer)
                    .agg(F.grouping_id().alias("set"), F.count(F.lit(1)).alias("rows"), F.sum("first").alias("first"),
                         F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
                    # The customer is the last grouping column and in every set, so its digit is always 0.
                    .withColumn("level", F.element_at(F.create_map(*[
                        F.lit(x) for number, name in LEVELS.items() for x in (number, name)]), (F.col("set") / 2).cast("int"))))
    return per_customer.groupBy("level", "day", "category").agg(
        F.sum(F.when(F.col("level") == "category", F.col("rows")).otherwise(F.col("first"))).alias("orders"),
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))
