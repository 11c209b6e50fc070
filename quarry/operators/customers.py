"""Customers scored by how recently, how often and for how much they ordered."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import group_starts
from quarry.operators.sales import REVENUE_TYPE, line_amount
from quarry.session import materialize

DATE_FORMAT = "dd.MM.yyyy"
SCORES = {"recency": "last_order", "frequency": "orders", "monetary": "spend"}


def customer_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(customer_id, last_order, orders, spend) of every customer; repeated orders and lines count once.

    Lines are summed per order before the join, so an order of any size joins as one row.  Unreadable dates are
    ignored, and so are lines without an order.
    """
    placed = orders.select("order_id", "customer_id", "creation_tmst").dropDuplicates(["order_id"])
    spend = (items.select("item_id", "order_id", line_amount().alias("amount")).dropDuplicates(["item_id"])
             .groupBy("order_id").agg(F.sum("amount").alias("amount")))
    day = F.to_date(F.try_to_timestamp("creation_tmst", F.lit(DATE_FORMAT)))
    return (placed.join(spend, "order_id", "left").groupBy("customer_id")
            .agg(F.max(day).alias("last_order"), F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("spend")))


def value_scores(totals: DataFrame, groups: int = 5) -> DataFrame:
    """``totals`` with recency, frequency and monetary scores from 1 (lowest) to ``groups``; equal values get equal scores.

    A score is 1 + floor(groups * smaller / customers), ``smaller`` being how many customers have a smaller value.
    A null value is the smallest.
    """
    totals = materialize(totals)
    for score, value in SCORES.items():
        starts = group_starts(totals, value, groups).select(F.col("starts").alias("_starts"))
        reached = [F.coalesce((F.col(value) >= F.col("_starts")[k]).cast("int"), F.lit(0)) for k in range(groups - 1)]
        # One row with the smallest value of each score.
        totals = totals.crossJoin(F.broadcast(starts)).withColumn(score, reduce(add, reached, F.lit(1))).drop("_starts")
    return totals
