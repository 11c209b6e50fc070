"""Expected sales of each product in the coming week.

A week is forecast from two figures: the product's mean week since records began, which is steady, and its last seven days, which
follow changes but hold chance as well.  How much the last seven days count is learned from the sales themselves: the same
forecast is made for the last week on record, and the weight with the smallest squared error over all products is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.customers import DATE_FORMAT
from quarry.session import materialize


def daily_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(product_id, day, units) of lines with a positive quantity in orders with a readable day; repeated rows count once."""
    day = F.to_date(F.try_to_timestamp("creation_tmst", F.lit(DATE_FORMAT)))
    placed = orders.select("order_id", day.alias("day")).where("day is not null").dropDuplicates(["order_id"])
    return (items.where("qty > 0").select("item_id", "order_id", "product_id", "qty").dropDuplicates(["item_id"])
            .join(placed, "order_id").groupBy("product_id", "day").agg(F.sum("qty").alias("units")))


def next_week(sales: DataFrame, first: dt.date, latest: dt.date) -> DataFrame:
    """(product_id, units) expected over the seven days after ``latest``, from daily ``sales`` since ``first``.

    With less than two weeks on record there is no earlier week to learn from, and the mean week is the forecast.
    """
    week = dt.timedelta(days=7)
    days = (latest - first).days + 1

    def units(after: dt.date, until: dt.date):
        return F.coalesce(F.sum(F.when((F.col("day") > after) & (F.col("day") <= until), F.col("units"))), F.lit(0)).cast("double")

    before = first - dt.timedelta(days=1)
    totals = materialize(sales.groupBy("product_id").agg(
        (units(before, latest) * 7 / days).alias("mean"), units(latest - week, latest).alias("recent"),
        (units(before, latest - week) * 7 / max(days - 7, 1)).alias("mean_then"),
        units(latest - 2 * week, latest - week).alias("recent_then")))
    weight = 0.0
    if days >= 14:
        change, missed = F.col("recent_then") - F.col("mean_then"), F.col("recent") - F.col("mean_then")
        fit = totals.where("mean_then > 0").agg(F.sum(change * missed).alias("both"), F.sum(change * change).alias("change")).first()
        weight = min(1.0, max(0.0, fit.both / fit.change)) if fit.change else 0.0
    return totals.select("product_id", (F.col("mean") + weight * (F.col("recent") - F.col("mean"))).alias("units"))


def demand_forecast(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(product_id, units) expected in the week after the latest order, for every product ever sold."""
    day = F.to_date(F.try_to_timestamp("creation_tmst", F.lit(DATE_FORMAT)))
    span = orders.agg(F.min(day).alias("first"), F.max(day).alias("latest")).first()
    sales = daily_units(orders, items)
    if span["latest"] is None:
        return sales.select("product_id", F.col("units").cast("double"))
    return next_week(sales, span["first"], span["latest"])
