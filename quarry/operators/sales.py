"""Revenue of products from orders, order lines and the product catalogue.

Revenue is qty x cost, with cost taken at 2 decimals, summed exactly as
``decimal(38,2)``.  A line counts once for every row of ``shop_orders`` with its
order id (a repeated order row repeats its lines), lines without an order are
ignored, and null qty or cost adds nothing.

Lines join the order rows directly: a repeated order multiplies its lines by
itself, and adaptive execution can split an order that holds very many lines,
which it cannot do when one side of the join is an aggregate.  Revenue is summed per product id
before any catalogue join, which shrinks the join input from lines to products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group

REVENUE_TYPE = "decimal(38,2)"


def line_amount(qty: Column | str = "qty", cost: Column | str = "cost") -> Column:
    """qty x cost with cost at 2 decimals, as an exact decimal (null if either is null)."""
    q = F.col(qty) if isinstance(qty, str) else qty
    c = F.col(cost) if isinstance(cost, str) else cost
    return (q.cast("decimal(20,0)") * c.cast("decimal(18,2)")).cast(REVENUE_TYPE)


def matched_line_amounts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(product_id, amount) per order line and row of its order; orphans dropped."""
    lines = items.select("order_id", "product_id", line_amount().alias("amount"))
    return lines.join(orders.select("order_id"), "order_id", "inner").select("product_id", "amount")


def product_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per product id over lines matched to an order, catalogue not consulted."""
    return (matched_line_amounts(orders, items)
            .groupBy("product_id")
            .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue")))


def product_revenue_in_catalogue(orders: DataFrame, items: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """Product revenue joined to the catalogue: ids missing from it drop out."""
    catalogue = products.select("product_id", "product_name", "category_id")
    return product_revenue(orders, items).join(catalogue, "product_id", "inner")


def category_name_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category_id, product_name); products sharing both are one entry."""
    return (product_revenue_in_catalogue(orders, items, products)
            .groupBy("category_id", "product_name")
            .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")))


def top_products(orders: DataFrame, items: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` product ids per category by revenue: nulls last, ties to the smaller id."""
    ranked = top_n_per_group(
        product_revenue_in_catalogue(orders, items, products),
        ["category_id"],
        [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()],
        n)
    return ranked.select("category_id", "product_name", "revenue", "rank")


# Spark SQL form of the by-name ranking.  Revenue is summed per product id
# first, so the catalogue join sees one row per product rather than per line.
TOP_PRODUCT_NAMES_SPARK_SQL = """
WITH per_product AS (
  SELECT i.product_id,
         SUM(CAST(CAST(i.qty AS DECIMAL(20,0)) * CAST(i.cost AS DECIMAL(18,2)) AS DECIMAL(38,2))) AS revenue
  FROM {items} i JOIN {orders} o ON i.order_id = o.order_id
  GROUP BY i.product_id
),
per_name AS (
  SELECT p.category_id, p.product_name, CAST(SUM(r.revenue) AS DECIMAL(38,2)) AS revenue
  FROM per_product r JOIN {products} p ON r.product_id = p.product_id
  GROUP BY p.category_id, p.product_name
),
ranked AS (
  SELECT category_id, revenue, product_name,
         ROW_NUMBER() OVER (PARTITION BY category_id
                            ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS rank
  FROM per_name
)
SELECT category_id, revenue, product_name, rank FROM ranked WHERE rank <= :n
"""


def top_product_names_sql(orders: DataFrame, items: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` (category_id, product_name) entries by revenue, as one SQL statement.

    ``n`` is a bound parameter, so Spark still plans the per-group limit.
    """
    return orders.sparkSession.sql(TOP_PRODUCT_NAMES_SPARK_SQL, args={"n": int(n)},
                                   orders=orders, items=items, products=products)
