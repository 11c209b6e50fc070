"""Sales jobs over ``shop_orders``, ``order_items`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas
from quarry.operators import baskets, customers, demand, sales, sales_report, sequences, validation
from quarry.session import scratch_dir
from quarry.sources import read_table, write_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "shop_orders"),
            read_table(spark, data_dir, "order_items"),
            read_table(spark, data_dir, "products"))


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 5,
                              target: str | None = None) -> DataFrame:
    """Top ``n`` products per category by revenue, one row per product id.

    The ranked result is written as a Parquet table (``target``, or a fresh
    folder under the checkpoint root) and returned as read back from it.
    """
    orders, items, products = _inputs(spark, data_dir)
    target = target or scratch_dir(spark, "top-products")
    write_table(sales.top_products(orders, items, products, n), target)
    return spark.read.parquet(target)


def top_products_by_name_sql(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` product names per category by revenue, written as one SQL statement."""
    return sales.top_product_names_sql(*_inputs(spark, data_dir), n)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product id from lines matched to orders, before any catalogue join."""
    orders, items, _ = _inputs(spark, data_dir)
    return sales.product_revenue(orders, items)


def category_name_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and product name over all matched lines, unranked."""
    orders, items, products = _inputs(spark, data_dir)
    return sales.category_name_revenue(orders, items, products).select(
        "category_id", "product_name", "revenue")


def order_items_validation(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Order lines a revenue total would drop or distort, one row per (item_id, reason).

    Reasons: no_order, no_product, bad_qty, bad_cost.  Passing lines are
    written to ``<target>/outcome=clean`` and failing ones, with reasons, to
    ``<target>/outcome=quarantine`` in one parallel write.
    """
    orders, items, products = _inputs(spark, data_dir)
    target = target or scratch_dir(spark, "order-items-checked")
    validation.write_outcomes(validation.check_order_items(items, orders, products), target)
    failing = validation.read_outcome(spark, target, schemas.ORDER_ITEMS, validation.QUARANTINE)
    return (validation.explode_reasons(failing)
            .select("item_id", "order_id", "product_id", "reason")
            .dropDuplicates(["item_id", "reason"]))


def products_bought_together(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each product, the ``n`` other products most often bought in the same orders."""
    return baskets.bought_together(baskets.purchases(*_inputs(spark, data_dir)), n)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's last order, number of orders and spend, each with a score from 1 to 5."""
    orders, items, _ = _inputs(spark, data_dir)
    return customers.value_scores(customers.customer_totals(orders, items))


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, units and revenue per day and category, per day and in total."""
    return sales_report.daily_report(*_inputs(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str, support: float = 0.03) -> DataFrame:
    """Products that at least a share ``support`` of all customers buy one after another on different days."""
    orders, items, _ = _inputs(spark, data_dir)
    return sequences.frequent_sequences(sequences.purchase_days(orders, items),
                                        orders.select("customer_id").distinct().count(), support)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product likely to be sold in the seven days after the latest order."""
    orders, items, _ = _inputs(spark, data_dir)
    return demand.demand_forecast(orders, items)


# DuckDB statements stating each job's result over views named like the tables.
PRODUCT_REVENUE_SQL = """
SELECT i.product_id,
       CAST(SUM(CAST(i.qty AS DECIMAL(20,0)) * CAST(i.cost AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY i.product_id
"""

CATEGORY_NAME_REVENUE_SQL = """
SELECT p.category_id, p.product_name,
       CAST(SUM(CAST(i.qty AS DECIMAL(20,0)) * CAST(i.cost AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY p.category_id, p.product_name
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH revenue AS (
  SELECT i.product_id,
         CAST(SUM(CAST(i.qty AS DECIMAL(20,0)) * CAST(i.cost AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  GROUP BY i.product_id
),
ranked AS (
  SELECT p.category_id, p.product_name, r.revenue,
         CAST(ROW_NUMBER() OVER (PARTITION BY p.category_id
                                 ORDER BY r.revenue DESC NULLS LAST, r.product_id ASC) AS INTEGER) AS rank
  FROM revenue r JOIN products p ON r.product_id = p.product_id
)
SELECT category_id, product_name, revenue, rank FROM ranked WHERE rank <= 5
"""

TOP_PRODUCT_NAMES_SQL = """
WITH revenue AS (
  SELECT p.category_id, p.product_name,
         CAST(SUM(CAST(i.qty AS DECIMAL(20,0)) * CAST(i.cost AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
  FROM order_items i
  JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id
  GROUP BY p.category_id, p.product_name
),
ranked AS (
  SELECT category_id, revenue, product_name,
         CAST(ROW_NUMBER() OVER (PARTITION BY category_id
                                 ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM revenue
)
SELECT category_id, revenue, product_name, rank FROM ranked WHERE rank <= 5
"""

ORDER_ITEMS_VALIDATION_SQL = """
WITH flags AS (
  SELECT item_id, order_id, product_id, 'no_order' AS reason FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
  UNION ALL
  SELECT item_id, order_id, product_id, 'no_product' FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
  UNION ALL
  SELECT item_id, order_id, product_id, 'bad_qty' FROM order_items WHERE qty IS NULL OR qty <= 0
  UNION ALL
  SELECT item_id, order_id, product_id, 'bad_cost' FROM order_items WHERE cost IS NULL OR cost < 0
)
SELECT DISTINCT item_id, order_id, product_id, reason FROM flags
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE qty > 0 AND order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)
)
SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders,
       CAST(ROW_NUMBER() OVER (PARTITION BY a.product_id ORDER BY COUNT(*) DESC, b.product_id) AS INTEGER) AS rank
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id QUALIFY rank <= 5
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH placed AS (SELECT DISTINCT ON (order_id) order_id, customer_id, creation_tmst FROM shop_orders),
lines AS (SELECT DISTINCT ON (item_id) * FROM order_items),
spent AS (
  SELECT order_id, SUM(CAST(qty AS DECIMAL(20,0)) * CAST(cost AS DECIMAL(18,2))) AS amount FROM lines GROUP BY order_id
),
totals AS (
  SELECT customer_id, CAST(MAX(TRY_STRPTIME(creation_tmst, '%d.%m.%Y')) AS DATE) AS last_order, COUNT(*) AS orders,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS spend
  FROM placed LEFT JOIN spent USING (order_id) GROUP BY customer_id
)
SELECT customer_id, last_order, orders, spend,
       CAST(1 + (5 * (RANK() OVER (ORDER BY last_order NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS recency,
       CAST(1 + (5 * (RANK() OVER (ORDER BY orders) - 1)) // COUNT(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + (5 * (RANK() OVER (ORDER BY spend) - 1)) // COUNT(*) OVER () AS INTEGER) AS monetary
FROM totals
"""

DAILY_SALES_REPORT_SQL = r"""
WITH sold AS (
  SELECT order_id, customer_id, CAST(TRY_STRPTIME(creation_tmst, '%d.%m.%Y') AS DATE) AS day, qty,
         lower(regexp_replace(category_id, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS category,
         CAST(qty AS DECIMAL(20,0)) * CAST(cost AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT ON (item_id) * FROM order_items)
  JOIN (SELECT DISTINCT ON (order_id) * FROM shop_orders) USING (order_id)
  LEFT JOIN products USING (product_id)
)
SELECT CASE GROUPING(day, category) WHEN 0 THEN 'category' WHEN 1 THEN 'day' ELSE 'total' END AS level, day, category,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers,
       CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS revenue
FROM sold GROUP BY GROUPING SETS ((day, category), (day), ()) HAVING COUNT(*) > 0
"""
