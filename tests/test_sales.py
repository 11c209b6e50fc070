from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators import sales
from quarry.plans import sales as sales_plans
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows


def _tables(spark):
    orders = spark.createDataFrame(
        [(1, 10, "01.04.2026", None), (2, 11, "02.04.2026", "03.04.2026"),
         (2, 11, "02.04.2026", "03.04.2026"), (3, 12, "02.04.2026", "n/a")],
        "order_id long, customer_id long, creation_tmst string, completion_tmst string")
    items = spark.createDataFrame(
        [(100, 1, 7, 2, None, 10.0),      # 20
         (101, 2, 7, 1, None, 5.5),       # order 2 has two copies: 11
         (102, 9, 7, 3, None, 1.0),       # orphan line
         (103, 3, 8, None, None, 4.0),    # null qty
         (104, 3, 9, 1, 5, 30.0),
         (104, 3, 9, 1, 5, 30.0),         # repeated line counts twice
         (105, 1, 99, 1, None, 2.0)],     # product not in the catalogue
        "item_id long, order_id long, product_id long, qty long, promotion_id long, cost double")
    products = spark.createDataFrame(
        [(7, "Lamp", "Home"), (8, "Desk", "Home"), (9, "Lamp", "Home"), (10, "Unsold", "Home")],
        "product_id long, product_name string, category_id string")
    return orders, items, products


def test_product_revenue_rules(spark):
    orders, items, _ = _tables(spark)
    got = {r["product_id"]: r["revenue"] for r in sales.product_revenue(orders, items).collect()}
    assert got == {7: Decimal("31.00"), 8: None, 9: Decimal("60.00"), 99: Decimal("2.00")}


def test_top_products_by_id_and_by_name_differ_on_shared_names(spark):
    orders, items, products = _tables(spark)
    by_id = [tuple(r) for r in sales.top_products(orders, items, products, 5).orderBy("rank").collect()]
    assert by_id == [("Home", "Lamp", Decimal("60.00"), 1), ("Home", "Lamp", Decimal("31.00"), 2),
                     ("Home", "Desk", None, 3)]
    views = spark.catalog.listTables()
    by_name = sales.top_product_names_sql(orders, items, products, 5).orderBy("rank").collect()
    assert spark.catalog.listTables() == views
    assert [tuple(r) for r in by_name] == [("Home", Decimal("91.00"), "Lamp", 1),
                                           ("Home", None, "Desk", 2)]


def test_top_n_bounds(spark):
    orders, items, products = _tables(spark)
    assert sales.top_products(orders, items, products, 0).count() == 0
    assert sales.top_products(orders, items, products, 1).count() == 1


def test_ties_go_to_smaller_key(spark):
    orders = spark.createDataFrame([(1, 1, "x", None)], "order_id long, customer_id long, creation_tmst string, completion_tmst string")
    items = spark.createDataFrame([(i, 1, pid, 1, None, 1.0) for i, pid in enumerate([5, 3, 4])],
                                  "item_id long, order_id long, product_id long, qty long, promotion_id long, cost double")
    products = spark.createDataFrame([(p, f"n{p}", "c") for p in (3, 4, 5)],
                                     "product_id long, product_name string, category_id string")
    got = sales.top_products(orders, items, products, 2).orderBy("rank").select("product_name").collect()
    assert [r[0] for r in got] == ["n3", "n4"]


def test_plans_match_sql(spark, sf001):
    cases = [
        (sales_plans.product_revenue(spark, sf001), sales_plans.PRODUCT_REVENUE_SQL),
        (sales_plans.category_name_revenue(spark, sf001), sales_plans.CATEGORY_NAME_REVENUE_SQL),
        (sales_plans.top_products_per_category(spark, sf001), sales_plans.TOP_PRODUCTS_PER_CATEGORY_SQL),
        (sales_plans.top_products_by_name_sql(spark, sf001), sales_plans.TOP_PRODUCT_NAMES_SQL),
    ]
    for df, sql in cases:
        assert_same_rows(spark_rows(df), duckdb_rows(sf001, sql))


def test_plans_match_sql_on_odd_rows(spark, odd_dir):
    cases = [
        (sales_plans.top_products_per_category(spark, odd_dir), sales_plans.TOP_PRODUCTS_PER_CATEGORY_SQL),
        (sales_plans.top_products_by_name_sql(spark, odd_dir), sales_plans.TOP_PRODUCT_NAMES_SQL),
    ]
    for df, sql in cases:
        assert_same_rows(spark_rows(df), duckdb_rows(odd_dir, sql))


def test_top_products_plan_has_group_limit(spark, sf001):
    orders, items, products = (spark.read.parquet(f"{sf001}/{t}.parquet")
                               for t in ("shop_orders", "order_items", "products"))
    plan = sales.top_products(orders, items, products, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_k_numbers_best_rows_and_limits_per_task(spark):
    from quarry.operators.ranking import top_k
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1), ("e", None)],
                               "word string, count long").repartition(3)
    order = [F.col("count").desc_nulls_last(), F.col("word").asc()]
    got = [tuple(r) for r in top_k(df, order, 3).orderBy("position").collect()]
    assert got == [("c", 5, 1), ("a", 3, 2), ("b", 3, 3)]
    assert top_k(df, order, 0).count() == 0
    assert top_k(df, order, 10).count() == 5
    plan = top_k(df, order, 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
