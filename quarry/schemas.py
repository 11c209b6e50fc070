"""Declared schemas of the input tables.

Reading with a declared schema skips inference passes, keeps types stable
across file formats and lets the Parquet reader prune columns.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(("order_id", LongType()), ("customer_id", LongType()),
                      ("creation_tmst", StringType()), ("completion_tmst", StringType()))

ORDER_ITEMS = _schema(("item_id", LongType()), ("order_id", LongType()),
                      ("product_id", LongType()), ("qty", LongType()),
                      ("promotion_id", LongType()), ("cost", DoubleType()))

PRODUCTS = _schema(("product_id", LongType()), ("product_name", StringType()),
                   ("category_id", StringType()))

CALL_LOG = _schema(("start_timest", TimestampType()), ("from", StringType()),
                   ("to", StringType()), ("duration", IntegerType()),
                   ("region", StringType()), ("position", StringType()))

STUDENTS = _schema(("student_id", StringType()), ("first_name", StringType()),
                   ("last_name", StringType()), ("age", StringType()),
                   ("score", DoubleType()))

PEOPLE = _schema(("id", LongType()), ("name", StringType()), ("age", LongType()))

USER_ACCOUNTS = _schema(("id", LongType()), ("user_name", StringType()),
                        ("city", StringType()))

LINES = _schema(("value", StringType()))

DOCUMENTS = _schema(("doc_id", LongType()), ("text", StringType()), ("lang", StringType()),
                    ("source", StringType()), ("n_chars", LongType()))

TABLES = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "call_log": CALL_LOG,
    "students": STUDENTS,
    "people": PEOPLE,
    "user_accounts": USER_ACCOUNTS,
    "link_lines": LINES,
    "word_lines": LINES,
    "documents": DOCUMENTS,
}
