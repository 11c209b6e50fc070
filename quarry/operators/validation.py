"""Record checks that run before a job and split its input into clean and quarantined rows.

Each check attaches an array of reason codes to every row in one pass.  The
outcome (``clean`` or ``quarantine``) is a partition column, so a single
parallel write produces both tables: ``<target>/outcome=clean`` holds the
passing rows unchanged and ``<target>/outcome=quarantine`` the failing rows
with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quarry.session import materialize

CLEAN = "clean"
QUARANTINE = "quarantine"


def reasons_column(checks: list[tuple[str, Column]]) -> Column:
    """Array of the reason codes whose check column is true (null checks count as false).

    Codes are joined and split again rather than filtered by a lambda, which would leave generated code for
    every clean row.
    """
    codes = F.concat_ws(",", *[F.when(cond, F.lit(code)) for code, cond in checks])
    return F.when(codes != "", F.split(codes, ",")).otherwise(F.array().cast("array<string>"))


def with_outcome(df: DataFrame, reasons: Column) -> DataFrame:
    return (df.withColumn("reasons", reasons)
            .withColumn("outcome", F.when(F.size("reasons") == 0, F.lit(CLEAN))
                        .otherwise(F.lit(QUARANTINE))))


def write_outcomes(checked: DataFrame, target: str) -> None:
    """Write clean and quarantined rows in one pass, partitioned by ``outcome``."""
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(target)


def read_outcome(spark: SparkSession, target: str, schema: StructType, outcome: str) -> DataFrame:
    """Rows of one outcome; works when that outcome has no rows at all."""
    full = StructType(list(schema.fields) + [
        StructField("reasons", ArrayType(StringType()), True),
        StructField("outcome", StringType(), True)])
    return (spark.read.schema(full).parquet(target)
            .where(F.col("outcome") == F.lit(outcome)).drop("outcome"))


def call_checks() -> list[tuple[str, Column]]:
    """Call records the talk-time rankings would drop or distort."""
    return [
        ("no_time", F.col("start_timest").isNull()),
        ("no_region", F.col("region").isNull()),
        ("bad_duration", F.col("duration").isNull() | (F.col("duration") <= 0)),
    ]


def check_calls(calls: DataFrame) -> DataFrame:
    return with_outcome(calls, reasons_column(call_checks()))


def check_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with reasons: no_order, no_product, bad_qty, bad_cost.

    The key lookups are left joins.  Product ids are unique in the catalogue, and the distinct order ids are written
    first, so adaptive execution can split an order or product that is on very many lines.
    """
    order_keys = materialize(orders.select("order_id").distinct()).withColumn("has_order", F.lit(True))
    product_keys = products.select("product_id").withColumn("has_product", F.lit(True))
    looked_up = (items.join(order_keys, "order_id", "left")
                 .join(product_keys, "product_id", "left"))
    checks = [
        ("no_order", F.col("has_order").isNull()),
        ("no_product", F.col("has_product").isNull()),
        ("bad_qty", F.col("qty").isNull() | (F.col("qty") <= 0)),
        ("bad_cost", F.col("cost").isNull() | (F.col("cost") < 0)),
    ]
    return with_outcome(looked_up, reasons_column(checks)).select(
        *items.columns, "reasons", "outcome")


# A score is "one decimal" when rounding it to one decimal leaves it unchanged.
def _not_one_decimal(score: Column) -> Column:
    return score.isNotNull() & (F.round(score, 1) != score)


def check_students(students: DataFrame, lo: float = 1.0, hi: float = 10.0) -> DataFrame:
    """Score records with reasons: no_score, score_out_of_range, score_not_one_decimal,
    bad_age and conflicting_score (the student has two or more distinct scores).

    The conflict check aggregates min and max score per student (partial
    aggregation, so a student with very many rows is reduced map-side), writes
    the flags and joins them back on ``student_id``.
    """
    spread = materialize(students.where(F.col("score").isNotNull()).groupBy("student_id")
              .agg((F.min("score") != F.max("score")).alias("conflicting")))
    joined = students.join(spread, "student_id", "left")
    age = F.trim(F.col("age"))
    checks = [
        ("no_score", F.col("score").isNull()),
        ("score_out_of_range", F.col("score").isNotNull() & ~F.col("score").between(lo, hi)),
        ("score_not_one_decimal", _not_one_decimal(F.col("score"))),
        ("bad_age", F.col("age").isNull() | ~age.rlike(r"\A[0-9]+\z")),
        ("conflicting_score", F.coalesce(F.col("conflicting"), F.lit(False))),
    ]
    return with_outcome(joined, reasons_column(checks)).select(
        *students.columns, "reasons", "outcome")


def explode_reasons(quarantined: DataFrame) -> DataFrame:
    """One row per quarantined row and reason, in column ``reason``."""
    return quarantined.select(*[c for c in quarantined.columns if c != "reasons"],
                              F.explode("reasons").alias("reason"))
