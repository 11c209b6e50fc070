"""Top-N rows per group.

``row_number`` over a group, filtered against a literal bound, is planned by
Spark as a per-partition ``WindowGroupLimit`` ahead of the shuffle: every map
task forwards at most N rows per group, so a group holding a third of all
rows costs no more shuffle than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order_cols``, numbered 1..n.

    ``rank_col`` is a row number, so a group never yields more than ``n`` rows;
    callers append a unique key to ``order_cols`` to make ties deterministic.
    ``n <= 0`` gives no rows.  Spark adds the per-task limit only while ``n``
    is at most ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by
    default); above it every row of a group meets in one task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= F.lit(int(n)))


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int,
          position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order_cols``, numbered 1..k in ``position_col``.

    ``orderBy(...).limit(k)`` is planned as a top-k sort in which every task
    keeps only its ``k`` best rows, so only ``k`` rows per task reach the
    single final task; the numbering then runs over those ``k`` rows alone.
    Callers end ``order_cols`` with a unique key so ties are deterministic.
    """
    if k <= 0:
        return df.limit(0).withColumn(position_col, F.lit(None).cast("int"))
    best = df.orderBy(*order_cols).limit(int(k))
    return best.withColumn(position_col,
                           F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def smaller_rows(df: DataFrame, value: str) -> DataFrame:
    """(value, rows, smaller): each distinct value, its rows, and how many rows of the whole table have a smaller one.

    Values are dealt to ranges, one task each; a running total inside a range is added to the rows of all ranges before it,
    so no task sorts the whole table.  A null is smaller than any value.
    """
    counts = df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranged = materialize(counts.repartitionByRange(F.col("value").asc_nulls_first())
                         .withColumn("range", F.spark_partition_id()))
    # One entry per range, not per row.
    ranges = ranged.groupBy("range").agg(F.sum("rows").alias("rows")).agg(
        F.collect_list(F.struct("range", "rows")).alias("ranges"))
    before = F.aggregate(F.filter("ranges", lambda r: r["range"] < F.col("range")), F.lit(0).cast("long"),
                         lambda total, r: total + r["rows"])
    offsets = ranges.select("ranges", F.explode("ranges.range").alias("range")).select("range", before.alias("before"))
    inside = Window.partitionBy("range").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, "range").select(
        "value", "rows", (F.col("before") + F.coalesce(F.sum("rows").over(inside), F.lit(0))).alias("smaller"))


def group_starts(df: DataFrame, value: str, groups: int) -> DataFrame:
    """One row, ``starts``: the smallest values with at least 1/groups, 2/groups, ... of all rows below them.

    An entry is null where no value has that many rows below it.
    """
    ranked = smaller_rows(df, value).crossJoin(F.broadcast(df.agg(F.count(F.lit(1)).alias("total"))))
    return ranked.agg(F.array(*[F.min(F.when(F.col("smaller") * groups >= F.col("total") * k, F.col("value")))
                                for k in range(1, groups)]).alias("starts"))
