"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def sample_per_label(df: DataFrame, label: str, by: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label: those with the smallest hashes of column ``by``.

    Rows with equal ``by`` count once, and rows with a null label or null ``by`` never.  The sample is the same in every run.
    A count per label gives a bound on the hashes that about twice ``most`` rows pass, so
    only those are shuffled.
    """
    hashed = df.where(F.col(label).isNotNull() & F.col(by).isNotNull()).withColumn("_order", F.xxhash64(by))
    sizes = hashed.groupBy(F.col(label).alias("_label")).agg(F.approx_count_distinct("_order").alias("_rows"))
    share = F.least(F.lit(1.0), F.lit(2.0 * most + 20) / F.greatest("_rows", F.lit(1)))
    # One row per label; hashes are even over the range of a long.
    bounds = F.broadcast(sizes.select("_label", ((share - 0.5) * 2.0 ** 64).alias("_bound")))
    passed = hashed.join(bounds, (F.col(label) == F.col("_label")) & (F.col("_order") <= F.col("_bound")))
    place = F.row_number().over(Window.partitionBy("_label").orderBy("_order"))
    return (passed.dropDuplicates(["_label", "_order"]).withColumn("_place", place).where(F.col("_place") <= most)
            .select(*[f"`{c}`" for c in df.columns]))


def labelled_sample(spark: SparkSession, data_dir: str, label: str, most: int, held_out=None) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``most`` rows per value of the ``labels`` table, small enough to broadcast.

    ``held_out`` is a condition on ``doc_id``; rows that meet it are left out.
    """
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", label)
    if held_out is not None:
        labels = labels.where(~held_out)
    return F.broadcast(sample_per_label(labels, label, "doc_id", most))
