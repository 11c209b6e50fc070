"""Relational tables over JDBC, read in parallel key ranges.

Spark splits ``[lower, upper]`` of an integer column into ``num_partitions``
strides and runs one query per stride; rows outside the bounds still land in
the first or last stride, so every row is read exactly once.  Simple filters
and column selections on the result are pushed into those queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict) -> tuple[int, int] | None:
    """Minimum and maximum of ``column``, computed by the database in one query."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) key_bounds",
        properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return None
    return int(bounds["lo"]), int(bounds["hi"])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, num_partitions: int = 8,
              lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
    """Read ``table``; with ``partition_column``, in ``num_partitions`` parallel ranges.

    Credentials (``user``, ``password``) and the ``driver`` class come from the
    caller in ``properties``.  Missing bounds are asked from the database.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if lower_bound is None or upper_bound is None:
        bounds = key_bounds(spark, url, table, partition_column, properties)
        if bounds is None:
            return spark.read.jdbc(url, table, properties=properties)
        lower_bound, upper_bound = bounds
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=max(upper_bound, lower_bound + 1),
                           numPartitions=num_partitions, properties=properties)
