"""Sharding by extendible hashing: only shards over the byte limit split, one address bit at a time.

Every row has an address of 62 bits: 31 from its key, then 31 from all its columns.
Rows with one key stay together as far as the limit allows, and a key that holds
far too many rows still splits on the bits of their content.  A shard is a prefix of the
address.  The directory, one entry per used cell of the finest split, says how many
bits name the shard of that cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_dir
from quarry.sources import read_table

ADDRESS_BITS = 62
#: Cells per shard that the first pass looks at, as a power of two.
_SLACK_BITS = 6


def address(df: DataFrame, key: str) -> Column:
    """The hash address of a row: bits of its key, then bits of the whole row."""
    def high_bits(*columns: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), 33)

    return F.shiftleft(high_bits(key), 31).bitwiseOR(high_bits(key, *df.columns))


def _prefix(bits: int | Column) -> Column:
    shift = ADDRESS_BITS - bits if isinstance(bits, int) else F.lit(ADDRESS_BITS) - bits
    return F.call_function("shiftright", F.col("address"), F.lit(shift) if isinstance(shift, int) else shift)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder, so that Spark knows its size when it plans joins."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def directory(df: DataFrame, key: str, limit: int, size: Column) -> list[tuple[int, DataFrame]]:
    """The directory as (address bits of a cell, table of ``cell`` and shard ``depth``) pairs.

    One pass covers all rows.  A further pass looks deeper, and only at the cells that
    are still over ``limit`` at the finest split of the pass before.
    """
    sized = df.select(address(df, key).alias("address"), size.alias("bytes"))
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    found: list[tuple[int, DataFrame]] = []
    low, high = 0, min(ADDRESS_BITS, max(0, math.ceil(math.log2(max(total / limit, 1)))) + _SLACK_BITS)
    while True:
        cells = _written(sized.groupBy(_prefix(high).alias("cell")).agg(F.sum("bytes").alias("bytes")), "shard-cells")
        steps = F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")
        lineage = cells.select("cell", "bytes", steps).withColumn("prefix", F.expr(f"shiftright(cell, {high} - depth)"))
        buckets = lineage.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"))
        split = buckets.where(F.col("bytes") > limit).select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        fits = (F.col("bytes") <= limit) | (F.col("depth") == ADDRESS_BITS)
        whole = buckets.where(fits).withColumn("parent", F.expr("shiftright(prefix, 1)"))
        # The first bits of a pass continue a split of the pass before.
        shards = whole.where(F.col("depth") == low).select("depth", "prefix").union(
            whole.join(split, ["depth", "parent"]).select("depth", "prefix"))
        found.append((high, _written(lineage.join(shards, ["depth", "prefix"]).select("cell", "depth"), "shard-index")))
        over = cells.where(F.col("bytes") > limit).select("cell")
        if high == ADDRESS_BITS or over.isEmpty():
            return found
        sized = sized.withColumn("cell", _prefix(high)).join(over, "cell", "left_semi").drop("cell")
        low, high = high + 1, min(ADDRESS_BITS, high + 12)


def assign_shards(df: DataFrame, key: str, limit: int = 64 << 20, size: Column | None = None) -> DataFrame:
    """Add ``shard``, the address bits that name the row's shard, as a string of 0 and 1.

    ``size`` is the bytes of a row; by default those of its text and binary columns plus 8 for each
    other column.  No shard exceeds ``limit``, except one that holds a single larger row, or rows
    equal in every column.  Null keys are a key like any other; an input
    column named ``shard`` is replaced.
    """
    df = df.drop("shard")
    if size is None:
        size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) if kind in ("string", "binary") else F.lit(8)
                    for c, kind in df.dtypes), F.lit(0)).cast("long")
    columns = [F.col(f"`{c}`") for c in df.columns]
    rows = df.select(F.struct(*columns).alias("row"), address(df, key).alias("address"))
    depth = F.lit(None).cast("int")
    for i, (bits, index) in enumerate(directory(df, key, limit, size)):
        rows = rows.withColumn("cell", _prefix(bits)).join(
            index.withColumnRenamed("depth", f"depth_{i}"), "cell", "left").drop("cell")
        depth = F.coalesce(depth, F.col(f"depth_{i}"))
    bits = F.lpad(F.bin("address"), ADDRESS_BITS, "0")
    return rows.select("row.*", F.substring(bits, F.lit(1), depth).alias("shard"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` as one folder per shard, each by one task."""
    df.repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str, limit: int = 64 << 20) -> DataFrame:
    """Every document with its shard of at most ``limit`` bytes."""
    return assign_shards(read_table(spark, data_dir, "documents"), "doc_id", limit)
