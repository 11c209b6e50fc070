"""Versioned Parquet tables for results that grow batch by batch, idempotent and restartable.

A table is a folder of immutable versions ``v=000000000007``, numbered in the order of their writing.  A version
counts once Spark's job commit has written the ``_SUCCESS`` marker of its rows, the last step, so a crash
mid-write leaves the previous version current and the batch is simply applied again.

A keyed table is also split into parts by a hash of its key.  A new version holds only the parts that a batch
changes; its manifest names the version that holds each other part, and the batches merged so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources import fs

_PREFIX = "v="
_MANIFEST = "batches array<long>, parts array<long>"
#: Parts of a new keyed table unless its first merge asks for another number.
PARTS = 32


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def _written_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers with a folder under ``root``, committed or not, ascending."""
    return sorted(int(name[len(_PREFIX):]) for name in fs.child_names(spark, root)
                  if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit())


def _committed(spark: SparkSession, root: str, version: int) -> bool:
    return fs.exists(spark, f"{version_path(root, version)}/data/_SUCCESS")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return [v for v in _written_versions(spark, root) if _committed(spark, root, v)]


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version, checking from the newest folder down (one listing)."""
    for version in reversed(_written_versions(spark, root)):
        if _committed(spark, root, version):
            return version
    return None


def _manifest(spark: SparkSession, root: str, version: int) -> tuple[list[int], list[int]]:
    """Batches merged into a version of a keyed table, and the version that holds each part (-1: no rows yet)."""
    row = spark.read.schema(_MANIFEST).parquet(f"{version_path(root, version)}/manifest").first()
    return row.batches, row.parts


def _read_parts(spark: SparkSession, root: str, holders: dict[int, int], schema: StructType) -> DataFrame:
    """Rows of some parts of a keyed table, given the version that holds each."""
    paths = [f"{version_path(root, version)}/data/part={part}" for part, version in holders.items() if version >= 0]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, root: str, version: int | None,
                 schema: StructType) -> DataFrame:
    """Rows of one version; an empty table with ``schema`` when there is none yet."""
    if version is None:
        return spark.createDataFrame([], schema)
    if fs.exists(spark, f"{version_path(root, version)}/manifest"):
        return _read_parts(spark, root, dict(enumerate(_manifest(spark, root, version)[1])), schema)
    return spark.read.schema(schema).parquet(f"{version_path(root, version)}/data")


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return read_version(spark, root, latest_version(spark, root), schema)


def applied_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches merged into the latest version of a keyed table."""
    version = latest_version(spark, root)
    return [] if version is None else _manifest(spark, root, version)[0]


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write (or rewrite, after a crash) the given version of a table without a key."""
    df.write.mode("overwrite").parquet(f"{version_path(root, version)}/data")


def merge_version(delta: DataFrame, root: str, schema: StructType, keys: list[str], total: Column,
                  batch_id: int | None = None, parts: int = PARTS) -> bool:
    """Merge ``delta`` into the latest version of a keyed table with one row per key.

    ``total`` makes one value of a key's earlier and new row, which the boolean column ``is_new`` tells apart.  The
    rest is as in :func:`merge_rows`.
    """
    return merge_rows(delta, root, schema, keys, lambda rows: rows.groupBy("part", *keys).agg(total), batch_id, parts)


def merge_rows(delta: DataFrame, root: str, schema: StructType, keys: list[str], combine: Callable[[DataFrame], DataFrame],
               batch_id: int | None = None, parts: int = PARTS, key_rows: DataFrame | None = None) -> bool:
    """Merge ``delta`` into the latest version of a keyed table and write the parts it changes as the next version.

    ``combine`` turns the earlier and new rows of the changed parts, which the boolean column ``is_new`` tells apart, into
    the rows to keep; it may only bring rows of equal ``keys`` together and must keep the column ``part``.  A ``batch_id`` that the
    table already includes changes nothing and returns False.
    A table keeps the number of ``parts`` it began with; one task writes one part, so a part should fit a task.
    ``key_rows`` are rows with all ``keys`` of ``delta`` that cost little to read: ``delta`` is then computed only once, as it
    is merged, and need not be kept.
    """
    spark = delta.sparkSession
    latest = latest_version(spark, root)
    batches, holders = ([], [-1] * parts) if latest is None else _manifest(spark, root, latest)
    if batch_id in batches:
        return False
    part = F.pmod(F.xxhash64(*keys), F.lit(len(holders))).cast("int")
    delta = delta.select(*schema.names)
    if key_rows is None:
        key_rows = delta = delta.persist()
    try:
        changed = [row.part for row in key_rows.select(part.alias("part")).distinct().collect()]
        earlier = _read_parts(spark, root, {p: holders[p] for p in changed}, schema)
        rows = earlier.withColumn("is_new", F.lit(False)).unionByName(delta.withColumn("is_new", F.lit(True)))
        # Keys are merged in as many tasks as the session shuffles to; each part is then written by one task, as one file.
        merged = combine(rows.withColumn("part", part)).repartitionById(len(holders), "part")
        version = max(_written_versions(spark, root), default=-1) + 1
        manifest = ([*batches, *([] if batch_id is None else [batch_id])],
                    [version if p in changed else holder for p, holder in enumerate(holders)])
        spark.createDataFrame([manifest], _MANIFEST).coalesce(1).write.parquet(f"{version_path(root, version)}/manifest")
        merged.write.partitionBy("part").parquet(f"{version_path(root, version)}/data")
    finally:
        delta.unpersist()
    return True
