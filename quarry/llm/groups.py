"""Exact comparisons of all rows inside groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_tasks(members: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """Deal the members of each group to tasks so that every two of them meet in exactly one task.

    A group of up to ``most`` rows is one task.  A larger one is cut into blocks of about that size
    by a hash of ``key``, and each pair of blocks is a task of at most two blocks: rows are copied once per block, and
    no task holds a whole large group.  Adds ``first`` and ``second`` (the blocks of the task) and ``side`` (0 for a
    row of the first block, 1 for one of the second); the rows of a task arrive together, in order of side and key.
    """
    large = (members.groupBy(group).agg(F.count("*").alias("_rows")).where(F.col("_rows") > most)
             .select(group, F.ceil(F.col("_rows") / most).cast("int").alias("_blocks")))
    blocked = members.join(large, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1))).withColumn(
        "_block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
    copied = blocked.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (copied.select(*members.columns, F.least("_block", "_other").alias("first"),
                          F.greatest("_block", "_other").alias("second"),
                          (F.col("_block") > F.col("_other")).cast("int").alias("side"))
            .repartition(group, "first", "second").sortWithinPartitions(group, "first", "second", "side", key))


def task_tables(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each task in turn, from batches in which equal ``keys`` stand together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(len(batch) - 1, dtype=bool)
        for column in columns:
            new |= column[1:] != column[:-1]
        bounds = [0, *(np.flatnonzero(new) + 1).tolist(), len(batch)]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number linked to each of 0..count-1 by the links ``a`` - ``b``."""
    found = np.arange(count)
    while True:
        before = found
        low = np.minimum(found[a], found[b])
        found = found.copy()
        np.minimum.at(found, a, low)
        np.minimum.at(found, b, low)
        np.minimum.at(found, before, found)
        found = found[found]
        if (found == before).all():
            return found
