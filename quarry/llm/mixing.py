"""Mixing sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of about equal size.  With weight w, block k of a source
may be placed from slot k / w on and must be placed before slot (k + 1) / w.  Placing the
released block with the earliest deadline in every slot keeps each source within one
block of its target at every point of the mix.  The schedule holds one small row per block, and documents look up theirs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources import read_table

#: The class of all sources without a weight of their own.
OTHER = "other sources"
#: Most rows of a lookup table that is sent to every executor; a larger one is joined by a shuffle.
SMALL_TABLE = 200_000


def schedule(blocks: Iterable[tuple[int, int, str, int]]) -> Iterator[tuple[str, int, int]]:
    """Source, block and slot by earliest deadline, from (release, deadline, source, block) in order of release."""
    ready: list[tuple[int, str, int]] = []
    slot = 0
    for release, deadline, source, block in blocks:
        while ready and slot < release:
            yield *heapq.heappop(ready)[1:], slot
            slot += 1
        slot = max(slot, release)
        heapq.heappush(ready, (deadline, source, block))
    while ready:
        yield *heapq.heappop(ready)[1:], slot
        slot += 1


def scheduled_blocks(sources: DataFrame) -> DataFrame:
    """``slot`` of every ``block``, from the ``weight`` and number of ``blocks`` of each ``source``.

    One task places all blocks in turn: it reads a few bytes per block and holds about one entry per source.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["source", "block", "slot"]
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held = []
        for placed in schedule(rows):
            held.append(placed)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held)], names=names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held)], names=names)

    total = sources.agg(F.sum("weight")).first()[0] or 1.0
    blocks = sources.select("source", (F.lit(total) / F.col("weight")).alias("every"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return (blocks.select(F.floor(F.col("block") * F.col("every")).alias("release"),
                          F.ceil((F.col("block") + 1) * F.col("every")).alias("deadline"), "source", "block")
            .repartition(1).sortWithinPartitions("release", "deadline", "source", "block")
            .mapInArrow(place, "source string, block long, slot long"))


def flattened_weights(df: DataFrame, source: str, size, power: float = 0.7) -> DataFrame:
    """``source`` and target ``weight`` of every source, growing slower than the sources: total size to the ``power``."""
    name = F.coalesce(F.col(source).cast("string"), F.lit(OTHER)).alias("source")
    sizes = df.groupBy(name).agg(F.sum(size).alias("size"))
    return materialize(sizes.select("source", F.pow("size", F.lit(power)).alias("weight")))


def mix(df: DataFrame, weights: DataFrame | dict[str, float], source: str = "source", key: str = "doc_id", text: str = "text",
        block_chars: int = 1 << 18) -> DataFrame:
    """All rows of ``df`` in mixed order, with ``block`` (number within its source) and ``slot`` (place in the mix).

    ``weights`` maps sources to weights, or is a table of ``source`` and ``weight`` for any number of them.
    Every row appears exactly once.  As long as all sources last, each holds its weight to within one block at every
    slot; when a source runs out the others go on in their proportions.  Rows whose source is null or has no
    weight form one more source, with the weight of ``other sources`` or else the smallest one given.
    Blocks hold about ``block_chars`` characters, dealt by a hash of the key.  The rows
    are sorted by slot over all partitions, so files written from them hold the mix in name order.
    The weights of a source that is named twice add up.  Input columns named ``block`` or ``slot`` are replaced.
    """
    if isinstance(weights, dict):
        weights = df.sparkSession.createDataFrame([(name, float(weight)) for name, weight in weights.items()],
                                                  "source string, weight double")
    given = weights.select(F.col("source").alias("_source"), F.col("weight").alias("_weight")).where("_weight > 0").groupBy("_source").agg(
        F.sum("_weight").alias("_weight"))
    rest = given.agg(F.coalesce(F.max(F.when(F.col("_source") == OTHER, F.col("_weight"))), F.min("_weight"), F.lit(1.0))).first()[0]
    columns = [c for c in df.columns if c not in ("block", "slot")]
    # Numbers stand for the input's column names, which may be the same as those used here.
    named = df.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns)], F.xxhash64(F.col(key)).alias("_spread"),
                      F.coalesce(F.length(text), F.lit(0)).alias("_length"),
                      F.coalesce(F.col(source).cast("string"), F.lit(OTHER)).alias("_source"))
    sizes = named.groupBy("_source").agg(F.sum("_length").alias("_chars"))
    sizes = materialize(sizes.join(given, "_source", "left").select(
        "_source", "_chars", F.when(F.col("_weight").isNull(), OTHER).otherwise(F.col("_source")).alias("_class"),
        F.coalesce("_weight", F.lit(rest)).alias("_weight")))
    blocks = F.greatest(F.lit(1), F.round(F.sum("_chars") / block_chars)).cast("long")
    classes = materialize(sizes.groupBy("_class").agg(blocks.alias("_blocks"), F.max("_weight").alias("_weight")))
    slots = materialize(scheduled_blocks(classes.toDF("source", "blocks", "weight"))).toDF("_class", "block", "slot")
    lookup = materialize(sizes.select("_source", "_class").join(classes.select("_class", "_blocks"), "_class"))
    lookup, slots = (F.broadcast(t) if t.count() <= SMALL_TABLE else t for t in (lookup, slots))
    mixed = (named.drop("_length").join(lookup, "_source").withColumn("block", F.pmod("_spread", "_blocks")).join(slots, ["_class", "block"]))
    return (mixed.repartitionByRange("slot", "_spread").sortWithinPartitions("slot", "_spread")
            .select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(columns)], "block", "slot"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in mixed order, large sources weighing less than their size."""
    documents = read_table(spark, data_dir, "documents")
    weights = flattened_weights(documents, "source", F.coalesce(F.length("text"), F.lit(0)))
    return mix(documents, weights)
