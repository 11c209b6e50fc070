"""Near-duplicate vectors by sorted projection passes.

Equal vectors of a label are one vector with a number of copies, so a group of exact copies of any size costs no comparisons.
Each pass sorts the vectors of a label by their signs on random planes and compares every two vectors in a run of equal
leading signs.  Two near vectors agree in a sign with a probability that depends only on their angle, so
the number of passes follows from the number of signs: whatever else a label holds, a pair that links stays unseen
with a probability of at most ``MISSED``.  Labels of up to ``GROUP_ROWS`` vectors are one run, compared whole.  Links of all
passes join into groups, and inside a group every two vectors are compared, so that its links are complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.groups import comparison_tasks, roots, task_tables
from quarry.operators.components import connected_components
from quarry.session import materialize

#: Most signs in a sort key, as many as fit a whole number.
KEY_BITS = 62
#: Vectors that a run of equal signs holds on average.
GROUP_ROWS = 2000
#: Vectors of a block: a larger run or group is cut into blocks, and every two of them meet in one task.
BLOCK_ROWS = 8000
#: Vectors that are compared with as many others at once, inside a task.
TILE_ROWS = 2000
#: Largest probability that all passes miss a pair at the threshold.
MISSED = 1e-6


def usable(df: DataFrame, vector: str, label: str, key: str) -> DataFrame:
    """``id``, ``label`` and unit-length ``vector`` (doubles) of all rows that can link with others."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    # Scaling by the largest component first keeps squares of huge or tiny values finite.
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.select(F.col(key).alias("id"), F.col(label).alias("label"), values.alias("vector"))
            .where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0))
            .withColumn("largest", largest).where("largest > 0").withColumn("vector", scaled)
            .withColumn("norm", norm).select("id", "label", F.transform("vector", lambda x: x / F.col("norm")).alias("vector")))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in
                           (column.chunks if isinstance(column, pa.ChunkedArray) else [column])]).reshape(len(column), -1)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per ``label`` and ``code`` (two hashes of a vector): smallest ``id``, number of ``copies`` and the ``vector``."""
    return vectors.groupBy("label", "code").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))


def sort_keys(vectors: DataFrame, threshold: float, seed: int = 0) -> DataFrame:
    """Adds ``size`` (vector length) and ``orders``: for each pass, the leading signs of the vector as a number.

    Signs are as many as cut a label into runs of about ``GROUP_ROWS`` vectors.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy() for c in ("size", "bits", "passes")], axis=1)
            for size, bits, passes in np.unique(kinds, axis=0).tolist():
                part = batch.filter(pa.array((kinds == [size, bits, passes]).all(axis=1)))
                matrix, orders = _matrix(part.column("vector")), np.zeros((len(part), passes), np.int64)
                for number in range(passes if bits else 0):
                    if (size, number) not in planes:
                        planes[size, number] = np.random.default_rng([seed, number, size]).standard_normal((size, KEY_BITS))
                    orders[:, number] = (matrix @ planes[size, number][:, :bits] > 0) @ (1 << np.arange(bits, dtype=np.int64))
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * passes)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "label", "copies", "vector", "size")),
                     pa.ListArray.from_arrays(offsets, pa.array(orders.ravel()))],
                    names=["id", "label", "copies", "vector", "size", "orders"])

    same_sign = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    sized = vectors.withColumn("size", F.size("vector"))
    bits = F.least(F.lit(KEY_BITS), F.greatest(F.lit(0), F.ceil(F.log2(F.col("rows") / GROUP_ROWS)))).cast("int")
    passes = F.greatest(F.lit(1), F.ceil(math.log(MISSED) / F.log1p(-F.pow(F.lit(same_sign), "bits")))).cast("int")
    labels = (sized.groupBy("label", "size").agg(F.count("*").alias("rows")).withColumn("bits", bits)
              .select("label", "size", "bits", passes.alias("passes")))
    label = vectors.schema["label"].dataType.simpleString()
    return sized.join(labels, ["label", "size"]).mapInArrow(
        keys, f"id long, label {label}, copies long, vector array<double>, size int, orders array<long>")


def _near_tiles(task: pa.Table, threshold: float) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Which rows of a task are near, tile by tile: two ranges of rows and their table of near pairs.

    Every two rows that the task has to compare are in one tile: those of its two blocks, or all rows of its only block.
    """
    matrix, split = _matrix(task.column("vector")), len(task) - int(np.sum(task.column("side").to_numpy()))
    single = task.column("first")[0] == task.column("second")[0]
    for start in range(0, len(task) if single else split, TILE_ROWS):
        rows = slice(start, min(start + TILE_ROWS, len(task) if single else split))
        for other in range(start if single else split, len(task), TILE_ROWS):
            columns = slice(other, min(other + TILE_ROWS, len(task)))
            near = matrix[rows] @ matrix[columns].T >= threshold
            if rows == columns:
                np.fill_diagonal(near, False)
            if near.any():
                yield rows, columns, near


def _spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same rows as all links of the square table ``near``, at most one per row."""
    unseen, sources, targets = np.ones(len(near), dtype=bool), [], []
    for start in np.flatnonzero(near.any(axis=1)):
        queue = [start] if unseen[start] else []
        unseen[start] = False
        while queue:
            row = queue.pop()
            found = np.flatnonzero(near[row] & unseen)
            unseen[found] = False
            sources.append(np.full(len(found), row))
            targets.append(found)
            queue.extend(found)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *sources]), np.concatenate([empty, *targets])


def pass_links(keyed: DataFrame, threshold: float) -> DataFrame:
    """Links ``a`` - ``b`` that connect all near vectors which share a run in some pass."""
    run = ["label", "size", "pass", "order"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in task_tables(batches, [*run, "first", "second"]):
            ids, sources, targets = task.column("id").to_numpy(), [], []
            for rows, columns, near in _near_tiles(task, threshold):
                places = np.arange(rows.start, rows.stop)
                if rows != columns:
                    places = np.concatenate([places, np.arange(columns.start, columns.stop)])
                    square = np.zeros((len(places), len(places)), dtype=bool)
                    square[:len(near), len(near):], square[len(near):, :len(near)] = near, near.T
                    near = square
                a, b = _spanning_links(near)
                sources.append(places[a])
                targets.append(places[b])
            if sources:
                root = roots(len(ids), np.concatenate(sources), np.concatenate(targets))
                linked = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    runs = keyed.select("id", "label", "vector", "size", F.posexplode("orders").alias("pass", "order")).select(
        F.struct(*run).alias("run"), "id", "vector")
    return (comparison_tasks(runs, "run", "id", BLOCK_ROWS).select("run.*", "first", "second", "side", "id", "vector")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = 0.98) -> DataFrame:
    """One row per ``key`` (a whole number): ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine, in double precision, is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest key reachable by links and ``kept``
    marks the vector that has it.  Vectors that are null, empty, zero or hold a null or non-finite
    component, and vectors without a label, link with nothing.  Vectors of different lengths
    never link, and a row that repeats a key counts once.
    """
    rows = materialize(usable(df, vector, label, key).dropDuplicates(["id"]).withColumn(
        "code", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    distinct = materialize(distinct_vectors(rows))
    vectors = materialize(sort_keys(distinct.drop("code"), threshold))
    groups = connected_components(pass_links(vectors, threshold))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in task_tables(batches, ["component", "first", "second"]):
            copies, links = task.column("copies").to_numpy(), np.zeros(len(task), np.int64)
            for a, b, near in _near_tiles(task, threshold):
                links[a] += near @ copies[b]
                if a != b:
                    links[b] += copies[a] @ near
            yield pa.RecordBatch.from_arrays([task.column("id").combine_chunks(), pa.array(links)], names=["id", "links"])

    members = vectors.join(groups, "id").select("component", "id", "copies", "vector")
    counted = (comparison_tasks(members, "component", "id", BLOCK_ROWS).mapInArrow(count, "id long, links long")
               .groupBy("id").agg(F.sum("links").alias("links")))
    near = (distinct.select("label", "code", "copies", "id").join(groups.join(counted, "id"), "id", "left")
            .select("label", "code", F.coalesce("component", "id").alias("component"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    # Written first, so that adaptive execution can split a vector that very many rows share.
    linked = rows.select("id", "label", "code").join(materialize(near), ["label", "code"]).select(
        F.col("id").alias(key), "component", "links")
    return df.select(key).distinct().join(linked, key, "left").select(
        key, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", key).alias("component_id"),
        (F.coalesce("component", key) == F.col(key)).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` with equal labels and a cosine of 0.98 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
