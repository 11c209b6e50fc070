"""Texts that share most of their word n-grams: a similarity join with Bayesian candidate pruning.

Every text is a set of runs of five words.  MinHash values agree as often as two sets
overlap.  Texts that agree on a whole band of values are candidates; their values are then compared
a few at a time, and a pair is dropped as soon as its chance of reaching the threshold falls below a
tolerance.  What is left is checked exactly on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import hashed_words, map_batches, mix, slices, word_ngrams
from quarry.llm.groups import comparison_tasks, roots, task_tables
from quarry.operators.components import connected_components
from quarry.session import materialize
from quarry.sources import read_table

VALUES = 128
#: Two texts with an overlap of 0.8 agree on at least one of 25 bands of 5 values in 99.995 % of cases.
BAND_VALUES, BANDS = 5, 25
#: MinHash values compared between two looks at the posterior.
STEP = 32
#: Texts of a group that one task compares.
TASK_ROWS = 1000
TASK_TEXTS = 500


def signatures(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """MinHash values, a digest of the word sequence and the number of n-grams of every whole text."""
    hashes, starts = hashed_words(texts)
    grams, offsets = word_ngrams(hashes, starts, words)
    counts = np.diff(offsets)
    some = counts > 0
    values = np.zeros((len(texts), VALUES), np.uint32)
    digests = np.zeros((len(texts), 2), np.int64)
    if some.any():
        place = (np.arange(len(hashes)) - np.repeat(starts[:-1], np.diff(starts))).astype(np.uint64)
        for i in range(2):
            mixed = mix(hashes + mix(place + np.uint64(1 + (i << 40))))
            digests[some, i] = np.add.reduceat(mixed, starts[:-1][some]).view(np.int64)
        short = (grams >> np.uint64(32)).astype(np.uint32)
        factors = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for i in range(VALUES):
            spread = short * factors[2 * i]
            spread ^= spread >> np.uint32(15)
            spread *= factors[2 * i + 1]
            values[some, i] = np.minimum.reduceat(spread, offsets[:-1][some])
    return values, digests, counts


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step, the fewest equal values that leave a chance of ``tolerance`` to reach ``threshold``.

    With every overlap equally likely beforehand, the chance after m of n equal values
    is that of at most m successes in n + 1 draws with probability ``threshold``.
    """
    least = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def likely_pairs(values: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows ``a`` and ``b`` that stay likely enough after every step."""
    kept = []
    for start in range(0, len(a), 100_000):
        one, other = a[start:start + 100_000], b[start:start + 100_000]
        matches = np.zeros(len(one), np.int64)
        for step, fewest in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[one, part] == values[other, part]).sum(axis=1)
            likely = matches >= fewest
            one, other, matches = one[likely], other[likely], matches[likely]
        kept.append((one, other))
    return (np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept])) if kept else (a, b)


def candidate_roots(values: np.ndarray, side: np.ndarray, crossed: bool, least: list[int]) -> np.ndarray:
    """For every row the smallest row that likely pairs connect it to.

    Only connections matter here.  Rows that pair with the first row need no comparison among themselves, which
    leaves little work in a large group of near copies.
    """
    n = len(values)
    one, other = likely_pairs(values, np.zeros(n - 1, np.int64), np.arange(1, n), least)
    joined = np.zeros(n, dtype=bool)
    joined[0] = True
    joined[other] = True
    rest = np.flatnonzero(~joined)
    a, b = np.repeat(rest, n), np.tile(np.arange(n), len(rest))
    new = (joined[b] | (a < b)) & (a != b)
    if crossed:
        new &= side[a] != side[b]
    more = likely_pairs(values, a[new], b[new], least)
    return roots(n, np.concatenate([one, more[0]]), np.concatenate([other, more[1]]))


def overlaps(texts: pa.Array, words: int) -> np.ndarray:
    """Exact Jaccard similarity of the n-gram sets of every two texts."""
    grams, offsets = word_ngrams(*hashed_words(texts), words)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((text, grams))
    grams, text = grams[order], text[order]
    first = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[:len(grams)]
    grams, text = grams[first], text[first]
    sizes = np.bincount(text, minlength=len(texts))
    column = np.cumsum(np.append(False, grams[1:] != grams[:-1])[:len(grams)])
    shared = np.bincount(column, minlength=1)[column] > 1 if len(column) else np.empty(0, bool)
    column, text = np.unique(column[shared], return_inverse=True)[1], text[shared]
    common = np.zeros((len(texts), len(texts)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, (8 << 20) // len(texts)))
    for start in range(0, columns, width):
        low, high = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(texts), width), np.float32)
        held[text[low:high], column[low:high] - start] = 1
        common += held @ held.T
    common = common.astype(np.float64)
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def similar_texts(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8,
                  tolerance: float = 1e-5) -> DataFrame:
    """One row per ``key`` (a whole number): ``copy_of``, ``class_id`` and ``n_links``.

    Two texts link when the Jaccard similarity of their sets of ``words``-word runs is at least ``threshold``.  Words are
    lower-cased runs of letters and digits; a shorter text is one run of all its words.  ``copy_of`` is the smallest
    key with the same words in the same order, ``class_id`` the smallest key reachable by links, and ``n_links``
    counts all other texts linked directly, copies included.  Texts that are null or have no word link with
    nothing.  Rows that repeat a key count as copies of its first text.  Every text of a class but the one whose key is ``class_id`` is redundant.

    Copies are compared once.  Links inside a group of different near copies are counted block by block, and never
    listed.  Each text of such a group is copied once per block, so comparisons and shuffled rows grow with its square.
    """
    least = least_matches(threshold, tolerance)
    source = df.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, digests, counts = signatures(part.column("text"), words)
                bands = values[:, :BANDS * BAND_VALUES].reshape(len(part), BANDS, BAND_VALUES).astype(np.uint64)
                hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                for i in range(BAND_VALUES):
                    hashes = mix(hashes + bands[:, :, i])
                rows = pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                     pa.array([row.tobytes() for row in values.astype(np.uint16)], pa.binary()),
                     pa.array(list(hashes.view(np.int64)), pa.list_(pa.int64()))],
                    names=["id", "digest", "digest_2", "minhash", "bands"])
                yield rows.filter(pa.array(counts > 0))

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in task_tables(batches, ["band", "first", "second"]):
            if len(task) > 1:
                values = np.frombuffer(b"".join(task.column("minhash").to_pylist()), np.uint16).reshape(-1, VALUES)
                crossed = task.column("first")[0] != task.column("second")[0]
                found = candidate_roots(values, task.column("side").to_numpy(), crossed, least)
                linked = np.flatnonzero(found != np.arange(len(found)))
                ids = task.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[found[linked]])], names=["a", "b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in task_tables(batches, ["component", "first", "second"]):
            near = overlaps(task.column("text").combine_chunks(), words) >= threshold
            np.fill_diagonal(near, False)
            side, ids = task.column("side").to_numpy(), task.column("id").to_numpy()
            if task.column("first")[0] != task.column("second")[0]:
                near &= side[:, None] != side[None, :]
            found = roots(len(ids), *np.nonzero(near))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ task.column("copies").to_numpy()),
                                              pa.array(ids[found])], names=["id", "links", "root"])

    signed = materialize(map_batches(
        source, sign, "id long, digest long, digest_2 long, minhash binary, bands array<long>"))
    copies = materialize(signed.groupBy("digest", "digest_2").agg(F.min("id").alias("copy_of"), F.count("*").alias("copies")))
    distinct = signed.join(copies.select(F.col("copy_of").alias("id")), "id").dropDuplicates(["id"])

    banded = distinct.select("id", F.explode("bands").alias("band"))
    # Buckets with the same members are compared once.
    buckets = (banded.groupBy("band").agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64("id")).alias("members"))
               .where("rows > 1").groupBy("rows", "members").agg(F.min("band").alias("band")).select("band"))
    crowded = banded.join(materialize(buckets), "band").join(distinct.select("id", "minhash"), "id")
    candidates = connected_components(comparison_tasks(crowded, "band", "id", TASK_ROWS).mapInArrow(
        propose, "a long, b long"))

    members = candidates.join(copies.select(F.col("copy_of").alias("id"), "copies"), "id").join(source, "id").dropDuplicates(["id"])
    verified = materialize(map_batches(
        comparison_tasks(members, "component", "id", TASK_TEXTS), verify, "id long, links long, root long"))
    classes = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    linked = (copies.join(links.withColumnRenamed("id", "copy_of"), "copy_of", "left")
              .join(classes.withColumnRenamed("id", "copy_of"), "copy_of", "left")
              .select("digest", "digest_2", "copy_of", F.coalesce("component", "copy_of").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = (signed.select("id", "digest", "digest_2").join(materialize(linked), ["digest", "digest_2"])
             .groupBy("id").agg(*[F.min(c).alias(c) for c in ("copy_of", "class_id", "n_links")]))
    return source.select("id").distinct().join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("copy_of", "id").alias("copy_of"),
        F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and link counts of all documents that share four fifths of their five-word runs."""
    return similar_texts(read_table(spark, data_dir, "documents"))
