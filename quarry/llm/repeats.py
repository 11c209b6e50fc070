"""Removal of long passages that occur more than once, found by recompression.

A text is a row of words, and every word has a name.  Each round of recompression joins neighbouring names: the names
are split into left and right ones by a bit of their hash, every left name with a right one behind it becomes one pair, and
runs of one name that are left over become one run.  The new name is a hash of what it stands for, so all tasks agree
on it without a table of names.  Equal passages therefore get the same names wherever they stand, except near their ends, and
the words that decide a name are known exactly.

Every window of words chooses one of the names inside it, and equal windows choose alike.  The corpus is searched in two
shuffles: names that are chosen at one place only rule out the windows that chose them, and the windows that remain are
compared as a whole.  Both are
counts with partial sums in every task, so a passage that a third of all documents share costs one row per task.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import map_batches, mix, offsets_of, slices
from quarry.sources import read_table

#: Words of a passage that must not occur twice.
WINDOW = 35
_TABLE_PLACES = 64
#: A place carries a tag of its text, which tells rows with the same or no key apart.
_TAGS = 1 << 16


@functools.cache
def _byte_table() -> np.ndarray:
    """A random number for every byte at every place of a word."""
    return np.random.default_rng(35).integers(0, 2 ** 64, _TABLE_PLACES * 256, dtype=np.uint64)


@functools.cache
def _factors(window: int) -> np.ndarray:
    """Random odd factors, one for each word of a window."""
    return np.random.default_rng(window).integers(0, 2 ** 63, window, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for every word of all texts, and where each text's words begin.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
    """
    raw = pc.fill_null(texts, "").cast(pa.binary())
    data = np.frombuffer(b"".join(raw.to_pylist()), np.uint8)
    ends = offsets_of(pc.binary_length(raw).to_numpy(zero_copy_only=False))
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    solid = (data != 32) & ((data < 9) | (data > 13))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    starts = ends[:-1][ends[:-1] < len(data)]
    begins[starts] = solid[starts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, at), np.diff(np.concatenate([[0], at, [len(data)]])))
    late = place >= _TABLE_PLACES
    values = _byte_table()[np.where(late, 0, place) * 256 + data]
    if late.any():
        values[late] = mix((place[late] * 256 + data[late]).astype(np.uint64))
    values[~solid] = 0
    return mix(np.add.reduceat(values, at)), np.searchsorted(at, ends)


def _walled(names: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all texts with a wall (0) before each text and at the end, and the place of each text's first word."""
    counts = np.diff(offsets)
    places = np.arange(len(names)) + np.repeat(np.arange(len(counts)), counts) + 1
    walled = np.zeros(len(names) + len(counts) + 1, np.uint64)
    walled[places] = names | np.uint64(1)
    return walled, offsets[:-1] + np.arange(len(counts)) + 1


def recompress(names: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names after some rounds, and the first and last+1 place whose names decide each of them.

    Walls (0) join with nothing, and every name that depends on a wall counts it among its places.
    """
    low = np.arange(len(names))
    high = low + 1
    for number in range(1, rounds + 1):
        is_left = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        wall = names == 0
        first = np.zeros(len(names), bool)
        first[:-1] = is_left[:-1] & ~is_left[1:] & ~wall[:-1] & ~wall[1:]
        second = np.append(False, first[:-1])
        alone = ~first & ~second
        # A pair stands for itself.  A name stays alone because of both neighbours, and a neighbour of the same name
        # belongs to its run only if the name behind that one leaves it alone too.
        place = np.arange(len(names))
        twin = np.append(names[1:] == names[:-1], False)
        before = np.maximum(place - 1 - np.append(False, twin[:-1]), 0)
        behind = np.minimum(place + 1 + twin, len(names) - 1)
        reach_low, reach_high = np.where(alone, low[before], low), np.where(alone, high[behind], high)
        at = np.flatnonzero(first)
        reach_high[at] = high[at + 1]
        joined = names.copy()
        joined[at] = mix(names[at] * np.uint64(0x9E3779B97F4A7C15) + names[at + 1]) | np.uint64(1)
        names, low, high, alone = (column[~second] for column in (joined, reach_low, reach_high, alone))
        follows = np.append(False, (names[1:] == names[:-1]) & alone[1:] & alone[:-1] & (names[1:] != 0))
        if follows.any():
            at = np.flatnonzero(~follows)
            length = np.diff(at, append=len(names))
            ends = at + length - 1
            names = np.where(length > 1, mix(names[at] + length.astype(np.uint64)) | np.uint64(1), names[at])
            low, high = low[at], high[ends]
    return names, low, high


def _rounds(window: int) -> int:
    """As many rounds as leave several whole names in nearly every window."""
    return max(0, int(1.9 * math.log(window / 2.2)))


def window_starts(firsts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Places at which a whole window of one text starts."""
    number = np.maximum(counts - window + 1, 0)
    return np.arange(number.sum()) + np.repeat(firsts - offsets_of(number)[:-1], number)


def window_names(walled: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A 64-bit name for each window that starts at one of ``starts``."""
    found = np.zeros(len(starts), np.uint64)
    for j, factor in enumerate(_factors(window)):
        found += walled[starts + j] * factor
    return mix(found)


def chosen_names(walled: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window, one name that lies wholly inside it: the names, and the first start and number of their windows.

    The choice, the smallest name, depends only on the words of the window, so equal windows choose alike.  A window
    without a whole name chooses its own.
    """
    names, low, high = recompress(walled, _rounds(window))
    begin = np.searchsorted(low, starts)
    end = np.searchsorted(high, starts + window, side="right")
    bare = begin >= end
    alone, starts, begin, end = starts[bare], starts[~bare], begin[~bare], end[~bare]
    # Windows in a row that hold the same names choose once.
    new = np.flatnonzero(np.append(True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1]))[:len(begin)])
    best, end = begin[new], end[new]
    rows, other = np.arange(len(new)), best + 1
    while len(rows := rows[other[rows] < end[rows]]):
        better = names[other[rows]] < names[best[rows]]
        best[rows[better]] = other[rows[better]]
        other[rows] += 1
    new = new[np.append(True, best[1:] != best[:-1])[:len(best)]]
    best = best[np.append(True, best[1:] != best[:-1])[:len(best)]]
    return (np.concatenate([names[best], window_names(walled, alone, window)]),
            np.concatenate([starts[new], alone]),
            np.concatenate([np.diff(new, append=len(starts)), np.ones(len(alone), np.int64)]))


def _listed(part: pa.RecordBatch, column: str, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in a list column that belong to each row's own text, and where that text begins."""
    lengths = pc.fill_null(pc.list_value_length(part.column(column)), 0).to_numpy(zero_copy_only=False)
    codes = part.column(column).flatten().to_numpy(zero_copy_only=False)
    own = codes % _TAGS == np.repeat(part.column("tag").to_numpy(), lengths)
    return codes[own] // _TAGS, np.repeat(firsts, lengths)[own]


def _possible(part: pa.RecordBatch, starts: np.ndarray, firsts: np.ndarray, window: int) -> np.ndarray:
    """Which windows chose a name that others chose too; ``places`` lists the windows of all other names for each text."""
    codes, begin = _listed(part, "places", firsts)
    begin = begin + codes // (window + 1)
    changes = np.zeros((starts[-1] if len(starts) else 0) + window + 2, np.int32)
    np.add.at(changes, begin, 1)
    np.add.at(changes, begin + codes % (window + 1), -1)
    return np.cumsum(changes)[starts] == 0


def _once(rows: DataFrame, places: str) -> DataFrame:
    """``id`` and a list column ``places``: for each text, the places of names that the whole corpus holds once."""
    return (rows.groupBy("name").agg(F.count(F.lit(1)).alias("uses"), F.min("id").alias("id"), F.min("place").alias("place"))
            .where("uses = 1").groupBy("id").agg(F.collect_list("place").alias(places)))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if any ``window`` consecutive words around it also start anywhere else, in the same text or another.
    Windows are judged on the input, not on what is left.  Words are runs of anything but ASCII white space, compared
    exactly, and ``kept_text`` joins the words that stay with one space.  A null text has no words and an
    empty ``kept_text``.  Rows that repeat a key and text are copies of each other, so all their windows are repeated.
    Windows are compared by 64-bit names: one that stands alone passes for repeated with a chance of the number of windows in 2^64.
    """
    kind = df.schema[key].dataType.simpleString()
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(key, F.lit(0).cast(kind)).alias("id"),
                      F.pmod(F.xxhash64(text), F.lit(_TAGS)).alias("tag"))

    def placed(part: pa.RecordBatch, names: np.ndarray, owner: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), part.column("id").take(pa.array(owner)),
             pa.array(places * _TAGS + part.column("tag").to_numpy()[owner])], names=["name", "id", "place"])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                names, offsets = word_names(part.column("text"))
                walled, firsts = _walled(names, offsets)
                starts = window_starts(firsts, np.diff(offsets), window)
                chosen, begin, number = chosen_names(walled, starts, window)
                owner = np.searchsorted(firsts, begin, side="right") - 1
                yield placed(part, chosen, owner, (begin - firsts[owner]) * (window + 1) + number)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                names, offsets = word_names(part.column("text"))
                walled, firsts = _walled(names, offsets)
                starts = window_starts(firsts, np.diff(offsets), window)
                starts = starts[_possible(part, starts, firsts, window)]
                owner = np.searchsorted(firsts, starts, side="right") - 1
                yield placed(part, window_names(walled, starts, window), owner, starts - firsts[owner])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words = [(said or "").encode().split() for said in part.column("text").to_pylist()]
                counts = np.fromiter(map(len, words), np.int64, len(words))
                firsts = offsets_of(counts + 1)[:-1] + 1
                starts = window_starts(firsts, counts, window)
                repeated = _possible(part, starts, firsts, window)
                repeated[np.searchsorted(starts, np.add(*_listed(part, "single", firsts)))] = False
                changes = np.zeros(int(counts.sum()) + len(counts) + 2, np.int32)
                changes[starts[repeated]] += 1
                changes[starts[repeated] + window] -= 1
                stays = np.cumsum(changes) == 0
                kept, removed = [], []
                for own, first, count in zip(words, firsts.tolist(), counts.tolist()):
                    chosen = stays[first:first + count]
                    left = int(np.count_nonzero(chosen))
                    removed.append(count - left)
                    kept.append(b" ".join(own if left == count else itertools.compress(own, chosen.tolist())))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(counts), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["key", "n_words", "n_removed", "kept_text"])

    rows = f"name long, id {kind}, place long"
    # Both uses of ``marked`` take the same columns, so Spark shuffles the texts once.
    marked = texts.join(_once(map_batches(texts, anchors, rows), "places"), "id", "left")
    judged = marked.join(_once(map_batches(marked, windows, rows), "single"), "id", "left")
    return map_batches(judged, keep, f"key {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages of 35 words that occur twice: counts and a digest."""
    return remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
