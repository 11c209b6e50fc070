"""Whole texts as numpy arrays: code points, word hashes and word n-grams of many texts at once.

The text operators run in tasks over Arrow batches.  These helpers turn a slice
of a batch into flat arrays plus the offset where each text begins, so that the
work per character is a handful of vectorised passes whatever the text lengths.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SPACE, WORD, SYMBOL = 0, 1, 2
#: Code points from here on (tags and private planes, which hold no letters) count as one symbol.
LAST_CODE = 0x40000 - 1
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Zero-copy slices of ``batch`` with at most ``max_bytes`` of text each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with batches of about 4 MB instead of Spark's default of 64 MB.

    Rows that hold whole texts are large, and every task keeps several batches in memory at once.  This lowers
    the session's ``spark.sql.execution.arrow.maxBytesPerBatch`` unless it has been set to another value.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES) == f"{64 << 20}b":
        conf.set(_BATCH_BYTES, f"{4 << 20}b")
    return df.mapInArrow(run, schema)


def append_columns(df: DataFrame, text: str, fields: list[StructField],
                   compute: Callable[[Iterator[pa.Array]], Iterator[list[pa.Array]]],
                   max_bytes: int = 1 << 18) -> DataFrame:
    """``df`` with new columns that ``compute`` derives from its ``text`` column, slice by slice.

    ``compute`` takes an iterator over slices of the text column and yields the
    new columns of each.  An input column that has the name of a new one is replaced.
    """
    new = {f.name for f in fields}
    kept = df.select(*[f"`{c}`" for c in df.columns if c == text or c not in new])
    passed = [c for c in kept.columns if c not in new]
    schema = StructType([kept.schema[c] for c in passed] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                for part in slices(batch, text, max_bytes):
                    current[:] = [part]
                    yield part.column(text)

        for columns in compute(texts()):
            yield pa.RecordBatch.from_arrays(
                [*(current[0].column(c) for c in passed), *columns],
                names=[*passed, *(f.name for f in fields)])

    return map_batches(kept, run, schema)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Running totals from 0: where each item begins, and the end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and where each text begins (null: empty)."""
    rows = pc.fill_null(texts, "")
    offsets = offsets_of(pc.utf8_length(rows).to_numpy(zero_copy_only=False))
    return np.frombuffer("".join(rows.to_pylist()).encode("utf-32-le"), dtype="<u4"), offsets


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case code point, and whether it is space, part of a word or a symbol."""
    lower = np.arange(LAST_CODE + 1, dtype=np.uint32)
    kind = np.full(LAST_CODE + 1, SYMBOL, dtype=np.uint8)
    for code in range(LAST_CODE):
        char = chr(code)
        if char.isalnum():
            kind[code] = WORD
            small = char.lower()
            if len(small) == 1:
                lower[code] = ord(small)
        elif char.isspace() or code < 32:
            kind[code] = SPACE
    return lower, kind


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(texts: pa.Array, symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word of all texts, and where each text's words begin.

    Words are runs of letters and digits; with ``symbols`` runs of other
    visible characters are words too.
    """
    codes, offsets = code_points(texts)
    if not len(codes):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower, kind = character_tables()
    codes = np.minimum(codes, np.uint32(LAST_CODE))
    kinds = kind[codes]
    if not symbols:
        kinds = (kinds == WORD).view(np.uint8)
    begins = np.empty(len(codes), dtype=bool)
    begins[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
    begins[offsets[:-1][offsets[:-1] < len(codes)]] = True
    at = np.flatnonzero(begins)
    lengths = np.diff(at, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _PRIME, dtype=np.uint64))
    hashes = np.add.reduceat((lower[codes] + np.uint32(1)) * powers[place], at)
    real = kinds[at] != SPACE
    return mix(hashes[real]), np.searchsorted(at[real], offsets)


def word_ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside each text; a shorter text gives one run of all its words."""
    total = len(hashes)
    if not total:
        return hashes, offsets
    counts = np.diff(offsets)
    end = np.repeat(offsets[1:], counts)
    factors = np.cumprod(np.full(n, _PRIME, dtype=np.uint64))
    grams = np.zeros(total, dtype=np.uint64)
    for j in range(min(n, total)):
        grams[:total - j] += hashes[j:] * factors[j]
    valid = np.arange(total) + n <= end
    short = offsets[:-1][(counts > 0) & (counts < n)]
    if len(short):
        stop = end[short]
        grams[short] = sum(np.where(short + j < stop, hashes[np.minimum(short + j, total - 1)], np.uint64(0))
                           * factors[j] for j in range(n))
        valid[short] = True
    return mix(grams[valid]), offsets_of(valid)[offsets]
