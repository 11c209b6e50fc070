"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that depend only on a few characters
around them, each phrase gets a name from its content, and the row of names is cut
again, level by level.  Equal passages therefore get equal names inside, at whatever
offset they stand.  A fingerprint keeps the smallest name in each of 64 classes, so
the share of equal classes estimates how much of their content two texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.llm.arrays import code_points, map_batches, mix, slices
from quarry.sources import read_table

CLASSES = 64
#: Names from this level on (phrases of about ten characters) enter the fingerprint.
FIRST_LEVEL = 2
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_WIDTH = 8 * CLASSES


def _runs(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one name become one name of their own, so that neighbours always differ."""
    begins = np.append(True, (names[1:] != names[:-1]) | (text[1:] != text[:-1]))
    if begins.all():
        return names, text
    at = np.flatnonzero(begins)
    lengths = np.diff(at, append=len(names))
    single = names[at]
    return np.where(lengths == 1, single, mix(single + lengths.astype(np.uint64) * _PRIME)), text[at]


def _tossed(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One coin toss: the lowest bit in which a label differs from the one before it, and that bit's value.

    Neighbours that differed still differ, and the labels have logarithmically fewer values.
    """
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = ~labels[first]
    differing = labels ^ before
    place = np.bitwise_count((differing & (~differing + differing.dtype.type(1))) - differing.dtype.type(1))
    bit = (labels >> place.astype(labels.dtype)) & labels.dtype.type(1)
    return place * np.uint8(2) + bit.astype(np.uint8)


def parse(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: names of the phrases of every text, and the text that each belongs to."""
    names, text = _runs(names, text)
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    labels = names
    for _ in range(4):
        labels = _tossed(labels, first)
    starts = np.zeros(len(names), dtype=bool)
    starts[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    last = np.append(first[1:], len(names)) - 1
    starts[last] = False
    starts[first] = True
    at = np.flatnonzero(starts)
    place = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _PRIME, dtype=np.uint64))
    return mix(np.add.reduceat(names * powers[place], at)), text[at]


def sketch(texts: pa.Array) -> np.ndarray:
    """The smallest name of each class for every whole text; 0 where a class has none (null: empty text)."""
    codes, offsets = code_points(texts)
    smallest = np.full((len(texts), CLASSES), 0xFFFFFFFF, dtype=np.uint32)
    names, text = codes.astype(np.uint64) + np.uint64(1), np.repeat(np.arange(len(texts)), np.diff(offsets))
    level = 0
    while len(names):
        names, text = parse(names, text)
        level += 1
        alone = np.bincount(text, minlength=len(texts))[text] == 1
        entering = slice(None) if level >= FIRST_LEVEL else alone
        values = np.maximum((names[entering] >> np.uint64(32)).astype(np.uint32), np.uint32(1))
        np.minimum.at(smallest.reshape(-1), text[entering] * CLASSES + (names[entering] % np.uint64(CLASSES))
                      .astype(np.int64), values)
        names, text = names[~alone], text[~alone]
    smallest[smallest == 0xFFFFFFFF] = 0
    return smallest


def add_fingerprints(df: DataFrame, columns: dict[str, str], keep_texts: bool = True) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps text columns to names of new columns.

    A fingerprint is 64 hexadecimal numbers of eight digits in one string.  Equal texts have equal
    fingerprints; null and empty texts have all zeros.  An input column that has the name of
    a new one is replaced; without ``keep_texts`` the text columns are left out.
    """
    new = set(columns.values())
    source = df.select(*[f"`{c}`" for c in df.columns if c in columns or c not in new])
    passed = [c for c in source.columns if c not in new and (keep_texts or c not in columns)]
    schema = StructType([source.schema[c] for c in passed] + [StructField(c, StringType()) for c in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                texts = pa.concat_arrays([part.column(c) for c in columns]).dictionary_encode()
                digits = sketch(texts.dictionary).astype(">u4").tobytes().hex()
                spelled = pa.array([digits[i:i + _WIDTH] for i in range(0, len(digits), _WIDTH)], pa.string())
                found = pc.fill_null(spelled.take(texts.indices), "0" * _WIDTH)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in passed),
                     *(found.slice(i * len(part), len(part)) for i in range(len(columns)))], names=schema.names)

    return map_batches(source, run, schema)


def likeness(one: str, other: str) -> Column:
    """How much content the texts of two fingerprint columns share, from 0 to 1; two empty texts are equal."""
    @F.pandas_udf(DoubleType())
    def share(ones: pd.Series, others: pd.Series) -> pd.Series:
        a, b = (np.frombuffer("".join(c).encode(), dtype="S8").reshape(-1, CLASSES) for c in (ones, others))
        used = (a != b"0" * 8) | (b != b"0" * 8)
        both, either = ((a == b) & used).sum(axis=1), used.sum(axis=1)
        return pd.Series(np.where(either > 0, both / np.maximum(either, 1), 1.0))

    return share(F.col(one), F.col(other))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return add_fingerprints(documents, {"text": "fingerprint"}, keep_texts=False)
