"""Language identification with string kernels.

A text is the set of its letter n-grams of one, two and three characters (a
blended spectrum of presences).  Two texts are as alike as the grams they share,
over the root of the product of their gram counts.  That kernel is approximated
from a few landmark texts per language (Nyström), and one ridge regression per
language is fitted on the approximation.  Fitting folds landmarks and regressions
into one weight per gram and language, so tasks score a batch of texts with a
single sparse matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField

from quarry.llm.arrays import LAST_CODE, WORD, append_columns, character_tables, code_points, offsets_of
from quarry.llm.sampling import sample_per_label
from quarry.sources import read_table

#: Grams are hashed into this many places.
GRAM_BITS = 18
UNKNOWN = "und"
_BLANK = np.uint32(ord(" "))


def gram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed letter grams of each whole text in a row, and where each text's grams begin.

    Letters are lower-cased and everything else counts as one blank between
    words; a text without letters has no grams.
    """
    codes, offsets = code_points(texts)
    lower, kind = character_tables()
    codes = np.minimum(codes, np.uint32(LAST_CODE))
    letters = np.where((kind[codes] == WORD) & ~_digits()[codes], lower[codes], _BLANK)
    seen = np.zeros(1 << GRAM_BITS, dtype=bool)
    found = []
    for start, stop in zip(offsets[:-1], offsets[1:]):
        text = letters[start:stop]
        if not (text != _BLANK).any():
            found.append(np.empty(0, np.int32))
            continue
        text = np.concatenate([[_BLANK], text, [_BLANK]]).astype(np.uint32)
        text = text[np.append(True, (text[1:] != _BLANK) | (text[:-1] != _BLANK))]
        one = text * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (text[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (text[2:] + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
        for grams in (one, two, three):
            seen[grams >> np.uint32(32 - GRAM_BITS)] = True
        present = np.flatnonzero(seen).astype(np.int32)
        seen[present] = False
        found.append(present)
    return (np.concatenate(found) if found else np.empty(0, np.int32)), offsets_of([len(g) for g in found])


_DIGITS: list[np.ndarray] = []


def _digits() -> np.ndarray:
    if not _DIGITS:
        _DIGITS.append(np.array([not chr(c).isalpha() for c in range(LAST_CODE + 1)]))
    return _DIGITS[0]


@dataclass
class LanguageModel:
    """One weight per gram and language; ``languages`` are in ascending order."""

    languages: list[str]
    weights: np.ndarray

    def score(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Regression value of every language (columns) for every text (rows); 0 without grams."""
        counts = np.diff(offsets)
        totals = np.zeros((len(counts), len(self.languages)))
        some = counts > 0
        if some.any():
            totals[some] = np.add.reduceat(self.weights[grams], offsets[:-1][some], axis=0, dtype=np.float64)
            totals[some] /= np.sqrt(counts[some])[:, None]
        return totals


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 600,
        landmarks: int = 100, ridge: float = 10.0) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, ``landmarks`` of them as landmarks.

    Repeated texts count once, and the sample is the same in every run.  Tasks turn the sampled texts into gram
    sets; only those (at most 2**18 small integers a text) reach the driver.
    Rows without a language, without letters or with a null text teach nothing.
    """
    sample = sample_per_label(labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")),
                              "lang", "text", per_language)

    def compute(slices: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in slices:
            grams, offsets = gram_sets(texts)
            yield [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(grams))]

    rows = [(r.lang, np.array(r.grams)) for r in append_columns(
        sample, "text", [StructField("grams", ArrayType(IntegerType()))], compute).drop("text").collect() if r.grams]
    rows.sort(key=lambda row: (row[0], row[1].tobytes()))
    languages = sorted({row[0] for row in rows})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1 << GRAM_BITS, 1), np.float32))
    target = np.array([[row[0] == language for language in languages] for row in rows], dtype=float)
    chosen = np.concatenate([np.flatnonzero(target[:, c])[:landmarks] for c in range(len(languages))])
    sizes = np.array([len(grams) for _, grams in rows])
    grams, starts = np.concatenate([grams for _, grams in rows]), offsets_of(sizes)[:-1]
    kernel = np.empty((len(rows), len(chosen)))
    present = np.zeros(1 << GRAM_BITS, np.float32)
    for column, i in enumerate(chosen):
        present[rows[i][1]] = 1
        kernel[:, column] = np.add.reduceat(present[grams], starts) / np.sqrt(sizes * sizes[i])
        present[rows[i][1]] = 0
    values, vectors = np.linalg.eigh(kernel[chosen])
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ root
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    weights = np.zeros((1 << GRAM_BITS, len(languages)), np.float32)
    for i, weight in zip(chosen, root @ solved):
        weights[rows[i][1]] += weight / np.sqrt(sizes[i])
    return LanguageModel(languages, weights)


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    The score is the regression value of the predicted language, cut to 0..1; ties go
    to the first language in ascending order.  A text that is null or has no
    letter gets ``und`` with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(slices: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for texts in slices:
            grams, offsets = gram_sets(texts)
            values = shared.value.score(grams, offsets)
            best = np.where(np.diff(offsets) > 0, values.argmax(axis=1), len(names) - 1)
            score = np.where(np.diff(offsets) > 0, np.clip(values.max(axis=1), 0, 1), 0.0)
            yield [pa.array(names[best], pa.string()), pa.array(score, pa.float64())]

    return append_columns(df, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())],
                          compute)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths of documents that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = fit(documents.where(~F.col("held_out")))
    return predict(documents.drop("lang"), model).drop("text")
