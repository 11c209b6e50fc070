"""Quality selection by importance resampling.

Two generative models, each a distribution over hashed word unigrams and bigrams,
describe target text (labelled good) and raw text (the whole corpus).  The
importance of a text is the logarithm of how much likelier the target model makes it.
Adding Gumbel noise and keeping the k highest values draws k texts without
replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from quarry.llm.arrays import append_columns, hashed_words, map_batches, offsets_of, slices, word_ngrams
from quarry.llm.sampling import labelled_sample
from quarry.session import materialize
from quarry.sources import read_table

BUCKET_BITS = 16
#: Stands for every pair of one word twice.
_REPEATED = np.uint64(0x5851F42D4C957F2D)
#: Features without evidence either way that every text counts besides its own, so that a few
#: rare words do not decide over a short text.
PRIOR_FEATURES = 50


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed unigrams and bigrams of each whole text in a row, and where each text's features begin.

    A word followed by itself is one and the same feature whatever the word.
    """
    words, starts = hashed_words(texts, symbols=True)
    pairs, pair_starts = word_ngrams(words, starts, 2)
    counts, pair_counts = np.diff(starts), np.diff(pair_starts)
    offsets = offsets_of(counts + pair_counts)
    follows = np.flatnonzero(words[1:] == words[:-1])
    text_of = np.repeat(np.arange(len(counts)), counts)
    follows = follows[text_of[follows] == text_of[follows + 1]]
    pairs[pair_starts[:-1][text_of[follows]] + follows - starts[:-1][text_of[follows]]] = _REPEATED
    features = np.empty(len(words) + len(pairs), np.uint64)
    features[np.arange(len(words)) + np.repeat(pair_starts[:-1], counts)] = words
    features[np.arange(len(pairs)) + np.repeat(starts[1:], pair_counts)] = pairs
    return (features >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), offsets


def feature_counts(df: DataFrame, text: str = "text", good: str = "good") -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of every feature bucket in all texts, and in those where ``good`` is true.

    Every task adds up its own texts, so only one row per bucket and task is
    shuffled and one row per bucket reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                features, offsets = text_features(part.column("text"))
                chosen = np.repeat(part.column("good").to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
                raw += np.bincount(features, minlength=len(raw))
                target += np.bincount(features[chosen], minlength=len(raw))
        used = np.flatnonzero(raw).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                         names=["bucket", "raw", "target"])

    schema = StructType([StructField("bucket", IntegerType()), StructField("raw", LongType()),
                         StructField("target", LongType())])
    texts = df.select(F.col(text).alias("text"), F.coalesce(F.col(good), F.lit(False)).alias("good"))
    rows = (map_batches(texts, run, schema).groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toPandas())
    raw, target = np.zeros((2, 1 << BUCKET_BITS))
    raw[rows.bucket], target[rows.bucket] = rows.raw, rows.target
    return raw, target


def log_ratios(raw: np.ndarray, target: np.ndarray, smoothing: float = 5.0) -> np.ndarray:
    """Log of target over raw probability of every bucket; buckets with little evidence stay near 0."""
    share = max(target.sum(), 1.0) / max(raw.sum(), 1.0)
    return np.log((target + smoothing) / (raw * share + smoothing))


@dataclass
class QualityModel:
    """Log ratio of every feature, and the lowest perturbed importance that is drawn."""

    ratios: np.ndarray
    threshold: float = float("-inf")
    sharpness: float = 1000.0
    seed: int = 0


def rate(df: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``importance``, its perturbed value ``draw`` and whether the text is ``kept``.

    The importance is the mean log likelihood ratio per feature of the whole text.  ``draw`` multiplies it by
    the model's sharpness and adds Gumbel noise that depends on the row's ``key``, so
    every run draws the same texts.  Texts without any word have no importance and are never kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(model.ratios)

    def compute(slices: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in slices:
            features, offsets = text_features(texts)
            sums = np.concatenate([[0.0], np.cumsum(shared.value[features])])
            counts = np.diff(offsets)
            values = (sums[offsets[1:]] - sums[offsets[:-1]]) / (counts + PRIOR_FEATURES)
            yield [pa.array(values, mask=counts == 0)]

    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(model.seed)), 12) + 0.5) / float(1 << 52)
    return (append_columns(df, text, [StructField("importance", DoubleType())], compute)
            .withColumn("draw", F.col("importance") * model.sharpness - F.log(-F.log(uniform)))
            .withColumn("kept", F.coalesce(F.col("draw") >= model.threshold, F.lit(False))))


def best_cut(values: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The value that best parts good from bad counts, both classes weighing the same; -inf without both.

    Where several values part them equally well it is the middle of their range.
    """
    if not good.sum() or not bad.sum():
        return float("-inf")
    order = np.argsort(values)
    values, good, bad = values[order], good[order], bad[order]
    lost = np.append(0, np.cumsum(good)) / good.sum() + (1 - np.append(0, np.cumsum(bad)) / bad.sum())
    best = np.flatnonzero(lost <= lost.min() + 1e-12)
    return float(values[max(best[0] - 1, 0)] + values[min(best[-1], len(values) - 1)]) / 2


def kth_largest(values: DataFrame, column: str, k: int, passes: int = 5, bins: int = 4096) -> float:
    """The ``k``-th largest value to within the range over ``bins ** passes``: histograms, no global sort."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if k <= 0 or low is None:
        return float("inf")
    above = 0
    for _ in range(passes):
        width = (high - low) / bins
        if not width > 0:
            break
        place = F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / width)).alias("bin")
        found = dict(map(tuple, values.where(F.col(column).between(low, high)).groupBy(place).count().collect()))
        for bin_ in sorted(found, reverse=True):
            if above + found[bin_] >= k:
                break
            above += found[bin_]
        else:
            return low
        low, high = low + bin_ * width, low + (bin_ + 1) * width
    return low


def fit(df: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", seed: int = 0) -> QualityModel:
    """Learn from all texts, with ``quality`` 1 (good), 0 (bad) or null (unlabelled).

    k, the number of texts to draw, is how many texts of the whole corpus lie above the importance that best parts
    good from bad labels.  Without labels of both kinds every text with words is drawn.
    """
    labelled = df.withColumn("good", F.col(quality) == 1)
    model = QualityModel(log_ratios(*feature_counts(labelled, text)), seed=seed)
    rated = materialize(rate(df.select(key, text, quality), model, key, text)
                        .where("importance is not null").select(F.col(quality).alias("quality"), "importance", "draw"))
    counts = (rated.groupBy(F.round("importance", 3).alias("importance"))
              .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"),
                   F.count("*").alias("texts")).toPandas())
    cut = best_cut(counts.importance.to_numpy(), counts.good.to_numpy(), counts.bad.to_numpy())
    model.threshold = kth_largest(rated, "draw", int(counts.texts[counts.importance >= cut].sum()))
    return model


def drawn_documents(spark: SparkSession, data_dir: str, per_label: int = 20_000) -> DataFrame:
    """Importance of every document and whether it is drawn; a fifth of the labels is held out from learning.

    All documents teach the raw model, at most ``per_label`` labelled good ones the target model.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = labelled_sample(spark, data_dir, "quality", per_label, held_out)
    model = fit(documents.join(labels, "doc_id", "left"))
    return rate(documents.withColumn("held_out", held_out), model).drop("text")
