"""Prepares a document corpus for training: filters, one text per near-duplicate class, mixed order, token ids.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir), where ``data_dir`` holds the
``labels`` that the filters learn from, and works on everything the step before has kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, mixing, ngram_join, quality, toxicity
from quarry.llm.sampling import labelled_sample
from quarry.session import scratch_dir
from quarry.sources import read_table

#: Labelled documents of each kind that teach a filter.
TOXICITY_SAMPLE, QUALITY_SAMPLE = 3000, 20_000


def _keep_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` returns, with the columns of ``docs`` unchanged.

    A step sees ``doc_id``, ``text`` and ``source`` under their names.  Numbers stand for all other names, because an
    operator may add columns that are called the same.
    """
    names = {c: c if c in ("doc_id", "text", "source") else f"_{i}" for i, c in enumerate(docs.columns)}
    result = step(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return result.select(*[F.col(name).alias(c) for c, name in names.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity score lets pass; null and empty texts pass."""
    labels = labelled_sample(spark, data_dir, "toxic", TOXICITY_SAMPLE)
    lexicon = toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _keep_columns(docs, lambda rows: toxicity.score(rows, lexicon).where("predicted = 0"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards good text; texts without words go."""
    labels = labelled_sample(spark, data_dir, "quality", QUALITY_SAMPLE)
    model = quality.fit(docs.select("doc_id", "text").join(labels, "doc_id", "left"))
    return _keep_columns(docs, lambda rows: quality.rate(rows, model).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near-duplicates; rows that repeat an id stay or go together."""
    classes = ngram_join.similar_texts(docs.select("doc_id", "text"))
    redundant = classes.where("class_id != doc_id").select("doc_id")
    return docs.join(redundant, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in mixed order: written files hold the mix in the order of their names."""
    weights = mixing.flattened_weights(docs, "source", F.coalesce(F.length("text"), F.lit(0)))
    return _keep_columns(docs, lambda rows: mixing.mix(rows, weights))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, whether they decode to its exact text, and its place in the mix.

    Sorting by ``place`` (file, offset and row that a document was read from) restores the mixed order.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = docs.withColumn("place", F.struct(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("start"),
        F.monotonically_increasing_id().alias("row")))
    return bpe.encode(placed, tokenizer, round_trip="round_trip").select(
        "doc_id", "lang", "source", "place", "token_ids", F.size("token_ids").alias("n_tokens"), "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written to the shared work folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            path = scratch_dir(spark, f"corpus-stage-{i + 1}")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
