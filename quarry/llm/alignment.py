"""Alignment of the tokens that two tokenizers make of the same text.

Both spell the same bytes, so their tokens can be merged like two sorted lists of end positions.  One state vector holds the
current pair of tokens of every text in a slice.  Each step links these pairs, notes a cut where both tokens end, moves on
whichever ends first, and drops the texts that are done.  Long texts take several places in the vector, one
for each stretch of bytes, so they hold up no others.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import map_batches, offsets_of, slices
from quarry.llm.bpe import WORD_PATTERN, BytePairModel, read_tokenizer
from quarry.session import scratch_dir
from quarry.sources import read_table

#: Bytes of one text that one place in the state vector walks through.
STRETCH = 1024
#: Most pairs of token ids whose counts are broadcast (16 bytes each); more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000
_A_FACTOR = 1 << 32


class ByteTokens:
    """A byte-level BPE tokenizer that reads special tokens in a text as plain text."""

    def __init__(self, spec: str):
        model = BytePairModel(json.loads(spec))
        special = set(model.special.values())
        if (np.diff(model.made) <= 0).any():
            raise ValueError("token ids must be in the order of the merges")
        self.spelling = model.spelling
        ranks = {said: i for i, said in enumerate(model.spelling) if said and i not in special}
        self._encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentencepiece tokenizer that puts a space before every text."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._processor.get_piece_size())
        self.spelling = [bytes([int(piece[3:5], 16)]) if self._processor.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in zip(ids, map(self._processor.id_to_piece, ids))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of tokens whose byte positions end at ``ends_a`` and ``ends_b``; ``texts`` has the bounds of the texts.

    Returns the numbers of the tokens of each link, then those of the last tokens of each group.
    """
    sizes = np.diff(texts)
    lanes = -(-sizes // STRETCH)
    begin = np.repeat(texts[:-1] - STRETCH * offsets_of(lanes)[:-1], lanes) + STRETCH * np.arange(lanes.sum())
    stop = np.minimum(begin + STRETCH, np.repeat(texts[1:], lanes))
    a, b = np.searchsorted(ends_a, begin, side="right"), np.searchsorted(ends_b, begin, side="right")
    # A pair that begins before the stretch belongs to the one before.
    early = np.maximum(np.append(0, ends_a)[a], np.append(0, ends_b)[b]) < begin
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        if early is None:
            links_a.append(a)
            links_b.append(b)
            cut = end_a == end_b
            cuts_a.append(a[cut])
            cuts_b.append(b[cut])
            a, b, at = a + (end_a <= end_b), b + (end_b <= end_a), np.minimum(end_a, end_b)
        else:
            a, b = a + (early & (end_a <= end_b)), b + (early & (end_b <= end_a))
            at, early = np.where(early, np.minimum(end_a, end_b), begin), None
        left = at < stop
        if not left.all():
            a, b, stop = a[left], b[left], stop[left]
    empty = [np.empty(0, np.int64)]
    return tuple(np.concatenate(empty + part) for part in (links_a, links_b, cuts_a, cuts_b))


class Aligner:
    """Two tokenizers and the text of each of their ids with the mark that follows it in a list of groups."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self.first, self.second = first, second
        self.lengths = [np.array(list(map(len, t.spelling)), np.int64) for t in (first, second)]
        self.marks = [f"{i}{mark}" for t, marks in ((first, ",|"), (second, ",;")) for mark in marks for i in range(len(t.spelling))]

    def tokens(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for each text; none where either does not spell a space and the text."""
        said = [text or "" for text in texts]
        first, second = self.first.encode(said), self.second.encode(said)
        for i, text in enumerate(said):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(t.spelling.__getitem__, ids[i])) != whole
                               for t, ids in ((self.first, first), (self.second, second))):
                first[i], second[i] = [], []
        return first, second

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray | pa.Array]:
        ids, offsets, ends = [], [], []
        for found, lengths in zip(self.tokens(texts), self.lengths):
            offsets.append(offsets_of(np.fromiter(map(len, found), np.int64, len(found))))
            ids.append(np.concatenate([np.array(row, np.int64) for row in found]))
            ends.append(np.cumsum(lengths[ids[-1]]))
        a, b = ids
        bounds = np.append(0, ends[0])[offsets[0]]
        link_a, link_b, cut_a, cut_b = lockstep(ends[0], ends[1], bounds)
        cut_a, cut_b = np.sort(cut_a) + 1, np.sort(cut_b) + 1
        # Tokens in the order of their groups: those of the first tokenizer, then those of the second.
        group_a, group_b = (np.searchsorted(cut, np.arange(len(t)), side="right") for cut, t in ((cut_a, a), (cut_b, b)))
        codes = np.empty(len(a) + len(b), np.int64)
        sizes = [len(t) for t in self.lengths]
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[cut_a - 1], last_b[cut_b - 1] = True, True
        codes[np.arange(len(a)) + np.append(0, cut_b)[group_a]] = a + sizes[0] * last_a
        codes[np.arange(len(b)) + np.append(0, cut_a)[group_b + 1]] = b + sizes[1] * last_b + 2 * sizes[0]
        both = (offsets[0] + offsets[1]).tolist()
        groups = ["".join(map(self.marks.__getitem__, codes[start:stop].tolist()))[:-1] for start, stop in zip(both[:-1], both[1:])]
        owner = np.searchsorted(offsets[0], link_a, side="right") - 1
        pairs, uses = np.unique((owner * sizes[0] + a[link_a]) * sizes[1] + b[link_b], return_counts=True)
        owners, codes = np.divmod(pairs, sizes[0] * sizes[1])
        starts = pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)), pa.int32())
        return {"n_a": np.diff(offsets[0]), "n_b": np.diff(offsets[1]), "n_groups": np.diff(np.searchsorted(cut_a, offsets[0], side="right")),
                "groups": groups, "pairs": pa.ListArray.from_arrays(starts, pa.array(codes // sizes[1] * _A_FACTOR + codes % sizes[1])),
                "uses": pa.ListArray.from_arrays(starts, pa.array(uses, pa.int32()))}


@functools.lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(ByteTokens(spec), PieceTokens(model))


def align_tokens(df: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``pairs`` and ``uses``.

    Tokenizer A is a byte-level BPE file that gets a space before the text, B a sentencepiece model that adds
    one itself.  ``groups`` lists the token ids between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` has each pair of ids whose tokens share a byte (id of A times 2^32, plus that of B), ``uses`` how often
    they do.  Texts that are null or empty, or that one of the tokenizers changes, have no tokens.
    """
    with open(piece_file, "rb") as file:
        files = df.sparkSession.sparkContext.broadcast((read_tokenizer(byte_file), file.read()))
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = aligner.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, found.values())], names=["key", *found])

    return map_batches(texts, run, f"key {texts.schema['key'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                   "groups string, pairs array<long>, uses array<int>").withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``texts`` (how many rows hold it) and ``best``: whether no other pair of the same A id is in more rows."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))
    first = F.shiftright("pair", 32).alias("a")
    most = counts.groupBy(first).agg(F.max("texts").alias("most"))
    return counts.select("pair", "texts", first).join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def rate_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``groups_sha256`` in place of its groups and pairs, and sums over the links of each row.

    ``n_links`` is their number, ``count_sum`` the sum of how many rows hold each link's pair of ids, and ``n_best`` how many
    links have the most frequent pair of their A id.  The aligned rows are written first, so texts are split into tokens once.
    """
    path = scratch_dir(spark, "aligned-tokens")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rest = [c for c in aligned.columns if c not in ("groups", "pairs", "uses")]
    aligned.select(F.monotonically_increasing_id().alias("_row"), *rest, digest, "pairs", "uses").write.parquet(path)
    written = spark.read.parquet(path)
    counts_path = scratch_dir(spark, "token-pairs")
    pair_counts(written).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = (written.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("uses").alias("used"))))
            .join(counts, "pair").groupBy("_row").agg(
                F.sum("used").alias("n_links"), F.sum(F.when(F.col("best"), F.col("used")).otherwise(0)).alias("n_best"),
                F.sum(F.col("used") * F.col("texts")).alias("count_sum")))
    return written.select("_row", *rest, "groups_sha256").join(sums, "_row", "left").drop("_row").na.fill(
        0, ["n_links", "n_best", "count_sum"])


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every text of ``documents``.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` and defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return rate_links(spark, aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
