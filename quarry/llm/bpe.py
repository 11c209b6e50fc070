"""Byte-level BPE encoding and decoding of whole texts with a public tokenizer file.

All distinct words of a slice of a partition are merged together.  An index maps
each pair of neighbouring tokens, by the rank of its merge, to every position
where the pair occurs; ranks are applied in ascending order, each to all its
positions at once, and only the neighbours of merged positions enter the index
again.  The cost follows the number of ranks in use and of distinct words, not
the length of the corpus.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField

from quarry.llm.arrays import append_columns, offsets_of
from quarry.sources import read_table

#: Contractions, letters, digits and other marks with one leading space, and runs of space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_GONE = -2
#: Text per slice: large slices share more words.
SLICE_BYTES = 3 << 20


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class BytePairModel:
    """Vocabulary and merges of a byte-level BPE tokenizer in the ``tokenizers`` JSON format."""

    def __init__(self, spec: dict):
        model = spec["model"]
        pre = spec.get("pre_tokenizer") or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                               "byte_fallback", "ignore_merges"))
        if (model.get("type", "BPE") != "BPE" or not plain or spec.get("normalizer")
                or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space")
                or any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.spelling = [b""] * self.size
        for token, i in vocab.items():
            self.spelling[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.spelling[i] = token.encode()
        self.byte_ids = np.array([vocab[s] for s in symbols], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        keys = self.left * self.size + self.right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        first_use = np.full(self.size, len(pairs))
        np.minimum.at(first_use, self.left, np.arange(len(pairs)))
        np.minimum.at(first_use, self.right, np.arange(len(pairs)))
        #: Ranks whose new token takes part in an earlier rank: these go one position a word at a time.
        self.steps_back = first_use[self.made] < np.arange(len(pairs))
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                      + ")") if self.special else None
        self.words = regex.compile(WORD_PATTERN)

    def split(self, text: str) -> list[str]:
        """The words of ``text``; special tokens in it are words of their own."""
        if self.splitter is None or not any(s in text for s in self.special):
            return self.words.findall(text)
        found = []
        for part in self.splitter.split(text):
            found += [part] if part in self.special else self.words.findall(part)
        return found

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in a row, and where each word's ids begin."""
        spelled = [w.encode() for w in words]
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        bounds = offsets_of(lengths)
        n = int(bounds[-1])
        token = np.append(self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)], -1)
        word = np.repeat(np.arange(len(words)), lengths)
        following = np.arange(1, n + 2)
        following[bounds[1:] - 1] = n
        previous = np.arange(-1, n)
        previous[bounds[:-1]] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(rank: int, positions: np.ndarray) -> None:
            if rank in index:
                index[rank].append(positions)
            else:
                index[rank] = [positions]
                heapq.heappush(active, rank)

        def note(positions: np.ndarray) -> None:
            key = token[positions] * self.size + token[following[positions]]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[found] == key
            ranks, positions = self.ranks[found[known]], positions[known]
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, start, stop in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(ranks)]):
                add(rank, positions[start:stop])

        note(np.flatnonzero(following[:n] < n))
        while active:
            rank = heapq.heappop(active)
            at = np.concatenate(index.pop(rank))
            at = at[(token[at] == self.left[rank]) & (token[following[at]] == self.right[rank])]
            if not len(at):
                continue
            at = np.unique(at)
            if self.left[rank] == self.right[rank]:
                # In a run of one token every second position starts a pair.
                chained = np.append(False, following[at[:-1]] == at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if self.steps_back[rank]:
                first = np.diff(word[at], prepend=-1) != 0
                if not first.all():
                    add(rank, at[~first])
                at = at[first]
            second = following[at]
            after = following[second]
            token[at], token[second] = self.made[rank], _GONE
            following[at] = after
            inner = after < n
            previous[after[inner]] = at[inner]
            before = previous[at]
            note(np.concatenate([before[before < n], at[inner]]))
        left = token[:n] != _GONE
        return token[:n][left].astype(np.int32), offsets_of(left)[bounds]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``texts`` in a row, and where each text's ids begin (null: no ids)."""
        words, counts = [], []
        for text in texts:
            found = self.split(text) if text else []
            counts.append(len(found))
            words += found
        plain = [w for w in dict.fromkeys(words) if w not in self.special]
        ids, starts = self.merge_words(plain) if plain else (np.empty(0, np.int32), np.zeros(1, np.int64))
        ids = np.concatenate([ids, np.fromiter(self.special.values(), np.int32, len(self.special))])
        starts = np.concatenate([starts, starts[-1] + 1 + np.arange(len(self.special))])
        number = {w: i for i, w in enumerate([*plain, *self.special])}
        used = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        sizes = np.diff(starts)[used]
        ends = offsets_of(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts[:-1][used] - ends[:-1], sizes)
        return ids[places], ends[offsets_of(np.array(counts, dtype=np.int64))]

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` spell; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=2)
def _parsed(spec: str) -> BytePairModel:
    return BytePairModel(json.loads(spec))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, sent to tasks as it is: executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids",
           round_trip: str | None = None) -> DataFrame:
    """Add the token ids of each whole text as an array column ``ids``; a null text has no ids ([]).

    With ``round_trip`` a column of that name says whether the ids decode to the exact text.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    fields = [StructField(ids, ArrayType(IntegerType()))]
    if round_trip:
        fields.append(StructField(round_trip, BooleanType()))

    def compute(slices: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        model = _parsed(spec.value)
        for column in slices:
            texts = column.to_pylist()
            found, offsets = model.encode(texts)
            columns = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))]
            if round_trip:
                columns.append(pa.array([model.decode(found[start:stop].tolist()) == (said or "")
                                         for said, start, stop in zip(texts, offsets[:-1], offsets[1:])]))
            yield columns

    return append_columns(df, text, fields, compute, SLICE_BYTES)


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the token ids in column ``ids`` spell; null or empty ids give an empty text."""
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.pandas_udf(StringType())
    def spell(rows):
        model = _parsed(spec.value)
        return rows.map(lambda row: "" if row is None else model.decode(row.tolist()))

    return df.withColumn(text, spell(F.col(ids)))


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every whole text of ``documents``.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return decode(encoded.drop("text"), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
