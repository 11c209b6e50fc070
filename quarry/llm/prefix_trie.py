"""Shared beginnings of conversations, found with double-array tries.

Conversations are sorted by their turns and cut into shards of bounded size, each a range of that order.  A shard numbers its
distinct turns and packs its trie into two arrays: ``BASE[node] + digit`` is the child that follows a digit, and ``CHECK`` of
that child names the node, so all conversations of a shard walk down together.  A turn is two digits, as the children of a node must
lie within the range of the digits: with whole numbers of turns, every node that branches could need as many slots as there are
turns.  Because shards are ranges, a node can
only belong to several of them if the first or last conversation of a shard passes through it.  These few upper nodes leave
their shards as partial sums and are merged for the whole table; all other nodes are final at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import map_batches, offsets_of
from quarry.session import materialize, scratch_dir

#: Turns of a shard, so that its arrays stay small.
SHARD_TURNS = 200_000
_FREE = -1
_NODE_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
                 "ends_sha256 string, node binary, parent binary, path long, text_bytes long, ends string")


class DoubleArray:
    """A trie of rows of small numbers; row ``i`` is ``turns[offsets[i]:offsets[i + 1]]`` and equal beginnings stand together."""

    def __init__(self, turns: np.ndarray, offsets: np.ndarray):
        self.base = np.zeros(1, np.int64)
        self.check = np.zeros(1, np.int64)
        self.end = 1  # No slot from here on is taken.
        rows, node = np.arange(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
        depth = 0
        while len(keep := np.flatnonzero(offsets[rows] + depth < offsets[rows + 1])):
            rows, node = rows[keep], node[keep]
            turn = turns[offsets[rows] + depth]
            new = np.append(True, (node[1:] != node[:-1]) | (turn[1:] != turn[:-1]))
            self._add(node[new], turn[new])
            node = self.base[node] + turn
            depth += 1

    def _add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give every parent a base at which the slots of all its turns are free; turns of a parent stand together."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        free = np.flatnonzero(self.check[:self.end] == _FREE)
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            codes = turns[start:start + size]
            bases = free[:64] - codes[0]
            slots = bases[:, None] + codes
            fits = ((slots >= 0) & (slots < len(self.check)) & (self.check[np.clip(slots, 0, len(self.check) - 1)] == _FREE)).all(axis=1)
            if fits.any():
                first = int(np.argmax(fits))
                self._place(parents[start], int(bases[first]), codes)
                free = free[1 + first // 2:]
            else:
                end = self.end
                self._place(parents[start], end - int(codes.min()), codes)
                free = end + np.flatnonzero(self.check[end:self.end] == _FREE)
        single = starts[sizes == 1]
        self._grow(len(self.check) + max(0, len(single) - int(np.count_nonzero(self.check == _FREE))))
        slots = np.flatnonzero(self.check == _FREE)[:len(single)]
        self.base[parents[single]] = slots - turns[single]
        self.check[slots] = parents[single]
        self.end = max(self.end, int(slots.max(initial=0)) + 1)

    def _place(self, parent: int, base: int, codes: np.ndarray) -> None:
        self.end = max(self.end, base + int(codes.max()) + 1)
        self._grow(self.end)
        self.base[parent] = base
        self.check[base + codes] = parent

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, len(self.check) * 5 // 4) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, _FREE))

    def walk(self, turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The node that each turn of each row leads to."""
        nodes = np.zeros(len(turns), np.int64)
        rows, node, depth = np.arange(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64), 0
        while len(keep := np.flatnonzero(offsets[rows] + depth < offsets[rows + 1])):
            rows, place = rows[keep], offsets[rows[keep]] + depth
            following = self.base[node[keep]] + turns[place]
            if (self.check[following] != node[keep]).any():
                raise KeyError("a row is not in the trie")
            nodes[place] = node = following
            depth += 1
        return nodes


def _dense(turns: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct rows of a table with two columns."""
    order = np.lexsort((turns[:, 1], turns[:, 0]))
    ranked = turns[order]
    new = np.append(False, (ranked[1:] != ranked[:-1]).any(axis=1))[:len(order)]
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new)
    return numbers


def _path_keys(turns: np.ndarray) -> list[bytes]:
    """A key for every beginning of one conversation, the empty one first."""
    keys = [b""]
    for turn in turns:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def _trie_of_turns(dense: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The node that each turn of each row leads to, and for every such node the one a turn above it."""
    digits = max(2, int(np.ceil(np.sqrt(int(dense.max(initial=0)) + 1))))
    halves = np.stack([dense // digits, dense % digits], axis=1).ravel()
    trie = DoubleArray(halves, 2 * offsets)
    return trie.walk(halves, 2 * offsets)[1::2], trie.check[trie.check]


def shard_nodes(ids: np.ndarray, turns: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, path: int) -> Iterator[dict]:
    """All nodes of one shard; those that other shards may hold too carry keys and partial sums.

    ``turns`` has two hashes and ``sizes`` the bytes of every turn; conversations come in order of their turns, then ids.
    """
    visited, above = _trie_of_turns(_dense(turns), offsets)
    lengths = np.diff(offsets)
    slots = len(above)
    convs = np.bincount(visited, minlength=slots)
    convs[0] = len(ids)
    smallest = np.full(slots, np.iinfo(np.int64).max)
    np.minimum.at(smallest, visited, np.repeat(ids, lengths))
    smallest[0] = ids.min()
    depth, spoken = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    depth[visited] = np.arange(len(visited)) - np.repeat(offsets[:-1], lengths) + 1
    spoken[visited] = sizes
    last = np.zeros(len(ids), np.int64)
    last[lengths > 0] = visited[offsets[1:][lengths > 0] - 1]

    # Upper nodes: those that the first or the last conversation passes through.
    borders = [np.append(0, visited[offsets[i]:offsets[i + 1]]) for i in (0, len(ids) - 1)]
    upper = np.zeros(slots, bool)
    upper[np.concatenate(borders)] = True
    nodes = np.unique(np.append(0, visited))
    own = nodes[~upper[nodes]]
    children = np.bincount(above[nodes[1:]], minlength=slots)
    leaves, saved = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    leaves[own] = children[own] == 0
    saved[own] = (convs[own] - 1) * spoken[own]
    by_depth = own[np.argsort(-depth[own], kind="stable")]
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        np.add.at(leaves, above[level], leaves[level])
        np.add.at(saved, above[level], saved[level])
    own_children = np.bincount(above[own], minlength=slots)

    cuts = np.flatnonzero(np.diff(last, prepend=-1))
    ends = {int(last[start]): ",".join(map(str, ids[start:stop].tolist())) for start, stop in zip(cuts, [*cuts[1:], len(ids)])}
    keys = {}
    for border, i in zip(borders, (0, len(ids) - 1)):
        keys |= zip(border.tolist(), _path_keys(turns[offsets[i]:offsets[i + 1]]))
    empty = hashlib.sha256(b"").hexdigest()
    for node, parent, conv, deep, parent_conv, many, below, tips, less in zip(*(column.tolist() for column in (
            own, above[own], smallest[own], depth[own], smallest[above[own]], convs[own], children[own], leaves[own], saved[own]))):
        yield {"conv_id": conv, "depth": deep, "parent_conv_id": parent_conv, "n_convs": many, "n_children": below, "n_leaves": tips,
               "saved_tokens": less, "ends_sha256": hashlib.sha256(ends[node].encode()).hexdigest() if node in ends else empty,
               "parent": keys.get(parent)}
    seen = set()
    for side, border in enumerate(borders):
        for deep, node in enumerate(border.tolist()):
            row = {"node": keys[node], "parent": keys[int(border[deep - 1])] if deep else None, "path": path + side, "depth": deep}
            if node not in seen:
                row |= {"conv_id": int(smallest[node]), "n_convs": int(convs[node]), "n_children": int(own_children[node]),
                        "n_leaves": int(leaves[node]), "saved_tokens": int(saved[node]), "text_bytes": int(spoken[node]),
                        "ends": ends.get(node)}
            seen.add(node)
            yield row


def _merged_ends(upper: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of the ids in all shards; they are hashed one after the other, never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if node == current:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                digest.update(ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                             names=["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])],
                                             names=["node", "ends_sha256"])

    first = F.substring_index("ends", ",", 1).cast("long")
    return (upper.where("ends is not null").select("node", "ends", first.alias("first")).repartition("node")
            .sortWithinPartitions("node", "first").mapInArrow(run, "node binary, ends_sha256 string"))


def _merge_upper(upper: DataFrame) -> DataFrame:
    """Final rows of the nodes that several shards share, with their keys."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = upper.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
                                       F.max("text_bytes").alias("text_bytes"), F.min("path").alias("owner"), *sums)
    merged = materialize(merged)
    below = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("upper_children"))
    merged = merged.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("upper_children", F.lit(0)))
    own = merged.select("node", "owner", (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("text_bytes")).alias("saved"))
    # One border path counts each node; sums from the deepest node upwards then reach every node above it once.
    counted = F.col("owner") == F.col("path")
    upwards = Window.partitionBy("path").orderBy(F.col("depth").desc())
    rolled = (upper.select("path", "depth", "node").join(own, "node")
              .select("node", F.sum(F.when(counted, F.col("leaves")).otherwise(0)).over(upwards).alias("leaves"),
                      F.sum(F.when(counted, F.col("saved")).otherwise(0)).over(upwards).alias("saved"))
              .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (merged.drop("n_leaves", "saved_tokens").join(rolled, "node").join(_merged_ends(upper), "node", "left").join(above, "parent", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))


def prefix_nodes(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has one row per conversation: a whole-number ``key`` and ``turns``, an array of (role, text).  A beginning
    of ``depth`` turns is named by ``conv_id``, the smallest key that has it.  ``n_convs`` counts the conversations that start with
    it, ``n_children`` the beginnings one turn longer, ``n_leaves`` the childless ones at or below it.  ``saved_tokens`` is what sharing
    saves at or below it, in bytes: each text once less than it is used.  ``ends_sha256`` is the digest of the keys, in ascending order
    and joined by commas, of the conversations that end there.  Null arrays are empty, null roles and texts are empty text,
    and rows without a key are left out.  No conversations give no rows.
    """
    hashes = F.transform(turns, lambda t: F.array(
        F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))),
        F.xxhash64(F.lit(1), F.coalesce(t["text"], F.lit("")), F.coalesce(t["role"], F.lit("")))))
    sizes = F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)))
    none = F.array().cast("array<long>")
    sorted_rows = (conversations.where(F.col(key).isNotNull())
                   .select(F.col(key).cast("long").alias("id"), F.coalesce(F.flatten(hashes), none).alias("turns"),
                           F.coalesce(sizes.cast("array<long>"), none).alias("sizes"))
                   .repartitionByRange("turns", "id").sortWithinPartitions("turns", "id"))
    shard_turns = SHARD_TURNS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                            for name, kind in (column.split() for column in _NODE_COLUMNS.split(", "))])
        path = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal path
            table = pa.Table.from_batches(held).combine_chunks()
            spoken = table.column("sizes").combine_chunks()
            offsets = offsets_of(spoken.value_lengths().to_numpy(zero_copy_only=False))
            rows = shard_nodes(table.column("id").to_numpy(), table.column("turns").combine_chunks().flatten().to_numpy().reshape(-1, 2),
                               offsets, spoken.flatten().to_numpy(), path)
            path += 2
            held.clear()
            while some := list(islice(rows, 10_000)):
                yield pa.RecordBatch.from_pylist(some, schema)

        turns_held = 0
        for batch in batches:
            if not len(batch):
                continue
            ends = np.cumsum(batch.column("sizes").value_lengths().to_numpy(zero_copy_only=False) + 1)
            start = 0
            while start < len(batch):
                before = int(ends[start - 1]) if start else 0
                stop = max(start + (not held), int(np.searchsorted(ends, before + shard_turns - turns_held, side="right")))
                if stop > start:
                    held.append(batch.slice(start, stop - start))
                    turns_held += int(ends[stop - 1]) - before
                if stop < len(batch) or turns_held >= shard_turns:
                    yield from flush()
                    turns_held = 0
                start = stop
        if held:
            yield from flush()

    target = scratch_dir(conversations.sparkSession, "prefix-nodes")
    map_batches(sorted_rows, run, _NODE_COLUMNS).write.parquet(target)
    written = conversations.sparkSession.read.parquet(target)
    # Written first: the empty beginning is the parent of very many nodes, and adaptive execution can then split it.
    upper = materialize(_merge_upper(written.where("node is not null")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_conv_id"))
    own = written.where("node is null")
    below = own.join(above, "parent").withColumn("parent_conv_id", F.col("upper_conv_id"))
    return own.where("parent is null").select(columns).union(below.select(columns)).union(upper.select(columns))


def conversation_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its ``turns`` in order (null first), then by role and text; nulls become empty text."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return (rows.groupBy(F.col(key).alias(key)).agg(F.sort_array(F.collect_list(said)).alias("turns"))
            .select(key, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared beginnings of all ``conversations``."""
    return prefix_nodes(conversation_turns(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet")))
