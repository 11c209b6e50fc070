"""Repeated passages, shared beginnings and token alignment, against brute force on rows made up for the tests."""

import collections
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment, prefix_trie, repeats
from quarry.llm.bpe import byte_symbols


def _without_repeats(texts, window):
    words = [(text or "").encode().split() for text in texts]
    starts = collections.Counter(tuple(w[p:p + window]) for w in words for p in range(len(w) - window + 1))
    for own in words:
        gone = np.zeros(len(own), bool)
        for p in range(len(own) - window + 1):
            if starts[tuple(own[p:p + window])] > 1:
                gone[p:p + window] = True
        yield len(own), int(gone.sum()), b" ".join(w for w, g in zip(own, gone) if not g).decode()


@pytest.mark.parametrize("window", [1, 3, 35])
def test_repeats_equal_brute_force(spark, odd_documents, window):
    rng = random.Random(window)
    passage = " ".join(str(rng.randrange(1000)) for _ in range(60))
    texts = [" ".join(rng.choice("abcdefghij") for _ in range(rng.randrange(90))) for _ in range(60)]
    texts += ["a " * 300, "a\t" * 50, "x y " * 100, f"one {passage} two", f"{passage}", f"three {passage[40:]} é　é", "w" * 70 + " end"]
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()] + list(enumerate(texts, 100))
    found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), window=window).collect()}
    assert found == dict(zip((i for i, _ in rows), _without_repeats([text for _, text in rows], window)))


def test_repeats_of_repeated_rows_and_no_rows(spark, odd_documents):
    found = repeats.remove_repeats(odd_documents.union(odd_documents)).collect()
    assert len(found) == 22 and all(r.n_removed == (r.n_words if r.n_words >= 35 else 0) for r in found)
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0
    # The same key, and none, on different texts.
    passage = " ".join(map(str, range(50)))
    texts = [(1, passage), (1, "other " * 20), (None, "x " + passage), (None, " ".join(map(str, range(100, 150)))), (0, "y")]
    found = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.n_words, r.n_removed) for r in found) == [(1, 0), (20, 0), (50, 0), (50, 50), (51, 50)]


def test_names_inside_equal_passages_are_equal():
    rng = np.random.default_rng(3)
    passage = rng.integers(1, 2 ** 63, 400, dtype=np.uint64)
    inner = []
    for before in (5, 18):
        names, low, high = repeats.recompress(np.concatenate([rng.integers(1, 2 ** 63, before, dtype=np.uint64), passage, [np.uint64(0)]]), 5)
        whole = (low >= before) & (high <= before + 400)
        inner.append(list(zip(names[whole].tolist(), (low[whole] - before).tolist())))
    assert inner[0] == inner[1] and 40 < len(inner[0]) < 130


def _beginnings(conversations):
    members, children = collections.defaultdict(list), collections.Counter()
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        children[path[:-1]] += bool(path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * (len(path[-1][1].encode()) if path else 0)
            leaves[path[:depth]] += not children[path]
    ends = collections.defaultdict(list)
    for conv, turns in sorted(conversations):
        ends[tuple(turns)].append(str(conv))
    return sorted((min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), children[path], leaves[path], saved[path],
                   hashlib.sha256(",".join(ends[path]).encode()).hexdigest()) for path, convs in members.items())


@pytest.mark.parametrize("shard", [1, 5, 200_000])
def test_prefix_nodes_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    rng = random.Random(4)
    conversations = [(conv, [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "long answer"])) for _ in range(rng.randrange(6))])
                     for conv in range(-5, 150)]
    # A third of all conversations are the same one, and one is very long.
    conversations += [(conv, [("user", "hi"), ("assistant", "hello")]) for conv in range(200, 280)] + [(500, [("user", str(i)) for i in range(300)])]
    df = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role: string, text: string>>")
    found = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_nodes(df).collect())
    assert found == _beginnings(conversations)


def test_memory_of_a_shard_follows_its_turns():
    # Many beginnings that each go on in two ways, with turns from the whole range of hashes.
    hashes = np.random.default_rng(3).integers(-2 ** 62, 2 ** 62, size=(3_000, 3, 2))
    rows = sorted([*map(tuple, pair[[0, way]].tolist())] for pair in hashes for way in (1, 2))
    tracemalloc.start()
    nodes = sum(1 for _ in prefix_trie.shard_nodes(np.arange(6_000), np.array(rows).reshape(-1, 2), np.arange(0, 12_001, 2),
                                                   np.ones(12_000, np.int64), 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert nodes >= 9_001
    assert peak < 40_000_000


def test_prefix_nodes_of_odd_conversations(spark):
    df = spark.createDataFrame([(1, None), (None, [("user", "left out")]), (2, [(None, None)]), (3, [("", "")])],
                               "conv_id long, turns array<struct<role: string, text: string>>")
    assert {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie.prefix_nodes(df).collect()} == {(1, 0, 3), (2, 1, 2)}
    assert prefix_trie.prefix_nodes(df.limit(0)).count() == 0
    rows = spark.createDataFrame([(1, 1, "user", "b"), (1, None, None, "a"), (1, 1, "user", "b")], "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in prefix_trie.conversation_turns(rows).first().turns] == [("", "a"), ("user", "b"), ("user", "b")]


def _aligned(texts, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {s: i for i, s in enumerate(byte_symbols())}
    for text in texts:
        whole = b" " + (text or "").encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = ([bytes(byte_of[c] for c in first.id_to_token(i)) for i in a],
                   [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))])
        if any(b"".join(s) != whole for s in spelled):
            yield [], [], "", []
            continue
        owners = [np.repeat(np.arange(len(s)), list(map(len, s))) for s in spelled]
        links = sorted(set(zip(*(o.tolist() for o in owners))))
        ends = [set(np.cumsum(list(map(len, s))).tolist()) for s in spelled]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(o[start:end].tolist())) for ids, o in zip((a, b), owners)))
            start = end
        yield a, b, ";".join(groups), [(a[i], b[j]) for i, j in links]


@pytest.mark.parametrize("stretch", [1024, 3])
def test_lockstep_links_tokens_that_share_bytes(monkeypatch, stretch):
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    rng = np.random.default_rng(5)
    bounds = np.array([0, 0, 1, 200, 5000])
    ends = [np.unique(np.concatenate([bounds[1:], rng.integers(1, 5000, 1500)]))[1:] for _ in "ab"]
    owners = [np.searchsorted(e, np.arange(5000), side="right") for e in ends]
    link_a, link_b, cut_a, cut_b = alignment.lockstep(*ends, bounds)
    assert sorted(zip(link_a.tolist(), link_b.tolist())) == sorted(set(zip(*(o.tolist() for o in owners))))
    assert sorted(ends[0][cut_a]) == sorted(ends[1][cut_b]) == np.intersect1d(*ends).tolist()


def test_alignment_equals_brute_force(spark, odd_documents, tokenizer_file):
    folder = os.path.dirname(tokenizer_file)
    texts = {r.doc_id: r.text and r.text[:3000] for r in odd_documents.collect()} | {
        20: " ", 21: "<|endoftext|> hi </s> <s>", 22: "a▁b", 23: "Hello  world\n\n\tfoo", 24: "ﬁ ①", 25: "amber basin"}
    expected = dict(zip(texts, _aligned(texts.values(), folder)))
    counts = collections.Counter(pair for _, _, _, links in expected.values() for pair in set(links))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    aligned = alignment.align_tokens(df, tokenizer_file, os.path.join(folder, "piece_bpe_32k.model"))
    assert {r.doc_id: r.groups for r in aligned.collect()} == {i: groups for i, (_, _, groups, _) in expected.items()}
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in alignment.rate_links(spark, aligned).collect()}
    assert found == {i: (len(a), len(b), groups.count("|"), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
                     for i, (a, b, groups, links) in expected.items()}
    assert alignment.rate_links(spark, aligned.limit(0)).count() == 0
