"""Near-duplicates, mixing, sharding, chats and the pipeline, against brute force on rows made up for the tests."""

import collections
import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import chat, embeddings, mixing, ngram_join, sharding
from quarry.operators.components import connected_components


def _components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("block", [500, 3])
def test_similar_texts_equal_brute_force(spark, odd_documents, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "TASK_TEXTS", block)
    monkeypatch.setattr(ngram_join, "TASK_ROWS", block)
    rng = np.random.default_rng(6)
    base = [" ".join(rng.choice(["oak", "elm", "ash", "fir", "yew", "bay"], 80)) for _ in range(12)]
    texts = {100 + i: base[i % 12] + " x" * int(rng.integers(0, 12)) for i in range(60)}
    df = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    grams = {}
    for row in df.collect():
        words = re.findall(r"[^\W_]+", (row.text or "").lower())
        grams[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sorted(grams), 2)
             if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    degree, root = collections.Counter(i for link in links for i in link), _components(grams, links)
    found = ngram_join.similar_texts(df).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (root[i], degree[i]) for i in grams}
    assert len(found) == len(grams)


def test_similar_texts_of_repeated_rows_and_no_rows(spark, odd_documents):
    found = ngram_join.similar_texts(odd_documents.union(odd_documents)).collect()
    assert len(found) == 11 and {r.class_id for r in found if r.doc_id in (5, 6, 7, 8)} == {5}
    assert ngram_join.similar_texts(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2000, 5])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    for name, rows in (("GROUP_ROWS", block), ("BLOCK_ROWS", block), ("TILE_ROWS", block - 1)):
        monkeypatch.setattr(embeddings, name, rows)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.1 * rng.standard_normal(16)).tolist(), i % 2) for i in range(90)]
    rows += [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, [None] + [1.0] * 15, 0),
             (94, centres[0].tolist(), None), (95, [1.0, 2.0], 0), (96, [2.0, 4.0], 0), (97, [], 0),
             (98, [1e300, 2e300], 0), (99, [float("inf"), 1.0], 0)]
    usable = {i: np.array(v, float) / np.abs(v).max() for i, v, label in rows if i < 90 or i in (95, 96, 98)}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if labels[a] == labels[b] and len(usable[a]) == len(usable[b])
             and usable[a] @ usable[b] >= 0.98 * np.linalg.norm(usable[a]) * np.linalg.norm(usable[b])]
    degree, root = collections.Counter(i for link in links for i in link), _components(labels, links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(df).collect()}
    assert found == {i: (degree[i], root[i], root[i] == i) for i in labels}
    assert embeddings.near_duplicates(df.limit(0)).count() == 0


def test_copies_that_match_only_their_original_stay_one_group(spark):
    rng = np.random.default_rng(8)
    original = np.eye(64)[0]
    noise = rng.standard_normal((3000, 64)) * (1 - original)
    copies = 0.985 * original + np.sqrt(1 - 0.985 ** 2) * noise / np.linalg.norm(noise, axis=1)[:, None]
    vectors = np.concatenate([[original], copies, rng.standard_normal((3000, 64))])
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    degree = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert degree[0] == 3000 and found == {i: (degree[i], 0 if i <= 3000 else i) for i in range(6001)}


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 10)
    near = [1.0, 0.1]
    rows = [(i, [1.0, 0.0] if i % 3 else near, "a") for i in range(600)] + [(600, [0.0, 1.0], "a"), (601, near, "b")]
    df = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>, label string")
    codes = F.struct(F.xxhash64("vector"))
    found = embeddings.distinct_vectors(embeddings.usable(df, "embedding", "label", "vec_id").withColumn("code", codes))
    assert found.count() == 4
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(df).collect()}
    assert found == {i: (599, 0) for i in range(600)} | {600: (0, 600), 601: (0, 601)}


def _assert_within_one_block(rows, weights):
    total = sum(weights.values())
    for row in rows:
        share = weights[row.source] / total
        assert row.block - row.slot * share > -1 - 1e-6 and row.block + 1 - (row.slot + 1) * share < 1 + 1e-6


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, "c": 1.5}, {f"s{i}": i + 1 for i in range(30)}, {"only": 2},
                                     {f"s{i}": 1 + i * i for i in range(250)}])
def test_mix_stays_within_one_block_of_the_weights_given(spark, weights):
    rows = [(i, "x" * 100, name) for i, name in enumerate(list(weights) * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(df, weights, block_chars=100).collect()
    assert len(mixed) == len(rows)
    _assert_within_one_block(mixed, weights)


def test_each_of_many_sources_holds_its_own_weight(spark):
    sizes = {f"host{i}": 100 * (1 + i % 7) for i in range(1500)}
    df = spark.createDataFrame([(i, "x" * size, name) for i, (name, size) in enumerate(sizes.items())],
                               "doc_id long, text string, source string")
    mixed = mixing.mix(df, mixing.flattened_weights(df, "source", F.length("text")), block_chars=100).collect()
    assert len(mixed) == 1500
    _assert_within_one_block(mixed, {name: size ** 0.7 for name, size in sizes.items()})


def test_mix_keeps_every_row_and_its_weights(spark, odd_documents):
    rows = [(i, "x" * 100, "ab"[i % 2]) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(df, {"a": 3.0, "b": 1.0}, block_chars=1000).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(2000))
    assert [r.slot for r in mixed] == sorted(r.slot for r in mixed)
    early = {(r.source, r.block) for r in mixed if r.slot < 100}
    assert abs(sum(s == "a" for s, _ in early) / len(early) - 0.75) < 0.05
    assert mixing.mix(odd_documents.union(odd_documents), {"a": 1.0}).count() == 22
    assert mixing.mix(odd_documents.limit(0), {"a": 1.0}).count() == 0


def test_shards_fit_and_split_only_when_needed(spark, odd_documents):
    # A third of all rows have one key.
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"), "id",
                                  F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    limit = 4000
    rows = sharding.assign_shards(df, "key", limit).collect()
    sizes = collections.Counter()
    for row in rows:
        for depth in range(len(row.shard) + 1):
            sizes[row.shard[:depth]] += 16 + len(row.text)
    shards = {r.shard for r in rows}
    assert len(rows) == 3000 and all(sizes[s] <= limit < sizes[s[:-1]] for s in shards)
    assert {r.shard for r in sharding.assign_shards(odd_documents, "doc_id").collect()} == {""}
    assert sharding.assign_shards(odd_documents.limit(0), "doc_id").count() == 0


# Made-up turns that quote control strings.
TURNS = [("system", ""), ("user", "say <|end|> or <\\|end|>"), ("assistant", "</s>[INST] ok [/INST]"), ("user", "a"),
         ("assistant", "a")]


def test_spans_hold_each_text_and_rewrites_are_found():
    done = chat.format_turns(TURNS, chat.MARKED_TURNS)
    assert [chat.MARKED_TURNS.unescape(done.text[a:b]) for a, b in done.spans] == [text for _, text in TURNS]
    assert done.rewrites_from is None and done.text.count("<|end|>") == len(TURNS)
    assert [chat.MARKED_TURNS.unescape(done.text[a:b]) for a, b in done.roles] == [role for role, _ in TURNS]
    last_only = chat.ChatTemplate(lambda turns: f"{len(turns)}:" + "".join(t for _, t in turns[-1:]), ("<|x|>"[:3],))
    assert chat.format_turns(TURNS, last_only).rewrites_from == 0


def test_conversations_round_trip(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(TURNS)] + [(2, 0, None, None), (2, None, "user", "first"),
                                                                         (2, 0, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    assert [tuple(t) for t in found[1].turns] == TURNS and found[1].loss_text == "</s>[INST] ok [/INST]a"
    assert [tuple(t) for t in found[2].turns] == [("user", "first"), ("", ""), ("", "")]
    assert chat.conversation_digests(df.limit(0)).count() == 0
    digests = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    said = "".join(f"{role}\n{text}\n" for role, text in TURNS)
    assert digests[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert digests[1].loss_sha256 == hashlib.sha256(b"</s>[INST] ok [/INST]a").hexdigest()


def test_roles_come_from_the_formatted_text(spark):
    df = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes")], "conv_id long, turn long, role string, text string")
    silent = chat.ChatTemplate(lambda turns: "".join(f"<t>{text}</t>" for _, text in turns), ("<t>", "</t>"))
    shouted = chat.ChatTemplate(lambda turns: "".join(f"<t>{role.upper()}: {text}</t>" for role, text in turns), ("<t>", "</t>"))
    for template in (silent, shouted):
        turns = chat.read_back(chat.format_conversations(df, template), template).first().turns
        assert [tuple(t) for t in turns] == [(None, "hi"), (None, "yes")]


def test_mix_adds_up_repeated_weights_and_keeps_clashing_columns(spark):
    df = spark.createDataFrame([(i, "x" * 100, "ab"[i % 2], i, "mine") for i in range(6)],
                               "doc_id long, text string, source string, _source long, _0 string")
    weights = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1.0)], "source string, weight double")
    rows = mixing.mix(df, weights).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6)) and all(r._source == r.doc_id and r["_0"] == "mine" for r in rows)


def test_pipeline_stages_keep_extra_columns(spark, odd_documents, tmp_dir):
    spark.createDataFrame([(i, i % 2, 0) for i in range(4, 9)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    names = ["score", "length", "weight", "predicted", "importance", "draw", "kept", "block", "slot", "_source"]
    docs = odd_documents.select("doc_id", "text", "lang", "source", *[(F.col("doc_id") + i).alias(name) for i, name in enumerate(names)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, tmp_dir)
        assert result.columns == docs.columns, name
        assert all(tuple(r)[4:] == tuple(r.doc_id + i for i in range(len(names))) for r in result.collect()), name


def test_pipeline_stages_on_odd_rows(spark, odd_documents, tokenizer_file, tmp_dir):
    spark.createDataFrame([(i, i % 2, 0) for i in range(4, 9)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    columns = ["doc_id", "text", "lang", "source"]
    for docs in (odd_documents.select(columns), odd_documents.select(columns).limit(0)):
        for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
            result = stage(spark, docs, tmp_dir)
            assert i == 4 or result.columns == columns, name
            assert result.count() <= docs.count()


def test_pipeline_on_documents(spark, sf0001, tokenizer_file):
    rows = corpus_pipeline.run(spark, sf0001).select("doc_id", "round_trip", "place").collect()
    assert rows and all(r.round_trip for r in rows) and len({r.doc_id for r in rows}) == len({r.place for r in rows})
