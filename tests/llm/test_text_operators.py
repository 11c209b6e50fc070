"""Encoding, language, toxicity, quality and fingerprints on rows made up for the tests."""

import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe, fingerprints, language, quality, toxicity


@pytest.fixture(scope="module")
def model(tokenizer_file):
    return bpe.BytePairModel(json.loads(bpe.read_tokenizer(tokenizer_file)))


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=60), st.text("aehint !'\n", max_size=60),
                          st.sampled_from(["x!<|endoftext|> y", "aaaaaaaaa", "  a  \n b"])), max_size=8))
def test_ids_equal_the_tokenizers_library(model, library, texts):
    ids, offsets = model.encode(texts)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids[start:stop].tolist() == expected
        assert model.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_merge_that_enables_an_earlier_rank():
    """Merging (a, bc) makes a token whose pair with d ranks before it; the library applies that pair first."""
    symbols = bpe.byte_symbols()
    merges = [("a", "b"), ("ab", "c"), ("abc", "a"), ("b", "c"), ("a", "bc")]
    merges = [merges[3], merges[0], merges[2], merges[4], merges[1]]
    vocab = {s: i for i, s in enumerate(dict.fromkeys([*symbols, *(a + b for a, b in merges)]))}
    spec = {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
            "post_processor": None, "decoder": None,
            "model": {"type": "BPE", "vocab": vocab, "merges": [list(m) for m in merges]}}
    made = bpe.BytePairModel(spec)
    assert made.steps_back.any()
    library = Tokenizer.from_str(json.dumps(spec))
    for text in ["abcabc", "abcabcabc", "aabcbcabca", "abcaabc"]:
        assert made.encode([text])[0].tolist() == library.encode(text).ids


def test_encoding_odd_rows(spark, odd_documents, tokenizer_file):
    encoded = bpe.encode(odd_documents, tokenizer_file, round_trip="same")
    rows = {r.doc_id: r for r in bpe.decode(encoded, tokenizer_file).collect()}
    assert all(r.same and r.decoded == (r.text or "") for r in rows.values()) and len(rows) == 11
    assert rows[1].token_ids == [] and rows[2].token_ids == [] and rows[4].shard == "kept"


def test_digests_of_documents(spark, sf0001, tokenizer_file, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = bpe.encoding_digests(spark, sf0001, tokenizer_file).collect()
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        spelled = library.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  sha256(spelled.encode()).hexdigest())
    assert len(found) == len(texts)


def test_languages_held_out_and_odd_rows(spark, odd_documents):
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"]}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(12)), lang)
            for i, lang in enumerate(["xx", "yy"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id % 5 != 0"), landmarks=20)
    found = language.predict(df.where("doc_id % 5 = 0"), model)
    assert found.where("lang != lang_pred").count() == 0 and found.where("score between 0 and 1").count() == 24
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(odd_documents, model).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0.0) and odd[11][0] in ("xx", "yy")
    empty = language.fit(df.limit(0))
    assert {r.lang_pred for r in language.predict(odd_documents, empty).collect()} == {"und"}


def test_disguised_words_exceptions_and_empty_lexicon(spark, odd_documents):
    # Made-up insult "gromble", written with digits and look-alike letters.
    lexicon = toxicity.Lexicon({toxicity.fold_phrase("gromble"): 5.0}, [toxicity.fold_phrase("gromble street")])
    texts = ["you gromble", "you GR0MBL3!", "you grоmblе", "grombles", "agromble", "live in Gromble Street", None, ""]
    df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    assert [r.predicted for r in toxicity.score(df, lexicon).orderBy("doc_id").collect()] == [1, 1, 1, 1, 0, 0, 0, 0]
    scored = toxicity.score(odd_documents, toxicity.learn(odd_documents.withColumn("toxic", F.lit(None).cast("int"))))
    assert {(r.score, r.predicted) for r in scored.collect()} == {(0.0, 0)}


def test_lexicon_is_learned_from_labels(spark):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("bdfkmnprst"), 6)) for _ in range(300)]
    rows = []
    for i in range(300):
        said = list(rng.choice(words, 30))
        if i % 4 == 0:  # a made-up insult with changing endings
            said[5:5] = ["gromb" + "aeiou"[i % 5], *rng.choice(words, 2), "gromb" + "uoiea"[i % 5]]
        rows.append((i, " ".join(said), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(df.where("doc_id >= 200"), toxicity.learn(df.where("doc_id < 200")))
    assert scored.where("predicted != toxic").count() == 0


def test_quality_draw_prefers_good_text(spark, odd_documents):
    rng = np.random.default_rng(3)
    good, junk = [["".join(rng.choice(list(letters), 5)) for _ in range(60)] for letters in ("abcde", "vwxyz")]
    rows = [(i, " ".join(rng.choice(good if i % 3 else junk, 40)), int(i % 3 > 0) if i % 2 else None) for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = {r.doc_id for r in quality.rate(df, quality.fit(df)).where("kept").collect()}
    assert kept == {i for i in range(240) if i % 3}
    unlabelled = odd_documents.withColumn("quality", F.lit(None).cast("int"))
    assert {r.doc_id for r in quality.rate(unlabelled, quality.fit(unlabelled)).where("not kept").collect()} == {1, 2}
    assert quality.rate(df.limit(0), quality.fit(df.limit(0))).count() == 0


def test_kth_largest_equals_a_sort(spark):
    values = np.round(np.random.default_rng(4).standard_normal(500), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 17, 250, 500):
        assert (values >= quality.kth_largest(df, "v", k) - 1e-12).sum() == (values >= np.sort(values)[-k]).sum()


def test_fingerprints_share_passages_at_any_offset(spark, odd_documents):
    rng = np.random.default_rng(5)
    passage, other = (" ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(200)) for _ in range(2))
    df = spark.createDataFrame([(passage, "xyz " + passage, other)], "a string, b string, c string")
    marked = fingerprints.add_fingerprints(df, {"a": "fa", "b": "fb", "c": "fc"})
    row = marked.select(*[fingerprints.likeness("fa", f).alias(f) for f in ("fa", "fb", "fc")]).first()
    assert row.fa == 1 and row.fb > 0.85 and row.fc < 0.1
    odd = {r.doc_id: r.mark for r in fingerprints.add_fingerprints(odd_documents, {"text": "mark"}).collect()}
    assert odd[1] == odd[2] == "0" * 512 and odd[5] == odd[6] != odd[7]
    assert len(fingerprints.sketch(pa.array([], pa.string()))) == 0
