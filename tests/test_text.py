"""Word statistics on small texts made up for the tests."""

import collections
import math
import random
import re

from quarry.operators import words


def test_contains_union_is_a_bag_union(spark):
    lines = spark.createDataFrame(
        [("hello list",), ("say hello",), ("say hello",), ("Hello List",), ("checklist",), ("none",)],
        "value string")
    got = sorted(r["value"] for r in words.contains_union(lines, "hello", "list").collect())
    assert got == sorted(["hello list", "say hello", "say hello", "hello list", "checklist"])


def test_contains_union_keeps_first_part_before_second(spark):
    lines = spark.createDataFrame([("b only",), ("a and b",), ("a only",)], "value string").coalesce(1)
    got = [r["value"] for r in words.contains_union(lines, "a", "b").collect()]
    assert got[:2] == ["a and b", "a only"]
    assert sorted(got[2:]) == ["a and b", "b only"]


def test_top_words_per_group_ties_and_null_group(spark):
    docs = spark.createDataFrame(
        [("en", "b a b c"), ("en", "a c"), (None, "x y"), ("fr", "")], "lang string, text string")
    got = sorted((r["lang"] or "", r["word"], r["count"], r["rank"])
                 for r in words.top_words_per_group(docs, "lang", "text", 2).collect())
    assert got == [("", "x", 1, 1), ("", "y", 1, 2), ("en", "a", 2, 1), ("en", "b", 2, 2)]


def test_keywords_are_the_same_however_many_words_count_as_frequent(spark):
    rng = random.Random(5)
    # Made-up words: low numbers are common, and some texts repeat a word many times.
    docs = [(i, rng.choice(["en", "fr", None]), " ".join(f"w{int(rng.random() ** 3 * 300)}" for _ in range(rng.randrange(90))))
            for i in range(150)] + [(900, "en", None), (901, "en", " \t"), (902, "de", "only only once")]
    held = collections.Counter((lang, word) for _, lang, text in docs for word in set((text or "").split()))
    texts = collections.Counter(lang for _, lang, _ in docs)
    expected = set()
    for key, lang, text in docs:
        scores = [(-round(count * math.log((texts[lang] + 1) / (held[lang, word] + 1)), 9), word, count)
                  for word, count in collections.Counter((text or "").split()).items()]
        expected |= {(key, word, count, rank) for rank, (_, word, count) in enumerate(sorted(scores)[:4], 1)}
    df = spark.createDataFrame(docs, "doc_id long, lang string, text string")
    for frequent in (0, 40, 100_000):
        found = words.keywords(df, n=4, frequent=frequent).collect()
        assert {(r.doc_id, r.word, r["count"], r["rank"]) for r in found} == expected and len(found) == len(expected)


def test_keyword_tasks_follow_the_size_of_the_text(spark, monkeypatch):
    monkeypatch.setattr(words, "TASK_BYTES", 100)
    docs = spark.range(100).selectExpr("id doc_id", "'en' lang", "concat('word', id, ' and more') text")
    found = words.keywords(docs, n=1)
    assert re.search(r"hashpartitioning\(doc_id#\d+L, 15\), REPARTITION_BY_NUM", found._jdf.queryExecution().toString())
    assert {(r.doc_id, r.word) for r in found.collect()} == {(i, f"word{i}") for i in range(100)}
