"""Word statistics over a table of text lines (one line per row in ``value``).

Words are maximal runs of non-whitespace characters (see
:mod:`quarry.functions.text`); case, punctuation and non-ASCII letters are
kept, so ``Hello``, ``hello`` and ``hello,`` are three words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.sketches import HLL_LG_K, approx_distinct_count
from quarry.functions.text import WHITESPACE
from quarry.operators.ranking import top_n_per_group
from quarry.session import materialize

#: Words whose weights every task gets; a few megabytes.
FREQUENT_WORDS = 100_000
#: Text whose words one task counts, in bytes, so that its memory does not grow with the table.
TASK_BYTES = 16 << 20


def word_rows(df: DataFrame, col: str, *keep: str) -> DataFrame:
    """One row per word occurrence of ``col`` (column ``word``), with the ``keep`` columns.

    The text is split on whitespace runs and exploded first; the empty
    strings that leading or trailing blanks leave are then dropped by a plain
    filter, which stays inside whole-stage generated code (a lambda filter
    over each array would not).
    """
    return (df.select(*keep, F.explode(F.split(F.col(col), WHITESPACE)).alias("word"))
            .where(F.col("word") != F.lit("")))


def words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per word occurrence, column ``word``; blank lines give none."""
    return word_rows(lines, col)


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """(word, count) over all lines; repeated lines count each time.

    Counting is a hash aggregate with map-side partial counts, so a very
    frequent word is reduced inside every task before the shuffle.
    """
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words_per_group(docs: DataFrame, group_col: str, col: str = "text",
                        n: int = 10) -> DataFrame:
    """(group, word, count, rank): the ``n`` most frequent words of each group, ties to the smaller word.

    Counting per (group, word) takes map-side partial counts, and the ranking
    is a per-task group limit ahead of the shuffle, so a group holding most of
    the text forwards at most ``n`` words per task.  A null group is one group.
    """
    counts = (word_rows(docs, col, group_col)
              .groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_n_per_group(counts, [group_col], [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select(group_col, "word", "count", F.col("rank").cast("int"))


def _frequent_from(holding: DataFrame, most: int) -> int:
    """A number of texts that at most ``most`` words reach: the smallest such power of two."""
    sizes = holding.groupBy(F.floor(F.log2("_holding")).cast("int").alias("power")).count().collect()  # At most 62 rows.
    power, words_above = 62, 0
    for size in sorted(sizes, key=lambda row: -row["power"]):
        words_above += size["count"]
        if words_above > most:
            break
        power = size["power"]
    return 2 ** power


def keywords(docs: DataFrame, key: str = "doc_id", text: str = "text", group: str = "lang", n: int = 10,
             frequent: int = FREQUENT_WORDS) -> DataFrame:
    """(key, word, count, score, rank): the ``n`` words that most set each text apart from the others of its group.

    A word scores its count times ln((texts + 1) / (texts with the word + 1)), rounded to 9 decimals; ties go to the smaller word.
    Texts without words count as texts, and a null group is one group.

    Every task gets the weights of up to ``frequent`` words that most texts hold.  All other words are rarer, which bounds
    their scores from both sides, and words that cannot be among the best of their text are ruled out before the
    join that gives the rest their exact weights.  ``frequent`` changes the cost, never the result.
    """
    # A key that several rows share is one text for the count of its words, so texts meet by key before they are cut.
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    dealt = docs.select(key, group, text).repartition(tasks, key)
    counts = word_rows(dealt, text, key, group).groupBy(key, group, "word").agg(F.count(F.lit(1)).alias("count"))
    sizes = docs.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_texts"))
    holding = materialize(counts.groupBy(F.col(group).alias("_group"), F.col("word").alias("_word")).agg(
        F.count(F.lit(1)).alias("_holding")))
    least = _frequent_from(holding, frequent)
    weights = holding.join(sizes.withColumnRenamed("_group", "_own"), F.col("_group").eqNullSafe(F.col("_own"))).select(
        "_group", "_word", "_holding", F.ln((F.col("_texts") + 1) / (F.col("_holding") + 1)).alias("_weight"))
    same_word = (F.col("word") == F.col("_word")) & F.col(group).eqNullSafe(F.col("_group"))

    known = F.broadcast(weights.where(F.col("_holding") >= least).drop("_holding"))
    texts = sizes.select(F.col("_group").alias("_own"), "_texts")
    rarest, commonest = F.ln((F.col("_texts") + 1) / 2), F.ln((F.col("_texts") + 1) / (F.least(F.lit(least - 1), "_texts") + 1))
    bounded = (counts.join(known, same_word, "left").join(texts, F.col(group).eqNullSafe(F.col("_own"))).select(
        key, group, "word", "count", (F.col("count") * F.coalesce("_weight", commonest)).alias("_low"),
        (F.col("count") * F.coalesce("_weight", rarest)).alias("_high")))
    every = Window.partitionBy(key).orderBy(F.col("_low").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Scores that differ by less than the last decimal can be equal once they are rounded.
    open_words = bounded.withColumn("_enough", F.nth_value("_low", n).over(every)).where(
        F.col("_enough").isNull() | (F.col("_high") >= F.col("_enough") - 2e-9)).select(key, group, "word", "count")
    scored = open_words.join(weights, same_word).select(
        key, "word", "count", F.round(F.col("count") * F.col("_weight"), 9).alias("score"))
    ranked = top_n_per_group(scored, [key], [F.col("score").desc(), F.col("word")], n)
    return ranked.select(key, "word", "count", "score", F.col("rank").cast("int"))


def contains_union(lines: DataFrame, first: str, second: str, col: str = "value") -> DataFrame:
    """Rows containing ``first`` and rows containing ``second`` (bag union), from one scan.

    Matching is literal and case-sensitive; a row matching both appears twice.  Within each partition the
    rows of the first text come before those of the second.
    """
    text = F.col(col)
    matching = lines.where(text.contains(first) | text.contains(second)).select(
        text, F.explode(F.array(F.when(text.contains(first), 1), F.when(text.contains(second), 2))).alias("_text"))
    return matching.where("_text is not null").sortWithinPartitions("_text").select(col)


def approx_distinct_words(lines: DataFrame, col: str = "value", lg_k: int = HLL_LG_K) -> DataFrame:
    """One row, ``distinct_words``: an HLL sketch estimate of the number of distinct words.

    Each task keeps one fixed-size sketch, unioned after one small shuffle;
    with the default ``lg_k`` the estimate stays well inside 2% of the exact
    count (see :mod:`quarry.functions.sketches`).
    """
    return words(lines, col).agg(approx_distinct_count("word", lg_k).alias("distinct_words"))
