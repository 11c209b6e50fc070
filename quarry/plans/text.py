"""Text jobs over ``word_lines`` and ``documents``: word counts, top words, distinct words and substring matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import words
from quarry.operators.ranking import top_k
from quarry.sources import read_table
from quarry.sources.files import read_text


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a corpus, one row per line in ``value``: a Parquet table of lines or text files."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return spark.read.schema("value string").parquet(path).select("value")
    return read_text(spark, path)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated word; case and punctuation kept."""
    return words.word_count(read_table(spark, data_dir, "word_lines"))


def word_count_file(spark: SparkSession, path: str) -> DataFrame:
    """:func:`word_count` over a corpus of text files (or a Parquet table of lines), read as lines."""
    return words.word_count(read_lines(spark, path))


def contains_union(spark: SparkSession, data_dir: str, first: str = "hello",
                   second: str = "list") -> DataFrame:
    """Lines containing ``first``, then lines containing ``second``, as a bag union."""
    return words.contains_union(read_table(spark, data_dir, "word_lines"), first, second)


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words with their counts; ties go to the smaller word."""
    return top_k(words.word_count(read_table(spark, data_dir, "word_lines")),
                 [F.col("count").desc(), F.col("word").asc()], k)


def top_words_per_language(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each document language, over the whole text of ``documents``."""
    return words.top_words_per_group(read_table(spark, data_dir, "documents"), "lang", "text", n)


def document_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words that most set each document apart from the others in its language."""
    return words.keywords(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), n=n)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words in the corpus (within 2%)."""
    return words.approx_distinct_words(read_table(spark, data_dir, "word_lines"))


# Tokens are runs of characters other than the six ASCII whitespace characters.
WORD_COUNT_SQL = r"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\v\f\r]+')) AS word FROM word_lines)
WHERE word <> ''
GROUP BY word
"""

CONTAINS_UNION_SQL = """
SELECT value FROM word_lines WHERE contains(value, 'hello')
UNION ALL
SELECT value FROM word_lines WHERE contains(value, 'list')
"""

TOP_WORDS_SQL = r"""
WITH counts AS (
  SELECT word, CAST(COUNT(*) AS BIGINT) AS count
  FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\v\f\r]+')) AS word FROM word_lines)
  WHERE word <> ''
  GROUP BY word
)
SELECT word, count, CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS position
FROM counts QUALIFY position <= 10
"""

TOP_WORDS_PER_LANGUAGE_SQL = r"""
WITH counts AS (
  SELECT lang, word, CAST(COUNT(*) AS BIGINT) AS count
  FROM (SELECT lang, unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS word FROM documents)
  WHERE word <> ''
  GROUP BY lang, word
)
SELECT lang, word, count,
       CAST(ROW_NUMBER() OVER (PARTITION BY lang ORDER BY count DESC, word) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 10
"""

DOCUMENT_KEYWORDS_SQL = r"""
WITH counts AS (
  SELECT doc_id, lang, word, COUNT(*) AS count
  FROM (SELECT doc_id, lang, unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS word FROM documents)
  WHERE word <> '' GROUP BY ALL
),
texts AS (SELECT lang, COUNT(*) AS texts FROM documents GROUP BY lang),
holding AS (SELECT lang, word, COUNT(*) AS holding FROM counts GROUP BY lang, word),
scored AS (
  SELECT c.doc_id, c.word, c.count, ROUND(c.count * LN((t.texts + 1) / (h.holding + 1)), 9) AS score
  FROM counts c JOIN holding h ON c.word = h.word AND c.lang IS NOT DISTINCT FROM h.lang
  JOIN texts t ON c.lang IS NOT DISTINCT FROM t.lang
)
SELECT doc_id, word, count, score,
       CAST(ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10
"""
