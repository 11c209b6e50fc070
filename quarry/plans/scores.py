"""Exam-score jobs over ``students``: frequencies, moments, normality tests and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas
from quarry.operators import stats, validation
from quarry.session import scratch_dir
from quarry.sources import read_table
from quarry.sources.files import read_csv

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def score_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each exact score in [1, 10], ascending."""
    return stats.frequency_table(_scores(spark, data_dir))


def score_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean, variance (rounded as the normality test uses them), deviation and n."""
    bins = stats.bins_in_range(stats.checkpointed_value_counts(_scores(spark, data_dir), "score"))
    return stats.weighted_moments(bins)


def normal_expected_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected count per score under the fitted normal law."""
    return stats.normal_expected(_scores(spark, data_dir))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square normality test of the scores (bins - 1 degrees of freedom)."""
    return stats.normality_test(_scores(spark, data_dir))


def normality_test_csv(spark: SparkSession, path: str, ddof: int = 0) -> DataFrame:
    """The normality test over a score-record CSV export, read with its header and declared types."""
    return stats.normality_test(read_csv(spark, path, schema=schemas.STUDENTS), ddof=ddof)


def normality_test_ddof(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normality test with the two fitted parameters deducted (bins - 3 degrees of freedom)."""
    return stats.normality_test(_scores(spark, data_dir), ddof=2)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of all non-null scores (rank error at most 0.1%)."""
    return stats.approx_quantiles(_scores(spark, data_dir), "score", QUANTILE_PROBABILITIES,
                                  accuracy=10000)


def students_validation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """(student_id, reason) for every score record problem the normality test would hide.

    Passing and failing records are written to ``<target>/outcome=clean`` and
    ``<target>/outcome=quarantine``; the distinct (student_id, reason) pairs
    of the quarantine are returned.
    """
    target = target or scratch_dir(spark, "students-checked")
    validation.write_outcomes(validation.check_students(_scores(spark, data_dir)), target)
    failing = validation.read_outcome(spark, target, schemas.STUDENTS, validation.QUARANTINE)
    return validation.explode_reasons(failing).select("student_id", "reason").distinct()


SCORE_FREQUENCY_TABLE_SQL = """
SELECT score, CAST(COUNT(*) AS BIGINT) AS frequency
FROM students WHERE score BETWEEN 1 AND 10 GROUP BY score ORDER BY score
"""

_MOMENTS_SQL = """
bins AS (SELECT score, COUNT(*) AS f FROM students WHERE score BETWEEN 1 AND 10 GROUP BY score),
m1 AS (SELECT floor(SUM(score * f) / SUM(f) * 100 + 0.5) / 100 AS mean, SUM(f) AS n FROM bins),
m2 AS (SELECT floor(SUM(pow(score - (SELECT mean FROM m1), 2) * f) / SUM(f) * 100 + 0.5) / 100 AS variance
       FROM bins),
moments AS (SELECT m1.mean, m2.variance, sqrt(m2.variance) AS s, m1.n FROM m1, m2)"""

SCORE_MOMENTS_SQL = "WITH" + _MOMENTS_SQL + """
SELECT mean, variance, s AS stddev, CAST(COALESCE(n, 0) AS BIGINT) AS n FROM moments
"""

NORMAL_EXPECTED_FREQUENCIES_SQL = "WITH" + _MOMENTS_SQL + """,
size AS (SELECT COUNT(*) AS size FROM students)
SELECT b.score, CAST(b.f AS BIGINT) AS observed,
       CASE WHEN m.s > 0 THEN (b.score - m.mean) / m.s END AS t,
       CASE WHEN m.s > 0 THEN size.size * 0.1 / m.s
            * exp(-pow((b.score - m.mean) / m.s, 2) / 2) / sqrt(2 * pi()) END AS expected
FROM bins b, moments m, size
"""

STUDENTS_VALIDATION_SQL = r"""
WITH spread AS (
  SELECT student_id, MIN(score) <> MAX(score) AS conflicting
  FROM students WHERE score IS NOT NULL GROUP BY student_id
),
flags AS (
  SELECT s.student_id, 'no_score' AS reason FROM students s WHERE score IS NULL
  UNION ALL SELECT student_id, 'score_out_of_range' FROM students WHERE score < 1 OR score > 10
  UNION ALL SELECT student_id, 'score_not_one_decimal' FROM students WHERE round(score, 1) <> score
  UNION ALL SELECT student_id, 'bad_age' FROM students
            WHERE age IS NULL OR NOT regexp_full_match(trim(age), '[0-9]+')
  UNION ALL SELECT student_id, 'conflicting_score' FROM spread WHERE conflicting
)
SELECT DISTINCT student_id, reason FROM flags
"""
