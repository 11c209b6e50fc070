"""Call-log jobs over ``call_log``."""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.functions.sketches import approx_distinct_per_group
from quarry.operators import calls, outliers, stats, travel, validation
from quarry.session import materialize, scratch_dir
from quarry.sources import read_stored, read_table, write_table
from quarry.sources.files import read_by_path_format, read_csv

LOG = logging.getLogger(__name__)


def top_callers_per_region(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` callers per region by total talk time, from the Parquet call log.

    The log is read with the schema stored in its Parquet files.
    """
    return calls.top_callers(read_stored(spark, data_dir, "call_log"), n)


def top_callers_from_file(spark: SparkSession, path: str, fmt: str | None = None,
                          n: int = 5, multi_line: bool = True) -> DataFrame:
    """Top ``n`` callers per region from a call log in Parquet or CSV.

    The format is ``fmt`` when given, else Parquet for a last path segment
    ending in ``.parquet`` and CSV (header, inferred types) otherwise.
    Without ``multi_line`` many tasks read one large CSV file, which must hold one record per line.
    """
    return calls.top_callers(read_by_path_format(spark, path, fmt, multi_line=multi_line), n)


def caller_region_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total talk time per caller and region over the whole call log."""
    return calls.caller_region_duration(read_table(spark, data_dir, "call_log"))


CALLER_REGION_DURATION_SQL = """
SELECT "from", region, CAST(SUM(duration) AS BIGINT) AS sum_duration
FROM call_log GROUP BY "from", region
"""

TOP_CALLERS_PER_REGION_SQL = """
WITH totals AS (
  SELECT "from", region, CAST(SUM(duration) AS BIGINT) AS sum_duration
  FROM call_log GROUP BY "from", region
),
ranked AS (
  SELECT "from", region, sum_duration,
         CAST(ROW_NUMBER() OVER (PARTITION BY region
                                 ORDER BY sum_duration DESC NULLS LAST, "from" ASC) AS INTEGER) AS rank
  FROM totals
)
SELECT "from", region, sum_duration, rank FROM ranked WHERE rank <= 5
"""


def call_log_validation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Failing call records with their reasons: no_time, no_region, bad_duration.

    Passing rows go to ``<target>/outcome=clean`` and failing rows (with their
    reasons) to ``<target>/outcome=quarantine`` in one parallel write; the
    quarantine is returned with one row per failing row and reason.
    """
    target = target or scratch_dir(spark, "call-log-checked")
    validation.write_outcomes(validation.check_calls(read_table(spark, data_dir, "call_log")), target)
    failing = validation.read_outcome(spark, target, schemas.CALL_LOG, validation.QUARANTINE)
    return validation.explode_reasons(failing)


def region_uniformity_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of call counts per region against equal shares."""
    return stats.uniformity_chi_square(read_table(spark, data_dir, "call_log"), "region")


def match_rate(spark: SparkSession, data_dir: str, min_duration: int = 600) -> DataFrame:
    """Count and share of calls lasting at least ``min_duration`` seconds."""
    return stats.match_rate(read_table(spark, data_dir, "call_log"),
                            F.col("duration") >= F.lit(min_duration))


def caller_region_duration_by_format(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Talk-time totals computed once from each copy of a call log, to compare the readers on equal work.

    ``paths`` maps a format (``csv`` or ``parquet``) to the copy in it.  Each copy is read in full and its totals are written
    before the next one starts; the seconds each took are logged.  Adds the column ``format``.
    """
    results = []
    for fmt, path in paths.items():
        began = time.monotonic()
        totals = calls.caller_region_duration(read_by_path_format(spark, path, fmt))
        results.append(materialize(totals.select(F.lit(fmt).alias("format"), "from", "region", "sum_duration")))
        LOG.info("talk time from %s: %.1f s", fmt, time.monotonic() - began)
    return reduce(DataFrame.union, results)


def call_log_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call log with one spelling per number and region, without re-sent records."""
    return calls.clean_calls(read_table(spark, data_dir, "call_log"))


def region_call_length_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the call lengths of every two regions follow the same distribution (Kolmogorov-Smirnov test)."""
    valid = (read_table(spark, data_dir, "call_log").where("region is not null and duration > 0")
             .select(calls.clean_region("region").alias("region"), "duration"))
    return stats.same_distribution_test(valid, "region", "duration").select(
        F.col("a").alias("region_a"), F.col("b").alias("region_b"), F.col("rows_a").alias("calls_a"),
        F.col("rows_b").alias("calls_b"), "distance", "p_value")


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of calls each cell carried at the same moment, and when it was first reached."""
    return calls.peak_concurrent_calls(read_table(spark, data_dir, "call_log"))


def caller_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often callers moved from one cell to another between two calls, and how many callers did."""
    return travel.cell_flows(read_table(spark, data_dir, "call_log"))


def unusual_callers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` numbers whose calling behaviour stands out most, with the habit that does, as leads for fraud checks."""
    return outliers.unusual_callers(read_table(spark, data_dir, "call_log"), n)


def approx_top_callers_per_region(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` callers per region in one pass over the call log, for callers that accept an estimate.

    Map-side partial sums make the exact answer as cheap as a capped estimate, so the sums are exact.
    """
    return calls.top_callers(read_table(spark, data_dir, "call_log"), n)


def approx_distinct_callers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct calling numbers per region (within 2%)."""
    return approx_distinct_per_group(read_table(spark, data_dir, "call_log"),
                                                   "region", "from", "callers")


def export_call_log_csv(spark: SparkSession, calls: DataFrame, target: str,
                        overwrite: bool = False) -> DataFrame:
    """Write calls as CSV part files with a header, in parallel; fail if ``target`` exists.

    Returns the rows read back with the header and the declared call-log types;
    quoted values with line breaks read back whole.
    """
    write_table(calls, target, "csv", mode="overwrite" if overwrite else "errorifexists")
    return read_csv(spark, target, schema=schemas.CALL_LOG, multi_line=True)


def call_log_csv_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The call log exported as a CSV folder and read back unchanged."""
    return export_call_log_csv(spark, read_table(spark, data_dir, "call_log"),
                               target or scratch_dir(spark, "call-log-csv"))


CALL_LOG_VALIDATION_SQL = """
SELECT start_timest, "from", "to", duration, region, position, 'no_time' AS reason
FROM call_log WHERE start_timest IS NULL
UNION ALL
SELECT start_timest, "from", "to", duration, region, position, 'no_region'
FROM call_log WHERE region IS NULL
UNION ALL
SELECT start_timest, "from", "to", duration, region, position, 'bad_duration'
FROM call_log WHERE duration IS NULL OR duration <= 0
"""

REGION_UNIFORMITY_STATISTIC_SQL = """
WITH counts AS (SELECT region, COUNT(*) AS o FROM call_log WHERE region IS NOT NULL GROUP BY region),
totals AS (SELECT SUM(o) AS total, COUNT(*) AS bins FROM counts)
SELECT CASE WHEN bins >= 2 THEN SUM(pow(o - total / bins, 2) / (total / bins)) END AS statistic,
       CAST(bins - 1 AS INTEGER) AS degrees_of_freedom, CAST(bins AS INTEGER) AS bins
FROM counts, totals GROUP BY total, bins
"""

MATCH_RATE_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE duration >= 600) AS BIGINT) AS matches,
       CAST(COUNT(*) AS BIGINT) AS total,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE duration >= 600) / COUNT(*) END AS rate
FROM call_log
"""

CALL_LOG_SQL = 'SELECT start_timest, "from", "to", duration, region, position FROM call_log'

PEAK_CONCURRENT_CALLS_SQL = """
WITH valid AS (
  SELECT DISTINCT * FROM call_log WHERE start_timest IS NOT NULL AND position IS NOT NULL AND duration > 0
),
changes AS (
  SELECT position, moment, SUM(change) AS change
  FROM (SELECT position, start_timest AS moment, 1 AS change FROM valid
        UNION ALL
        SELECT position, start_timest + to_seconds(duration), -1 FROM valid)
  GROUP BY position, moment
),
running AS (
  SELECT position, moment, SUM(change) OVER (PARTITION BY position ORDER BY moment) AS calls FROM changes
)
SELECT position, CAST(calls AS BIGINT) AS peak, moment AS peak_start
FROM running QUALIFY ROW_NUMBER() OVER (PARTITION BY position ORDER BY calls DESC, moment) = 1
"""

CALLER_REGION_DURATION_BY_FORMAT_SQL = """
SELECT format, "from", region, CAST(SUM(duration) AS BIGINT) AS sum_duration
FROM call_log CROSS JOIN (VALUES ('csv'), ('parquet')) AS formats(format)
GROUP BY ALL
"""

CALL_LOG_CLEANUP_SQL = r"""
WITH bare AS (
  SELECT start_timest, regexp_replace("from", '[ \t\n\v\f\r]', '', 'g') AS "from", regexp_replace("to", '[ \t\n\v\f\r]', '', 'g') AS "to",
         duration, lower(regexp_replace(region, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS region, position
  FROM call_log
)
SELECT DISTINCT start_timest, regexp_replace("from", '^80([0-9]{9})$', '+999\1') AS "from",
       regexp_replace("to", '^80([0-9]{9})$', '+999\1') AS "to", duration, region, position
FROM bare
"""

REGION_CALL_LENGTH_TEST_SQL = r"""
WITH valid AS (
  SELECT lower(regexp_replace(region, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS region, duration
  FROM call_log WHERE region IS NOT NULL AND duration > 0
),
totals AS (SELECT region, COUNT(*) AS total FROM valid GROUP BY region),
grid AS (SELECT region, d.duration, total FROM totals, (SELECT DISTINCT duration FROM valid) d),
counts AS (SELECT region, duration, COUNT(*) AS n FROM valid GROUP BY ALL),
shares AS (
  SELECT region, duration, total, SUM(COALESCE(n, 0)) OVER (PARTITION BY region ORDER BY duration) / total AS share
  FROM grid LEFT JOIN counts USING (region, duration)
),
gaps AS (
  SELECT a.region AS region_a, b.region AS region_b, a.total AS calls_a, b.total AS calls_b, MAX(ABS(a.share - b.share)) AS distance
  FROM shares a JOIN shares b ON a.duration = b.duration AND a.region < b.region GROUP BY ALL
)
SELECT region_a, region_b, calls_a, calls_b, distance, CASE WHEN distance = 0 THEN 1 ELSE
  2 * list_sum(list_transform(range(1, 20001), lambda k: (CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END)
      * exp(-2.0 * k * k * distance * distance * calls_a * calls_b / (calls_a + calls_b)))) END AS p_value
FROM gaps
"""

CALLING_SESSIONS_SQL = """
WITH calls AS (
  SELECT "from", start_timest, GREATEST(COALESCE(duration, 0), 0) AS length,
         start_timest + to_seconds(GREATEST(COALESCE(duration, 0), 0)) AS finish
  FROM call_log WHERE start_timest IS NOT NULL
),
marked AS (
  SELECT *, COALESCE(start_timest > MAX(finish) OVER (
           PARTITION BY "from" ORDER BY start_timest ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE, TRUE) AS begins
  FROM calls
),
numbered AS (SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY "from" ORDER BY start_timest) AS session FROM marked)
SELECT "from", MIN(start_timest) AS session_start, MAX(finish) AS session_end, COUNT(*) AS calls, CAST(SUM(length) AS BIGINT) AS talk_time
FROM numbered GROUP BY "from", session
"""

CALLER_TRAVEL_FLOWS_SQL = """
WITH calls AS (
  SELECT DISTINCT "from", start_timest, position FROM call_log WHERE start_timest IS NOT NULL AND position IS NOT NULL
),
steps AS (
  SELECT "from", LAG(position) OVER (PARTITION BY "from" ORDER BY start_timest, position) AS origin, position AS destination
  FROM calls
)
SELECT origin, destination, COUNT(*) AS moves, COUNT(DISTINCT "from") AS callers
FROM steps WHERE origin <> destination GROUP BY origin, destination
"""
