"""Calls of one number grouped into sessions of activity, for a whole log or batch by batch.

Sessions merge like the calls they are made of: two belong together if one starts no more than a set time after
the other has ended.  Calls therefore merge per number and hour first, and only the few sessions of each hour meet per
number, so a service number with a tenth of all calls does not pass through one task.  New calls merge
with the sessions stored so far in the same way, however late they are, and can join earlier sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quarry.session import materialize
from quarry.sources import versioned

GAP_SECONDS = 30 * 60
#: Calls of one number, in one batch, above which they are merged per hour first.
BUSY_CALLS = 20_000
#: Calls of the first batch in each part of a new session table; one task merges one part.
CALLS_PER_PART = 1_000_000
SESSIONS = StructType([StructField("from", StringType()), StructField("session_start", TimestampType()),
                       StructField("session_end", TimestampType()), StructField("calls", LongType()),
                       StructField("talk_time", LongType())])


def merge_sessions(rows: DataFrame, keys: list[str], gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join the sessions of equal ``keys`` that lie no more than ``gap_seconds`` apart; other columns are dropped."""
    ordered = Window.partitionBy(*keys).orderBy("session_start")
    ended = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.unix_micros("session_start") > F.unix_micros(ended) + gap_seconds * 1_000_000).cast("int")
    numbered = rows.withColumn("_begins", begins).withColumn(
        "_session", F.sum("_begins").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.withColumn("_session", F.coalesce("_session", F.lit(0))).groupBy(*keys, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("calls").alias("calls"), F.sum("talk_time").alias("talk_time")).drop("_session"))


def _calls_per_number(calls: DataFrame) -> DataFrame:
    """(from, n): how many calls with a start each number has."""
    return calls.where("start_timest is not null").groupBy("from").agg(F.count(F.lit(1)).alias("n"))


def _hourly(calls: DataFrame, numbers: DataFrame, gap_seconds: int, busy_calls: int) -> DataFrame:
    """One session per call, but for ``numbers`` with more than ``busy_calls`` calls those of each hour are merged."""
    length = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0))
    single = calls.where("start_timest is not null").select(
        "from", F.col("start_timest").alias("session_start"),
        F.timestamp_micros(F.unix_micros("start_timest") + length.cast("long") * 1_000_000).alias("session_end"),
        F.lit(1).cast("long").alias("calls"), length.cast("long").alias("talk_time"))
    # At most one number for every busy_calls rows.
    busy = materialize(numbers.where(F.col("n") > busy_calls).select("from"))
    if busy.isEmpty():
        return single
    merged = merge_sessions(single.join(F.broadcast(busy), "from", "left_semi")
                            .withColumn("_hour", F.date_trunc("hour", "session_start")), ["from", "_hour"], gap_seconds)
    return single.join(F.broadcast(busy), "from", "left_anti").unionByName(merged.select(*SESSIONS.names))


def calling_sessions(calls: DataFrame, gap_seconds: int = GAP_SECONDS, busy_calls: int = BUSY_CALLS) -> DataFrame:
    """(from, session_start, session_end, calls, talk_time); calls without a start are left out, and missing or
    negative durations count as 0."""
    rows = _hourly(calls, _calls_per_number(calls), gap_seconds, busy_calls)
    return merge_sessions(rows, ["from"], gap_seconds).select(*SESSIONS.names)


def add_calls(calls: DataFrame, batch_id: int, target: str, gap_seconds: int = GAP_SECONDS,
              busy_calls: int = BUSY_CALLS) -> bool:
    """Merge a batch of calls into the session table at ``target``; False if it already had been.

    The first batch sets the number of parts of the table, so that one holds about ``CALLS_PER_PART`` of its calls.
    """
    if batch_id in versioned.applied_batches(calls.sparkSession, target):
        return False
    # One row per number for all steps below.  A checkpoint would leave these rows on disk after every batch of a stream.
    numbers = _calls_per_number(calls).persist()
    try:
        parts = versioned.PARTS
        if versioned.latest_version(calls.sparkSession, target) is None:
            parts = max(parts, (numbers.agg(F.sum("n")).first()[0] or 0) // CALLS_PER_PART)
        return versioned.merge_rows(_hourly(calls, numbers, gap_seconds, busy_calls), target, SESSIONS, ["from"],
                                    lambda rows: merge_sessions(rows, ["part", "from"], gap_seconds), batch_id, parts,
                                    key_rows=numbers)
    finally:
        numbers.unpersist()


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    return versioned.read_latest(spark, target, SESSIONS)
