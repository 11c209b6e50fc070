"""Numbers that call unlike all others.

Every number is described by a few habits.  A habit is compared with its median over all numbers, in units of
the usual distance from that median, so the outliers looked for do not hide themselves by widening the scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.calls import clean_calls
from quarry.operators.ranking import top_k
from quarry.session import materialize

#: Habits of a number and how they are compared: counts and lengths by ratio (logarithm), shares as they are.
HABITS = {
    "calls": F.log1p,
    "numbers_called": F.log1p,
    "cells": F.log1p,
    "mean_duration": F.log1p,
    "night_share": lambda share: share,
    "new_number_share": lambda share: share,
}
#: Habits that stand out only above the median: a number that hardly calls is no lead.
COUNTS = ("calls", "numbers_called", "cells")
#: Smallest usual distance, so that a habit in which nearly all numbers agree does not outweigh the others.
LEAST_SPREAD = 0.05
#: Average calls added to every number before means and shares are taken: one call at night is no habit yet.
PRIOR_CALLS = 10
#: The usual distance times this is the standard deviation, if a habit follows a normal distribution.
TO_DEVIATION = 1.4826


def caller_habits(calls: DataFrame) -> DataFrame:
    """One row per calling number with the columns of ``HABITS``.

    Numbers are compared in one spelling and re-sent records count once.  Calls without a start or a positive duration are left out.
    ``numbers_called`` and ``cells`` are estimates (about 5 %), so a number that makes a third of all calls
    needs no more memory than any other.  ``night_share`` is the share of calls from 0 to 5 o'clock, and ``new_number_share``
    the numbers called per call; both and ``mean_duration`` include ``PRIOR_CALLS`` average calls.
    """
    valid = clean_calls(calls.select("start_timest", "from", "to", "duration", "region", "position")).where(
        "start_timest is not null and duration > 0")
    sums = materialize(valid.groupBy("from").agg(
        F.count(F.lit(1)).alias("calls"), F.approx_count_distinct("to").alias("numbers_called"),
        F.approx_count_distinct("position").alias("cells"), F.sum("duration").alias("seconds"),
        F.count_if(F.hour("start_timest") < 5).alias("at_night")))
    usual = sums.agg(*[(F.sum(name) / F.sum("calls")).alias(f"usual_{name}") for name in ("seconds", "at_night", "numbers_called")])

    def per_call(name: str) -> Column:
        return (F.col(name) + PRIOR_CALLS * F.col(f"usual_{name}")) / (F.col("calls") + PRIOR_CALLS)

    return sums.crossJoin(F.broadcast(usual)).select(  # One row.
        F.col("from").alias("number"), "calls", "numbers_called", "cells", per_call("seconds").alias("mean_duration"),
        per_call("at_night").alias("night_share"), per_call("numbers_called").alias("new_number_share"))


def unusual_callers(calls: DataFrame, n: int = 100) -> DataFrame:
    """(rank, number, score, habit, ...): the ``n`` numbers that stand out most, most striking first, with all their habits.

    ``score`` is the length of the vector of all deviations and ``habit`` the habit with the largest one.  Ties go to the smaller number.
    """
    habits = caller_habits(calls)
    scaled = habits.withColumns({f"_{name}": scale(F.col(name)) for name, scale in HABITS.items()})
    medians = scaled.agg(*[F.percentile_approx(f"_{name}", 0.5).alias(f"_middle_{name}") for name in HABITS])
    apart = materialize(scaled.crossJoin(F.broadcast(medians)).select(
        *habits.columns, *[(F.col(f"_{name}") - F.col(f"_middle_{name}")).alias(f"_{name}") for name in HABITS]))
    spreads = apart.agg(*[F.greatest(F.lit(LEAST_SPREAD), TO_DEVIATION * F.percentile_approx(F.abs(f"_{name}"), 0.5))
                          .alias(f"_spread_{name}") for name in HABITS])

    def deviation(name: str) -> Column:
        distance = F.greatest(F.lit(0.0), f"_{name}") if name in COUNTS else F.abs(f"_{name}")
        return F.struct((distance / F.col(f"_spread_{name}")).alias("size"), F.lit(name).alias("habit"))

    length = F.sqrt(F.aggregate("deviations", F.lit(0.0), lambda total, d: total + d["size"] * d["size"]))
    scored = apart.crossJoin(F.broadcast(spreads)).withColumn(
        "deviations", F.array(*map(deviation, HABITS))).select(
        "number", F.round(length, 6).alias("score"), F.array_max("deviations")["habit"].alias("habit"), *habits.columns[1:])
    return top_k(scored, [F.col("score").desc(), F.col("number")], n, "rank").select("rank", *scored.columns)
