"""Moves of callers between cells, read off the order of their calls.

Two calls of a number that follow each other in different cells are one move.  Each number's calls are sorted and its moves
counted in one place, so only counts are shuffled after that.  The calls of a busy number would fill one task if they
were sorted together, so its time is cut into hours: calls are sorted inside an hour, and only
the first and last cell of each hour are compared with the hours around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A busy number has more than one in ``BUSY_SHARE`` of all calls, so there are fewer of them than this, and more than ``BUSY_CALLS``.
BUSY_SHARE = 1000
BUSY_CALLS = 20_000


def _busy_numbers(calls: DataFrame, busy_calls: int) -> list[str]:
    """The busy numbers, from a sketch of fixed size whose counts are less than a thousandth of all calls off."""
    found = calls.agg(F.count(F.lit(1)).alias("calls"),
                      F.expr(f"approx_top_k(`from`, {BUSY_SHARE}, {8 * BUSY_SHARE})").alias("top")).first()
    least = max(busy_calls, found.calls // BUSY_SHARE)
    return [number for number, n in found.top if number is not None and n > least]


def _moves(calls: DataFrame, keys: list[str]) -> DataFrame:
    """(from, origin, destination): each call in another cell than the one before it with equal ``keys``."""
    ordered = Window.partitionBy(*keys).orderBy("start_timest", "position")
    return calls.select("from", F.lag("position").over(ordered).alias("origin"),
                        F.col("position").alias("destination")).where("origin != destination")


def _busy_moves(calls: DataFrame) -> DataFrame:
    """The moves of each number, without sorting more than an hour of its calls together."""
    hourly = calls.withColumn("hour", F.date_trunc("hour", "start_timest")).repartition("from", "hour")
    moment = F.struct("start_timest", "position")
    ends = hourly.groupBy("from", "hour").agg(F.min(moment).alias("first"), F.max(moment).alias("last"))
    between = ends.select("from", F.lag("last.position").over(Window.partitionBy("from").orderBy("hour")).alias("origin"),
                          F.col("first.position").alias("destination"))
    return _moves(hourly, ["from", "hour"]).union(between.where("origin != destination"))


def cell_flows(calls: DataFrame, busy_calls: int = BUSY_CALLS) -> DataFrame:
    """(origin, destination, moves, callers): how often numbers moved between two cells, and how many did.

    Calls of the same moment follow in order of their cell.  Calls without a start or cell are left out, and
    repeated rows change nothing: they follow each other in the same cell.
    """
    busy = _busy_numbers(calls, busy_calls)
    calls = calls.where("start_timest is not null and position is not null").select("from", "start_timest", "position")
    is_busy = F.coalesce(F.col("from").isin(busy), F.lit(False))
    # A number's first move between two cells stands for the caller; a sort finds it in less memory than a table of all moves.
    repeats = Window.partitionBy("from", "origin", "destination").orderBy("from")
    flows = _moves(calls.where(~is_busy), ["from"]).select(
        "origin", "destination", F.lit(1).alias("moves"), (F.row_number().over(repeats) == 1).cast("int").alias("callers"))
    if busy:
        flows = flows.union(_busy_moves(calls.where(is_busy)).groupBy("from", "origin", "destination")
                            .agg(F.count(F.lit(1)).alias("moves")).select("origin", "destination", "moves", F.lit(1)))
    return flows.groupBy("origin", "destination").agg(F.sum("moves").alias("moves"), F.sum("callers").alias("callers"))
