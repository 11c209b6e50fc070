"""Talk time per caller and region from the call log.

``from`` and ``region`` are compared as exact text and a null region is one
region.  Sums keep Spark's null rules: null durations add nothing and a group
with only null durations has a null sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import BLANKS
from quarry.operators.ranking import top_n_per_group


def caller_region_duration(calls: DataFrame) -> DataFrame:
    """(from, region, sum_duration) over every call row; partial sums are taken map-side."""
    return (calls.groupBy("from", "region")
            .agg(F.sum("duration").cast("bigint").alias("sum_duration")))


def top_callers(calls: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` callers per region by summed duration, nulls last, ties to the smaller ``from``."""
    ranked = top_n_per_group(
        caller_region_duration(calls),
        ["region"],
        [F.col("sum_duration").desc_nulls_last(), F.col("from").asc()],
        n)
    return ranked.select("from", "region", "sum_duration", F.col("rank").cast("int").alias("rank"))


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """(position, peak, peak_start): the most calls each cell carried at once, and when that was first reached.

    A call occupies its cell from its start up to, not including, its start plus duration.  Repeated rows are one call;
    calls without a start, cell or positive duration are left out.  Starts and ends are netted per cell and
    moment before the running total, which sorts only one cell's moments in a task.
    """
    valid = calls.where("start_timest is not null and position is not null and duration > 0").distinct()
    end = F.expr("start_timest + make_dt_interval(0, 0, 0, duration)")
    changes = (valid.select("position", F.explode(F.array(
                   F.struct(F.col("start_timest").alias("moment"), F.lit(1).alias("change")),
                   F.struct(end.alias("moment"), F.lit(-1).alias("change")))).alias("event"))
               .groupBy("position", "event.moment").agg(F.sum("event.change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("position").orderBy("moment"))
    busiest = F.max(F.struct(F.col("calls"), (-F.unix_micros("moment")).alias("earliest"))).alias("top")
    return (changes.select("position", "moment", running.alias("calls")).groupBy("position").agg(busiest)
            .select("position", F.col("top.calls").alias("peak"),
                    F.timestamp_micros(-F.col("top.earliest")).alias("peak_start")))


def clean_region(region: Column | str) -> Column:
    """Lower-case region name without white space around it."""
    return F.lower(F.trim(region, F.lit(BLANKS)))


def clean_number(number: Column | str) -> Column:
    """Phone number without white space, national numbers (80 and nine digits) with the country prefix +999."""
    bare = F.translate(number, BLANKS, "")
    return F.when(bare.rlike("^80[0-9]{9}$"), F.concat(F.lit("+999"), F.substring(bare, 3, 9))).otherwise(bare)


def clean_calls(calls: DataFrame) -> DataFrame:
    """Call records with one spelling per number and region; records that are then equal in all columns are one.

    Nothing is dropped for missing or odd values, and cleaning the result again changes nothing.
    """
    return calls.withColumns({"from": clean_number("from"), "to": clean_number("to"), "region": clean_region("region")}).distinct()
