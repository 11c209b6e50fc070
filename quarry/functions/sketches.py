"""Mergeable sketches for approximate aggregates.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): each
task builds a sketch of at most 2^lg_k four-bit buckets (a sparse list while
the group is small), and the sketches are unioned after one small shuffle.
With ``lg_k = 16`` the relative standard error is about 0.4%, so an estimate
off by 2% is about five standard errors away.  Nulls are not counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16


def approx_distinct_count(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values of the text ``col``, as a bigint.

    The sketches skip empty strings, so every value gets a fixed character in front.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c), lg_k)).cast("bigint")


def approx_distinct_per_group(df: DataFrame, group_col: str, value_col: str, alias: str,
                              lg_k: int = HLL_LG_K) -> DataFrame:
    """(group, estimate of distinct non-null values) with HLL sketches; a null group is one group.

    Grouping is a hash aggregate with map-side partial sketches, so a group
    holding a third of all rows still costs one fixed-size sketch per task.
    """
    return df.groupBy(group_col).agg(approx_distinct_count(value_col, lg_k).alias(alias))
