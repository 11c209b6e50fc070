"""Frequency tables, weighted moments and chi-square goodness-of-fit tests.

The input is scanned once: its value counts (one row per distinct value, so
bounded by the number of distinct values rather than rows) are written to a
reliable checkpoint, and every later step reads that small table.  One-row
results (moments, totals) feed later steps as scalar subqueries, which Spark
evaluates once and inlines as constants: no join, no broadcast and no rows
brought to the Spark driver.

The normality test follows a fixed recipe rather than the textbook one:

* bins are the distinct observed values within ``[lo, hi]``, so empty bins do
  not exist and sparse bins are not pooled;
* the mean, then the variance around the rounded mean, are rounded half-up to
  ``digits`` places before use; ``size`` counts every input row, in range or not;
* the expected count of a bin is ``size * width / s * phi((x - mean) / s)``,
  rescaled so that all expected counts add up to the observed total;
* the degrees of freedom are ``bins - 1 - ddof`` (``ddof=2`` deducts the two
  fitted parameters).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.rounding import round_half_up
from quarry.functions.stats import chi_square_upper_tail, kolmogorov_upper_tail, normal_density
from quarry.session import materialize


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, frequency) for every distinct value of ``col``, nulls included, in one pass."""
    return df.groupBy(F.col(col).cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("frequency"))


def checkpointed_value_counts(df: DataFrame, col: str) -> DataFrame:
    """:func:`value_counts` written to a reliable checkpoint, for steps that read it many times."""
    return materialize(value_counts(df, col))


def bins_in_range(counts: DataFrame, lo: float = 1.0, hi: float = 10.0) -> DataFrame:
    """Keep the (score, frequency) bins with ``lo <= score <= hi``."""
    return counts.where(F.col("score").between(F.lit(lo), F.lit(hi)))


def frequency_table(df: DataFrame, col: str = "score", lo: float = 1.0,
                    hi: float = 10.0) -> DataFrame:
    """(score, frequency) per exact value in ``[lo, hi]``, ascending; nulls and outliers left out."""
    return (df.where(F.col(col).between(F.lit(lo), F.lit(hi)))
            .groupBy(F.col(col).cast("double").alias("score"))
            .agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy("score"))


def weighted_moments(bins: DataFrame, digits: int | None = 2) -> DataFrame:
    """One row: mean, variance (around the rounded mean), stddev and n = sum of frequencies.

    ``digits=None`` skips rounding.  With no bins, all but ``n`` (0) are null.
    """
    def rnd(c: Column) -> Column:
        return c if digits is None else round_half_up(c, digits)

    first = bins.agg(
        rnd(F.try_divide(F.sum(F.col("score") * F.col("frequency")),
                         F.sum("frequency").cast("double"))).alias("mean"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("n"))
    mean = first.select("mean").scalar()
    spread = bins.agg(
        rnd(F.try_divide(F.sum(F.pow(F.col("score") - mean, 2) * F.col("frequency")),
                         F.sum("frequency").cast("double"))).alias("variance"))
    variance = spread.select("variance").scalar()
    return first.select(
        F.col("mean"),
        variance.alias("variance"),
        F.sqrt(variance).alias("stddev"),
        F.col("n"))


def _expected(bins: DataFrame, moments: DataFrame, size: Column, width: float) -> DataFrame:
    mean = moments.select("mean").scalar()
    s = moments.select("stddev").scalar()
    usable = s > F.lit(0.0)
    t = F.when(usable, (F.col("score") - mean) / s)
    return bins.select(
        F.col("score"),
        F.col("frequency").alias("observed"),
        t.alias("t"),
        F.when(usable, size.cast("double") * F.lit(width) / s * normal_density(t)).alias("expected"))


def normal_expected(df: DataFrame, col: str = "score", lo: float = 1.0, hi: float = 10.0,
                    width: float = 0.1, digits: int | None = 2) -> DataFrame:
    """(score, observed, t, expected) per bin under the normal law fitted to the bins.

    ``expected`` is not rescaled; ``t`` and ``expected`` are null when the
    deviation is 0 or there are no bins.
    """
    counts = checkpointed_value_counts(df, col)
    bins = bins_in_range(counts, lo, hi)
    size = counts.agg(F.sum("frequency")).scalar()
    return _expected(bins, weighted_moments(bins, digits), size, width)


def chi_square_statistic(observed: Column, expected: Column) -> Column:
    """Per-bin Pearson term (o - e)^2 / e; a zero expectation with o > 0 gives infinity."""
    return F.when(expected == F.lit(0.0),
                  F.when(observed > F.lit(0), F.lit(float("inf"))))\
        .otherwise(F.pow(observed - expected, 2) / expected)


def chi_square_gof(table: DataFrame, observed: str = "observed", expected: str = "expected",
                   ddof: int = 0) -> DataFrame:
    """One row: statistic, degrees_of_freedom (bins - 1 - ddof), p_value and bins.

    The expected column is used as given.  The statistic and p-value are null
    when there are no bins or the degrees of freedom are below 1.
    """
    agg = table.agg(
        F.sum(chi_square_statistic(F.col(observed).cast("double"),
                                   F.col(expected).cast("double"))).alias("statistic"),
        F.count(F.lit(1)).cast("int").alias("bins"))
    dof = (F.col("bins") - F.lit(1 + ddof)).cast("int")
    ok = dof >= F.lit(1)
    return agg.select(
        F.when(ok, F.col("statistic")).alias("statistic"),
        dof.alias("degrees_of_freedom"),
        F.when(ok, chi_square_upper_tail(F.col("statistic"), dof)).alias("p_value"),
        F.col("bins"))


def normality_test(df: DataFrame, col: str = "score", lo: float = 1.0, hi: float = 10.0,
                   width: float = 0.1, digits: int | None = 2, ddof: int = 0) -> DataFrame:
    """Chi-square test of ``col`` against the normal law fitted by its own moments.

    One row: statistic, degrees_of_freedom, p_value, bins, mean, variance, size.
    The statistic and p-value are null with no bins, a zero deviation, or
    (when ``ddof > 0``) fewer than one degree of freedom.
    """
    counts = checkpointed_value_counts(df, col)
    bins = bins_in_range(counts, lo, hi)
    size = counts.agg(F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint")).scalar()
    moments = weighted_moments(bins, digits)
    expected = _expected(bins, moments, size, width)
    total_expected = expected.agg(F.sum("expected")).scalar()
    total_observed = expected.agg(F.sum("observed").cast("double")).scalar()
    rescaled = expected.select(
        "observed",
        (F.col("expected") * total_observed / total_expected).alias("expected"))
    agg = rescaled.agg(
        F.sum(chi_square_statistic(F.col("observed").cast("double"), F.col("expected")))
        .alias("statistic"),
        F.count(F.lit(1)).cast("int").alias("bins"))
    dof = (F.col("bins") - F.lit(1 + ddof)).cast("int")
    s = moments.select("stddev").scalar()
    ok = (F.col("bins") > F.lit(0)) & (s > F.lit(0.0))
    if ddof > 0:
        ok = ok & (dof >= F.lit(1))
    statistic = F.when(ok, F.col("statistic"))
    return agg.select(
        statistic.alias("statistic"),
        dof.alias("degrees_of_freedom"),
        F.when(ok, chi_square_upper_tail(F.col("statistic"), dof)).alias("p_value"),
        F.col("bins"),
        moments.select("mean").scalar().alias("mean"),
        moments.select("variance").scalar().alias("variance"),
        size.alias("size"))


def uniformity_chi_square(df: DataFrame, col: str) -> DataFrame:
    """Chi-square test of the counts per distinct non-null ``col`` value against equal shares.

    One row: statistic, degrees_of_freedom (bins - 1), p_value, bins; the
    statistic and p-value are null with fewer than two bins.
    """
    counts = materialize(df.where(F.col(col).isNotNull()).groupBy(col)
                         .agg(F.count(F.lit(1)).alias("observed")))
    totals = counts.agg(F.sum("observed").cast("double").alias("total"),
                        F.count(F.lit(1)).alias("bins"))
    expected = F.try_divide(totals.select("total").scalar(),
                            totals.select("bins").scalar().cast("double"))
    table = counts.select("observed", expected.alias("expected"))
    return chi_square_gof(table)


def match_rate(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: matches (rows where the predicate is true), total rows and their ratio.

    A null predicate does not match; the rate is null for an empty table.
    """
    return df.agg(F.count_if(predicate.eqNullSafe(F.lit(True))).cast("bigint").alias("matches"),
                  F.count(F.lit(1)).cast("bigint").alias("total")) \
        .select("matches", "total",
                F.try_divide(F.col("matches").cast("double"), F.col("total").cast("double"))
                .alias("rate"))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """(probability, value) rows from Spark's Greenwald-Khanna percentile sketch.

    Each returned value is an input value whose rank error is at most
    ``n / accuracy``; nulls are ignored.  Per-task sketches are merged after
    one small shuffle, so the pass is bounded in memory whatever ``n`` is.
    """
    probs = [float(p) for p in probabilities]
    values = df.agg(F.percentile_approx(F.col(col).cast("double"),
                                        F.array(*[F.lit(p) for p in probs]),
                                        accuracy).alias("values"))
    return values.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("probability"),
        F.col("value").alias(col))


def same_distribution_test(df: DataFrame, group: str, value: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test for every two groups: (a, b, rows_a, rows_b, distance, p_value), a < b.

    ``distance`` is the greatest difference between the two groups' shares of values up to any point; values are not binned.
    Rows with a null group or value must have been left out.  The table is read once: one row per group and distinct value
    is written, and a pair of groups sorts only those rows.
    """
    counts = materialize(df.groupBy(F.col(group).alias("group"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    totals = counts.groupBy("group").agg(F.sum("rows").alias("total"))
    pairs = (totals.select(F.col("group").alias("a"), F.col("total").alias("rows_a"))
             .join(totals.select(F.col("group").alias("b"), F.col("total").alias("rows_b")), F.col("a") < F.col("b")))
    # Each pair adds up +1/rows_a for a value of one group and -1/rows_b for one of the other.
    sides = pairs.select("*", F.explode(F.array(F.struct(F.col("a").alias("group"), F.lit(True).alias("is_a")),
                                                F.struct(F.col("b").alias("group"), F.lit(False).alias("is_a")))).alias("side"))
    steps = (sides.select("a", "b", "rows_a", "rows_b", "side.*").join(counts, "group")
             .groupBy("a", "b", "rows_a", "rows_b", "value").agg(
                 F.sum(F.when(F.col("is_a"), F.col("rows")).otherwise(0)).alias("in_a"),
                 F.sum(F.when(F.col("is_a"), 0).otherwise(F.col("rows"))).alias("in_b")))
    upto = Window.partitionBy("a", "b").orderBy("value")
    gap = F.abs(F.sum("in_a").over(upto) / F.col("rows_a") - F.sum("in_b").over(upto) / F.col("rows_b"))
    found = steps.withColumn("gap", gap).groupBy("a", "b", "rows_a", "rows_b").agg(F.max("gap").alias("distance"))
    scaled = F.col("distance") * F.sqrt(F.col("rows_a").cast("double") * F.col("rows_b") / (F.col("rows_a") + F.col("rows_b")))
    return found.withColumn("p_value", kolmogorov_upper_tail(scaled))
