"""Statistical column helpers.

Spark SQL has no incomplete gamma function, so the chi-square tail probability
calls the regularised upper incomplete gamma function of Apache Commons Math,
which ships with Spark, through Spark's ``reflect`` function.  It runs in the
JVM and is only ever applied to one-row test results, never to a table's rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Static Java method computing Q(a, x), the regularised upper incomplete gamma function.
GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"
GAMMA_Q_METHOD = "regularizedGammaQ"


def normal_density(t: Column) -> Column:
    """Standard normal density phi(t) = exp(-t^2 / 2) / sqrt(2 pi)."""
    return F.exp(-F.pow(t, 2) / F.lit(2.0)) / F.sqrt(F.lit(2.0) * F.pi())


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """Column of P(X >= statistic) for a chi-square law with ``dof`` degrees of freedom.

    That is Q(dof / 2, statistic / 2).  Null for a null or NaN statistic or
    ``dof < 1``; 1 for a statistic of 0 or less; 0 for an infinite statistic.
    """
    x = statistic.cast("double")
    k = dof.cast("int")
    q = F.reflect(F.lit(GAMMA_CLASS), F.lit(GAMMA_Q_METHOD),
                  k.cast("double") / F.lit(2.0), x / F.lit(2.0)).cast("double")
    return (F.when(x.isNull() | F.isnan(x) | k.isNull() | (k < F.lit(1)), F.lit(None).cast("double"))
            .when(x <= F.lit(0.0), F.lit(1.0))
            .when(x == F.lit(float("inf")), F.lit(0.0))
            .otherwise(q))


def kolmogorov_upper_tail(x: Column) -> Column:
    """P(K > x) of the Kolmogorov distribution: 2 * sum over k of (-1)^(k-1) exp(-2 k^2 x^2); 1 for x of 0 or less.

    That series converges slowly for a small x, where an equal one of exp(-(2k-1)^2 pi^2 / (8 x^2)) needs few terms.
    Five terms of the right one are exact in double precision.
    """
    far = sum(((-1) ** (k - 1) * 2.0 * F.exp(-2.0 * k * k * x * x) for k in range(1, 6)), F.lit(0.0))
    near = sum((F.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / 8 / (x * x)) for k in range(1, 6)), F.lit(0.0))
    return F.when(x <= 0, F.lit(1.0)).when(x < 1, 1.0 - math.sqrt(2 * math.pi) / x * near).otherwise(far)
