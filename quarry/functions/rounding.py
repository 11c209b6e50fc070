"""Half-up rounding on doubles.

Spark's ``round`` rounds the decimal expansion of a double half away from zero,
so 0.575 gives 0.58 and -0.125 gives -0.13.  The jobs here round the scaled
double toward positive infinity at ties instead, ``floor(x * 10^d + 0.5) / 10^d``:
0.575 * 100 is 57.49999... in binary, so it gives 0.57, and -0.125 gives -0.12.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, digits: int) -> Column:
    """``floor(col * 10^digits + 0.5) / 10^digits`` as a double column (null stays null)."""
    scale = float(10 ** digits)
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c.cast("double") * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
