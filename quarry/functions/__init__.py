"""Column expressions shared by the operators."""

from quarry.functions.rounding import round_half_up
from quarry.functions.text import WHITESPACE
from quarry.functions.sketches import approx_distinct_count
from quarry.functions.stats import chi_square_upper_tail, normal_density

__all__ = ["round_half_up", "WHITESPACE", "approx_distinct_count",
           "chi_square_upper_tail", "normal_density"]
