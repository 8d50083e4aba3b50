"""Column expressions: parsers, the points scale, bin and grade lookups.

All are built from Spark built-in functions so they compile into whole-stage
generated code; none of them is a Python UDF.
"""

from scorecraft.functions.parsing import (
    all_digits,
    month_start,
    parse_percent,
    term_months,
    nan_to_null,
)
from scorecraft.functions.scale import pd_to_points, logistic, round_half_up
from scorecraft.functions.text import clean_text

__all__ = [
    "all_digits",
    "month_start",
    "parse_percent",
    "term_months",
    "nan_to_null",
    "pd_to_points",
    "logistic",
    "round_half_up",
    "clean_text",
]
