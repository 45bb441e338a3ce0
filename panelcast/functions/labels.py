"""Display strings for report figures.

Both formats round half to even on the exact binary value of the double,
as Python's format specifiers do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_label(value: Column | str) -> Column:
    """Whole number with thousands separators: 1234567.5 -> ``1,234,568``."""
    c = F.col(value) if isinstance(value, str) else value
    return F.format_number(c, 0)


def percent_label(value: Column | str) -> Column:
    """One decimal and a percent sign, no grouping: 0.25 -> ``0.2%``."""
    c = F.col(value) if isinstance(value, str) else value
    return F.concat(F.call_function("format_number", c, F.lit("0.0")), F.lit("%"))
