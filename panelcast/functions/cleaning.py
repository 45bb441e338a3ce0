"""Cleaning rules for area codes, names and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code texts that mean "no code" once double quotes are deleted.
MISSING_CODE_TEXTS = ("NaN", "nan", "")

# Entity names matching this pattern (any case) are aggregate areas.
AGGREGATE_PATTERN = "Region|WB"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub_code(code: Column | str) -> Column:
    """Delete every double quote, then map exactly NaN, nan or empty to NULL.

    Case-sensitive and without trimming: ``NAN`` and ``' xab '`` stay.
    """
    stripped = F.regexp_replace(_col(code), '"', "")
    return F.when(~stripped.isin(*MISSING_CODE_TEXTS), stripped)


def scrub_number(text: Column | str) -> Column:
    """Read free-text counts: keep only ASCII digits and dots.

    ``1,234`` gives 1234, ``<100`` 100, ``-12`` 12; an empty result (also
    from NULL) gives 0; text that is still not a number, like ``1.2.3``,
    gives NULL for that row only.
    """
    kept = F.regexp_replace(F.coalesce(_col(text), F.lit("")), "[^0-9.]", "")
    return F.when(kept == "", F.lit(0.0)).otherwise(kept.try_cast("double"))


def scrub_measure(value: Column | str, data_type: T.DataType) -> Column:
    """Clean a measure column by its type.

    Text goes through :func:`scrub_number`.  Numbers are never printed and
    re-parsed (that would turn 1.2345678E7 into 1.23456787); only NULL and
    NaN become 0.
    """
    c = _col(value)
    if isinstance(data_type, T.StringType):
        return scrub_number(c)
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)


def exclude_aggregates(entity: Column | str, pattern: str = AGGREGATE_PATTERN) -> Column:
    """True for rows to keep: entity does not contain the pattern, any case.

    NULL entities pass here; drop them separately.
    """
    hit = _col(entity).rlike(f"(?i)(?:{pattern})")
    return ~F.coalesce(hit, F.lit(False))


def normalize_code(code: Column | str) -> Column:
    """Upper-case and strip leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(F.upper(_col(code)), r"(?U)^\s+|\s+$", "")


def is_iso3(code: Column | str) -> Column:
    """True when the code is exactly three capitals A-Z; NULL gives False."""
    return F.coalesce(_col(code).rlike("^[A-Z]{3}$"), F.lit(False))


def clamp_non_negative(value: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL."""
    c = _col(value)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def pct_change(new: Column | str, base: Column | str) -> Column:
    """(new - base) / base * 100; 0 when base is 0; NULL when base is NULL."""
    n, b = _col(new), _col(base)
    return F.when(b == 0, F.lit(0.0)).otherwise((n - b) / b * F.lit(100.0))


def pair_max(a: Column | str, b: Column | str) -> Column:
    """The larger of two values, ignoring a NULL one."""
    return F.greatest(_col(a), _col(b))
