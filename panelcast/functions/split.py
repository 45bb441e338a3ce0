"""Deterministic train/test split of observations.

A row's side depends only on the seed, its series key and its time value,
never on partitioning or row order, so retries, repartitioning and
republished copies all land on the same side.  The text
``seed|key1|key2|...|time`` (NULL keys as empty text, numbers in decimal)
is hashed with MD5; its first eight hex digits, read as an unsigned number
and divided by 2**32, give a fraction in [0, 1).  The row trains when that
fraction is below the train fraction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def split_text(keys: Sequence[str], time_col: str, seed: int = 42) -> Column:
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return F.concat_ws("|", F.lit(str(seed)), *parts, F.col(time_col).cast("string"))


def train_bucket(keys: Sequence[str], time_col: str, seed: int = 42) -> Column:
    """Fraction in [0, 1) from the MD5 of the row's split text."""
    digest = F.md5(split_text(keys, time_col, seed))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def hex_threshold(train_fraction: float) -> str:
    """Eight hex digits of the largest prefix value that still trains.

    ``prefix / 2**32 < fraction`` holds exactly when ``prefix`` is below
    ``fraction * 2**32`` (both exact in binary floating point), that is
    when ``prefix <= ceil(fraction * 2**32) - 1``.
    """
    limit = math.ceil(float(train_fraction) * TWO_POW_32) - 1
    return format(max(limit, 0), "08x")


def train_flag(
    keys: Sequence[str], time_col: str, seed: int = 42, train_fraction: float = 0.8
) -> Column:
    """True when the row belongs to the training side.

    MD5 hex digits are fixed-width lowercase, so comparing the first eight
    as text with a precomputed threshold equals comparing their values,
    without converting every digest to a number.
    """
    if train_fraction >= 1.0:
        return F.lit(True)
    if train_fraction <= 0.0:
        return F.lit(False)
    prefix = F.substring(F.md5(split_text(keys, time_col, seed)), 1, 8)
    return prefix <= F.lit(hex_threshold(train_fraction))
