"""Joins on series keys where NULL equals NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_FILTERING = ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti")
_RIGHT_ROWS_KEPT = ("full", "outer", "full_outer", "fullouter", "right", "right_outer", "rightouter")


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` with NULL-safe equality, keeping one copy of each key.

    Spark plans ``<=>`` on key columns as ordinary hash or sort-merge join
    keys, so this shuffles like a plain equi-join (or broadcasts when
    adaptive execution finds a side small).
    """
    l, r = left.alias("__l"), right.alias("__r")
    cond = [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in keys]
    joined = l.join(r, cond, how)
    if how in _FILTERING:
        return joined
    # a row missing on the left (right or full joins) takes its key from the right
    take_right = how in _RIGHT_ROWS_KEPT
    key_cols = [
        (F.coalesce(F.col(f"__l.{k}"), F.col(f"__r.{k}")) if take_right else F.col(f"__l.{k}")).alias(k)
        for k in keys
    ]
    rest_l = [F.col(f"__l.`{c}`") for c in left.columns if c not in keys]
    rest_r = [F.col(f"__r.`{c}`") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)
