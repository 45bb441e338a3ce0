"""Groups of series whose curves have the same shape, whatever their size.

A series' shape is the share of each period in the sum of its periods' means.
Shapes are grouped by k-means: every step is one aggregation over all shapes
that returns a row per group, so only the centres ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.forecast import TrendSpec, drop_incomplete_keys, key_presence
from panelcast.session import settled

PERIODS = ((2006, 2008), (2009, 2011), (2012, 2014), (2015, 2017), (2018, 2020))
SLACK, LEAST_SLACK = 1.01, 1e-6  # how much farther a shape may lie from its own centre than from another

ROUNDING = 1e-12  # the mean of equal shapes may differ from them by less


def period_shares(observations: DataFrame, spec: TrendSpec, periods: Sequence[tuple[int, int]] = PERIODS) -> DataFrame:
    """``share_1, share_2, ...`` of every series that has a mean in each period and a positive sum of them."""
    means = [
        F.avg(F.when(F.col(spec.time).between(start, end), F.col(spec.measure))).alias(f"mean_{i}")
        for i, (start, end) in enumerate(periods, 1)
    ]
    grouped = drop_incomplete_keys(observations.groupBy(*spec.keys).agg(*means, *key_presence(spec)), spec)
    # NULL if any period is missing
    total = reduce(Column.__add__, [F.col(f"mean_{i}") for i in range(1, len(periods) + 1)])
    shares = [(F.col(f"mean_{i}") / F.col("total")).alias(f"share_{i}") for i in range(1, len(periods) + 1)]
    return grouped.withColumn("total", total).where("total > 0").select(*spec.keys, *shares)


Centres = list[list[float] | None]  # None for a group without members


def nearest(columns: Sequence[str], centres: str, k: int) -> Column:
    """``gap, group`` of the nearest of ``k`` centres in a column, the first of equally near ones."""

    def gap(i: int) -> Column:
        squares = [F.pow(F.col(c) - F.col(centres)[i][j], 2) for j, c in enumerate(columns)]
        return F.coalesce(F.sqrt(reduce(Column.__add__, squares)), F.lit(float("inf")))

    return F.array_min(F.array(*[F.struct(gap(i).alias("gap"), F.lit(i + 1).alias("group")) for i in range(k)]))


def placed(points: DataFrame, columns: Sequence[str], before: Centres, now: Centres) -> DataFrame:
    """Every point with its nearest centre ``before`` and ``now``.

    Centres come as columns, so that all steps run the same compiled code.
    """
    row = points.sparkSession.createDataFrame([(before, now)], "centres_before array<array<double>>, now array<array<double>>")
    beside = points.crossJoin(F.broadcast(row))
    return beside.withColumns({"before": nearest(columns, "centres_before", len(now)), "closest": nearest(columns, "now", len(now))})


def group_means(points: DataFrame, columns: Sequence[str], k: int, group: Column, strays: Column) -> tuple[Centres, bool]:
    """The mean shape of every group, and whether any shape ``strays``."""
    means = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in columns]
    rows = points.groupBy(group.alias("group")).agg(F.max(strays).alias("strays"), *means).collect()
    found = {row["group"]: [row[c] for c in columns] for row in rows}
    return [found.get(i) for i in range(1, k + 1)], any(row["strays"] for row in rows)


def fill_groups(points: DataFrame, columns: Sequence[str], centres: Centres) -> tuple[Centres, bool]:
    """Start groups without members at the shapes farthest from all centres; tells whether there were any."""
    missing = centres.count(None)
    if not missing:
        return centres, False
    far = placed(points, columns, centres, centres).select("closest.gap", *columns).where(F.col("gap") > ROUNDING)
    lonely = [[row[c] for c in columns] for row in far.orderBy(F.desc("gap"), *columns).limit(missing).collect()]
    found = iter(lonely)
    return [centre or next(found, None) for centre in centres], bool(lonely)


def group_shapes(shapes: DataFrame, columns: Sequence[str], k: int, name: str = "pattern") -> DataFrame:
    """``shapes`` with the number of their group, 1 to ``k``.

    Steps repeat until no shape lies more than ``SLACK`` times farther from
    the mean of its own group than from any other.  Groups only stay empty if
    there are fewer distinct shapes.  Equal shapes share a group.
    """
    points = settled(shapes.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")), "shapes")
    # start from k equal parts along the general direction, from early to late
    slant = reduce(Column.__add__, [i * F.col(c) for i, c in enumerate(columns)])
    cuts = points.agg(F.percentile_approx(slant, [i / k for i in range(1, k + 1)], 1000)).first()[0]
    if cuts is None:
        return shapes.withColumn(name, F.lit(None).cast("int"))
    part = reduce(Column.__add__, [(slant > F.lit(cut)).cast("int") for cut in cuts[:-1]], F.lit(1))
    before, _ = fill_groups(points, columns, group_means(points, columns, k, part, F.lit(False))[0])
    own = F.col("now")[F.col("before.group") - 1]
    own_gap = F.sqrt(reduce(Column.__add__, [F.pow(F.col(c) - own[j], 2) for j, c in enumerate(columns)]))
    strays = own_gap > SLACK * F.col("closest.gap") + LEAST_SLACK
    now, _ = group_means(placed(points, columns, before, before), columns, k, F.col("closest.group"), F.lit(False))
    while True:
        now, refilled = fill_groups(points, columns, now)
        step = placed(points, columns, before, now)
        following, moving = group_means(step, columns, k, F.col("closest.group"), strays)
        if not refilled and not moving:
            return placed(shapes, columns, before, before).select(*shapes.columns, F.col("closest.group").alias(name))
        before, now = now, following


def spread_patterns(observations: DataFrame, spec: TrendSpec, k: int = 5, periods: Sequence[tuple[int, int]] = PERIODS) -> DataFrame:
    """Keys, ``pattern`` and shares of every series that has a shape."""
    columns = [f"share_{i}" for i in range(1, len(periods) + 1)]
    shapes = settled(period_shares(observations, spec, periods), "shares")
    return group_shapes(shapes, columns, k).select(*spec.keys, "pattern", *columns)
