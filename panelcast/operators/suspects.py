"""Counts that stray far from the neighbouring years of their own series.

Medians are taken over distinct values with their numbers of records, so a
count that was published a thousand times is one row.  Both medians of a
neighbourhood share one shuffle, and Spark spills the windows of an area that
holds much of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.forecast import TrendSpec
from panelcast.operators.keys import join_on_keys


def with_median(rows: DataFrame, value: Column, group: tuple[str, ...], name: str) -> DataFrame:
    """Add the median of ``value`` within each group, every row counting ``n`` times.

    Of an even number of values it is the mean of the middle two.
    """
    whole = Window.partitionBy(*group)
    upto = F.sum("n").over(whole.orderBy("__value").rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("__value", value).withColumns({"__upto": upto, "__total": F.sum("n").over(whole)})

    def value_at(place: str) -> Column:
        found = F.expr(f"{place} > __upto - n AND {place} <= __upto")
        return F.max(F.when(found, F.col("__value"))).over(whole)

    middle = (value_at("(__total + 1) div 2") + value_at("__total div 2 + 1")) / 2
    return placed.withColumn(name, middle).drop("__value", "__upto", "__total")


def suspect_counts(
    records: DataFrame, spec: TrendSpec, reach: int = 3, gaps: float = 10.0, share: float = 0.5, least: float = 10.0
) -> DataFrame:
    """The ``records`` whose value strays from that of the years around it.

    The neighbours of a record are all records of its series up to ``reach``
    years away, itself included.  ``expected_cases`` is their median and
    ``typical_gap`` the median distance from it.  A record is suspect if its
    own distance is more than ``gaps`` times the typical one, more than
    ``share`` of the expected value, and more than ``least``.  Copies are
    listed each.  Records without a series, time or value must be left out.
    """
    time, value = F.col(spec.time), F.col(spec.measure)
    distinct = records.groupBy(*spec.keys, spec.time, spec.measure).agg(F.count(F.lit(1)).alias("n"))
    years = F.sequence(time.cast("long") - reach, time.cast("long") + reach)
    near = distinct.withColumn("centre", F.explode(years))
    group = (*spec.keys, "centre")
    expected = with_median(near, value, group, "expected_cases")
    gap = F.abs(value - F.col("expected_cases"))
    judged = with_median(expected, gap, group, "typical_gap").where(
        (F.col("centre") == time)
        & (gap > gaps * F.col("typical_gap"))
        & (gap > share * F.abs("expected_cases"))
        & (gap > least)
    )
    key = (*spec.keys, spec.time, spec.measure)
    return join_on_keys(records, judged.select(*key, "expected_cases", "typical_gap"), key)
