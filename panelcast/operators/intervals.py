"""Prediction intervals of trend forecasts."""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cleaning import clamp_non_negative
from panelcast.operators.forecast import (
    STATUS_OK,
    TrendSpec,
    drop_incomplete_keys,
    finish_stats,
    is_train,
    stats_aggregates,
    trend_value,
)

EXACT_UP_TO = 100  # degrees of freedom; beyond, a series in 1/df is exact to ten digits


def t_within(t: float, df: int) -> float:
    """Probability that a Student t variable with ``df`` degrees of freedom lies within -t and t."""
    angle = math.atan(t / math.sqrt(df))
    cosine = math.cos(angle)
    term, total = (cosine, 0.0) if df % 2 else (1.0, 0.0)
    for k in range(2 if df % 2 == 0 else 3, df + 1, 2):
        total += term
        term *= cosine * cosine * (k - 1) / k
    if df % 2:
        return 2 / math.pi * (angle + math.sin(angle) * total)
    return math.sin(angle) * total


@lru_cache
def small_quantiles(level: float) -> tuple[float, ...]:
    """For 1, 2, ... ``EXACT_UP_TO`` degrees of freedom, the bound that holds ``level`` of the distribution."""
    found = []
    for df in range(1, EXACT_UP_TO + 1):
        low, high = 0.0, 1.0
        while t_within(high, df) < level:
            high *= 2
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (middle, high) if t_within(middle, df) < level else (low, middle)
        found.append((low + high) / 2)
    return tuple(found)


def t_quantile(level: float, df: Column) -> Column:
    """The bound that holds ``level`` of a Student t distribution; NULL without degrees of freedom."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    terms = (  # the expansion of the t quantile around the normal one, by powers of 1/df
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    series = F.lit(0.0)
    for term in reversed(terms):
        series = series / df + term
    table = F.array(*[F.lit(q) for q in small_quantiles(level)])
    return F.when(df > EXACT_UP_TO, series).when(df > 0, F.get(table, (df - 1).cast("int")))


def forecast_intervals(observations: DataFrame, spec: TrendSpec, target: int = 2026, level: float = 0.95) -> DataFrame:
    """Forecast of every eligible series with the interval that holds its true value with probability ``level``.

    The scatter around the line comes from the same aggregation as the fit.
    Returns keys, the target time, ``n_train, predicted_cases, lower, upper``,
    none negative.  The bounds are NULL for fewer than three training rows
    and when all training times are equal.
    """
    trained = F.when(is_train(spec), F.col(spec.measure).cast("double"))
    sums = observations.groupBy(*spec.keys).agg(*stats_aggregates(spec), F.var_pop(trained).alias("var_y"))
    n = F.col("n_train")
    varies = F.col("min_x") < F.col("max_x")
    scatter = F.greatest(F.col("var_y") - F.pow("cov_xy", 2) / F.col("var_x"), F.lit(0.0)) * n
    width = F.sqrt(scatter / (n - 2) * (1 + 1 / n + F.pow(target - F.col("mean_x"), 2) / (F.col("var_x") * n)))
    measured = drop_incomplete_keys(sums, spec).withColumn("half", F.when((n > 2) & varies, t_quantile(level, n - 2) * width))
    fitted = finish_stats(measured, spec).where(F.col("status") == STATUS_OK)
    line = trend_value(F.lit(float(target)))
    return fitted.select(
        *spec.keys,
        F.lit(target).cast("int").alias(spec.time),
        "n_train",
        clamp_non_negative(line).alias("predicted_cases"),
        clamp_non_negative(line - F.col("half")).alias("lower"),
        clamp_non_negative(line + F.col("half")).alias("upper"),
    )
