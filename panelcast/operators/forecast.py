"""Per-series linear trend forecasting as grouped aggregations.

Every series (a value of the key columns) gets one least-squares line of
the measure on the time column, fitted over its training rows, and is
extrapolated to target times.  All series are fitted at once by a single
``groupBy(keys).agg(...)``: Spark computes partial aggregates on the map
side, so a series holding a large share of the rows costs no more shuffle
than any other, and the whole fit is one exchange on the key.

Rules, with their defaults:

* Gate: a series needs at least ``min_rows`` (2) rows, counting every row,
  including repeats and rows whose time or measure is NULL.
* Labelled rows have a non-NULL time and measure.  A labelled row trains
  when :func:`panelcast.functions.train_flag` says so
  (``train_fraction`` 0.8, ``seed`` 42); 1.0 trains on every labelled row.
* Fit: ``mean_x``, ``mean_y`` and the slope ``cov(x, y) / var(x)`` over
  the training rows; slope 0 when all training times are equal.  A series
  with no training row gets no model.
* Forecast: ``max(0, mean_y + slope * (target - mean_x))``.

Listing the held-out rows with their predictions joins them to the models;
scores alone come from yearly summaries (:mod:`panelcast.operators.yearly`).
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cleaning import clamp_non_negative
from panelcast.functions.split import train_flag
from panelcast.operators.keys import join_on_keys
from panelcast.operators.rows import keep_where

STATUS_TOO_FEW = "too_few_rows"
STATUS_EMPTY_TRAIN = "empty_train"
STATUS_OK = "ok"


@dataclass(frozen=True)
class TrendSpec:
    """Which columns form a panel and how its series are fitted."""

    keys: tuple[str, ...] = ("entity", "code")
    time: str = "year"
    measure: str = "cases"
    min_rows: int = 2
    train_fraction: float = 0.8
    seed: int = 42
    # Key columns that must not be NULL for a series to count.  Such groups
    # are dropped after the aggregation by a count of the key's values; a
    # filter on the key itself would be pushed below the aggregate and make
    # Spark evaluate the key's (possibly costly) expression twice.
    required: tuple[str, ...] = ()

    def with_fraction(self, train_fraction: float) -> "TrendSpec":
        return dataclasses.replace(self, train_fraction=train_fraction)


def _named(k: str) -> str:
    return f"__named_{k}"


def key_presence(spec: TrendSpec) -> list[Column]:
    """Per-group counts of non-NULL values of the required keys."""
    return [F.count(F.col(k)).alias(_named(k)) for k in spec.required]


def drop_incomplete_keys(grouped: DataFrame, spec: TrendSpec) -> DataFrame:
    """Remove the groups whose required key columns are NULL."""
    for k in spec.required:
        grouped = grouped.where(F.col(_named(k)) > 0).drop(_named(k))
    return grouped


def _labelled(time: Column, measure: Column) -> Column:
    # a NaN measure is missing, like NULL
    return time.isNotNull() & measure.isNotNull() & ~F.isnan(measure.cast("double"))


def labelled(spec: TrendSpec) -> Column:
    """True for rows with a time and a measure (not NULL, not NaN)."""
    return _labelled(F.col(spec.time), F.col(spec.measure))


def is_train(spec: TrendSpec) -> Column:
    """True for labelled rows on the training side of the split."""
    return labelled(spec) & train_flag(spec.keys, spec.time, spec.seed, spec.train_fraction)


def assign_split(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    """Labelled rows with an ``is_train`` column; no shuffle."""
    flagged = observations.withColumn("is_train", is_train(spec))
    return keep_where(flagged, lambda r: _labelled(r[spec.time], r[spec.measure]))


def stats_aggregates(spec: TrendSpec) -> list[Column]:
    """The per-series aggregates of the fit; mergeable, so usable in streams."""
    train = is_train(spec)
    x = F.when(train, F.col(spec.time).cast("double"))
    y = F.when(train, F.col(spec.measure).cast("double"))
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(labelled(spec)).alias("n_labelled"),
        F.count_if(train).alias("n_train"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.var_pop(x).alias("var_x"),
        F.covar_pop(x, y).alias("cov_xy"),
        *key_presence(spec),
    ]


def finish_stats(agg: DataFrame, spec: TrendSpec) -> DataFrame:
    """Status, slope and intercept from :func:`stats_aggregates` columns."""
    status = (
        F.when(F.col("n_rows") < spec.min_rows, F.lit(STATUS_TOO_FEW))
        .when(F.col("n_train") == 0, F.lit(STATUS_EMPTY_TRAIN))
        .otherwise(F.lit(STATUS_OK))
    )
    ok = F.col("status") == STATUS_OK
    # merged partial variances of equal times can leave a rounding residue, so
    # the extremes decide whether there is a slope at all
    slope = F.when(F.col("min_x") < F.col("max_x"), F.col("cov_xy") / F.col("var_x")).otherwise(F.lit(0.0))
    return (
        agg.withColumn("status", status)
        .withColumns(
            {
                "mean_x": F.when(ok, F.col("mean_x")),
                "mean_y": F.when(ok, F.col("mean_y")),
                "slope": F.when(ok, slope),
            }
        )
        .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
        .drop("min_x", "max_x", "var_x", "cov_xy")
    )


def series_stats(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    """One row per series with counts, status and fitted trend.

    Columns: keys, ``n_rows, n_labelled, n_train, status, mean_x, mean_y,
    slope, intercept``.  Fit columns are NULL unless ``status`` is ``ok``.
    """
    agg = observations.groupBy(*spec.keys).agg(*stats_aggregates(spec))
    return finish_stats(drop_incomplete_keys(agg, spec), spec)


def series_audit(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    """Row counts and skip reason of every series."""
    stats = series_stats(observations, spec)
    return stats.select(*spec.keys, "n_rows", "n_labelled", "n_train", "status")


def models_of(stats: DataFrame, spec: TrendSpec) -> DataFrame:
    """Fitted series only: keys, ``n_train, slope, intercept, mean_x, mean_y``."""
    return stats.where(F.col("status") == STATUS_OK).select(
        *spec.keys, "n_train", "slope", "intercept", "mean_x", "mean_y"
    )


def fit_trends(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    return models_of(series_stats(observations, spec), spec)


def trend_value(target: Column) -> Column:
    """The fitted line at ``target``, in centred form for accuracy."""
    return F.col("mean_y") + F.col("slope") * (target - F.col("mean_x"))


def extrapolate(
    models: DataFrame,
    spec: TrendSpec,
    targets: Iterable[int] = (2026,),
    target_name: str | None = None,
    value_name: str = "predicted_cases",
    clamp: bool = True,
) -> DataFrame:
    """Forecast every model at each distinct target time, without refitting.

    The target list is a handful of literals exploded per model row, so it
    adds no join and no shuffle.
    """
    times = sorted(set(int(t) for t in targets))
    name = target_name or spec.time
    grid = models.withColumn(name, F.explode(F.array(*[F.lit(t) for t in times])))
    value = trend_value(F.col(name).cast("double"))
    if clamp:
        value = clamp_non_negative(value)
    return grid.select(*spec.keys, F.col(name).cast("int").alias(name), value.alias(value_name))


def forecast(
    observations: DataFrame,
    spec: TrendSpec,
    targets: Iterable[int] = (2026,),
    target_name: str | None = None,
    value_name: str = "predicted_cases",
) -> DataFrame:
    """Non-negative forecasts of every eligible series at the target times."""
    return extrapolate(fit_trends(observations, spec), spec, targets, target_name, value_name)


def holdout_predictions(observations: DataFrame, models: DataFrame, spec: TrendSpec) -> DataFrame:
    """Test rows of fitted series with the unclamped trend ``prediction``."""
    flagged = observations.withColumn("is_train", is_train(spec))
    test = keep_where(flagged, lambda r: _labelled(r[spec.time], r[spec.measure]) & ~r["is_train"])
    test = test.drop("is_train")
    # models never have NULL required keys, so such rows find no partner
    lines = models.select(*spec.keys, "slope", "mean_x", "mean_y")
    scored = join_on_keys(test, lines, spec.keys, "inner")
    return scored.withColumn(
        "prediction", trend_value(F.col(spec.time).cast("double"))
    ).drop("slope", "mean_x", "mean_y")


def keys_of(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    """Distinct series keys (NULL is one value, unless the key is required)."""
    grouped = observations.groupBy(*spec.keys).agg(*key_presence(spec)) if spec.required else (
        observations.select(*spec.keys).distinct()
    )
    return drop_incomplete_keys(grouped, spec)
