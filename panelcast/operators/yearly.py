"""Analyses of series that start from one summary row per series and year.

An area may publish the same year thousands of times, but it has few years.  So
the observations are first summed up per series and year, with partial sums on
the map side; fits, backtests and holdout scores then read only these rows, with
windows over each series.  A year's row holds the count and mean of its values
and their squared deviations from that mean, which is all that least squares
need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from panelcast.functions.cleaning import clamp_non_negative
from panelcast.functions.split import train_flag
from panelcast.operators.forecast import (
    STATUS_EMPTY_TRAIN,
    STATUS_OK,
    STATUS_TOO_FEW,
    TrendSpec,
    drop_incomplete_keys,
    key_presence,
    labelled,
)


def yearly_moments(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    """Per series and time: ``n_rows``, and of the labelled rows ``n, mean, scatter, low, high``.

    ``scatter`` is the sum of squared deviations from ``mean``.
    """
    value = F.when(labelled(spec), F.col(spec.measure).cast("double"))
    sums = observations.groupBy(*spec.keys, spec.time).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count(value)).alias("scatter"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        *key_presence(spec),
    )
    return drop_incomplete_keys(sums, spec)


def with_line(rows: DataFrame, time: str, window: WindowSpec, weight: Column, prefix: str) -> DataFrame:
    """Add the least-squares line of ``mean`` on time over each window, every row counting ``weight`` times.

    New columns: ``<prefix>_x, <prefix>_y`` (the means), ``<prefix>_slope`` (0
    when all times are equal) and ``<prefix>_gap``, the row's distance from
    the line.  Means come first and sums are taken around them, which keeps
    the digits of large, nearly equal values.
    """
    x, y, slope, gap = (f"{prefix}_{part}" for part in ("x", "y", "slope", "gap"))
    total = F.sum(weight).over(window)
    used = F.when(weight > 0, F.col(time))
    centred = rows.withColumns(
        {
            x: F.try_divide(F.sum(weight * F.col(time)).over(window), total),
            y: F.try_divide(F.sum(weight * F.col("mean")).over(window), total),
            f"{prefix}_varies": F.min(used).over(window) < F.max(used).over(window),
        }
    )
    dx, dy = F.col(time) - F.col(x), F.col("mean") - F.col(y)
    steepness = F.try_divide(F.sum(weight * dx * dy).over(window), F.sum(weight * dx * dx).over(window))
    lined = centred.withColumn(slope, F.when(F.col(f"{prefix}_varies"), steepness).otherwise(F.lit(0.0)))
    return lined.withColumn(gap, dy - F.col(slope) * dx).drop(f"{prefix}_varies")


def rolling_backtest(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    """Forecast every observed time of every series from the rows before it.

    One row per series and time with at least ``spec.min_rows`` earlier
    labelled rows, all of which train: keys, time, ``n_train``,
    ``predicted_cases`` (not negative) and ``actual_cases``, the mean of the
    time's own rows.  Later rows never change a forecast.
    """
    years = yearly_moments(observations, spec).where(F.col("n") > 0)
    ordered = Window.partitionBy(*spec.keys).orderBy(spec.time)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # measured from the first year's time and mean, sums keep their digits
    n, x = F.col("n"), (F.col(spec.time) - F.col("first_x")).cast("double")
    y = F.col("mean") - F.col("first_y")
    anchored = years.withColumns({"first_x": F.first(spec.time).over(ordered), "first_y": F.first("mean").over(ordered)})
    summed = anchored.withColumns(
        {
            "x": x,
            "n_times": F.count(F.lit(1)).over(before),
            "n_train": F.sum(n).over(before),
            "sx": F.sum(n * x).over(before),
            "sy": F.sum(n * y).over(before),
            "sxx": F.sum(n * x * x).over(before),
            "sxy": F.sum(n * x * y).over(before),
        }
    ).where(F.col("n_train") >= spec.min_rows)
    mean_x, mean_y = F.col("sx") / F.col("n_train"), F.col("sy") / F.col("n_train")
    slope = F.when(
        F.col("n_times") > 1, F.try_divide(F.col("sxy") - F.col("sx") * mean_y, F.col("sxx") - F.col("sx") * mean_x)
    ).otherwise(F.lit(0.0))
    value = F.col("first_y") + mean_y + slope * (F.col("x") - mean_x)
    return summed.select(
        *spec.keys,
        spec.time,
        "n_train",
        clamp_non_negative(value).alias("predicted_cases"),
        F.col("mean").alias("actual_cases"),
    )


MIN_SIDE = 3  # distinct times that each side of a break needs
TIE = 1e-9  # share of all variation by which two breaks must differ


def trend_breaks(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    """The time at which each series' trend turns.

    Every time with ``MIN_SIDE`` distinct times on either side splits its
    series in two, each with a line of its own.  The split with the least
    total squared error is the break; of nearly equal ones, the earliest.
    Returns keys, ``break_year``, the two slopes, and the root mean squared
    error of one line and of two.  Series too short to split and series whose
    values are all equal are absent.
    """
    years = yearly_moments(observations, spec).where(F.col("n") > 0)
    series = Window.partitionBy(*spec.keys)
    n = F.col("n")
    whole = with_line(years, spec.time, series, n, "one").withColumns(
        {"lowest": F.min("low").over(series), "highest": F.max("high").over(series)}
    ).where("lowest < highest")
    x, y = F.col(spec.time) - F.round("one_x"), F.col("mean") - F.col("one_y")
    terms = {
        "n": n, "x": n * x, "y": n * y, "xx": n * x * x, "xy": n * x * y, "yy": F.col("scatter") + n * y * y, "times": F.lit(1)
    }
    # running sums from both ends, so that neither side is a difference of large sums
    before = series.orderBy(spec.time).rowsBetween(Window.unboundedPreceding, -1)
    onward = series.orderBy(F.col(spec.time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = whole.withColumns(
        {
            **{f"before_{name}": F.sum(term).over(before) for name, term in terms.items()},
            **{f"onward_{name}": F.sum(term).over(onward) for name, term in terms.items()},
            "variation": F.sum(terms["yy"]).over(series),
        }
    )

    def error(side: str) -> Column:
        total, sx, sy, sxx, sxy, syy = (F.col(f"{side}_{name}") for name in ("n", "x", "y", "xx", "xy", "yy"))
        share = F.try_divide(sx, total)
        return syy - F.try_divide(sy * sy, total) - F.try_divide(F.pow(sxy - share * sy, 2), sxx - share * sx)

    splits = (F.col("before_times") >= MIN_SIDE) & (F.col("onward_times") >= MIN_SIDE)
    tried = summed.withColumn("error", F.when(splits, error("before") + error("onward")))
    limit = F.col("least") + TIE * F.col("variation")
    broken = (
        tried.withColumn("least", F.min("error").over(series))
        .withColumn("break_year", F.min(F.when(F.col("error") <= limit, F.col(spec.time))).over(series))
        .where("break_year IS NOT NULL")
        .withColumn("after", F.col(spec.time) >= F.col("break_year"))
    )
    sides = with_line(broken, spec.time, Window.partitionBy(*spec.keys, "after"), n, "two")
    rmse = {
        name: F.sqrt(F.sum(F.col("scatter") + n * F.pow(f"{name}_gap", 2)) / F.sum(n)).alias(f"rmse_{name}") for name in ("one", "two")
    }
    found = sides.groupBy(*spec.keys).agg(
        F.first("break_year").alias("break_year"),
        F.max(F.when(~F.col("after"), F.col("two_slope"))).alias("slope_before"),
        F.max(F.when(F.col("after"), F.col("two_slope"))).alias("slope_after"),
        *rmse.values(),
    )
    # two exact lines may round to an error above that of one
    return found.withColumn("rmse_two", F.least("rmse_one", "rmse_two"))


def scorecard(observations: DataFrame, spec: TrendSpec, target: int = 2026) -> DataFrame:
    """Status, trend, holdout scores and forecast of every series, side by side.

    The split puts all rows of a series and time on one side, so yearly
    summaries serve the fit and the scores alike.  ``n_test`` counts the held
    out rows; ``rmse`` is NULL without any; ``r2`` is ``1 - SSE/SST`` around
    their own mean, NULL if they are all equal, and may be negative.  Skipped
    series have NULL trend, scores and forecast.
    """
    years = yearly_moments(observations, spec)
    trains = train_flag(spec.keys, spec.time, spec.seed, spec.train_fraction)
    years = years.withColumn("train", F.when((F.col("n") > 0) & trains, F.col("n")).otherwise(F.lit(0)))
    series = Window.partitionBy(*spec.keys)
    fitted = with_line(years, spec.time, series, F.col("train"), "fit").withColumn("test", F.col("n") - F.col("train"))
    test = F.col("test")
    mean = F.try_divide(F.sum(test * F.col("mean")).over(series), F.sum(test).over(series))
    sums = fitted.withColumn("from_mean", F.col("mean") - mean).groupBy(*spec.keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n_labelled"),
        F.sum("train").alias("n_train"),
        *[F.first(f"fit_{part}").alias(f"fit_{part}") for part in ("x", "y", "slope")],
        F.sum(test).alias("n_test"),
        F.sum(F.when(test > 0, F.col("scatter") + test * F.pow("fit_gap", 2))).alias("sse"),
        F.sum(F.when(test > 0, F.col("scatter") + test * F.pow("from_mean", 2))).alias("sst"),
        (F.min(F.when(test > 0, F.col("low"))) < F.max(F.when(test > 0, F.col("high")))).alias("varies"),
    )
    status = (
        F.when(F.col("n_rows") < spec.min_rows, F.lit(STATUS_TOO_FEW))
        .when(F.col("n_train") == 0, F.lit(STATUS_EMPTY_TRAIN))
        .otherwise(F.lit(STATUS_OK))
    )
    ok = F.col("status") == STATUS_OK
    value = F.col("fit_y") + F.col("fit_slope") * (F.lit(float(target)) - F.col("fit_x"))
    return sums.withColumn("status", status).select(
        *spec.keys,
        "status",
        "n_rows",
        "n_train",
        F.when(ok, F.col("fit_slope")).alias("slope"),
        F.when(ok, F.col("fit_y") - F.col("fit_slope") * F.col("fit_x")).alias("intercept"),
        F.when(ok, F.col("n_test")).alias("n_test"),
        F.when(ok & (F.col("n_test") > 0), F.sqrt(F.try_divide("sse", "n_test"))).alias("rmse"),
        F.when(ok & F.col("varies"), 1 - F.try_divide("sse", "sst")).alias("r2"),
        F.when(ok, clamp_non_negative(value)).alias("predicted_cases"),
    )


def holdout_metrics(observations: DataFrame, spec: TrendSpec) -> DataFrame:
    """``n_test, rmse, r2`` of every fitted series on its held-out rows; see :func:`scorecard`."""
    return scorecard(observations, spec).where(F.col("status") == STATUS_OK).select(*spec.keys, "n_test", "rmse", "r2")


MIN_REPLAYED = 3  # earlier years that a replayed year needs
MODELS = ("last", "line", "growth")  # ties go to the first
MODEL_TIE = 1e-6  # share of the largest value by which two errors must differ


def best_model_forecast(observations: DataFrame, spec: TrendSpec, target: int = 2026) -> DataFrame:
    """Forecast each series with the model that would have predicted its past best.

    A series' value is its mean in a year, 0 if negative.  From all earlier
    years, ``last`` repeats the latest value, ``line`` extends the
    least-squares line, and ``growth`` the line of ``ln(value + 1)``.  Years
    with at least ``MIN_REPLAYED`` earlier ones are replayed; the model with
    the least mean absolute error makes the forecast.
    """
    years = yearly_moments(observations, spec).where((F.col("n") > 0) & (F.col(spec.time) < target))
    value = F.greatest(F.col("mean"), F.lit(0.0))
    point = F.struct(F.col(spec.time).alias("t"), value.alias("v"))
    # the target is a row of its own, predicted like all others but with nothing to compare
    goal = F.struct(F.lit(target).cast("int").alias("t"), F.lit(None).cast("double").alias("v"))
    latest = F.max(spec.time).over(Window.partitionBy(*spec.keys)) == F.col(spec.time)
    points = years.withColumn("points", F.when(latest, F.array(point, goal)).otherwise(F.array(point)))
    rows = points.select(*spec.keys, F.inline("points"))
    ordered = Window.partitionBy(*spec.keys).orderBy("t")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    x = (F.col("t") - F.first("t").over(ordered)).cast("double")
    largest = F.max("v").over(Window.partitionBy(*spec.keys))
    rows = rows.withColumns(
        {"x": x, "log": F.log1p("v"), "n": F.count(F.lit(1)).over(before), "last": F.last("v").over(before), "largest": largest}
    )
    sums = {"sx": F.col("x"), "sxx": F.col("x") * F.col("x")}
    sums |= {f"s{v}": F.col(v) for v in ("v", "log")} | {f"sx{v}": F.col("x") * F.col(v) for v in ("v", "log")}
    rows = rows.withColumns({name: F.sum(term).over(before) for name, term in sums.items()})

    def line(v: str) -> Column:
        n, sx = F.col("n"), F.col("sx")
        slope = F.try_divide(F.col(f"sx{v}") - sx * F.col(f"s{v}") / n, F.col("sxx") - sx * sx / n)
        return F.col(f"s{v}") / n + slope * (F.col("x") - sx / n)

    replayed = rows.where(F.col("n") >= MIN_REPLAYED).withColumns({"line": line("v"), "growth": F.expm1(line("log"))})
    at_target = F.col("v").isNull()
    found = replayed.groupBy(*spec.keys).agg(
        F.first("largest").alias("largest"),
        F.count("v").alias("n"),
        *[F.avg(F.abs(F.greatest(F.col(m), F.lit(0.0)) - F.col("v"))).alias(f"{m}_error") for m in MODELS],
        *[F.max(F.when(at_target, F.greatest(F.col(m), F.lit(0.0)))).alias(f"{m}_value") for m in MODELS],
    ).where(F.col("n") > 0)
    limit = F.least(*[F.col(f"{m}_error") for m in MODELS]) + MODEL_TIE * F.col("largest")
    choice = F.coalesce(
        *[
            F.when(
                F.col(f"{m}_error") <= limit,
                F.struct(F.lit(m).alias("model"), F.col(f"{m}_error").alias("mean_error"), F.col(f"{m}_value").alias("predicted_cases")),
            )
            for m in MODELS
        ]
    )
    return found.select(*spec.keys, choice.alias("best")).select(*spec.keys, "best.*")
