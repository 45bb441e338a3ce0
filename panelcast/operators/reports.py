"""Report tables over stored forecasts and history.

Each function returns a DataFrame with a fixed schema; empty input gives
an empty result with the same schema.  Rankings use
``TakeOrderedAndProject`` (each task keeps its top n, so only n rows per
task move), per-area lookups use partial aggregation instead of windows
(a hot area never lands whole in one task), and one-row figures are
broadcast to the rows that need them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.cleaning import (
    AGGREGATE_PATTERN,
    exclude_aggregates,
    is_iso3,
    normalize_code,
    pair_max,
    pct_change,
    scrub_code,
    scrub_measure,
)
from panelcast.functions.labels import count_label, percent_label
from panelcast.schemas import MEASURE


def scan_forecasts(stored: DataFrame, year: int = 2026) -> DataFrame:
    """Stored forecasts of one target year, values as stored."""
    return stored.where(F.col("year") == year).select("entity", "year", "code", "predicted_cases")


def clean_forecasts(scanned: DataFrame, exclude_pattern: str = AGGREGATE_PATTERN) -> DataFrame:
    """Forecasts ready for reporting.

    NULL and NaN forecasts become 0, codes lose double quotes and the
    missing-code texts, aggregate areas (entity matching the pattern in
    any case) and rows without an entity are dropped.
    """
    value_type = scanned.schema["predicted_cases"].dataType
    return scanned.where(
        exclude_aggregates("entity", exclude_pattern) & F.col("entity").isNotNull()
    ).select(
        "entity",
        scrub_code("code").alias("code"),
        F.col("year").cast("int").alias("year"),
        scrub_measure("predicted_cases", value_type).alias("predicted_cases"),
    )


# Column names of a history table loaded straight from a CSV drop's header,
# and the short names the reports read them under.
CSV_HISTORY_NAMES = {"Entity": "entity", "Code": "code", "Year": "year", MEASURE: "incidence_number"}


def scan_history(history: DataFrame) -> DataFrame:
    """History rows under the short names ``entity, code, year, incidence_number``.

    Accepts a table stored under the CSV header names as well.
    """
    present = {k: v for k, v in CSV_HISTORY_NAMES.items() if k in history.columns}
    return history.withColumnsRenamed(present).select("entity", "code", "year", "incidence_number")


def clean_history(history: DataFrame, measure: str = "incidence_number") -> DataFrame:
    """History under short names with its free-text counts read as numbers.

    Aggregate areas stay; rows without an entity are dropped.
    """
    if measure == "incidence_number":
        history = scan_history(history)
    value_type = history.schema[measure].dataType
    return history.where(F.col("entity").isNotNull()).select(
        "entity",
        scrub_code("code").alias("code"),
        F.col("year").cast("int").alias("year"),
        scrub_measure(measure, value_type).alias("cases"),
    )


def history_period(history: DataFrame, start: int = 2000, end: int = 2010) -> DataFrame:
    """Rows with start <= year <= end; NULL years are left out."""
    return history.where(F.col("year").between(start, end))


def _code_order() -> list[Column]:
    return [F.col("entity").asc_nulls_last(), F.col("code").asc_nulls_last()]


def top_forecasts(forecasts: DataFrame, n: int = 20) -> DataFrame:
    """The n largest forecasts, ranked 1..n by value, then entity, then code."""
    order = [F.col("predicted_cases").desc_nulls_last(), *_code_order()]
    top = forecasts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "entity",
        "code",
        "year",
        "predicted_cases",
    )


def kpi_summary(forecasts: DataFrame) -> DataFrame:
    """Count, total, mean and peak of the forecasts in one partial aggregation.

    The peak area breaks ties by smallest entity, then smallest code with
    NULL codes last.  No row when there are no forecasts.
    """
    value = F.col("predicted_cases")
    peak_key = F.struct(
        (-value).alias("neg"), F.col("entity"), F.col("code").isNull().alias("no_code"), F.col("code")
    )
    agg = forecasts.agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.sum(value).alias("total_cases"),
        F.min_by(F.col("entity"), peak_key).alias("peak_entity"),
        F.max(value).alias("peak_cases"),
    )
    return agg.where(F.col("n_forecasts") > 0).select(
        "n_forecasts",
        "total_cases",
        (F.col("total_cases") / F.col("n_forecasts")).alias("mean_cases"),
        "peak_entity",
        "peak_cases",
    )


def kpi_labels(summary: DataFrame) -> DataFrame:
    """Display strings of the headline figures, as ``1,234`` and ``Area (1,234)``."""
    return summary.select(
        count_label("total_cases").alias("total_label"),
        count_label("mean_cases").alias("mean_label"),
        F.concat(F.col("peak_entity"), F.lit(" ("), count_label("peak_cases"), F.lit(")")).alias(
            "peak_label"
        ),
    )


def latest_observation(history: DataFrame) -> DataFrame:
    """Each entity's latest non-NULL year and its largest count in that year.

    Two hash aggregations, both partial on the map side so a hot entity's
    rows never meet in one task: the largest count per entity and year
    (``max`` puts NULL lowest), then per entity the latest year and its
    count (``max_by`` over the now unique years).  A single ``max`` over
    ``(year, cases)`` structs would give the same rows but plans as a
    sort-based aggregation.
    """
    per_year = history.where(F.col("year").isNotNull()).groupBy("entity", "year").agg(
        F.max("cases").alias("cases")
    )
    best = per_year.groupBy("entity").agg(
        F.max("year").alias("latest_year"), F.max_by("cases", "year").alias("latest_cases")
    )
    return best.select(
        "entity",
        F.col("latest_year").cast("int").alias("latest_year"),
        F.col("latest_cases").cast("double").alias("latest_cases"),
    )


def latest_for(history: DataFrame, entities: DataFrame) -> DataFrame:
    """:func:`latest_observation` of the listed entities only.

    ``entities`` is a small frame (a top-n list); it is broadcast to cut
    the history down before the aggregation shuffles.
    """
    wanted = F.broadcast(entities.select("entity").distinct())
    return latest_observation(history.join(wanted, "entity", "left_semi"))


def with_change(joined: DataFrame) -> DataFrame:
    return joined.withColumn("change_pct", pct_change("predicted_cases", "latest_cases"))


def top_comparison(top: DataFrame, history: DataFrame) -> DataFrame:
    """Ranked forecasts joined on entity to their latest actuals.

    The ranking comes first, so an entity without history drops out and
    is not replaced.  The ranked side is at most n rows and is broadcast.
    """
    latest = latest_for(history, top)
    joined = latest.join(F.broadcast(top.select("rank", "entity", "predicted_cases")), "entity", "inner")
    return with_change(joined).select(
        "rank", "entity", "predicted_cases", "latest_year", "latest_cases", "change_pct"
    )


def forecast_vs_latest(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Every forecast joined on entity to its area's latest actual."""
    joined = forecasts.select("entity", "code", "predicted_cases").join(
        latest_observation(history), "entity", "inner"
    )
    return with_change(joined).select(
        "entity", "code", "predicted_cases", "latest_year", "latest_cases", "change_pct"
    )


def comparison_labels(comparison: DataFrame) -> DataFrame:
    """Bar heights and display strings of the comparison chart."""
    return comparison.select(
        "rank",
        "entity",
        pair_max("predicted_cases", "latest_cases").alias("bar_height"),
        count_label("predicted_cases").alias("predicted_label"),
        count_label("latest_cases").alias("latest_label"),
        percent_label("change_pct").alias("change_label"),
    )


DEFAULT_PIVOT_YEARS = tuple(range(2015, 2023))


def pivot_latest_year(comparison: DataFrame, years: Iterable[int] = DEFAULT_PIVOT_YEARS) -> DataFrame:
    """Wide form: the latest count in a column named for its year.

    The columns come from the parameter, not the data, so the schema is
    fixed; each is a plain ``when`` and needs no shuffle.
    """
    year_cols = [
        F.when(F.col("latest_year") == y, F.col("latest_cases")).cast("double").alias(str(y))
        for y in years
    ]
    return comparison.select("rank", "entity", "predicted_cases", "change_pct", *year_cols)


def mappable(forecasts: DataFrame) -> DataFrame:
    """Forecasts whose normalised code is three capitals, with that code."""
    normal = forecasts.withColumn("code", normalize_code("code"))
    return normal.where(is_iso3("code")).select("entity", "code", "year", "predicted_cases")


def approx_quantile(df: DataFrame, column: str, q: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """One-row frame: ``percentile_approx`` with rank error at most n/accuracy."""
    return df.agg(F.percentile_approx(F.col(column), float(q), accuracy).cast("double").alias("p"))


def exact_quantile(df: DataFrame, column: str, q: float = 0.95) -> DataFrame:
    """One-row frame: the linearly interpolated q-quantile, computed exactly.

    With the n values sorted, h = q * (n - 1) and the result is
    v[floor h] + (h - floor h) * (v[ceil h] - v[floor h]).  The distinct values
    are counted and range-partitioned; sums per partition tell which partition
    holds a rank, and only there do running counts find the value.  A value
    shared by a third of the rows is one row, and no task sees more than its
    own range.
    """
    spark = df.sparkSession
    schema = T.StructType([T.StructField("p", T.DoubleType())])
    value = F.col(column).cast("double").alias("v")
    counted = df.select(value).where("v IS NOT NULL").groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # kept, so that both steps below see the same partitions
    parts = counted.repartitionByRange("v").withColumn("part", F.spark_partition_id()).checkpoint()
    sums = parts.groupBy("part").agg(F.sum("c").alias("c")).orderBy("part").collect()
    n = sum(row["c"] for row in sums)
    if not n:
        return spark.createDataFrame([(None,)], schema)
    h = q * (n - 1)
    ranks = (math.floor(h), math.ceil(h))
    starts, below = {}, 0
    for row in sums:
        if any(below <= rank < below + row["c"] for rank in ranks):
            starts[row["part"]] = below
        below += row["c"]
    start = F.element_at(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]), F.col("part"))
    running = F.sum("c").over(Window.partitionBy("part").orderBy("v"))
    upto = parts.where(F.col("part").isin(list(starts))).withColumn("upto", start + running)
    low, high = upto.agg(*[F.min(F.when(F.col("upto") > rank, F.col("v"))) for rank in ranks]).first()
    return spark.createDataFrame([(low + (h - ranks[0]) * (high - low),)], schema)


def map_rows(forecasts: DataFrame, q: float = 0.95) -> DataFrame:
    """Mappable forecasts with the shared colour range [0, q-quantile].

    Values are not clipped.  The range is one row, broadcast to all rows.
    """
    kept = mappable(forecasts)
    cap = exact_quantile(kept, "predicted_cases", q).select(
        F.lit(0.0).alias("color_min"), F.col("p").alias("color_max")
    )
    return kept.crossJoin(F.broadcast(cap))


def histogram(df: DataFrame, column: str = "predicted_cases", bins: int = 20) -> DataFrame:
    """Counts of values in equal-width bins over [min, max], last bin closed.

    A value v goes to bin min(bins, floor(bins * (v - lo) / (hi - lo)) + 1),
    or bin 1 when lo = hi.  Only non-empty bins are listed.
    """
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor(F.lit(float(bins)) * (F.col("v") - F.col("lo")) / width) + 1
    bin_ = F.when(width == 0, F.lit(1)).otherwise(F.least(F.lit(bins), raw_bin)).cast("int")
    counted = vals.crossJoin(F.broadcast(rng)).groupBy(bin_.alias("bin"), "lo", "hi").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("bin_hi"),
        "n",
    )


def entity_options(forecasts: DataFrame) -> DataFrame:
    """Distinct entities that have a forecast."""
    return forecasts.select("entity").distinct()


def long_history(history: DataFrame, forecasts: DataFrame, year: int = 2026) -> DataFrame:
    """History rows and forecast rows in one long table, by column name."""
    hist = history.select("entity", "code", "year", "cases", F.lit("history").alias("kind"))
    fut = forecasts.select(
        "entity",
        "code",
        F.coalesce(F.col("year"), F.lit(year)).cast("int").alias("year"),
        F.col("predicted_cases").alias("cases"),
        F.lit("forecast").alias("kind"),
    )
    return hist.unionByName(fut)


def trend_series(
    history: DataFrame,
    forecasts: DataFrame,
    entities: Sequence[str] | DataFrame | None = None,
    top_n: int = 3,
    year: int = 2026,
) -> DataFrame:
    """History and the forecast point of chosen entities.

    By default the entities ranked 1..top_n; a list of names or a frame
    with an ``entity`` column may be given.  An empty list gives no rows.
    """
    spark = history.sparkSession
    if entities is None:
        chosen = top_forecasts(forecasts, top_n).select("entity").distinct()
    elif isinstance(entities, DataFrame):
        chosen = entities.select("entity").distinct()
    else:
        chosen = spark.createDataFrame([(e,) for e in entities], "entity string")
    pick = F.broadcast(chosen) if entities is None or not isinstance(entities, DataFrame) else chosen
    hist = history.join(pick, "entity", "left_semi")
    fut = forecasts.join(pick, "entity", "left_semi").withColumn("year", F.lit(year))
    return long_history(hist, fut, year)
