"""Dashboard report jobs over the stored forecast and history tables.

They read the tables as an earlier system left them in the tables folder, or,
with ``warehouse``, as the forecast and history jobs last wrote them there.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import reports as R
from panelcast.plans.common import FORECAST_TABLE, HISTORY_TABLE, TARGET_YEAR, forecast_table, warehouse_or_new
from panelcast.schemas import table_path
from panelcast.sources.tables import VersionedTable


def _stored_forecasts(spark: SparkSession, tables_dir: str, warehouse: str | None) -> DataFrame:
    stored = table_path(tables_dir, FORECAST_TABLE)
    return forecast_table(spark, f"{warehouse}/forecasts", stored).read() if warehouse else spark.read.parquet(stored)


def _stored_history(spark: SparkSession, tables_dir: str, warehouse: str | None) -> DataFrame:
    stored = table_path(tables_dir, HISTORY_TABLE)
    return VersionedTable(spark, f"{warehouse}/history", seed=stored).read() if warehouse else spark.read.parquet(stored)


def forecast_scan(spark: SparkSession, tables_dir: str, year: int = TARGET_YEAR, warehouse: str | None = None) -> DataFrame:
    """Stored forecasts of one target year, exactly as stored."""
    return R.scan_forecasts(_stored_forecasts(spark, tables_dir, warehouse), year)


def clean_forecasts(spark: SparkSession, tables_dir: str, year: int = TARGET_YEAR, warehouse: str | None = None) -> DataFrame:
    """Stored forecasts of the year, cleaned and without aggregate areas."""
    return R.clean_forecasts(forecast_scan(spark, tables_dir, year, warehouse=warehouse))


def clean_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stored history with numeric case counts and cleaned codes."""
    return R.clean_history(_stored_history(spark, tables_dir, warehouse))


def history_period(spark: SparkSession, tables_dir: str, start: int = 2000, end: int = 2010, warehouse: str | None = None) -> DataFrame:
    """Cleaned history of the years start..end, both included."""
    return R.history_period(clean_history(spark, tables_dir, warehouse=warehouse), start, end)


def kpi_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Count, total, mean and peak of the cleaned forecasts."""
    return R.kpi_summary(clean_forecasts(spark, tables_dir, warehouse=warehouse))


def kpi_labels(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headline figures as display strings."""
    return R.kpi_labels(kpi_summary(spark, tables_dir, warehouse=warehouse))


def top_forecasts(spark: SparkSession, tables_dir: str, n: int = 20, warehouse: str | None = None) -> DataFrame:
    """The n highest cleaned forecasts, ranked."""
    return R.top_forecasts(clean_forecasts(spark, tables_dir, warehouse=warehouse), n)


def latest_observation(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest year and count of every area in the cleaned history."""
    return R.latest_observation(clean_history(spark, tables_dir, warehouse=warehouse))


def top_comparison(spark: SparkSession, tables_dir: str, n: int = 20, warehouse: str | None = None) -> DataFrame:
    """Top n forecasts against each area's latest actual count."""
    return R.top_comparison(top_forecasts(spark, tables_dir, n, warehouse=warehouse), clean_history(spark, tables_dir, warehouse=warehouse))


def comparison_labels(spark: SparkSession, tables_dir: str, n: int = 20, warehouse: str | None = None) -> DataFrame:
    """Bar heights and labels of the top-n comparison."""
    return R.comparison_labels(top_comparison(spark, tables_dir, n, warehouse=warehouse))


def forecast_vs_latest(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every cleaned forecast against its area's latest actual count."""
    return R.forecast_vs_latest(clean_forecasts(spark, tables_dir, warehouse=warehouse), clean_history(spark, tables_dir, warehouse=warehouse))


def pivot_latest_year(
    spark: SparkSession, tables_dir: str, years: Iterable[int] = R.DEFAULT_PIVOT_YEARS, warehouse: str | None = None
) -> DataFrame:
    """The top-20 comparison with the latest count under its year's column."""
    return R.pivot_latest_year(top_comparison(spark, tables_dir, warehouse=warehouse), years)


def map_dataset(spark: SparkSession, tables_dir: str, q: float = 0.95, warehouse: str | None = None) -> DataFrame:
    """Mappable forecasts with the colour range [0, 95th percentile]."""
    return R.map_rows(clean_forecasts(spark, tables_dir, warehouse=warehouse), q)


def quantile_cap(spark: SparkSession, tables_dir: str, q: float = 0.95, warehouse: str | None = None) -> DataFrame:
    """Exact interpolated q-quantile of the mappable forecasts."""
    kept = R.mappable(clean_forecasts(spark, tables_dir, warehouse=warehouse))
    return R.exact_quantile(kept, "predicted_cases", q).select(F.col("p").alias("p95"))


def quantile_cap_approx(
    spark: SparkSession, tables_dir: str, q: float = 0.95, accuracy: int = 10000, warehouse: str | None = None
) -> DataFrame:
    """Approximate q-quantile of the mappable forecasts, rank error <= n/accuracy."""
    kept = R.mappable(clean_forecasts(spark, tables_dir, warehouse=warehouse))
    return R.approx_quantile(kept, "predicted_cases", q, accuracy).select(F.col("p").alias("p95"))


def trend_series(
    spark: SparkSession, tables_dir: str, entities: Sequence[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """History and forecast point of chosen areas (default: the top three)."""
    return R.trend_series(clean_history(spark, tables_dir, warehouse=warehouse), clean_forecasts(spark, tables_dir, warehouse=warehouse), entities)


def history_with_forecasts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """All cleaned history and all cleaned forecasts, marked by kind."""
    return R.long_history(clean_history(spark, tables_dir, warehouse=warehouse), clean_forecasts(spark, tables_dir, warehouse=warehouse))


def forecast_histogram(spark: SparkSession, tables_dir: str, bins: int = 20, warehouse: str | None = None) -> DataFrame:
    """Cleaned forecasts counted in equal-width bins."""
    return R.histogram(clean_forecasts(spark, tables_dir, warehouse=warehouse), "predicted_cases", bins)


def entity_options(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct areas with a cleaned forecast."""
    return R.entity_options(clean_forecasts(spark, tables_dir, warehouse=warehouse))


def write_panels(spark: SparkSession, root: str, forecasts: DataFrame, history: DataFrame) -> dict[str, DataFrame]:
    """Compute every report panel and store them together as one version below ``root``; returns them as written.

    ``forecasts`` and ``history`` are cleaned.  They are kept while the panels,
    which all share them, are computed, and released afterwards.
    """
    forecasts = forecasts.persist(StorageLevel.MEMORY_AND_DISK)
    history = history.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        comparison = R.top_comparison(R.top_forecasts(forecasts, 20), history)
        summary = R.kpi_summary(forecasts)
        panels = {
            "kpi_summary": summary,
            "kpi_labels": R.kpi_labels(summary),
            "map": R.map_rows(forecasts),
            "top_comparison": comparison,
            "comparison_labels": R.comparison_labels(comparison),
            "trend": R.trend_series(history, forecasts),
            "histogram": R.histogram(forecasts),
            "entity_options": R.entity_options(forecasts),
        }
        return VersionedTable(spark, f"{root}/panels").commit_parts(panels)
    finally:
        forecasts.unpersist()
        history.unpersist()


def report_refresh(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """One dashboard run: every panel computed from one load of each table and stored.

    Reads the warehouse's current tables if one is given.  Returns one row per
    panel with its row count, so a scheduler can check the run.
    """
    forecasts = clean_forecasts(spark, tables_dir, warehouse=warehouse)
    history = clean_history(spark, tables_dir, warehouse=warehouse)
    panels = write_panels(spark, warehouse_or_new(spark, warehouse, "report"), forecasts, history)
    counts = [panel.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("panel"), "n_rows") for name, panel in panels.items()]
    return reduce(DataFrame.unionByName, counts)
