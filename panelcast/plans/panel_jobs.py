"""Forecast reports over any panel DataFrame.

These take a panel already built by the caller (any key, time and measure
columns) and apply the pipeline's forecasting and reporting rules to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cleaning import pct_change
from panelcast.operators import forecast as fc
from panelcast.operators import reports as R


def forecast_panel(
    panel: DataFrame,
    spec: fc.TrendSpec,
    target: int = 2026,
    value_name: str = "predicted_cases",
) -> DataFrame:
    """One non-negative forecast per eligible series at ``target``."""
    return fc.forecast(panel, spec, (target,), value_name=value_name)


def panel_top_comparison(
    panel: DataFrame,
    spec: fc.TrendSpec,
    n: int = 20,
    target: int = 2026,
    digits: int = 4,
) -> DataFrame:
    """Top-n forecasts of a panel against each entity's latest panel row.

    The panel's first key is the entity, its second (if any) the code.
    Forecasts are rounded to ``digits`` before ranking, so ties are those
    of the rounded values; an entity's latest row has its largest time,
    then its larger measure; the percent change is rounded too.  Only the
    ranked entities' rows reach the latest-row aggregation.
    """
    entity = spec.keys[0]
    code = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
    preds = forecast_panel(panel, spec, target).select(
        F.col(entity).alias("entity"),
        code.alias("code"),
        F.col(spec.time).alias("year"),
        F.round("predicted_cases", digits).alias("predicted_cases"),
    )
    ranked = R.top_forecasts(preds, n)
    history = panel.select(
        F.col(entity).alias("entity"),
        F.col(spec.time).alias("year"),
        F.col(spec.measure).cast("double").alias("cases"),
    )
    latest = R.latest_for(history, ranked)
    joined = latest.join(F.broadcast(ranked.select("rank", "entity", "predicted_cases")), "entity")
    return joined.select(
        "rank",
        "entity",
        "predicted_cases",
        "latest_year",
        "latest_cases",
        F.round(pct_change("predicted_cases", "latest_cases"), digits).alias("change_pct"),
    )


def panel_map(panel: DataFrame, spec: fc.TrendSpec, target: int = 2026, q: float = 0.95) -> DataFrame:
    """Forecast a panel of areas, clean it as stored forecasts are cleaned,
    and return the map rows with their colour range."""
    preds = forecast_panel(panel, spec, target)
    scanned = preds.select("entity", "year", "code", "predicted_cases")
    return R.map_rows(R.clean_forecasts(scanned), q)
