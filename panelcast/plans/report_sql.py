"""DuckDB statements stating what the report jobs return.

Each runs over views named after the stored tables (``forecast_store``,
``case_history``) and is compared with the Spark job in the tests.
"""

_CODE = (
    "CASE WHEN replace(code, '\"', '') IN ('NaN', 'nan', '') THEN NULL "
    "ELSE replace(code, '\"', '') END"
)
_DIGITS = "regexp_replace(coalesce(incidence_number, ''), '[^0-9.]', '', 'g')"

FORECAST_SCAN_SQL = """
SELECT entity, year, code, predicted_cases FROM forecast_store WHERE year = 2026
"""

CLEAN_FORECASTS_SQL = f"""
SELECT entity, {_CODE} AS code, year,
       CASE WHEN predicted_cases IS NULL OR lower(CAST(predicted_cases AS VARCHAR)) LIKE '%nan%' THEN 0.0 ELSE predicted_cases END AS predicted_cases
FROM forecast_store
WHERE year = 2026 AND entity IS NOT NULL AND NOT regexp_matches(entity, 'Region|WB', 'i')
"""

CLEAN_HISTORY_SQL = f"""
SELECT entity, {_CODE} AS code, year,
       CASE WHEN {_DIGITS} = '' THEN 0.0 ELSE TRY_CAST({_DIGITS} AS DOUBLE) END AS cases
FROM case_history WHERE entity IS NOT NULL
"""

HISTORY_PERIOD_SQL = f"""
SELECT * FROM ({CLEAN_HISTORY_SQL}) WHERE year BETWEEN 2000 AND 2010
"""

KPI_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_FORECASTS_SQL})
SELECT count(*) AS n_forecasts, sum(predicted_cases) AS total_cases,
       sum(predicted_cases) / count(*) AS mean_cases,
       (SELECT entity FROM c ORDER BY predicted_cases DESC, entity, code NULLS LAST LIMIT 1) AS peak_entity,
       max(predicted_cases) AS peak_cases
FROM c HAVING count(*) > 0
"""

TOP_FORECASTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY predicted_cases DESC, entity, code NULLS LAST) AS INTEGER) AS rank,
       entity, code, year, predicted_cases
FROM ({CLEAN_FORECASTS_SQL})
QUALIFY rank <= 20
"""

LATEST_OBSERVATION_SQL = f"""
SELECT entity, year AS latest_year, cases AS latest_cases
FROM ({CLEAN_HISTORY_SQL}) WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY year DESC, cases DESC NULLS LAST) = 1
"""

_CHANGE = (
    "CASE WHEN latest_cases IS NULL THEN NULL WHEN latest_cases = 0 THEN 0.0 "
    "ELSE (predicted_cases - latest_cases) / latest_cases * 100 END"
)

TOP_COMPARISON_SQL = f"""
SELECT rank, entity, predicted_cases, latest_year, latest_cases, {_CHANGE} AS change_pct
FROM ({TOP_FORECASTS_SQL}) JOIN ({LATEST_OBSERVATION_SQL}) USING (entity)
"""

FORECAST_VS_LATEST_SQL = f"""
SELECT entity, code, predicted_cases, latest_year, latest_cases, {_CHANGE} AS change_pct
FROM ({CLEAN_FORECASTS_SQL}) JOIN ({LATEST_OBSERVATION_SQL}) USING (entity)
"""

PIVOT_LATEST_YEAR_SQL = "SELECT rank, entity, predicted_cases, change_pct, " + ", ".join(
    f"CASE WHEN latest_year = {y} THEN latest_cases END AS \"{y}\"" for y in range(2015, 2023)
) + f" FROM ({TOP_COMPARISON_SQL})"

_MAPPABLE = f"""
SELECT entity, upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) AS code, year, predicted_cases
FROM ({CLEAN_FORECASTS_SQL})
WHERE regexp_full_match(upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g')), '[A-Z]{{3}}')
"""

MAP_DATASET_SQL = f"""
WITH kept AS ({_MAPPABLE})
SELECT entity, code, year, predicted_cases, 0.0 AS color_min,
       (SELECT quantile_cont(predicted_cases, 0.95) FROM kept) AS color_max
FROM kept
"""

QUANTILE_CAP_SQL = f"""
SELECT quantile_cont(predicted_cases, 0.95) AS p95 FROM ({_MAPPABLE})
"""

FORECAST_HISTOGRAM_SQL = f"""
WITH c AS ({CLEAN_FORECASTS_SQL}),
r AS (SELECT min(predicted_cases) AS lo, max(predicted_cases) AS hi FROM c),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 1
                       ELSE least(20, floor(20 * (predicted_cases - lo) / (hi - lo)) + 1) END AS INTEGER) AS bin, lo, hi
      FROM c, r)
SELECT bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_lo, lo + bin * (hi - lo) / 20 AS bin_hi, count(*) AS n
FROM b GROUP BY bin, lo, hi
"""

ENTITY_OPTIONS_SQL = f"""
SELECT DISTINCT entity FROM ({CLEAN_FORECASTS_SQL})
"""

HISTORY_WITH_FORECASTS_SQL = f"""
SELECT entity, code, year, cases, 'history' AS kind FROM ({CLEAN_HISTORY_SQL})
UNION ALL
SELECT entity, code, year, predicted_cases AS cases, 'forecast' AS kind FROM ({CLEAN_FORECASTS_SQL})
"""

TREND_SERIES_SQL = f"""
WITH chosen AS (SELECT DISTINCT entity FROM ({TOP_FORECASTS_SQL}) WHERE rank <= 3)
SELECT entity, code, year, cases, 'history' AS kind FROM ({CLEAN_HISTORY_SQL}) WHERE entity IN (SELECT entity FROM chosen)
UNION ALL
SELECT entity, code, 2026 AS year, predicted_cases AS cases, 'forecast' AS kind
FROM ({CLEAN_FORECASTS_SQL}) WHERE entity IN (SELECT entity FROM chosen)
"""

KPI_LABELS_SQL = f"""
SELECT format('{{:,.0f}}', total_cases) AS total_label, format('{{:,.0f}}', mean_cases) AS mean_label,
       peak_entity || ' (' || format('{{:,.0f}}', peak_cases) || ')' AS peak_label
FROM ({KPI_SUMMARY_SQL})
"""

COMPARISON_LABELS_SQL = f"""
SELECT rank, entity,
       CASE WHEN latest_cases IS NULL THEN predicted_cases WHEN predicted_cases IS NULL THEN latest_cases
            ELSE greatest(predicted_cases, latest_cases) END AS bar_height,
       format('{{:,.0f}}', predicted_cases) AS predicted_label,
       format('{{:,.0f}}', latest_cases) AS latest_label,
       format('{{:.1f}}', change_pct) || '%' AS change_label
FROM ({TOP_COMPARISON_SQL})
"""

# Query name -> statement, for the report jobs that have one.
REPORT_SQL = {
    "forecast_scan": FORECAST_SCAN_SQL,
    "clean_forecasts": CLEAN_FORECASTS_SQL,
    "clean_history": CLEAN_HISTORY_SQL,
    "history_period": HISTORY_PERIOD_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "kpi_labels": KPI_LABELS_SQL,
    "top_forecasts": TOP_FORECASTS_SQL,
    "latest_observation": LATEST_OBSERVATION_SQL,
    "top_comparison": TOP_COMPARISON_SQL,
    "comparison_labels": COMPARISON_LABELS_SQL,
    "forecast_vs_latest": FORECAST_VS_LATEST_SQL,
    "pivot_latest_year": PIVOT_LATEST_YEAR_SQL,
    "map_dataset": MAP_DATASET_SQL,
    "quantile_cap": QUANTILE_CAP_SQL,
    "forecast_histogram": FORECAST_HISTOGRAM_SQL,
    "entity_options": ENTITY_OPTIONS_SQL,
    "history_with_forecasts": HISTORY_WITH_FORECASTS_SQL,
    "trend_series": TREND_SERIES_SQL,
}
