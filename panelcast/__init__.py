"""panelcast: trend forecasting and reporting over panel data on Spark.

A panel is a long table of many short time series: one row per
observation, keyed by a series key such as (entity, code), indexed by an
integer time such as a year, with one numeric measure.  The package turns
a message log or CSV drop of such observations into one linear trend per
series, keeps a table of non-negative forecasts up to date (in batch or
with Structured Streaming), and computes the report tables a dashboard
shows.  Every function takes and returns DataFrames; nothing collects
rows to the driver.
"""

__version__ = "0.1.0"
