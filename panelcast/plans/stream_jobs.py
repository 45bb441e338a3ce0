"""Run the streaming jobs over a stored log until it is fully processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.common import FORECAST_TABLE, alert_table, current_history_table, forecast_table, log_source, warehouse_or_new
from panelcast.schemas import HISTORY_SCHEMA, table_path
from panelcast.sources.log import LogSource
from panelcast.streaming.jobs import (
    start_current_history_stream,
    start_forecast_stream,
    start_ingest_stream,
    start_surge_stream,
)


def stream_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None, log: LogSource | None = None) -> DataFrame:
    """Stream the whole log into a history folder; returns the folder's rows.

    The folder and the stream's checkpoint are its own, so other jobs can use
    the same warehouse.
    """
    root = warehouse_or_new(spark, warehouse, "ingest")
    query = start_ingest_stream(spark, log or log_source(tables_dir), f"{root}/history-stream", f"{root}/checkpoints/ingest")
    query.awaitTermination()
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history-stream")


def stream_forecast(spark: SparkSession, tables_dir: str, warehouse: str | None = None, log: LogSource | None = None) -> DataFrame:
    """Stream the whole log through the forecast maintainer; returns the table."""
    root = warehouse_or_new(spark, warehouse, "stream-forecasts")
    table = forecast_table(spark, f"{root}/forecasts", table_path(tables_dir, FORECAST_TABLE))
    query = start_forecast_stream(spark, log or log_source(tables_dir), table, f"{root}/checkpoints/forecast")
    query.awaitTermination()
    return table.read()


def stream_current_history(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, log: LogSource | None = None
) -> DataFrame:
    """Stream the whole log into a table with one current count per series and year; returns the table."""
    root = warehouse_or_new(spark, warehouse, "current-history")
    table = current_history_table(spark, f"{root}/current-history")
    query = start_current_history_stream(spark, log or log_source(tables_dir), table, f"{root}/checkpoints/current-history")
    query.awaitTermination()
    return table.read()


def stream_surge_alerts(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, factor: float = 2.0, log: LogSource | None = None
) -> DataFrame:
    """Stream the whole log into a table of areas whose count at least doubled within a year; returns the standing alerts."""
    root = warehouse_or_new(spark, warehouse, "surge-alerts")
    table = alert_table(spark, f"{root}/surge-alerts")
    start_surge_stream(spark, log or log_source(tables_dir), table, f"{root}/checkpoints/surge-alerts", factor).awaitTermination()
    return table.read().where("raised").drop("raised")
