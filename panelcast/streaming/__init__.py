"""Structured Streaming jobs that keep the history, alert and forecast tables current."""

from panelcast.streaming.jobs import (
    start_current_history_stream,
    start_forecast_stream,
    start_ingest_stream,
    start_surge_stream,
)

__all__ = ["start_current_history_stream", "start_forecast_stream", "start_ingest_stream", "start_surge_stream"]
