"""One run from a new source file to the dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import forecast as fc
from panelcast.operators import reports as R
from panelcast.plans.common import LOG_SPEC, TARGET_YEAR, forecast_table, named_records, read_decoded, warehouse_or_new
from panelcast.plans.csv_jobs import csv_publish
from panelcast.plans.log_jobs import history_rows, upsert_forecasts
from panelcast.plans.report_jobs import write_panels
from panelcast.schemas import DEFAULT_TOPIC, HISTORY_SCHEMA
from panelcast.sources.csv import SOURCE_COLUMNS
from panelcast.sources.log import LogSource, joint_log
from panelcast.sources.tables import VersionedTable


def file_to_report(
    spark: SparkSession,
    csv_path: str | Sequence[str],
    log_source: LogSource,
    forecast_seed: str | None,
    warehouse: str | None = None,
    topic: str = DEFAULT_TOPIC,
    columns: Mapping[str, str] = SOURCE_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Publish a source file, refill the history, refresh the forecasts and report from both.

    Every row of the file is appended to the log.  The whole log then replaces
    the history table, the forecasts fitted on that history update the forecast
    table, and every report panel is stored.  The run reads exactly the versions
    it wrote, whatever other jobs write meanwhile.  Returns the comparison of
    the top forecasts with the latest counts.

    ``log_source`` may be a topic, to which the file is then published, or
    stored segments, in which case new ones go below the warehouse.
    """
    root = warehouse_or_new(spark, warehouse, "refresh")
    if isinstance(log_source, Mapping):
        csv_publish(spark, csv_path, log_source, None, topic, columns, multi_line)
        whole_log = log_source
    else:
        csv_publish(spark, csv_path, f"{root}/log", log_source, topic, columns, multi_line)
        whole_log = joint_log(log_source, f"{root}/log")
    # the log is decoded once; all else reads the typed history
    history = VersionedTable(spark, f"{root}/history", schema=HISTORY_SCHEMA).commit(
        history_rows(named_records(read_decoded(spark, whole_log)))
    )
    new = fc.forecast(history.withColumnRenamed("incidence_number", "cases"), LOG_SPEC, (TARGET_YEAR,))
    forecasts = upsert_forecasts(forecast_table(spark, f"{root}/forecasts", forecast_seed), new)
    cleaned = R.clean_forecasts(R.scan_forecasts(forecasts, TARGET_YEAR))
    return write_panels(spark, root, cleaned, R.clean_history(history))["top_comparison"]
