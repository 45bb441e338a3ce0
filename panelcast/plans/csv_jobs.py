"""Jobs over CSV drops: typed reads, publishing to the log, history loads
and the end-to-end refresh of the forecast table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.cleaning import scrub_code
from panelcast.functions.codec import encode_observation
from panelcast.operators import forecast as fc
from panelcast.operators.keys import join_on_keys
from panelcast.operators.newest import newest_values
from panelcast.plans.common import LOG_SPEC, TARGET_YEAR, counted_records, forecast_table, read_decoded, warehouse_or_new
from panelcast.plans.log_jobs import upsert_forecasts
from panelcast.schemas import DEFAULT_TOPIC, HISTORY_SCHEMA, OBSERVATION_KEY
from panelcast.session import settled
from panelcast.sources.csv import DEFAULT_COLUMNS, read_observation_csv
from panelcast.sources.log import LogSource, append_to_log, joint_log, largest_offset
from panelcast.sources.tables import VersionedTable


def csv_scan(
    spark: SparkSession,
    csv_path: str | Sequence[str],
    columns: Mapping[str, str] = DEFAULT_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Typed observation rows of a CSV drop, cell text kept exactly.

    ``columns`` maps the drop's header names to ``entity, code, year, cases``.
    """
    return read_observation_csv(spark, csv_path, columns, multi_line=multi_line)


def csv_messages(rows: DataFrame) -> DataFrame:
    """One unkeyed JSON message per observation row (``key, value``)."""
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        encode_observation(F.col("entity"), F.col("code"), F.col("year"), F.col("cases")).alias("value"),
    )


def csv_publish(
    spark: SparkSession,
    csv_path: str | Sequence[str],
    log_target,
    log_source=None,
    topic: str = DEFAULT_TOPIC,
    columns: Mapping[str, str] = DEFAULT_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Append every CSV data row to the log as one message; returns them.

    ``log_target`` is a Kafka options dict or the folder receiving new
    Parquet log segments; ``log_source``, when given, is the existing log.
    The new segment's offsets follow the largest of that log and of the
    segments already in the folder.
    """
    messages = csv_messages(csv_scan(spark, csv_path, columns, multi_line))
    base = None if isinstance(log_target, dict) else largest_offset(spark, log_source, log_target)
    written = append_to_log(messages, log_target, topic, base_offset=base)
    return written.select("key", "value")


def csv_history_load(
    spark: SparkSession,
    csv_path: str | Sequence[str],
    history_root: str,
    columns: Mapping[str, str] = DEFAULT_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Replace the history table with the CSV drop's rows; returns it as read back."""
    rows = csv_scan(spark, csv_path, columns, multi_line).select(
        "entity", "code", "year", F.col("cases").alias("incidence_number")
    )
    return VersionedTable(spark, history_root, schema=HISTORY_SCHEMA).commit(rows)


def csv_to_forecast_table(
    spark: SparkSession,
    csv_path: str | Sequence[str],
    log_source: str | Sequence[str],
    forecast_seed: str | None,
    warehouse: str | None = None,
    topic: str = DEFAULT_TOPIC,
    columns: Mapping[str, str] = DEFAULT_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Publish the drop, forecast from the whole log, upsert the forecast table.

    The drop becomes a new segment of the log, the log is read again from
    its earliest offset (old segments plus the new one), and the
    forecasts of every eligible series are merged into a new version of
    the forecast table, which is returned.
    """
    root = warehouse_or_new(spark, warehouse, "refresh")
    segments = f"{root}/log"
    csv_publish(spark, csv_path, segments, log_source, topic, columns, multi_line)
    new = fc.forecast(read_decoded(spark, joint_log(log_source, segments)), LOG_SPEC, (TARGET_YEAR,))
    return upsert_forecasts(forecast_table(spark, f"{root}/forecasts", forecast_seed), new)


def csv_publish_changes(
    spark: SparkSession,
    csv_path: str | Sequence[str],
    log_target: LogSource,
    log_source: LogSource,
    topic: str = DEFAULT_TOPIC,
    columns: Mapping[str, str] = DEFAULT_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Append only the drop's new and revised observations to the log; returns them.

    A row counts if it has an entity, a year and a measure; of a key that the
    drop gives several times, the largest measure.  ``logged_cases`` is the
    newest one in the log, NULL for ``new`` keys; equal ones are not
    published.  Publishing the same drop again returns no rows.
    """
    rows = csv_scan(spark, csv_path, columns, multi_line).withColumn("code", scrub_code("code"))
    usable = rows.where("entity IS NOT NULL AND year IS NOT NULL AND cases IS NOT NULL AND NOT isnan(cases)")
    dropped = usable.groupBy(*OBSERVATION_KEY).agg(F.max("cases").alias("cases"))
    logged = newest_values(counted_records(read_decoded(spark, log_source)), OBSERVATION_KEY).select(
        *OBSERVATION_KEY, F.col("cases").alias("logged_cases")
    )
    status = F.when(F.col("logged_cases").isNull(), F.lit("new")).when(F.col("cases") != F.col("logged_cases"), F.lit("changed"))
    changes = join_on_keys(dropped, logged, OBSERVATION_KEY, "left").withColumn("status", status).where("status IS NOT NULL")
    # settled before the log grows by them
    changes = settled(changes.select(*OBSERVATION_KEY, "cases", "logged_cases", "status"), "changes")
    base = None if isinstance(log_target, Mapping) else largest_offset(spark, log_source, log_target)
    append_to_log(csv_messages(changes), log_target, topic, base_offset=base)
    return changes
