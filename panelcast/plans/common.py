"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.codec import decode_observation
from panelcast.operators.forecast import TrendSpec
from panelcast.operators.rows import keep_where
from panelcast.schemas import ALERT_SCHEMA, CURRENT_HISTORY_SCHEMA, FORECAST_SCHEMA, OBSERVATION_KEY, table_path
from panelcast.session import decode_tasks, new_work_dir
from panelcast.sources.log import LogSource, read_log, spread_for_decoding
from panelcast.sources.tables import VersionedTable

LOG_TABLE = "case_messages"
FORECAST_TABLE = "forecast_store"
HISTORY_TABLE = "case_history"
CSV_TABLE = "incidence_csv"

# The forecasting rules of the pipeline: two rows per series at least,
# an 80/20 hash split seeded with 42, target year 2026.
# A series is (entity, code); records without an entity belong to none.
LOG_SPEC = TrendSpec(keys=("entity", "code"), time="year", measure="cases", required=("entity",))
TARGET_YEAR = 2026

DECODED_COLUMNS = ("topic", "partition", "offset", "timestamp", "entity", "code", "year", "cases")


def decode_log(log: DataFrame, with_reason: bool = False) -> DataFrame:
    """Decoded records: record id, timestamp and the observation fields."""
    cols = list(DECODED_COLUMNS) + (["reject_reason"] if with_reason else [])
    return decode_observation(log, "value", with_reason).select(*cols)


def read_decoded(spark: SparkSession, source: LogSource, with_reason: bool = False) -> DataFrame:
    """The whole log, decoded where it is read or in the number of tasks set for the session."""
    return decode_log(spread_for_decoding(read_log(spark, source), decode_tasks(spark)), with_reason)


def log_source(tables_dir: str) -> str:
    return table_path(tables_dir, LOG_TABLE)


def named_records(decoded: DataFrame) -> DataFrame:
    """Decoded records that name an area (each payload parsed once)."""
    return keep_where(decoded, lambda r: r["entity"].isNotNull())


def counted_records(decoded: DataFrame) -> DataFrame:
    """Decoded records that give an area's count in a year."""
    return keep_where(decoded, lambda r: r["entity"].isNotNull() & r["year"].isNotNull() & r["cases"].isNotNull())


def log_observations(spark: SparkSession, source: LogSource) -> DataFrame:
    """Decoded records that name an area, for jobs that list records.

    Per-series jobs take :func:`read_decoded` instead and drop records
    without an entity by group after their aggregation (``LOG_SPEC``).
    """
    return named_records(read_decoded(spark, source))


def warehouse_or_new(spark: SparkSession, warehouse: str | None, name: str) -> str:
    return warehouse.rstrip("/") if warehouse else new_work_dir(spark, name)


def forecast_table(spark: SparkSession, root: str, seed: str | None) -> VersionedTable:
    """The forecast table, keyed by series and target year; versions are
    partitioned by the year, which is how reports read it."""
    return VersionedTable(
        spark, root, seed=seed, schema=FORECAST_SCHEMA, partition_by=("year",), key=OBSERVATION_KEY
    )


def current_history_table(spark: SparkSession, root: str) -> VersionedTable:
    """The history table that holds one current count per series and year."""
    return VersionedTable(spark, root, schema=CURRENT_HISTORY_SCHEMA, key=OBSERVATION_KEY)


def alert_table(spark: SparkSession, root: str) -> VersionedTable:
    """The table of surge alerts, one per series and year."""
    return VersionedTable(spark, root, schema=ALERT_SCHEMA, key=OBSERVATION_KEY)
