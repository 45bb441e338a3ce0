"""Column names and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# JSON key of the yearly new-case count in log payloads and CSV headers.
MEASURE = "Incidence - HIV/AIDS - Sex: Both - Age: All Ages (Number)"

# JSON keys of one observation, in the order producers write them.
ENTITY_KEY = "Entity"
CODE_KEY = "Code"
YEAR_KEY = "Year"

SERIES_KEYS = ("entity", "code")

# Record layout of a topic as Spark's Kafka source returns it.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

DEFAULT_TOPIC = "case-counts"

OBSERVATION_KEY = ("entity", "code", "year")

RECORD_ID = ("topic", "partition", "offset")

FORECAST_COLUMNS = ("entity", "code", "year", "predicted_cases")
HISTORY_COLUMNS = ("entity", "code", "year", "incidence_number")
OBSERVATION_COLUMNS = ("entity", "code", "year", "cases")

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("predicted_cases", T.DoubleType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("incidence_number", T.DoubleType()),
    ]
)

CURRENT_HISTORY_SCHEMA = T.StructType([*HISTORY_SCHEMA, T.StructField("published_at", T.TimestampType())])

# Alerts that no longer hold stay in the table with ``raised`` false.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("cases", T.DoubleType()),
        T.StructField("previous_cases", T.DoubleType()),
        T.StructField("growth", T.DoubleType()),
        T.StructField("raised", T.BooleanType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
