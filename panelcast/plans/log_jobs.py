"""Jobs over the observation message log: decoding, quarantine, history
loads, per-series modelling and forecast upserts.

Every job reads the stored log of the tables folder, or the ``log`` it is given:
Kafka source options, or folders of Parquet segments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.codec import decode_observation, encode_observation, recover_observation
from panelcast.operators import forecast as fc
from panelcast.operators import yearly
from panelcast.operators.newest import record_order
from panelcast.operators.rows import keep_where
from panelcast.plans.common import (
    FORECAST_TABLE,
    LOG_SPEC,
    TARGET_YEAR,
    counted_records,
    forecast_table,
    log_observations,
    log_source,
    read_decoded,
    warehouse_or_new,
)
from panelcast.schemas import (
    DEFAULT_TOPIC,
    FORECAST_COLUMNS,
    HISTORY_SCHEMA,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    RECORD_ID,
    table_path,
)
from panelcast.session import decode_tasks, settled
from panelcast.sources.log import LogSource, append_to_log, largest_offset, read_log, spread_for_decoding
from panelcast.sources.tables import VersionedTable

FORECAST_KEY = OBSERVATION_KEY


def log_decode(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Every log record from the earliest offset, decoded against the fixed
    observation schema; unusable payloads decode to NULL fields."""
    return read_decoded(spark, log or log_source(tables_dir))


def log_rejects(spark: SparkSession, tables_dir: str, warehouse: str | None = None, log: LogSource | None = None) -> DataFrame:
    """Records whose payload is not a usable observation, with the reason.

    ``not_json``: NULL value or not one JSON object.  ``bad_field``: a JSON
    object whose Year is not a 32-bit JSON integer, or whose measure is
    neither a JSON number, null nor the bare NaN token.  The rejects are
    written to a quarantine table and returned as read back.
    """
    decoded = read_decoded(spark, log or log_source(tables_dir), with_reason=True)
    rejects = keep_where(decoded, lambda r: r["reject_reason"].isNotNull()).select(
        *RECORD_ID, F.col("reject_reason").alias("reason")
    )
    root = warehouse_or_new(spark, warehouse, "quarantine")
    return VersionedTable(spark, f"{root}/quarantine").commit(rejects)


def recover_rejects(
    spark: SparkSession, tables_dir: str, log_target: LogSource, log: LogSource | None = None, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Publish rejected observations again whose numbers were only mistyped; returns them with their old place.

    A quoted decimal number counts as that number, and a year like 2016.0 as
    that year.  Of each area and year only the newest record matters: it is
    left alone if it was readable all along.  The original records stay where
    they are, in the log and in quarantine.  A second run returns no rows.
    """
    source = log or log_source(tables_dir)
    records = spread_for_decoding(read_log(spark, source), decode_tasks(spark))
    read = decode_observation(records, "value", with_reason=True)
    mistyped = read["reject_reason"].eqNullSafe("bad_field")
    read = recover_observation(read.withColumns({"good_year": F.col("year"), "good_cases": F.col("cases"), "bad": F.when(mistyped, F.col("value"))}), "bad")
    read = read.select(
        *RECORD_ID, "timestamp", "entity", "code",
        F.coalesce("good_year", "year").alias("year"), F.coalesce("good_cases", "cases").alias("cases"), mistyped.alias("mistyped"),
    )
    newest = counted_records(read).groupBy(*OBSERVATION_KEY).agg(F.max(F.struct(record_order().alias("order"), "cases", "mistyped")).alias("newest"))
    recovered = newest.where("newest.mistyped").select(*[f"newest.order.{c}" for c in RECORD_ID], *OBSERVATION_KEY, "newest.cases")
    recovered = settled(recovered, "recovered")  # before the log grows by them
    base = None if isinstance(log_target, Mapping) else largest_offset(spark, source, log_target)
    message = encode_observation(*[F.col(c) for c in OBSERVATION_COLUMNS])
    append_to_log(recovered.select(F.lit(None).cast("binary").alias("key"), message.alias("value")), log_target, topic, base_offset=base)
    return recovered


def series_keys(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Distinct (entity, code) pairs of the log; a NULL code is one value."""
    return fc.keys_of(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC)


def series_lookup(
    spark: SparkSession, tables_dir: str, entity: str | None = "World", code: str | None = "XWLD", log: LogSource | None = None
) -> DataFrame:
    """Every decoded record of one series, matched as exact, NULL-safe text."""
    decoded = read_decoded(spark, log or log_source(tables_dir))

    def match(r):
        return r["entity"].eqNullSafe(F.lit(entity)) & r["code"].eqNullSafe(F.lit(code))

    return keep_where(decoded, match).select(*RECORD_ID, "entity", "code", "year", "cases")


def history_rows(observations: DataFrame) -> DataFrame:
    """Decoded observations in the history table's layout."""
    return observations.select(
        "entity", "code", "year", F.col("cases").alias("incidence_number")
    )


def log_history_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None, log: LogSource | None = None) -> DataFrame:
    """Replace the history table with every decoded record that names an area."""
    root = warehouse_or_new(spark, warehouse, "history")
    table = VersionedTable(spark, f"{root}/history", schema=HISTORY_SCHEMA)
    return table.commit(history_rows(log_observations(spark, log or log_source(tables_dir))))


def upsert_forecasts(
    table: VersionedTable, new: DataFrame, writer: str | None = None, batch: int | None = None
) -> DataFrame:
    """Merge ``new`` into the forecast table and return the whole table.

    A stream passes its name and micro-batch id; a replayed batch that is
    already in the table changes nothing.  Write errors propagate and fail
    the job.
    """
    if writer is None or not table.holds_batch(writer, batch):
        table.upsert(new.select(*FORECAST_COLUMNS), writer, batch)
    return table.read()


def forecasts_of_log(
    spark: SparkSession, tables_dir: str, spec: fc.TrendSpec, years=(TARGET_YEAR,), log: LogSource | None = None
) -> DataFrame:
    """Forecasts of every eligible series of the whole log under ``spec``."""
    return fc.forecast(read_decoded(spark, log or log_source(tables_dir)), spec, years)


def log_forecast(spark: SparkSession, tables_dir: str, warehouse: str | None = None, log: LogSource | None = None) -> DataFrame:
    """Non-negative 2026 forecasts of every eligible series in the whole log,
    upserted into the forecast table; returns the new forecasts as written."""
    new = forecasts_of_log(spark, tables_dir, LOG_SPEC, log=log)
    root = warehouse_or_new(spark, warehouse, "forecasts")
    table = forecast_table(spark, f"{root}/forecasts", table_path(tables_dir, FORECAST_TABLE))
    return table.upsert(new)


def forecast_upsert(spark: SparkSession, tables_dir: str, warehouse: str | None = None, log: LogSource | None = None) -> DataFrame:
    """The whole forecast table after merging the log's new forecasts into it."""
    new = forecasts_of_log(spark, tables_dir, LOG_SPEC, log=log)
    root = warehouse_or_new(spark, warehouse, "forecasts")
    table = forecast_table(spark, f"{root}/forecasts", table_path(tables_dir, FORECAST_TABLE))
    return upsert_forecasts(table, new)


def forecast_full_fit(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """2026 forecasts fitted on every labelled row instead of the split."""
    return forecasts_of_log(spark, tables_dir, LOG_SPEC.with_fraction(1.0), log=log)


DEFAULT_HORIZONS = (2026, 2027, 2028, 2029, 2030)


def forecast_horizons(
    spark: SparkSession, tables_dir: str, years: Sequence[int] = DEFAULT_HORIZONS, log: LogSource | None = None
) -> DataFrame:
    """Each eligible series' single trend evaluated at several future years."""
    return forecasts_of_log(spark, tables_dir, LOG_SPEC, years, log=log)


def series_audit(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Rows, labelled rows and training rows of every series, with its status."""
    return fc.series_audit(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC)


def train_test_assignment(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Every labelled record with its side of the hash split."""
    split = fc.assign_split(log_observations(spark, log or log_source(tables_dir)), LOG_SPEC)
    return split.select(*RECORD_ID, "entity", "code", "year", "cases", "is_train")


def series_models(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Fitted trend parameters of every eligible series."""
    return fc.fit_trends(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC)


def decoded_once(spark: SparkSession, tables_dir: str, columns: Sequence[str], log: LogSource | None = None) -> DataFrame:
    """The decoded log, narrowed to ``columns`` and written below the shared checkpoint folder.

    A job that reads the observations twice (the fit, then the test rows)
    parses every payload once this way.
    """
    return settled(read_decoded(spark, log or log_source(tables_dir)).select(*columns), "decoded")


def holdout_predictions(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Held-out records of fitted series with their unclamped trend value."""
    obs = decoded_once(spark, tables_dir, (*RECORD_ID, "entity", "code", "year", "cases"), log=log)
    scored = fc.holdout_predictions(obs, fc.fit_trends(obs, LOG_SPEC), LOG_SPEC)
    return scored.select(*RECORD_ID, "entity", "code", "year", "cases", "prediction")


def holdout_metrics(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """RMSE and R squared of every fitted series on its held-out records."""
    return yearly.holdout_metrics(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC)


def series_scorecard(spark: SparkSession, tables_dir: str, log: LogSource | None = None) -> DataFrame:
    """Status, trend, holdout scores and 2026 forecast of every series."""
    return yearly.scorecard(read_decoded(spark, log or log_source(tables_dir)), LOG_SPEC, TARGET_YEAR)
