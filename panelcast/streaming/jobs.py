"""Streaming ingest, current history and forecast maintenance.

All read the log from its earliest offset, decode each micro-batch with
the same rules as the batch jobs and checkpoint their progress, so a
stopped query resumes where it left off.

* Ingest appends decoded observations to a Parquet history folder through
  the file sink, whose commit log makes every record appear exactly once
  across restarts.
* Current history keeps the newest record of every series and year in the state
  store, and writes the keys whose newest record came with the micro-batch as a
  delta of the history table.  A late record with an older time changes nothing.
* Surge alerts keep, for every series and year, the newest record of that year
  and of the year before in one state row, so a revision or a late record of
  either year raises or withdraws the alert.  Only alerts and withdrawals are written.
* Forecast keeps one fixed-size aggregate per series in the state store
  (counts, means, variance and covariance of the training rows: the same
  mergeable aggregates as the batch fit) and, in update mode, hands the
  series changed by each micro-batch to ``foreachBatch``, which upserts
  their forecasts as a delta of the forecast table; a batch that changes no eligible
  series writes nothing.  The version's commit names the stream, by its
  checkpoint folder, and the batch, so a replayed batch writes nothing.  No
  watermark is set: a late observation of an old year still updates its
  series, and state holds one row per series.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.cleaning import clamp_non_negative
from panelcast.operators import forecast as fc
from panelcast.operators.keys import join_on_keys
from panelcast.operators.newest import record_order
from panelcast.plans.common import LOG_SPEC, TARGET_YEAR, counted_records, decode_log, named_records
from panelcast.plans.log_jobs import history_rows
from panelcast.schemas import OBSERVATION_KEY
from panelcast.sources.log import LogSource, read_log_stream
from panelcast.sources.tables import VersionedTable


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


# State lives on disk with a bounded cache, and each micro-batch stores only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start_stateful(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query that keeps state; the session's own settings stay as they are."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def decoded_stream(spark: SparkSession, source: LogSource, max_per_trigger: int | None = None) -> DataFrame:
    stream = read_log_stream(spark, source, max_per_trigger)
    return named_records(decode_log(stream))


def start_ingest_stream(
    spark: SparkSession,
    source: LogSource,
    history_path: str,
    checkpoint: str,
    max_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every decoded record that names an area to ``history_path``."""
    rows = history_rows(decoded_stream(spark, source, max_per_trigger))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", history_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def _upsert_batches(table: VersionedTable, writer: str, changed_rows: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that upserts the changed rows of a micro-batch, once even if it is replayed."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # persisted: the micro-batch feeds two actions and must run once
        changed = changed_rows(batch).persist()
        try:
            if not changed.isEmpty() and not table.holds_batch(writer, batch_id):
                table.upsert(changed, writer, batch_id)
        finally:
            changed.unpersist()

    return upsert_batch


def start_current_history_stream(
    spark: SparkSession,
    source: LogSource,
    table: VersionedTable,
    checkpoint: str,
    max_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` holding the newest count of every series and year."""
    records = counted_records(decode_log(read_log_stream(spark, source, max_per_trigger)))
    # the time of the micro-batch tells which keys it has changed
    stamped = records.withColumn("arrived", F.current_timestamp())
    newest = F.max(F.struct(record_order().alias("order"), "cases", "arrived")).alias("newest")
    state = stamped.groupBy(*OBSERVATION_KEY).agg(newest, F.max("arrived").alias("touched"))

    def changed_rows(batch: DataFrame) -> DataFrame:
        return batch.where("newest.arrived = touched").select(
            *OBSERVATION_KEY,
            F.col("newest.cases").alias("incidence_number"),
            F.col("newest.order.timestamp").alias("published_at"),
        )

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(table, checkpoint, changed_rows))
        .option("checkpointLocation", checkpoint)
    )
    return _start_stateful(spark, _trigger(writer, available_now, interval))


def start_surge_stream(
    spark: SparkSession,
    source: LogSource,
    table: VersionedTable,
    checkpoint: str,
    factor: float = 2.0,
    max_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` holding an alert for every current count of at least ``factor`` times that of the year before.

    The count must be above 0, the one before at least 0.
    """
    records = counted_records(decode_log(read_log_stream(spark, source, max_per_trigger)))
    record = F.struct(record_order().alias("order"), "cases", F.current_timestamp().alias("arrived"))
    # every count stands for its own year and is the earlier one of the next year
    roles = F.array(
        F.struct(F.col("year"), F.lit(False).alias("is_before")),
        F.struct(F.try_add("year", F.lit(1)).alias("year"), F.lit(True).alias("is_before")),
    )
    compared = records.select("entity", "code", record.alias("record"), F.inline(roles)).where("year IS NOT NULL")
    state = compared.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.when(~F.col("is_before"), F.col("record"))).alias("current"),
        F.max(F.when(F.col("is_before"), F.col("record"))).alias("before"),
        F.max("record.arrived").alias("touched"),
    )

    def changed_rows(batch: DataFrame) -> DataFrame:
        cases, previous = F.col("current.cases"), F.col("before.cases")
        surging = (cases > 0) & (previous >= 0) & (cases >= factor * previous)
        rows = batch.where(F.greatest("current.arrived", "before.arrived") == F.col("touched")).select(
            *OBSERVATION_KEY,
            cases.alias("cases"),
            previous.alias("previous_cases"),
            F.when(previous != 0, cases / previous).alias("growth"),
            F.coalesce(surging, F.lit(False)).alias("raised"),
        )
        standing = table.read().where("raised").select(*OBSERVATION_KEY)
        return rows.where("raised").unionByName(join_on_keys(rows.where("NOT raised"), standing, OBSERVATION_KEY, "left_semi"))

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(table, checkpoint, changed_rows))
        .option("checkpointLocation", checkpoint)
    )
    return _start_stateful(spark, _trigger(writer, available_now, interval))


def forecasts_from_stats(stats: DataFrame, spec: fc.TrendSpec, target: int) -> DataFrame:
    """Forecast rows of the eligible series among aggregated stats rows."""
    done = fc.finish_stats(fc.drop_incomplete_keys(stats, spec), spec).where(
        F.col("status") == fc.STATUS_OK
    )
    value = clamp_non_negative(fc.trend_value(F.lit(float(target))))
    return done.select(
        *spec.keys, F.lit(target).cast("int").alias("year"), value.alias("predicted_cases")
    )


def start_forecast_stream(
    spark: SparkSession,
    source: LogSource,
    table: VersionedTable,
    checkpoint: str,
    spec: fc.TrendSpec = LOG_SPEC,
    target: int = TARGET_YEAR,
    max_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` holding the current forecast of every eligible series."""
    records = decode_log(read_log_stream(spark, source, max_per_trigger))
    stats = records.groupBy(*spec.keys).agg(
        *fc.stats_aggregates(spec)
    )

    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(table, checkpoint, lambda batch: forecasts_from_stats(batch, spec, target)))
        .option("checkpointLocation", checkpoint)
    )
    return _start_stateful(spark, _trigger(writer, available_now, interval))
