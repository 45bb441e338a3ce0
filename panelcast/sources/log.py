"""The observation message log.

A log is either a Kafka topic, given as a dict of Kafka source options
(``kafka.bootstrap.servers``, ``subscribe`` or ``topic``), or a folder (or
list of folders and files) of Parquet files holding records in the layout
Spark's Kafka source returns: ``key, value, topic, partition, offset,
timestamp, timestampType``.  Both read the whole log from the earliest
offset; both can be read as a stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.schemas import LOG_SCHEMA

LogSource = str | Sequence[str] | Mapping[str, str]


def _is_kafka(source: LogSource) -> bool:
    return isinstance(source, Mapping)


def _paths(source: LogSource) -> list[str]:
    return [source] if isinstance(source, str) else list(source)


def read_log(spark: SparkSession, source: LogSource) -> DataFrame:
    """Bounded read of the whole log, from the earliest to the latest offset.

    Kafka offset ranges are split into at least as many tasks as the
    cluster has cores (``minPartitions``); a Parquet log is read in its
    file splits.
    """
    if _is_kafka(source):
        cores = spark.sparkContext.defaultParallelism
        options = {"minPartitions": str(cores), **dict(source)}
        return (
            spark.read.format("kafka")
            .options(**options)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    return spark.read.schema(LOG_SCHEMA).parquet(*_paths(source))


def spread_for_decoding(log: DataFrame, tasks: int | None) -> DataFrame:
    """Hash-distribute the records over ``tasks`` tasks by record id; as read when None.

    Decoding JSON is the costly step of every log job.  A log of many files is
    decoded where it is read, with no shuffle; one that is a single file of one
    row group is read by one task and gains from being spread first.
    """
    return log.repartition(tasks, "partition", "offset") if tasks else log


def largest_offset(spark: SparkSession, source: LogSource | None, folder: str) -> DataFrame:
    """One row with the largest offset in a log and in the segments of a folder."""
    offsets = read_log(spark, source).select("offset") if source is not None else None
    try:
        written = read_log(spark, log_folder_segments(folder)).select("offset")
        offsets = written if offsets is None else offsets.union(written)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    if offsets is None:
        offsets = spark.createDataFrame([], "offset long")
    return offsets.agg(F.max("offset").alias("max_offset"))


BATCH_BYTES = 256 << 20


def read_log_stream(
    spark: SparkSession, source: LogSource, max_per_trigger: int | None = None
) -> DataFrame:
    """The log as a stream from the earliest offset.

    For Kafka, ``max_per_trigger`` caps offsets per micro-batch and each
    batch's offset ranges are split over at least as many tasks as there
    are cores; for a Parquet folder it caps files per micro-batch.  Each new Parquet file in
    the folder is a new log segment.  Without a cap, a folder's micro-batches take about
    ``BATCH_BYTES`` each, so that memory does not grow with the log.
    """
    if _is_kafka(source):
        cores = spark.sparkContext.defaultParallelism
        reader = (
            spark.readStream.format("kafka")
            .options(**{"minPartitions": str(cores), **dict(source)})
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    paths = _paths(source)
    if len(paths) != 1:
        raise ValueError("a streamed Parquet log is one folder or glob")
    return reader.parquet(_as_glob(paths[0]))


def _as_glob(path: str) -> str:
    """``parent/{name}``: a glob matching exactly ``path``, file or folder.

    A file stream given a plain path treats it as its base folder and so
    rejects a single file; given a glob it watches whatever matches.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    escaped = name.replace("\\", "\\\\").replace(",", "\\,").replace("}", "\\}")
    return f"{parent}/{{{escaped}}}"


def append_to_log(
    messages: DataFrame,
    target: LogSource,
    topic: str,
    num_partitions: int = 6,
    base_offset: DataFrame | None = None,
) -> DataFrame:
    """Append unkeyed messages (a ``key, value`` frame) to the log.

    For Kafka the write is a plain ``write.format('kafka')`` of ``key`` and
    ``value``; the broker assigns partitions and offsets and the writer
    flushes every send before the job ends.  For a Parquet log folder the
    new segment is a new sub-folder ``segment-<id>``; its records get log
    partitions by Spark task and offsets above
    ``base_offset``'s single ``max_offset`` value (offsets may leave gaps,
    as in Kafka), so ``(topic, partition, offset)`` stays unique.
    Returns the records as they were written.
    """
    if _is_kafka(target):
        options = dict(target)
        options.pop("subscribe", None)
        (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**options)
            .option("topic", topic)
            .save()
        )
        return messages.select("key", "value")
    start = F.lit(0).cast("long")
    records = messages.withColumn("__seq", F.monotonically_increasing_id())
    if base_offset is not None:
        records = records.crossJoin(F.broadcast(base_offset.select("max_offset").limit(1)))
        start = F.coalesce(F.col("max_offset") + 1, F.lit(0).cast("long"))
    records = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(num_partitions)).cast("int").alias("partition"),
        (start + F.col("__seq")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    paths = _paths(target)
    if len(paths) != 1:
        raise ValueError("append to one log folder")
    segment = f"{paths[0].rstrip('/')}/segment-{uuid.uuid4().hex}"
    records.write.mode("errorifexists").parquet(segment)
    return records.sparkSession.read.schema(LOG_SCHEMA).parquet(segment)


def joint_log(source: LogSource, folder: str) -> LogSource:
    """A log and the segments that :func:`append_to_log` has written into ``folder``, as one source."""
    return [*_paths(source), log_folder_segments(folder)]


def log_folder_segments(folder: str) -> str:
    """Glob of every segment written by :func:`append_to_log` into ``folder``."""
    return f"{folder.rstrip('/')}/segment-*"
