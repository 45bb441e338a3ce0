"""Versioned Parquet tables.

A table is a folder of versions and a commit log: a small Parquet table
``commits`` with one row per version, appended only after the version's data
job has committed.  Readers take what the commit log names, so they never see a
half-written version, and a job never touches the version it reads: every
attempt writes to a folder of its own.  Until the first commit, the table reads
as its seed (for example the table an earlier system left behind).  A single
writer per table is assumed.

A version is either the whole table or, for tables with a key, a delta: only the
rows that an upsert inserted or replaced.  Reading merges the last whole version
with the deltas after it, the newest row of each key winning.  After
``COMPACT_AFTER`` deltas the table is written whole again.

A streaming writer adds its name and micro-batch id to the commit, so that a
replayed batch is recognised, whatever other jobs have written in between.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "commits"
COMMIT_SCHEMA = "version bigint, committed_at timestamp, writer string, batch bigint, folder string, is_delta boolean"
COMPACT_AFTER = 20


class VersionedTable:
    """A folder of immutable table versions with an optional seed.

    With ``partition_by``, versions are written in Hive-style partition
    folders, so readers filtering on those columns skip the other folders.
    ``key`` names the columns by which :meth:`upsert` replaces rows; they
    compare as exact text, NULL equal to NULL.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        schema: T.StructType | None = None,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.key = tuple(key)

    def commits(self) -> DataFrame | None:
        """The commit log; None before the first commit."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/{COMMITS}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def versions(self) -> list[int]:
        """Numbers of the committed versions, ascending."""
        log = self.commits()
        return [] if log is None else sorted({r.version for r in log.select("version").collect()})

    def holds_batch(self, writer: str, batch: int) -> bool:
        """Whether a streaming writer has committed this micro-batch."""
        log = self.commits()
        return log is not None and not log.where((F.col("writer") == writer) & (F.col("batch") == batch)).isEmpty()

    def _current(self) -> list[Row]:
        """Commits that make up the table: the last whole version and the deltas after it, in order."""
        log = self.commits()
        if log is None:
            return []
        whole = log.where("NOT is_delta").agg(F.max("version").alias("whole")).where("whole IS NOT NULL")
        recent = log.join(F.broadcast(whole), F.col("version") < F.col("whole"), "left_anti")
        return sorted(recent.collect(), key=lambda row: row["version"])

    def _read_path(self, path: str) -> DataFrame:
        reader = self.spark.read
        if self.schema is None:
            return reader.parquet(path)
        # partition columns come last from the reader; restore schema order
        return reader.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The table as of its last commit, else the seed."""
        current = self._current()
        parts = [self._read_path(f"{self.root}/{row['folder']}") for row in current]
        if self.seed is not None and (not current or current[0]["is_delta"]):
            parts.insert(0, self._read_path(self.seed))
        if not parts:
            if self.schema is not None:
                return self.spark.createDataFrame([], self.schema)
            raise FileNotFoundError(f"table {self.root} has no version and no seed")
        if len(parts) == 1:
            return parts[0]
        rows = parts[0].withColumn("__order", F.lit(0))
        for order, part in enumerate(parts[1:], 1):
            rows = rows.unionByName(part.withColumn("__order", F.lit(order)))
        values = [c for c in parts[0].columns if c not in self.key]
        newest = rows.groupBy(*self.key).agg(*[F.max_by(c, "__order").alias(c) for c in values])
        return newest.select(*parts[0].columns)

    def _write(self, parts: Mapping[str, DataFrame], is_delta: bool, writer: str | None, batch: int | None) -> str:
        """Write every part into a new folder, then commit the folder."""
        log = self.commits()
        last = None if log is None else log.agg(F.max("version")).first()[0]
        version = (last or 0) + 1
        folder = f"v{version:012d}-{uuid.uuid4().hex}"
        for name, df in parts.items():
            output = df.write.mode("errorifexists")
            if self.partition_by:
                output = output.partitionBy(*self.partition_by)
            output.parquet(f"{self.root}/{folder}/{name}".rstrip("/"))
        record = self.spark.createDataFrame(
            [(version, writer, batch, folder, is_delta)],
            "version bigint, writer string, batch bigint, folder string, is_delta boolean",
        ).select("version", F.current_timestamp().alias("committed_at"), "writer", "batch", "folder", "is_delta")
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")
        return f"{self.root}/{folder}"

    def commit(self, df: DataFrame, writer: str | None = None, batch: int | None = None) -> DataFrame:
        """Write ``df`` as the whole table and return that version as read back."""
        return self._read_path(self._write({"": df}, False, writer, batch))

    def upsert(self, rows: DataFrame, writer: str | None = None, batch: int | None = None) -> DataFrame:
        """Insert ``rows``, each replacing the row with its key, and return them as read back.

        Only these rows are written.  Their keys must not repeat.  Upserting
        the same rows again gives the same table.
        """
        written = self._read_path(self._write({"": rows}, True, writer, batch))
        if sum(row["is_delta"] for row in self._current()) > COMPACT_AFTER:
            self.commit(self.read())
        return written

    def commit_parts(self, parts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several named tables as one version, seen together or not at all; returns them as read back."""
        path = self._write(parts, False, None, None)
        return {name: self.spark.read.schema(df.schema).parquet(f"{path}/{name}") for name, df in parts.items()}

    def read_part(self, name: str) -> DataFrame:
        """One of the tables that the last :meth:`commit_parts` wrote."""
        return self.spark.read.parquet(f"{self.root}/{self._current()[-1]['folder']}/{name}")
