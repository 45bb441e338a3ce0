"""CSV drops of observations.

A drop is a UTF-8 CSV file (or folder of files) with a header row; an
empty cell is NULL.  Columns are matched by their header names, never by
position, and cell text is kept exactly: no trimming, no NaN handling for
text columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.schemas import CODE_KEY, ENTITY_KEY, MEASURE, YEAR_KEY

# Header names of a drop and the observation columns they fill.
DEFAULT_COLUMNS = {
    "entity": "entity",
    "code": "code",
    "year": "year",
    "incidence_number": "cases",
}
# Those of a drop as its source publishes it, named like the keys of log messages.
SOURCE_COLUMNS = {ENTITY_KEY: "entity", CODE_KEY: "code", YEAR_KEY: "year", MEASURE: "cases"}

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',  # a quote inside a quoted cell is written twice
    "enforceSchema": "false",  # files whose headers differ fail instead of shifting columns
    "mode": "PERMISSIVE",
}


def read_observation_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Mapping[str, str] = DEFAULT_COLUMNS,
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Typed observation rows from a CSV drop.

    Every cell is read as text and then cast by name: ``year`` to int and
    the measure to double by default (``types`` maps output columns to
    other types).  Integer text and decimal text parse to their value;
    text that does not parse gives NULL rather than failing the job.
    All files must have the same header.  Large files are split across tasks.
    Only a drop whose quoted cells hold line breaks needs ``multi_line``, for
    which each of its files is read in one task.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(paths)
    wanted = {"year": "int", "cases": "double"}
    if types:
        wanted.update(types)
    out = []
    for header, name in columns.items():
        c = F.col(f"`{header}`")
        kind = wanted.get(name)
        out.append((c.try_cast(kind) if kind else c).alias(name))
    return raw.select(*out)
