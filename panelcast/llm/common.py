"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import new_work_dir

# A word is a run of characters other than the six ASCII white-space ones.
# ``bytes.split()`` in Python separates at exactly the same characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and gives Spark the true size
    of the result, from which it decides on its own whether to broadcast it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
