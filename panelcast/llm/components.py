"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, smallest``: for each linked node, the smallest node that links reach from it.

    ``links`` has integer columns ``a`` and ``b``.  Every round hands the
    smallest node known to the neighbours and then follows it one step on,
    which at least halves the way to the end of a chain.  Rounds end when
    nothing changes.  Sums per node are formed before rows move.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("next")).where("a != b")
    both = saved(both.union(both.select("next", "node")).distinct(), "components-links")
    known = saved(
        both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("smallest")), "components-nodes"
    )
    while True:
        heard = both.join(known.select(F.col("node").alias("next"), "smallest"), "next").groupBy("node").agg(
            F.min("smallest").alias("heard")
        )
        nearer = known.join(heard, "node").select(
            "node", F.col("smallest").alias("before"), F.least("smallest", "heard").alias("middle")
        )
        onward = known.select(F.col("node").alias("middle"), F.col("smallest").alias("end"))
        after = saved(
            nearer.join(onward, "middle", "left").select(
                "node", "before", F.least("middle", "end").alias("smallest")
            ),
            "components-nodes",
        )
        known = after.select("node", "smallest")
        if after.where("smallest != before").isEmpty():
            return known
