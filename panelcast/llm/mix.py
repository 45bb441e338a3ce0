"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it.
Among all rates that meet the word targets, entropy balancing picks those
closest to "each word once": the minimiser of ``sum size * r * (log r - 1)``
under ``sum size * r = target`` for each value of each balanced column.  Its
dual is convex, with one multiplier per constraint, and gives the rates as
``r = min(max_copies, exp(sum of the document's multipliers))``.

Documents that share the values of all balanced columns share their rate, so
the Newton steps run on the distributed table of such cells.  Whole copies
then follow the rates as closely as the documents' sizes allow.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import saved, word_count

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
FILLS = (4, 2, 2)  # runs through a source's documents for the first further copy, the second, the third
MAX_STEPS = 60
TOLERANCE = 1e-9


def weighted_targets(
    sizes: DataFrame, by: str, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_COPIES
) -> DataFrame:
    """``by, source_size, target`` per source, from ``by, size`` rows.

    Sources in code-point order, NULL last, take the weights in turn and share
    the total size by them.  A target stops at ``cap`` times its source's
    size; what is over goes to the others by weight until none is above.
    """
    turn = Window.orderBy(F.col(by).asc_nulls_last())
    totals = sizes.groupBy(by).agg(F.sum("size").cast("double").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn("weight", F.element_at(cycle, ((F.row_number().over(turn) - 1) % len(weights)) + 1))
    # a source fills up when the common level (target / weight) reaches its own limit;
    # in order of those limits, each source sees the level left by the full ones before it
    limit = cap * F.col("source_size") / F.col("weight")
    filling = Window.orderBy("limit", F.col(by).asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighted.withColumn("limit", limit).withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap * F.col("source_size")).over(before), F.lit(0.0)))
        / F.sum("weight").over(onward),
    )
    level = F.max(F.when(F.col("level") < F.col("limit"), F.col("level"))).over(everything)
    return levels.withColumn("common", level).select(
        by,
        F.col("source_size").cast("long").alias("source_size"),
        F.when(F.col("level") >= F.col("limit"), cap * F.col("source_size"))
        .otherwise(F.col("weight") * F.col("common"))
        .alias("target"),
    )


def balance(cells: DataFrame, targets: Mapping[str, DataFrame], cap: int = MAX_COPIES) -> DataFrame:
    """Add to each cell the ``rate`` that meets the targets.

    ``cells`` has the balanced columns and ``size``; ``targets`` maps each
    balanced column to a table of its values and their ``target``.  Each
    Newton step sums words and curvature per value over all cells; within one
    column the constraints do not interact, so the steps take the columns in
    turn.  Steps are limited to 1, which keeps an exponential from overshooting.
    """
    state = saved(cells.withColumn("multiplier", F.lit(0.0)), "mix-cells")
    rate = F.least(F.lit(float(cap)), F.exp("multiplier"))
    columns = list(targets)
    for step in range(MAX_STEPS):
        by = columns[step % len(columns)]
        words = F.sum(F.col("size") * rate)
        slope = F.sum(F.when(F.exp("multiplier") < cap, F.col("size") * F.exp("multiplier")))
        sums = state.groupBy(by).agg(words.alias("words"), slope.alias("slope"))
        goal = targets[by].select(F.col(by).alias("value"), "target")
        gap = F.col("target") - F.col("words")
        moves = sums.join(goal, sums[by].eqNullSafe(goal["value"])).select(
            "value",
            F.when(F.abs(gap) <= TOLERANCE * F.col("target"), 0.0)
            .when(F.col("target") <= 0, -1.0)
            .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), gap / F.col("slope"))))
            .alias("move"),
        )
        moved = state.join(moves, state[by].eqNullSafe(moves["value"]), "left").select(
            *[state[c] for c in state.columns if c != "multiplier"],
            (F.col("multiplier") + F.coalesce("move", F.lit(0.0))).alias("multiplier"),
            F.coalesce("move", F.lit(0.0)).alias("move"),
        )
        state = saved(moved, "mix-cells")
        largest = state.agg(F.max(F.abs("move"))).first()[0]
        state = state.drop("move")
        still = 0 if (largest or 0.0) > 0.0 else (still + 1 if step else 1)
        if still >= len(columns):
            break
    return state.select(*cells.columns, rate.alias("rate"))


def order_in_source(doc_id: Column) -> Column:
    """A fixed pseudo-random order of the documents."""
    return F.xxhash64(doc_id.cast("string"), F.lit("mix"))


def fill(sizes: DataFrame, gaps: DataFrame, allowed: Column) -> DataFrame:
    """Take documents in hash order while they fit into their source's gap.

    Considers documents of ``allowed`` sources past the last cut that are no
    larger than the gap.  Adds that run as a cut ``(after, last, most)`` and returns the
    sources with what is left of their gaps.  Sums go over hash bins first and
    then within a bin, so no source is sorted in one task.
    """
    rest = (
        sizes.alias("s")
        .join(gaps.alias("g"), F.col("s.by").eqNullSafe(F.col("g.by")))
        .where(allowed & (F.col("place") > F.col("after")) & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
        .select("s.by", "place", "size", "gap", F.shiftright("place", 52).alias("bin"))
    )
    in_turn = Window.partitionBy("by").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = rest.groupBy("by", "bin").agg(F.sum("size").alias("words")).select(
        F.col("by").alias("start_by"), F.col("bin").alias("start_bin"),
        F.coalesce(F.sum("words").over(in_turn), F.lit(0)).alias("start"),
    )
    within = Window.partitionBy("by", "bin").orderBy("place")
    taken = (
        rest.join(starts, F.col("by").eqNullSafe(F.col("start_by")) & (F.col("bin") == F.col("start_bin")))
        .where(F.col("start") <= F.col("gap"))
        .withColumn("reached", F.col("start") + F.sum("size").over(within))
        .where(F.col("reached") <= F.col("gap"))
        .groupBy("by").agg(F.max("place").alias("last"), F.max("reached").alias("reached"))
    )
    cut = F.struct("after", "last", F.col("gap").alias("most"))
    return saved(
        gaps.alias("g").join(taken.alias("t"), F.col("g.by").eqNullSafe(F.col("t.by")), "left").select(
            "g.by",
            "whole",
            (F.col("gap") - F.coalesce("reached", F.lit(0))).alias("gap"),
            F.coalesce("last", "after").alias("after"),
            F.when(F.col("last").isNull(), F.col("cuts")).otherwise(F.array_append("cuts", cut)).alias("cuts"),
        ),
        "mix-cuts",
    )


def rounding(sizes: DataFrame, rates: DataFrame, cap: int) -> DataFrame:
    """Per source, the whole copies of every document and which documents get more.

    ``sizes`` has ``by, place, size`` per document, ``rates`` has ``by, size,
    rate`` per source.  The first run leaves a gap smaller than one document;
    later ones fill it with smaller documents.  Where one document outweighs the
    gap, the others may get further copies, up to ``cap``.
    """
    gaps = rates.select(
        "by",
        F.floor("rate").cast("int").alias("whole"),
        (F.col("size") * (F.col("rate") - F.floor("rate"))).alias("gap"),
        F.lit(-(2**63)).alias("after"),
        F.array().cast("array<struct<after:bigint,last:bigint,most:double>>").alias("cuts"),
    )
    for copy, runs in enumerate(FILLS[:cap], 1):
        gaps = gaps.withColumn("after", F.lit(-(2**63)))
        for _ in range(runs):
            gaps = fill(sizes, gaps, F.col("whole") + copy <= cap)
    return gaps.select("by", "whole", "cuts")


def mix_sources(
    docs: DataFrame,
    by: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    cap: int = MAX_COPIES,
) -> DataFrame:
    """All documents with ``size, source_size, target`` and ``copies``.

    Size is the number of words (0 for NULL).  ``copies`` runs from 0 to
    ``cap``; repeated over its documents, a source's words stay below its
    target by less than its smallest document left out.  NULL is a source of its own.  The choice depends
    on the ids alone, so reruns agree; rows that repeat an id get the same
    copies.  An empty table gives an empty result.  Columns of ``docs`` named
    like the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies", "place", "whole", "cuts", "mix_by")
    docs = docs.drop(*[c for c in added if c not in (by, id_col, text_col)])
    sizes = saved(
        docs.select(F.col(by).alias("by"), order_in_source(F.col(id_col)).alias("place"), word_count(F.col(text_col)).alias("size")),
        "mix-sizes",
    )
    targets = saved(weighted_targets(sizes, "by", weights, cap), "mix-targets")
    cells = sizes.groupBy("by").agg(F.sum("size").alias("size"))
    rates = balance(cells, {"by": targets}, cap)
    rounded = rounding(sizes, rates, cap)
    plan = saved(
        targets.alias("t")
        .join(rounded.alias("r"), F.col("t.by").eqNullSafe(F.col("r.by")))
        .select(F.col("t.by").alias("mix_by"), "source_size", "target", "whole", "cuts"),
        "mix-plan",
    )
    place, size = order_in_source(F.col(id_col)), word_count(F.col(text_col))
    more = F.filter(
        "cuts",
        lambda cut: (F.col("place") > cut["after"]) & (F.col("place") <= cut["last"]) & (F.col("size") <= cut["most"]),
    )
    return (
        docs.withColumns({"place": place, "size": size})
        .join(plan, docs[by].eqNullSafe(plan["mix_by"]))
        .select(*docs.columns, "size", "source_size", "target", (F.col("whole") + F.size(more)).alias("copies"))
    )
