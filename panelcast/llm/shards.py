"""Splitting a collection into shards of equal bytes by a histogram sort.

Documents are ordered by a hash of their text.  The cuts between shards are
found by counting bytes below candidate keys, in ever finer slices around each
cut, until a slice holds less than the tolerance; only then do rows move, once.

Copies of one text stay in one shard.  Groups of copies that outweigh the
tolerance are placed first, each whole in the emptiest shard, and the cuts
even out the rest around them.  Only a group too large for that is spread.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import saved

SHARDS = 8
TOLERANCE = 0.005  # of a shard's fair share
SLICE_BITS = 12  # a slice is cut into 4096 finer ones per step
ORDER_BINS = 1024


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus 1 for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def place_groups(groups: list[tuple[int, int]], shards: int, fair: float) -> tuple[dict[int, int], list[float]]:
    """Put large groups, heaviest first, into the emptiest shards while they fit.

    Returns the shard by group key and the room left in each shard.
    """
    room = [(-fair, shard) for shard in range(shards)]
    heapq.heapify(room)
    placed = {}
    for key, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        free, shard = room[0]
        if size <= -free:
            placed[key] = shard
            heapq.heapreplace(room, (free + size, shard))
    left = [0.0] * shards
    for free, shard in room:
        left[shard] = -free
    return placed, left


def find_cuts(places: DataFrame, goals: list[float], tolerance: float) -> list[int]:
    """For each goal, a key below which about that many bytes lie.

    ``places`` has ``place``, a non-negative 63-bit key, and ``size``.  Every
    step counts the bytes of each finer slice of the slices that hold a goal,
    over all partitions; the driver sees at most ``len(goals) * 4096`` sums.
    """
    cuts: dict[int, int] = {}
    open_slices = {0: (0.0, list(range(len(goals))))}  # slice prefix: bytes below it, goals in it
    depth = 0
    while open_slices and depth < 63:
        width = 63 - depth
        finer = max(0, width - SLICE_BITS)
        counted: dict[int, list[tuple[int, int]]] = {}
        inside = places if depth == 0 else places.where(F.shiftright("place", width).isin(list(open_slices)))
        for row in inside.groupBy(F.shiftright("place", finer).alias("slice")).agg(F.sum("size").alias("size")).collect():
            counted.setdefault(row["slice"] >> (width - finer), []).append((row["slice"], row["size"]))
        narrowed: dict[int, tuple[float, list[int]]] = {}
        for prefix, (below, wanted) in open_slices.items():
            slices, step = sorted(counted.get(prefix, [])), 0
            for goal in sorted(wanted, key=goals.__getitem__):
                while step < len(slices) and below + slices[step][1] < goals[goal]:
                    below += slices[step][1]
                    step += 1
                if step == len(slices):
                    cuts[goal] = (prefix + 1) << width
                    continue
                at, size = slices[step]
                if size <= tolerance or finer == 0:
                    nearer = goals[goal] - below > below + size - goals[goal]
                    cuts[goal] = (at + nearer) << finer
                else:
                    narrowed.setdefault(at, (below, []))[1].append(goal)
        open_slices, depth = narrowed, 63 - finer
    return [min(cuts[goal], 2**63 - 1) for goal in range(len(goals))]


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    Shards run from 0 and hold nearly equal bytes; slots run without gaps from
    0 within each shard, in an order fixed by the ids.  A NULL text counts as
    empty.  Rows that repeat an id are placed each on its own.  An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    positive = F.lit(2**63 - 1)
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_size(text).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).bitwiseAND(positive).alias("group"),
            F.xxhash64(F.col(id_col).cast("string"), F.lit("shard")).bitwiseAND(positive).alias("own"),
        ),
        "shard-sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    fair = total / shards
    # at most shards / TOLERANCE groups can be this heavy
    heavy = rows.groupBy("group").agg(F.sum("size").alias("size")).where(F.col("size") > TOLERANCE * fair).collect()
    placed, room = place_groups([(g["group"], g["size"]) for g in heavy], shards, fair)
    homes = docs.sparkSession.createDataFrame(
        [(g["group"], placed.get(g["group"])) for g in heavy], "heavy long, home int"
    )
    located = rows.join(F.broadcast(homes), F.col("group") == F.col("heavy"), "left").withColumn(
        "place", F.when(F.col("heavy").isNotNull(), F.col("own")).otherwise(F.col("group"))
    )
    goals = [sum(room[: shard + 1]) for shard in range(shards - 1)]
    cuts = find_cuts(located.where("home IS NULL").select("place", "size"), goals, TOLERANCE * fair)
    by_key = sum((F.when(F.col("place") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    sharded = located.select(
        "doc_id", "size", "text_crc32", F.coalesce("home", by_key).cast("int").alias("shard"), "own",
        F.shiftright("own", 63 - ORDER_BINS.bit_length() + 1).alias("bin"),
    )
    return with_slots(saved(sharded, "shard-rows"))


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, bin by bin, so that no shard is sorted in one task."""
    ahead = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "bin").count().select(
        "shard", "bin", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "bin").orderBy("own", "doc_id", "text_crc32")
    return (
        rows.withColumn("turn", F.row_number().over(within))
        .join(starts, ["shard", "bin"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("turn") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents in slot order, one folder ``shard=N`` per shard."""
    placed = assignment.select(F.col("doc_id").alias(id_col), "shard", "slot")
    docs.drop("shard", "slot").join(placed, id_col).repartition("shard", F.shiftright("slot", 20)).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
