"""Similarity join of documents on word n-grams, by PartEnum signatures.

A document is the set of its word n-grams.  Two sets with a Jaccard
similarity of at least ``num / den`` differ in few elements for their size, so
within a band of sizes the number of differing elements is bounded by some k.
The feature domain is cut into k // 2 + 1 parts, in one of which two such sets
differ at most once, and each part into three, two of which then agree.  A
signature is a hash of the set's elements in two of the three; similar sets
always share one.

Sets that share a signature form a bucket.  Buckets shrink to distinct groups of
sets: pairs in small buckets, blocks of a fixed size in large ones.  Their members
are compared twice: first by short sketches, which part most sets that only share
a common phrase, then exactly.  Each comparison returns only the links that
connect its members, so a group of copies gives as many links as it has members.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import saved
from panelcast.llm.components import smallest_reachable

PAIRED = 8  # buckets up to this size are compared pair by pair
BLOCK = 1024
MOST_BLOCKS = 16  # clusters of more blocks keep their separate groups
BLOCK_ELEMENTS = 1_000_000  # shingles of a block, 8 MB
BROADCAST_ROWS = 1_000_000  # 16 MB of groups and document ids

MIX = np.uint64(0x9E3779B97F4A7C15)
SUBSETS = ((0, 1), (0, 2), (1, 2))
SKETCH_BITS = 2048
LONG_SKETCH = 8  # times as many bits for sets of more elements than SKETCH_BITS
CUTS = 8  # ways to cut a set into parts before empty ones are accepted


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, A-Z in lower case."""
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for shift in range(width):
        mixed = mixed * MIX + (hashes[shift : len(tokens) - width + 1 + shift] ^ (mixed >> np.uint64(32)))
    return np.unique(scramble(mixed))


@cache
def spare_parts(smallest: int, needed: int) -> int:
    """How many parts to add to those needed, so that the sets of a band get by with the fewest signatures.

    More parts are emptier, fewer leave less room for empty ones; a set with too many empty ones is cut again.
    """

    def cost(slack: int) -> float:
        parts = needed + slack
        lacking = 3 * parts * math.exp(-2 * smallest / (3 * parts))  # expected parts with two empty thirds
        enough = sum(math.exp(i * math.log(lacking) - lacking - math.lgamma(i + 1)) for i in range(slack + 1))
        return parts / max(enough, 1 / CUTS)

    return min(range(needed + 1), key=cost)


class Bands:
    """Bands of set sizes, each with the parameters of its signatures.

    Band i starts from smaller sets of ``low[i]`` to ``low[i + 1] - 1`` elements
    and reaches up to the largest partner such a set can have.
    """

    def __init__(self, num: int, den: int, largest: int = 1 << 32):
        self.num, self.den = num, den
        self.low = [1]
        while self.low[-1] <= largest:
            low = self.low[-1]
            self.low.append(low + max(1, low // 10 if low < 64 else low * 4 // 10))

    def of(self, size: int) -> list[tuple[int, int, int]]:
        """``(band, parts, slack)`` of every band that a set of this size belongs to."""
        found = []
        band = bisect_right(self.low, size) - 1
        while band >= 0:
            top = self.low[band + 1] - 1
            if size > top * self.den // self.num:
                break
            differing = top * (self.den - self.num) // self.num
            if differing:  # else only equal sets are similar
                slack = spare_parts(self.low[band], differing // 2 + 1)
                found.append((band, differing // 2 + 1 + slack, slack))
            band -= 1
        return found


def signatures(elements: np.ndarray, bands: Bands) -> np.ndarray:
    """The signatures of one set.

    ``slack`` more parts than needed leave ``slack + 1`` parts in which similar
    sets nearly agree.  Signatures of two empty thirds would bring unrelated sets
    together and are left out.  That can part two similar sets only if both have
    such thirds in more than ``slack`` parts.  Each such set is therefore cut anew
    by other hashes, and only the last cut keeps all of its signatures.
    """
    made = []
    for band, parts, slack in bands.of(len(elements)):
        for cut in range(CUTS):
            seed = np.uint64(((band + 1) << 40) + (cut << 32))
            place = scramble(elements + seed)
            cell = (place % np.uint64(3 * parts)).astype(np.int64)
            weights = scramble(place)
            order = np.argsort(cell, kind="stable")
            sums = np.zeros(3 * parts, np.uint64)
            filled, starts = np.unique(cell[order], return_index=True)
            sums[filled] = np.add.reduceat(weights[order], starts)
            sums, there = sums.reshape(parts, 3), np.bincount(cell, minlength=3 * parts).reshape(parts, 3) > 0
            keep = np.stack([there[:, a] | there[:, b] for a, b in SUBSETS], axis=1)
            enough = np.count_nonzero(~keep.all(axis=1)) <= slack
            if not enough and cut == CUTS - 1:
                keep[:] = True
            names = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + seed
            pairs = np.stack([scramble(sums[:, a]) + sums[:, b] for a, b in SUBSETS], axis=1)
            made.append(scramble(scramble(names) + pairs)[keep])
            if enough:
                break
    return np.concatenate(made) if made else np.empty(0, np.uint64)


def sketch(elements: np.ndarray) -> bytes:
    """Whether an odd number of elements falls on each bit; two sets differ in at least as many elements as bits."""
    bits = SKETCH_BITS * (LONG_SKETCH if len(elements) > SKETCH_BITS else 1)
    return np.packbits(np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def differing_bits(sketches: list[bytes]) -> Callable[[int], np.ndarray]:
    """A function from one sketch's position to the number of bits in which each sketch differs from it.

    Long sketches are folded to meet short ones.
    """
    whole = [np.frombuffer(s, np.uint64).reshape(-1, SKETCH_BITS // 64) for s in sketches]
    short = np.stack([np.bitwise_xor.reduce(s, axis=0) for s in whole])
    is_long = np.array([len(s) > 1 for s in whole])
    places = np.cumsum(is_long) - 1
    long = np.stack([s.ravel() for s in whole if len(s) > 1]) if is_long.any() else short[:0]

    def differing(one: int) -> np.ndarray:
        found = np.bitwise_count(short ^ short[one]).sum(axis=1, dtype=np.int64)
        if is_long[one]:
            found[is_long] = np.bitwise_count(long ^ long[places[one]]).sum(axis=1, dtype=np.int64)
        return found

    return differing


EMIT_SCHEMA = "key long, node long, size long, sketch binary"
ITEM_SCHEMA = "kind string, key long, node long, size long, sketch binary"
ITEM_NAMES = ["kind", "key", "node", "size", "sketch"]


def emit(bands: Bands, words: int):
    """Per text a row ``(doc_id, set, size, sketch)``, and for each new set its ``(signature, set, -1, NULL)`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, sets, sizes, sketches, found = batch.column(0).to_pylist(), [], [], [], []
            for text in batch.column(1):
                elements = shingles(text.as_py(), words)
                name = xxhash.xxh3_64_intdigest(elements.tobytes()) & (2**63 - 1)
                sets.append(name)
                sizes.append(len(elements))
                sketches.append(sketch(elements))
                if len(elements) and name not in seen:
                    seen.add(name)
                    made = signatures(elements, bands).view(np.int64)
                    found.append((made, np.full(len(made), name)))
                if sum(len(made) for made, _ in found[-1:]) and len(found) >= 500:
                    yield _rows(*map(np.concatenate, zip(*found, strict=True)))
                    found = []
            if found:
                yield _rows(*map(np.concatenate, zip(*found, strict=True)))
            yield _rows(ids, sets, sizes, sketches)

    return run


def _rows(keys, nodes, sizes=None, sketches=None) -> pa.RecordBatch:
    sizes = np.full(len(keys), -1) if sizes is None else sizes
    sketches = pa.nulls(len(keys), pa.binary()) if sketches is None else pa.array(sketches, pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), sketches],
        names=ITEM_NAMES[1:],
    )


def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by size (signatures first), key and node: the documents, and the members of buckets.

    A small bucket gives one group per pair, named by its two sets; a larger
    one a group named by all of them, so that equal buckets fall together.  A
    bucket over ``BLOCK`` sets keeps its signature as name and numbers its blocks.
    """

    def flush(key: int, members: np.ndarray, block: int) -> list[tuple[str, int, int, int]]:
        if block or len(members) == BLOCK:
            return [("block", key, int(n), block) for n in members]
        if len(members) > PAIRED:
            name = int(np.add.reduce(scramble(members.view(np.uint64))).view(np.int64))
            return [("group", name, int(n), 0) for n in members]
        rows = []
        for i, first in enumerate(members):
            for second in members[i + 1 :]:
                name = int(scramble(np.array([first, second]).view(np.uint64) + np.uint64(1)).sum().view(np.int64))
                rows += [("group", name, int(first), 0), ("group", name, int(second), 0)]
        return rows

    def pack(rows: list[tuple[str, int, int, int]]) -> pa.RecordBatch:
        kinds, *numbers = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(kinds), *(pa.array(n, pa.int64()) for n in numbers), pa.nulls(len(rows), pa.binary())], names=ITEM_NAMES
        )

    last_key, held, block = None, np.empty(0, np.int64), 0
    for batch in batches:
        keys, nodes, sizes = (column.to_numpy() for column in batch.columns[:3])
        signed = int(np.searchsorted(sizes, 0))
        if signed < len(keys):
            documents = [pa.array(["document"] * (len(keys) - signed)), *(c.slice(signed) for c in batch.columns)]
            yield pa.RecordBatch.from_arrays(documents, names=ITEM_NAMES)
        keys, nodes = keys[:signed], nodes[:signed]
        if not signed:
            continue
        fresh = np.r_[True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])]
        keys, nodes = keys[fresh], nodes[fresh]
        starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
        ends = np.r_[starts[1:], len(keys)]
        shared = np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(keys)))
        rows = []
        for start, end in zip(starts[shared].tolist(), ends[shared].tolist(), strict=True):
            key, members = int(keys[start]), nodes[start:end]
            if key != last_key:
                if len(held) > 1 or block:
                    rows += flush(last_key, held, block)
                last_key, held, block = key, members, 0
            else:
                held = np.concatenate([held, members[members > held[-1]] if len(held) else members])
            while len(held) > BLOCK:
                rows += flush(key, held[:BLOCK], block)
                held, block = held[BLOCK:], block + 1
        if rows:
            yield pack(rows)
    if len(held) > 1 or block:
        rows = flush(last_key, held, block)
        if rows:
            yield pack(rows)


def connecting_links(sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Positions of similar sets, as many links as it takes to connect them."""
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(elements, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], column[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    names = np.cumsum(np.r_[0, column[1:] != column[:-1]]) if len(column) else column
    width = 4096
    for start in range(0, int(names[-1]) + 1 if len(names) else 0, width):
        low, high = np.searchsorted(names, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], names[low:high] - start] = 1
        common += part @ part.T
    joint = common.astype(np.int64)
    similar = den * joint >= num * (sizes[:, None] + sizes[None, :] - joint)
    return spanning_links(len(sets), lambda one: similar[one])


def spanning_links(count: int, similar: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """As many links as it takes to connect ``count`` members, given which ones each is similar to."""
    links, waiting, unseen = [], [], np.ones(count, bool)
    for first in range(count):
        if unseen[first]:
            unseen[first] = False
            waiting.append(first)
        while waiting:
            one = waiting.pop()
            new = np.flatnonzero(similar(one) & unseen)
            unseen[new] = False
            links += [(one, other) for other in new.tolist()]
            waiting += new.tolist()
    return links


def compare(num: int, den: int):
    """Links within each group, from rows ``(group, doc_id, elements)`` sorted by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[int, int]] = []
        for _, members in groupby(rows, key=lambda row: row[0]):
            ids, sets = zip(*((i, np.frombuffer(s, np.uint64)) for _, i, s in members), strict=True)
            if len(ids) == 2:
                joint = len(np.intersect1d(*sets, assume_unique=True))
                if den * joint >= num * (len(sets[0]) + len(sets[1]) - joint):
                    found.append(ids)
            elif len(ids) > 2:
                found += [(ids[i], ids[j]) for i, j in connecting_links(list(sets), num, den)]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    return run


def compare_sketches(num: int, den: int):
    """Links between the members of each group that may be similar, from rows ``(group, doc_id, size, sketch)`` sorted by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[int, int]] = []
        for _, members in groupby(rows, key=lambda row: row[0]):
            _, ids, sizes, sketches = zip(*members, strict=True)
            sizes, differing = np.array(sizes), differing_bits(sketches)

            def similar(one: int, sizes=sizes, differing=differing) -> np.ndarray:
                return (den + num) * differing(one) <= (den - num) * (sizes + sizes[one])

            found += [(ids[i], ids[j]) for i, j in spanning_links(len(ids), similar)]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    return run


def clusters(members: DataFrame) -> DataFrame:
    """``node, smallest``: the cluster of every document; groups that share documents form one."""
    # A document follows the smallest one it shares a group with.  Only the few
    # followed ones are linked, so overlapping groups of copies add next to no links.
    groups, documents = Window.partitionBy("group"), Window.partitionBy("first_id")
    led = members.withColumn("lead", F.min("first_id").over(groups)).withColumn("lead", F.min("lead").over(documents))
    led = saved(led.select("first_id", "lead", F.min("lead").over(groups).alias("first_lead")).distinct(), "ngram-leads")
    joined = smallest_reachable(led.select(F.col("first_lead").alias("a"), F.col("lead").alias("b")).distinct())
    return (
        led.select(F.col("first_id").alias("follower"), "lead").distinct()
        .join(joined, F.col("lead") == F.col("node"), "left")
        .select(F.col("follower").alias("node"), F.coalesce("smallest", "lead").alias("smallest"))
    )


def gathered(members: DataFrame, reached: DataFrame) -> DataFrame:
    """``members`` with the groups of each cluster merged, so that a document appears in one group instead of many.

    ``reached`` names the clusters; documents without one are left out.  A cluster
    is compared block by block, so a document appears once for each of its blocks.
    One of more than ``MOST_BLOCKS`` blocks keeps its groups, which are then the shorter way.
    """
    held = members.select(F.col("first_id").alias("node"), "n_shingles").distinct()
    blocks = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_ELEMENTS)
    sizes = reached.join(held, "node").groupBy("smallest").agg(F.ceil(blocks).cast("int").alias("blocks"))
    sized = saved(reached.join(sizes, "smallest"), "ngram-clusters")
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    small = sized.where(F.col("blocks") <= MOST_BLOCKS)
    merged = small.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        F.xxhash64(F.lit("cluster"), "smallest", F.least(block, other), F.greatest(block, other)).alias("group"),
        F.col("node").alias("first_id"),
    )
    large = members.join(sized.where(F.col("blocks") > MOST_BLOCKS), F.col("first_id") == F.col("node"))
    return large.select(F.xxhash64("group", "smallest").alias("group"), "first_id").unionByName(merged)


def similar_documents(
    docs: DataFrame,
    words: int = 4,
    num: int = 85,
    den: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``num / den``; ``component_id`` is the smallest id
    that links reach.  Texts with fewer words are one shingle; texts without
    words, NULL included, have none and link with nothing.  Ids are integers;
    a repeated id is one document per row.  Other columns are ignored.  An
    empty table gives an empty result.

    No link is lost.  Sets are told apart by a 64-bit hash.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # one shuffle brings equal signatures together and passes the documents through
    items = saved(
        texts.mapInArrow(emit(Bands(num, den), words), EMIT_SCHEMA)
        .repartition("key")
        .sortWithinPartitions(F.col("size") >= 0, "key", "node")
        .mapInArrow(buckets, ITEM_SCHEMA),
        "ngram-buckets",
    )
    documents = items.where("kind = 'document'").select(
        F.col("key").alias("doc_id"), F.col("node").alias("shingle_set"), F.col("size").alias("n_shingles"), "sketch"
    )
    firsts = saved(
        documents.where("n_shingles > 0")
        .groupBy("shingle_set", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch")),
        "ngram-sets",
    )
    groups = items.where("kind = 'group'").select("key", "node").distinct()
    blocks = items.where("kind = 'block'").select("key", "node", F.col("size").alias("block")).distinct()
    last = blocks.groupBy("key").agg(F.max("block").alias("last"))
    # every block of a large bucket meets every other one
    met = blocks.join(last, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last").cast("int"))))
    crossed = met.select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "node"
    )
    members = saved(
        groups.unionByName(crossed)
        .join(firsts.drop("sketch"), F.col("node") == F.col("shingle_set"))
        .select(F.col("key").alias("group"), "first_id", "n_shingles"),
        "ngram-members",
    )
    # sets of too different a size are not similar; a group without any two of like size needs no comparison
    least, most = F.min("n_shingles"), F.max("n_shingles")
    pairs = members.groupBy("group").agg(((F.count("*") > 2) | (den * least >= num * most)).alias("comparable"))
    members = saved(members.join(pairs.where("comparable"), "group", "left_semi"), "ngram-groups")
    sketched = gathered(members, clusters(members)).join(firsts, "first_id").select("group", "first_id", "n_shingles", "sketch")
    likely = saved(
        sketched.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare_sketches(num, den), "a long, b long"),
        "ngram-likely",
    )
    members = saved(gathered(members, smallest_reachable(likely)), "ngram-compared")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, elements = None, b""
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, made = batch.slice(start, 500), []
                for text in part.column(2).to_pylist():
                    if text != last:  # a document of several groups comes several times in a row
                        last, elements = text, shingles(text, words).tobytes()
                    made.append(elements)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(made, pa.binary())], ["group", "first_id", "elements"])

    # few members go to the texts, so that only the sets are shuffled
    chosen = F.broadcast(members) if members.count() <= BROADCAST_ROWS else members
    wanted = texts.join(chosen, F.col("doc_id") == F.col("first_id")).select("group", "first_id", "text")
    elements = wanted.mapInArrow(sets, "group long, first_id long, elements binary")
    links = saved(
        elements.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare(num, den), "a long, b long"),
        "ngram-links",
    )
    reached = smallest_reachable(links)
    return (
        documents.join(firsts.select("shingle_set", "first_id"), "shingle_set", "left")
        .join(reached, F.col("first_id") == F.col("node"), "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "first_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )
