"""Ranked lexical search: the best documents for each item of a query set.

The terms of all items go into one Aho-Corasick automaton, each between two
guards that stand for term boundaries.  It is broadcast, and every document is
read through it once: what it puts out are the term frequencies, so no index of
the documents is needed.  Each output maps to the items that ask for the term.

Two scans are made, one for the document frequencies and one for the scores.
Each task keeps the best documents of every item and hands on no more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ASCII characters other than digits and letters part terms; all others belong to them.
GUARD = b" "
SEPARATED = bytes(c if chr(c).isalnum() or c > 127 else GUARD[0] for c in range(256)).lower()

LENGTH_PERCENT = 25  # weight of a document's length
SCALE = 1_000_000_000
DOCUMENTS_AT_ONCE = 500
# Items are searched in groups of at most so many characters, so that automaton and matrices stay small.
MOST_CHARACTERS = 2_000_000
MOST_ITEMS = 2_000


def guarded(text: str | None) -> bytes:
    """The text in lower case (A-Z only), with guards in place of all separators and at both ends."""
    return GUARD + (text or "").encode().translate(SEPARATED) + GUARD


class Matcher:
    """An automaton of terms; puts out the number of each term that it meets between guards."""

    def __init__(self, terms: list[bytes]):
        self.terms = terms
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word((GUARD + term + GUARD).decode(), number)
        self.automaton.make_automaton()

    def __reduce__(self):
        return Matcher, (self.terms,)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of every text, and ``text, term, tf`` of every pair that occurs."""
        guard = [guarded(text) for text in texts]
        lengths = np.array([len(text.split()) for text in guard], np.int64)
        found = [[term for _, term in self.automaton.iter(text.decode())] if self.terms else [] for text in guard]
        sizes = np.array([len(terms) for terms in found])
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        pairs, tf = np.unique(np.repeat(np.arange(len(texts)), sizes) * max(1, len(self.terms)) + flat, return_counts=True)
        return lengths, *np.divmod(pairs, max(1, len(self.terms))), tf


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            yield batch.slice(start, DOCUMENTS_AT_ONCE)


def collection_counts(texts: DataFrame, matcher) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and for each term of the automaton the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + len(matcher.value.terms), np.int64)
        for batch in _slices(batches):
            lengths, _, term, _ = matcher.value.read(batch.column(1).to_pylist())
            sums[:2] += np.count_nonzero(lengths), lengths.sum()
            sums[2:] += np.bincount(term, minlength=len(sums) - 2)
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums[cell])], names=["cell", "n"])

    sums = np.zeros(2 + len(matcher.value.terms), np.int64)
    for row in texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        sums[row["cell"]] = row["n"]
    return int(sums[0]), int(sums[1]), sums[2:]


def best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of every item, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    first = np.searchsorted(item, item, side="left")
    return order[np.arange(len(item)) - first < k]


def search_group(texts: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """``place, doc_id, score``: of every task the ``k`` best documents for each item, which its place names."""
    spark = texts.sparkSession
    terms = sorted({term for _, words in items for term in words})
    number = {term: i for i, term in enumerate(terms)}
    wanted = np.zeros((len(terms), len(items)), np.int64)
    for place, (_, words) in enumerate(items):
        for term, times in Counter(words).items():
            wanted[number[term], place] = times
    matcher = spark.sparkContext.broadcast(Matcher(terms))
    n_documents, n_terms, df = collection_counts(texts, matcher)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    # products of doubles are exact as long as no sum passes 2^53
    largest = int((np.abs(weights) @ wanted).max(initial=0)) * (SCALE // 1000)
    shared = spark.sparkContext.broadcast((wanted.astype(np.float64 if largest < 1 << 53 else np.int64), weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        kept = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.ones(wanted.shape[1], np.int64)  # the lowest score that still counts for each item
        for batch in _slices(batches):
            lengths, text, term, tf = matcher.value.read(batch.column(1).to_pylist())
            norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_documents // max(1, n_terms)
            parts = np.zeros((batch.num_rows, wanted.shape[0]), wanted.dtype)
            parts[text, term] = weights[term] * (SCALE * tf // (1000 * tf + 12 * norm[text]))
            scores = (parts @ wanted).astype(np.int64)
            row, item = np.nonzero(scores >= least)
            found = item, scores[row, item], batch.column(0).to_numpy()[row]
            kept = tuple(map(np.concatenate, zip(kept, found, strict=True)))
            top = best(*kept, k)
            kept = tuple(values[top] for values in kept)
            full = np.bincount(kept[0], minlength=len(least)) >= k
            last = np.flatnonzero(np.r_[kept[0][1:] != kept[0][:-1], True]) if len(kept[0]) else []
            lowest = np.ones_like(least)
            lowest[kept[0][last]] = kept[1][last]
            least = np.where(full, lowest, 1)
        yield pa.RecordBatch.from_arrays([pa.array(kept[i]) for i in (0, 2, 1)], names=["place", "doc_id", "score"])

    return texts.mapInArrow(score, "place long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for the text of every item.

    Terms are runs of digits, letters and non-ASCII characters, A-Z in lower
    case.  A document's score sums over the item's terms, repeats included, a
    weight that falls with the number of documents holding the term, times a
    frequency that levels off and counts less in long documents.  Only scores
    above 0 count; equal ones rank by document.

    ``items`` is a query set and is read by the driver, group by group if it
    is large.  Items and documents without terms, NULL and empty texts among
    them, find nothing.  Each row of ``items`` is an item of its own, even if
    its id repeats.  Other columns are ignored; empty tables give an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    group: list[tuple[int, list[bytes]]] = []
    size = 0

    def search() -> DataFrame:
        found = search_group(texts, group, k)
        order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(place, item) for place, (item, _) in enumerate(group)], "place long, item_id long")
        return top.join(F.broadcast(names), "place").select("item_id", "rank", "doc_id", "score")

    for row in items.select(F.col(item_col).cast("long"), F.col(text_col).cast("string")).toLocalIterator():
        words = guarded(row[1]).split()
        if group and (size + len(row[1] or "") > MOST_CHARACTERS or len(group) == MOST_ITEMS):
            ranked, group, size = ranked.unionByName(search()), [], 0
        if words:
            group.append((row[0], words))
            size += len(row[1])
    return ranked.unionByName(search()) if group else ranked
