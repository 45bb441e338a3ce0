"""Periodic runs: stretches of words that repeat themselves at least three times.

A run of period q holds an aligned block of 2^k words, 2^k <= q < 2^(k+1), and a
copy of it q words on.  So every aligned block asks for its own occurrences in
the neighbouring window: they are a slice of the suffix array, and a wavelet
tree over the suffix array gives the next one after any position.  A block that
is itself periodic occurs in progressions.  Of a progression only the first
occurrence is looked at, and the ends of the two periodic stretches around the
block and around its copy; one of the three distances is q.  Every candidate
period is then extended as far as the words agree.

All documents of a batch are worked on together, in arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH, MIN_POWER = 24, 3  # words of a run at least, and repeats; blocks of 8 words find all such runs
FIRST_BLOCK = 3  # the smallest block has 2^3 words
WORDS_AT_ONCE = 500_000  # documents are put together up to this many words

RUN = "struct<start:long,length:long,period:long>"


def starts_of(values: np.ndarray) -> np.ndarray:
    """For each place of a grouped array, where its group starts."""
    fresh = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return np.repeat(fresh, np.diff(np.r_[fresh, len(values)]))


class WaveletTree:
    """The smallest value of a slice that reaches a bound, for many slices of an array at once."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max()).bit_length() if len(values) else 0
        self.levels = []
        for bit in reversed(range(self.bits)):
            high = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(~high)]))
            values = np.r_[values[~high], values[high]]

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of ``[low, high)`` that is at least ``bound``, or ``none``."""
        left, right, order = low, high, np.zeros_like(low)
        for bit, zeros in self.levels:  # count the smaller values
            zero_left, zero_right = zeros[left], zeros[right]
            up = (bound >> bit & 1).astype(bool)
            order = order + np.where(up, zero_right - zero_left, 0)
            left = np.where(up, zeros[-1] + left - zero_left, zero_left)
            right = np.where(up, zeros[-1] + right - zero_right, zero_right)
        there = (order < high - low) & (bound >> self.bits == 0)
        left, right, value = low, high, np.zeros_like(low)
        for bit, zeros in self.levels:  # then take the next one in order
            zero_left, zero_right = zeros[left], zeros[right]
            up = order >= zero_right - zero_left
            order = np.where(up, order - (zero_right - zero_left), order)
            left = np.where(up, zeros[-1] + left - zero_left, zero_left)
            right = np.where(up, zeros[-1] + right - zero_right, zero_right)
            left, right = np.minimum(left, len(zeros) - 1), np.minimum(right, len(zeros) - 1)
            value |= up.astype(value.dtype) << bit
        return np.where(there, value, none)


class Suffixes:
    """Suffix array of documents put together, by doubling; a suffix ends with its document.

    ``classes[k]`` numbers the blocks of 2^k words, equal ones alike.
    ``blocks`` lists the aligned blocks that occur more than once in their
    document: ``position, k`` and their slice of the suffix array.
    """

    def __init__(self, words: np.ndarray, begin: np.ndarray, end: np.ndarray):
        self.begin, self.end = begin, end
        key = begin << 32 | words
        self.array = np.argsort(key, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[self.array] = starts_of(key[self.array])
        self.classes, blocks, active, k = [rank], [], self.array, 0
        while True:
            group = starts_of(rank[active]) if len(active) else active
            size = np.bincount(group, minlength=len(active))[group] if len(active) else active
            active, size = active[size > 1], size[size > 1]
            if k >= FIRST_BLOCK:
                aligned = (active - begin[active]) % (1 << k) == 0
                position = active[aligned]
                blocks.append(np.stack([position, np.full(len(position), k), rank[position], rank[position] + size[aligned]]))
            if not len(active):
                break
            beyond = active + (1 << k)
            second = np.where(beyond < end[active], rank[np.minimum(beyond, len(rank) - 1)] + 1, 0)
            order = np.argsort(rank[active] << 32 | second, kind="stable")
            active, second = active[order], second[order]
            first = rank[active]
            group = starts_of(first)
            self.array[first + np.arange(len(active)) - group] = active
            rank = rank.copy()
            rank[active] = first + starts_of(first << 32 | second) - group
            self.classes.append(rank)
            k += 1
        self.blocks = np.concatenate(blocks, axis=1) if blocks else np.empty((4, 0), np.int64)

    def agree_after(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words are equal from ``one`` and from a later ``other`` on."""
        length = np.zeros_like(one)
        for k, rank in reversed(list(enumerate(self.classes))):
            there = other + length < self.end[one]
            equal = there & (rank[one + np.where(there, length, 0)] == rank[np.where(there, other + length, one)])
            length = length + (equal << k)
        return length

    def agree_before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words are equal just before ``one`` and a later ``other``."""
        length = np.zeros_like(one)
        for k, rank in reversed(list(enumerate(self.classes))):
            there = one - length - (1 << k) >= self.begin[one]
            back = np.where(there, length + (1 << k), 0)
            length = length + ((there & (rank[one - back] == rank[other - back])) << k)
        return length


def candidates(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances such that every run has its period among them, at a position inside it."""
    position, k, low, high = suffixes.blocks
    if not len(position):
        return position, position
    # only suffixes that share their first eight words with another one matter
    repeated = np.zeros(len(suffixes.array) + 1, np.int64)
    eight = suffixes.classes[FIRST_BLOCK][suffixes.array]
    repeated[1:] = np.cumsum(np.bincount(eight, minlength=len(eight))[eight] > 1)
    tree = WaveletTree(suffixes.array[np.diff(repeated) > 0])
    low, high, width = repeated[low], repeated[high], np.left_shift(1, k)
    found = [(position[:0], position[:0])]
    none = len(suffixes.array) * 4  # beyond every window
    copy = tree.successor(low, high, position + np.where(k == FIRST_BLOCK, 1, width), none)
    while True:
        near = copy < position + 2 * width
        position, low, high, width, copy = (values[near] for values in (position, low, high, width, copy))
        if not len(position):
            break
        found.append((position, copy - position))
        following = tree.successor(low, high, copy + 1, none)
        step = following - copy
        row = np.flatnonzero(2 * step <= width)  # here the block is periodic itself
        here, there, step = position[row], copy[row], step[row]
        start, stop = here - suffixes.agree_before(here, here + step), here + suffixes.agree_after(here, here + step)
        start_there = there - suffixes.agree_before(there, there + step)
        stop_there = there + suffixes.agree_after(there, there + step)
        found += [(here, start_there - start), (here, stop_there - stop)]
        # the other occurrences in the same periodic stretch say nothing new
        following[row] = tree.successor(low[row], high[row], np.maximum(there + 1, stop_there + step - width[row] + 1), none)
        copy = following
    position, distance = (np.concatenate(values) for values in zip(*found, strict=True))
    inside = (distance > 0) & (position + distance < suffixes.end[position])
    return position[inside], distance[inside]


def locate_runs(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``start, length, period`` of all runs, one per column, in order of start and period.

    ``words`` numbers the words of documents put together; ``begin`` and
    ``end`` give for every word where its document starts and ends.
    """
    suffixes = Suffixes(words, begin, end)
    position, period = candidates(suffixes)
    if not len(position):
        return np.empty((3, 0), np.int64)
    start = position - suffixes.agree_before(position, position + period)
    length = position + period + suffixes.agree_after(position, position + period) - start
    runs = np.unique(np.stack([start, length, period])[:, length >= np.maximum(MIN_LENGTH, MIN_POWER * period)], axis=1)
    # a stretch that also has a multiple of its period is one run
    first = np.r_[True, (np.diff(runs[0]) != 0) | (np.diff(runs[1]) != 0)][: runs.shape[1]]
    runs = runs[:, first]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside of runs, and of every run its first period."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [word for word, drop in zip(words, np.cumsum(dropped).tolist(), strict=False) if not drop]


class Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as words."""
    lengths = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(lengths)
    numbers = Numbers()
    flat = np.array([numbers[word] for words in texts for word in words], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = locate_runs(flat, np.repeat(ends - lengths, lengths), np.repeat(ends, lengths))
    for text, run in zip(np.searchsorted(ends, runs[0], side="right").tolist(), runs.T.tolist(), strict=True):
        found[text].append((run[0] - int(ends[text] - lengths[text]), run[1], run[2]))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = runs_of(texts)
        named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs] for runs in found]
        # max takes the first of equal ones, and runs are in order of start and period
        longest = [max(runs, key=lambda run: Fraction(run["length"], run["period"]), default=None) for runs in named]
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        collapsed = [b" ".join(collapse(words, runs)).decode() for words, runs in zip(texts, found, strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(named, pa.list_(kind)), pa.array(longest, kind), pa.array(collapsed, pa.string())],
            names=["doc_id", "runs", "strongest", "collapsed"],
        )

    ids, texts, size = [], [], 0
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = (text.as_py() or "").encode().split()
            if texts and size + len(words) > WORDS_AT_ONCE:
                yield rows(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(number)
            texts.append(words)
            size += len(words)
    if texts:
        yield rows(ids, texts)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, strongest, collapsed`` of every document.

    A run is a stretch of at least 24 words that repeats its first q words
    three times or more, cannot be extended, and has no smaller period than q.
    ``runs`` lists start, length and period of each by start and period;
    ``strongest`` is the one with most repeats, the first of equal ones;
    ``collapsed`` joins the words that are left when every run keeps only its
    first period.  NULL and empty texts have no words and no runs.  Repeated
    rows stay, other columns are ignored, an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_search, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")
