"""Byte-level byte-pair encoding and decoding with a published vocabulary.

A text is cut into pre-tokens, and each is looked up in two tiers.  A minimal
perfect hash resolves those that are vocabulary entries as a whole.  The
others are merged pair by pair, lowest rank first, with a heap over their
linked bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-token pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens a worker remembers; further ones are encoded each time.
REMEMBERED = 400_000
KEYS_PER_BUCKET = 4
TRIES = 256


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary entries in order of rank, from lines of base64 entry and rank."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(entry) for entry, _ in sorted(ranked, key=lambda r: int(r[1]))]


class PerfectHash:
    """Maps n known keys to the slots 0 to n-1 without gaps or collisions.

    Keys fall into small buckets.  Each bucket, largest first, gets the first
    displacement that sends all its keys to free slots; buckets of one key
    take the free slots that are left directly.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // KEYS_PER_BUCKET)
        hashes = np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)
        self.shift = [0] * self.buckets
        self.keys_by_slot = [-1] * self.size
        home = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if self.size else []
        free = np.ones(self.size, bool)
        for group in sorted(groups, key=len, reverse=True):
            bucket = int(home[group[0]])
            if len(group) == 1:
                break
            start = 1
            while True:
                steps = np.arange(start, start + TRIES, dtype=np.uint64)[:, None]
                slots = self._slot(hashes[group][None, :], steps)
                fits = free[slots].all(axis=1)
                for row in np.flatnonzero(fits):
                    if len(set(slots[row].tolist())) == len(group):
                        break
                else:
                    start += TRIES
                    continue
                break
            self.shift[bucket] = start + int(row)
            free[slots[row]] = False
            for key, slot in zip(group.tolist(), slots[row].tolist(), strict=True):
                self.keys_by_slot[slot] = key
        left = iter(np.flatnonzero(free).tolist())
        for group in groups:
            if len(group) == 1:
                slot = next(left)
                self.shift[int(home[group[0]])] = -1 - slot
                self.keys_by_slot[slot] = int(group[0])

    def _slot(self, hashes: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return (((hashes >> np.uint64(20)) * (2 * steps + np.uint64(1)) >> np.uint64(11)) % np.uint64(self.size)).astype(np.int64)

    def candidate(self, key: bytes) -> int:
        """The only key number that ``key`` can have; the caller compares the key itself."""
        code = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[code % self.buckets]
        if shift < 0:
            return self.keys_by_slot[-1 - shift]
        if not shift:
            return 0
        mixed = ((code >> 20) * (2 * shift + 1) & 0xFFFFFFFFFFFFFFFF) >> 11
        return self.keys_by_slot[mixed % self.size]


def merge_pairs(data: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Merge neighbouring parts of ``data``, lowest rank and then leftmost first."""
    end = list(range(1, len(data) + 1))  # by start of a part; 0 once merged away
    before = list(range(-1, len(data)))
    heap = []
    for start in range(len(data) - 1):
        rank = ranks.get(data[start : start + 2])
        if rank is not None:
            heap.append((rank, start, start + 1, start + 2))
    heapq.heapify(heap)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if end[start] != middle or middle == len(data) or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[start], end[middle] = stop, 0
        if stop < len(data):
            before[stop] = start
            rank = ranks.get(data[start : end[stop]])
            if rank is not None:
                heapq.heappush(heap, (rank, start, stop, end[stop]))
        if start:
            left = before[start]
            rank = ranks.get(data[left:stop])
            if rank is not None:
                heapq.heappush(heap, (rank, left, start, stop))
    ids, start = [], 0
    while start < len(data):
        ids.append(ranks[data[start : end[start]]])
        start = end[start]
    return tuple(ids)


class Codec(dict):
    """Encoder and decoder; as a dict it remembers the ids of pre-tokens seen."""

    def __init__(self, entries: list[bytes], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.entries = entries
        self.pattern = pattern
        self.index = PerfectHash(entries)
        self._prepare()

    def _prepare(self) -> None:
        self.ranks = {entry: rank for rank, entry in enumerate(self.entries)}
        self.split = regex.compile(self.pattern).findall

    def __reduce__(self):
        return _restore, (self.entries, self.pattern, self.index)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.index.candidate(data)
        ids = (whole,) if self.entries[whole] == data else merge_pairs(data, self.ranks)
        if len(self) < REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text)))) if text else []

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))


def _restore(entries: list[bytes], pattern: str, index: PerfectHash) -> Codec:
    codec = Codec.__new__(Codec)
    codec.entries, codec.pattern, codec.index = entries, pattern, index
    codec._prepare()
    return codec


def _per_row(spark: SparkSession, path: str | None, work: Callable, names: list[str], types: list[pa.DataType]):
    """A ``mapInArrow`` function that turns the last column into new ones with the codec.

    The codec is broadcast: its size is that of the vocabulary file.
    """
    shared = spark.sparkContext.broadcast(Codec(read_ranks(path or default_vocabulary())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            rows = [work(codec, value.as_py()) for value in batch.columns[-1]]
            made = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(column, kind) for column, kind in zip(made, types, strict=True))],
                names=[*batch.schema.names[:-1], *names],
            )

    return run


def _fields(docs: DataFrame, last: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != last)


def encode_texts(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the text column replaced by ``ids``, an array of token ids.

    NULL and empty texts give an empty array.  A column already named ``ids``
    is replaced.  Rows stay in place, repeated ones included.
    """
    kept = docs.drop(*([] if text_col == "ids" else ["ids"]))
    kept = kept.select(*[c for c in kept.columns if c != text_col], text_col)
    run = _per_row(docs.sparkSession, vocabulary, lambda codec, text: (codec.encode(text),), ["ids"], [pa.list_(pa.int32())])
    fields = _fields(kept, text_col)
    return kept.mapInArrow(run, f"{fields}{', ' if fields else ''}ids array<int>")


def decode_ids(tokens: DataFrame, ids_col: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """``tokens`` with the ids replaced by ``text``, the decoded bytes as a string; NULL ids give an empty text."""
    kept = tokens.drop(*([] if ids_col == "text" else ["text"]))
    kept = kept.select(*[c for c in kept.columns if c != ids_col], ids_col)
    run = _per_row(
        tokens.sparkSession, vocabulary, lambda codec, ids: (codec.decode(ids or []),), ["text"], [pa.binary()]
    )
    fields = _fields(kept, ids_col)
    decoded = kept.mapInArrow(run, f"{fields}{', ' if fields else ''}text binary")
    return decoded.withColumn("text", F.decode("text", "UTF-8"))


def _digests(codec: Codec, text: str | None) -> tuple[int, str, str]:
    ids = codec.encode(text)
    listed = ",".join(map(str, ids)).encode()
    return len(ids), sha256(listed).hexdigest(), sha256(codec.decode(ids)).hexdigest()


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every text; return its token count and digests of ids and decoded bytes."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    run = _per_row(docs.sparkSession, vocabulary, _digests, names, [pa.int64(), pa.string(), pa.string()])
    return texts.mapInArrow(run, f"{_fields(texts, 'text')}, n_tokens long, ids_sha256 string, decoded_sha256 string")
