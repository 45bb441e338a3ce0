"""Token files: ids of whole documents, each compressed on its own.

A file is a row of a Parquet table.  It holds the documents of one id range in
ascending order: their compressed id arrays one after another, and an index of
ids, end offsets and token counts, so that one short document can be read
without its neighbours.  All arrays share one Zstandard dictionary, trained on
sampled arrays; every file carries its hash.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.common import saved

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FILE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_DOCUMENTS = 1000  # texts the dictionary is trained on
REMEMBERED = 500_000  # words whose ids a worker remembers
FILE_SCHEMA = (
    "part int, number int, dictionary_crc32 long, doc_ids array<long>, ends array<long>, counts array<long>, "
    "total long, payload binary"
)
# The tokenizer's own split of lower-cased words, and the printable stand-ins
# its byte level uses: printable bytes stand for themselves, others follow from 256.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
STAND_INS = {b: b for b in PRINTABLE} | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(PRINTABLE))
}


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds(dict):
    """Little-endian 32-bit token ids by word, as the tokenizer gives them.

    The tokenizer drops white space and never merges across it, so a text's
    ids are those of its words in a row.  Most words hold only characters
    below U+0100, where normalising means lower-casing; their pieces go
    straight to the tokenizer's model.  Others go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self.model = self.tokenizer.model
        self.pieces: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            mapped = piece.encode().decode("latin-1").translate(STAND_INS)
            ids = [token.id for token in self.model.tokenize(mapped)]
            if len(self.pieces) < REMEMBERED:
                self.pieces[piece] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if max(text) < "Ā":
            ids = [i for piece in PIECES(text.lower()) for i in self._piece(piece)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        if len(self) < REMEMBERED:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a text and the end id."""
        words = text.encode().split() if text else []
        return b"".join(map(self.__getitem__, words)) + np.array([END_ID], "<u4").tobytes()


_WORKERS: dict[int, WordIds] = {}


def _word_ids(definition: str) -> WordIds:
    """This process's encoder; kept between tasks, with the words it remembers."""
    key = zlib.crc32(definition.encode())
    if key not in _WORKERS:
        _WORKERS.clear()
        _WORKERS[key] = WordIds(definition)
    return _WORKERS[key]


def train_dictionary(docs: DataFrame, definition: str, sample: int = DICTIONARY_DOCUMENTS) -> bytes:
    """A dictionary from the id arrays of ``sample`` documents in hash order; empty if they are too few."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _word_ids(definition)
            yield pa.RecordBatch.from_arrays(
                [pa.array([encoder.encode(t.as_py()) for t in batch.column(0)], pa.binary())], names=["ids"]
            )

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    arrays = [row.ids for row in texts.mapInArrow(encode, "ids binary").limit(sample).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> bytes:
    """Encode all documents into token files at ``path``; returns the shared dictionary.

    Documents are ranged and sorted by id across all files.  NULL texts count
    as empty and hold the end id alone.  Rows that repeat an id follow each
    other.  Other columns are ignored.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as source:
        definition = source.read()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    dictionary = train_dictionary(rows, definition)
    crc = zlib.crc32(dictionary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shared = _word_ids(definition), zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(dict_data=shared).compress
        part, number = TaskContext.get().partitionId(), 0
        ids, ends, counts, payload = [], [], [], bytearray()

        def file() -> pa.RecordBatch:
            row = {
                "part": part, "number": number, "dictionary_crc32": crc, "doc_ids": ids, "ends": ends,
                "counts": counts, "total": sum(counts), "payload": bytes(payload),
            }
            return pa.RecordBatch.from_pylist([row], schema=FILE_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                array = encoder.encode(text.as_py())
                payload += press(array)
                ids.append(doc_id)
                ends.append(len(payload))
                counts.append(len(array) // 4)
                if len(payload) >= FILE_BYTES:
                    yield file()
                    number += 1
                    ids, ends, counts, payload = [], [], [], bytearray()
        if ids:
            yield file()

    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, FILE_SCHEMA).write.parquet(path)
    return dictionary


FILE_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("number", pa.int32()), ("dictionary_crc32", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
        ("total", pa.int64()), ("payload", pa.binary()),
    ]
)


def unpack(row: dict, dictionary: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(doc_id, ids before it in the file, ids)`` of a file's documents, reading only the wanted ones."""
    if row["dictionary_crc32"] != zlib.crc32(dictionary):
        raise ValueError("the token file was written with another dictionary")
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    expand = zstandard.ZstdDecompressor(dict_data=shared).decompress
    begin = before = 0
    for doc_id, end, count in zip(row["doc_ids"], row["ends"], row["counts"], strict=True):
        if wanted is None or doc_id in wanted:
            yield doc_id, before, np.frombuffer(expand(row["payload"][begin:end]), "<u4")
        begin, before = end, before + count


def read_digests(files: DataFrame, dictionary: bytes) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from its file."""
    parts = files.groupBy("part").agg(F.sum("total").alias("part_total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", "number", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = saved(
        offsets.join(starts, "part").select("part", "number", (F.col("part_start") + F.col("before")).alias("start")),
        "token-starts",
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [
                    (doc_id, row["start"] + before, len(ids), zlib.crc32(ids.tobytes()))
                    for doc_id, before, ids in unpack(row, dictionary)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*found, strict=True)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    located = files.join(placed, ["part", "number"])
    return located.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(files: DataFrame, dictionary: bytes, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of the few documents asked for, expanding nothing else."""
    wanted = set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [{"doc_id": i, "ids": ids.tolist()} for i, _, ids in unpack(row, dictionary, wanted)]
                yield pa.RecordBatch.from_pylist(
                    found, schema=pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))])
                )

    holding = files.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in doc_ids])))
    return holding.mapInArrow(read, "doc_id long, ids array<long>")
