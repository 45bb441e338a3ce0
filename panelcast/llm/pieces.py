"""SentencePiece byte-pair encoding and decoding with a published model.

Byte-pair encoding merges neighbouring characters, best score first.  The result
is the only sequence of pieces in which every two neighbours would come out of
merging their own text again, so it can be found without any merging of the
text: an Aho-Corasick automaton gives the longest piece at every position, and
the encoder walks from piece to piece.  Where a piece doesn't fit its
predecessor it tries shorter ones, and where none fits it steps back and marks
the position in a bitfield, so that it never fails there twice.
"""

from __future__ import annotations

import codecs
import math
import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
REMEMBERED = 400_000  # chunks and pairs that a worker remembers; further ones are worked out each time
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # piece types of a model file

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Merge neighbouring parts of a short text, best score and then leftmost first."""
    parts = list(text)
    while len(parts) > 1:
        gains = [scores.get(left + right, -math.inf) for left, right in pairwise(parts)]
        gain = max(gains)
        if gain == -math.inf:
            break
        best = gains.index(gain)
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


@dataclass
class Vocabulary:
    """What an encoder needs of a model: scores and ids of its pieces, and which of them merging can reach."""

    scores: dict[str, float]
    ids: dict[str, int]
    reachable: list[str]
    pieces: list[str]  # by id; empty for those without text
    bytes: dict[int, int]  # byte value by id
    begin: int
    end: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-pair model that leaves texts as they are but for one space put before them."""
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = model.normalizer_spec
    normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL}
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
    if model.trainer_spec.model_type != 2 or not plain or any(p.type not in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in model.pieces):
        raise ValueError(f"{path} is not a byte-pair model without text normalisation and user-defined pieces")
    if not {c for piece in normal for c in piece} <= normal.keys() or any(SPACE in p.lstrip(SPACE) for p in normal):
        raise ValueError(f"{path} lacks single characters of its pieces, or has pieces with spaces inside")
    scores = {piece: score for piece, (_, score) in normal.items()}
    return Vocabulary(
        scores,
        {piece: i for piece, (i, _) in normal.items()},
        [piece for piece in scores if len(merge(piece, scores)) == 1],
        [p.piece if p.type == NORMAL else "" for p in model.pieces],
        {i: int(p.piece[3:-1], 16) for i, p in enumerate(model.pieces) if p.type == BYTE},
        model.trainer_spec.bos_id,
        model.trainer_spec.eos_id,
    )


class Fitting(dict):
    """Whether merging the joint text of two pieces gives the same two pieces; remembers its answers."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        found = merge("".join(pair), self.scores) == [*pair]
        if len(self) < REMEMBERED:
            self[pair] = found
        return found


class Codec(dict):
    """Encoder and decoder; as a dict it remembers the ids of text chunks, as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.scores, self.vocabulary = vocabulary.scores, vocabulary
        self.automaton = ahocorasick.Automaton()
        reachable = set(vocabulary.reachable)
        self.shorter = {}
        for piece in vocabulary.reachable:
            self.automaton.add_word(piece, piece)
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reachable), None)
        self.automaton.make_automaton()
        self.fitting = Fitting(self.scores)
        self.characters = {piece for piece in self.scores if len(piece) == 1}
        self.byte_ids = {value: i for i, value in vocabulary.bytes.items()}
        # no piece goes on after a space has followed another character, or across a character that no piece has
        lone = "".join(c for c in "\n\r\t" if c not in self.scores)
        self.chunks = regex.compile(f"{SPACE}+[^{SPACE}{lone}]*|[^{SPACE}{lone}]+|[{lone}]" if lone else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.first, self.last = (np.array([i], "<u4").tobytes() for i in (vocabulary.begin, vocabulary.end))

    def __reduce__(self):
        return Codec, (self.vocabulary,)

    def __missing__(self, chunk: str) -> bytes:
        ids, start = [], 0
        if not self.characters.issuperset(chunk):
            for place, character in enumerate(chunk):
                if character not in self.characters:
                    ids += self.known(chunk[start:place])
                    ids += [self.byte_ids[value] for value in character.encode()]
                    start = place + 1
        ids += self.known(chunk[start:])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED:
            self[chunk] = packed
        return packed

    def known(self, text: str) -> list[int]:
        """The ids of a text whose characters are all pieces."""
        length, fitting, shorter = len(text), self.fitting, self.shorter
        longest = [""] * (length + 1)
        for end, piece in self.automaton.iter(text):  # longer pieces end later
            longest[end + 1 - len(piece)] = piece
        failed = bytearray(length // 8 + 1)
        found, last = [], ""
        at, piece = 0, longest[0]
        while at < length:
            end = at + len(piece)
            if (not last or fitting[last, piece]) and not failed[end >> 3] >> (end & 7) & 1:
                found.append(piece)
                at, last, piece = end, piece, longest[end]
                continue
            piece = shorter[piece]
            if not piece:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else ""
        return [*map(self.vocabulary.ids.__getitem__, found)]

    def encode(self, text: str | None) -> bytes:
        """Begin id, the text's ids and end id, as little-endian 32-bit integers."""
        chunks = self.chunks(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([self.first, *map(self.__getitem__, chunks), self.last])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space put before it goes, and bytes that aren't UTF-8 become U+FFFD."""
        pieces, values = self.vocabulary.pieces, self.vocabulary.bytes
        if values.keys().isdisjoint(ids):
            text = "".join(map(pieces.__getitem__, ids))
        else:
            whole = b"".join(bytes([values[i]]) if i in values else pieces[i].encode() for i in ids)
            text = whole.decode("utf-8", "replace_each_byte")
        return text.removeprefix(SPACE).replace(SPACE, " ")


def _replace_column(docs: DataFrame, column: str, model: str | None, work: Callable, made: T.StructType) -> DataFrame:
    """``docs`` with ``column`` replaced by what ``work(codec, value)`` makes of it; columns named alike go."""
    kept = [field for field in docs.schema if field.name not in (column, *made.names)]
    # its size is that of the model file; a worker keeps it, with all it remembers, from task to task
    shared = docs.sparkSession.sparkContext.broadcast(Codec(read_vocabulary(model or default_model())))
    types = [pa.list_(pa.int32()) if isinstance(f.dataType, T.ArrayType) else pa.int64() if f.dataType == T.LongType() else pa.string() for f in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            rows = [work(codec, value.as_py()) for value in batch.columns[-1]]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=[f.name for f in kept] + made.names)

    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{column}`"))
    return rows.mapInArrow(run, T.StructType([*kept, *made]))


def encode_pieces(docs: DataFrame, text_col: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with the text replaced by ``ids``, an array of piece ids between a begin and an end id.

    NULL and empty texts give these two alone.  A column already named ``ids``
    is replaced.  Repeated rows stay, and an empty table gives an empty result.
    """
    made = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return _replace_column(docs, text_col, model, lambda codec, text: (np.frombuffer(codec.encode(text), "<i4"),), made)


def decode_pieces(tokens: DataFrame, ids_col: str = "ids", model: str | None = None) -> DataFrame:
    """``tokens`` with the ids replaced by ``text``; NULL ids give an empty text.

    A text comes back as it was, except that U+2581, which stands for a space, becomes one.
    """
    made = T.StructType([T.StructField("text", T.StringType())])
    return _replace_column(tokens, ids_col, model, lambda codec, ids: (codec.decode(ids or []),), made)


def _digests(codec: Codec, text: str | None) -> tuple[int, str, str]:
    ids = codec.encode(text)
    decoded = codec.decode(np.frombuffer(ids, "<u4").tolist())
    return len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest()


def piece_round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """Encode and decode every text; return its number of ids and digests of ids and decoded text."""
    made = T.StructType([T.StructField("n_tokens", T.LongType()), *(T.StructField(n, T.StringType()) for n in ("ids_sha256", "decoded_sha256"))])
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return _replace_column(texts, "text", model, _digests, made)
