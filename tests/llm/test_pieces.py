"""SentencePiece encoding and decoding against the public library."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from panelcast.llm import pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: mixed scripts, runs of spaces, special marks, long words, empty and NULL."""
    rng = random.Random(1)
    parts = ["a", "th", "in", "ing", "ion", " ", "  ", "\n", "\t", "é", "漢", "字", "▁", "0", "<0x0A>", "<s>", "\r", "\x00", "😀", "Mr."]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    return [*made, "", None, " ", "x" * 30_000, " " * 5_000, "ab" * 9_000, "the long way " * 3_000]


def test_encoding_and_decoding_equal_the_library(spark, library, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, ids string").repartition(3)
    encoded = pieces.encode_pieces(docs)
    expected = {i: library.encode(text or "", add_bos=True, add_eos=True) for i, text in enumerate(texts)}
    assert encoded.count() == len(rows) + 1
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    decoded = {r.doc_id: r.text for r in pieces.decode_pieces(encoded).collect()}
    assert decoded == {i: library.decode(ids) for i, ids in expected.items()}
    for r in pieces.piece_round_trip(docs).collect():
        ids = np.array(expected[r.doc_id], "<u4").tobytes()
        assert (r.n_tokens, r.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded[r.doc_id].encode()).hexdigest()


def test_any_ids_decode_as_the_library_does(library):
    codec = pieces.Codec(pieces.read_vocabulary(pieces.default_model()))
    rng = random.Random(2)
    for _ in range(2_000):  # broken byte sequences among them
        ids = [rng.randrange(3, 600) for _ in range(rng.randint(0, 9))]
        assert codec.decode(ids) == library.decode(ids)


def test_merging_and_walking_agree():
    codec = pieces.Codec(pieces.read_vocabulary(pieces.default_model()))
    rng = random.Random(3)
    for _ in range(2_000):
        text = "▁" + "".join(rng.choices("aeinorst", k=rng.randint(1, 25)))
        assert codec.known(text) == [codec.vocabulary.ids[piece] for piece in pieces.merge(text, codec.scores)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.piece_round_trip(docs).count() == pieces.decode_pieces(pieces.encode_pieces(docs)).count() == 0
