import random

import numpy as np
import sentencepiece

from marketframe.llm.sentence_pieces import Encoder, Pieces, decode, default_model, encode

# Made up for the test: spaces in every place, scripts and symbols without pieces, marks as plain text.
ODD = [None, "", " ", "   ", "a", " a  b ", "a\nb\t c\r\n", "\x00x", "▁▁a ▁", "<s>hi</s><unk><0x41>", "naïve café – “quotes”", "日本語 テスト",
       "😀😀 👩‍👩‍👧", "aaaaaaaaaaaaaaaaaaaaaaaa", "the the  the   the", "é ​﻿", "ab" * 5000, "1234567890" * 30, "⁇ � \U0010ffff"]


def _texts():
    rng = random.Random(5)
    parts = ["the", "tion", "in", " ", "  ", "ing", "Z", "q", "é", "ß", "▁", ".", ",", "00", "\n", "中", "er", "re", "s"]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]


def test_ids_and_texts_equal_the_library(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "decoded_id")
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rows = decode(encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == expected, row["text"]
        assert row["decoded"] == library.decode(expected), row["text"]


def test_bytes_that_are_no_character_decode_like_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    piece = lambda *names: [library.piece_to_id(n) for n in names]
    ids = [piece("<0xE4>", "<0xB8>"), piece("<0xE4>", "<0xB8>", "<0xAD>"), piece("▁the", "<0xFF>", "▁the"), [0], [1, 0, 2], []]
    rows = spark.createDataFrame([(i, bytearray(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)], "n int, token_ids binary")
    for row in decode(rows).collect():
        assert row["decoded"] == library.decode(ids[row["n"]])


def test_empty_table(spark):
    assert decode(encode(spark.createDataFrame([], "text string"))).collect() == []


def test_many_new_words_are_encoded_in_bounded_blocks(monkeypatch):
    """Made-up words, more than are encoded together."""
    pieces, sizes = Pieces(default_model()), []
    encode_words = pieces.encode_words
    monkeypatch.setattr(pieces, "encode_words", lambda words: sizes.append(len(words)) or encode_words(words))
    text = " ".join(f"word{i}" for i in range(50_000))
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert np.frombuffer(Encoder(pieces)([text])[0], "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert sum(sizes) == 50_000 and max(sizes) <= 20_000
