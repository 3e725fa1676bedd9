"""Encoding equals the tokenizers library, and decoding gives the text back."""

import os

import numpy as np
from tokenizers import Tokenizer

from powerpanel.llm import tokens
from powerpanel.llm.bpe import BytePairs, decode, encode
from powerpanel.llm.tokens import PieceEncoder, read_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the test, with odd white space, a special token's spelling and words of every length.
TEXTS = ["it's  we'll   don't", "", None, " leading and trailing ", "tab\t and\n new  \n line\x1c\x1d \x85  x", "é à ñ 漢字かな",
         "x<|endoftext|> <|endoftext|>y <|end", "hello" * 900, "a" * 5000, "1234567 $$$ ###\n\n\n", "\x00\x01 ﻿", "🙂👩‍👩‍👧 ok",
         "Home" + " \u00a0" * 4 + " News", "\u00a0 \u00a0 x \n\u00a0  \u3000 y\u00a0 ", "same text", "same text"]


def test_round_trip_equals_the_library(spark):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    own = Tokenizer.from_file(TOKENIZER)
    rows = decode(encode(docs, TOKENIZER), TOKENIZER).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        ids = own.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == ids, text[:30]
        assert r["text"] == own.decode(ids, skip_special_tokens=False) == text


def test_remembered_pieces_equal_the_library():
    texts = [text or "" for text in TEXTS]
    own = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, PieceEncoder(read_tokenizer(TOKENIZER)).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, text[:30]


def test_remembered_pieces_stay_few(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 2000)
    own, encoder = Tokenizer.from_file(TOKENIZER), PieceEncoder(read_tokenizer(TOKENIZER))
    for i in range(30):
        lines = [f"the same\nline {i * 1000 + k}" for k in range(40)]
        for text, ids in zip(lines, encoder.encode(lines)):
            assert np.frombuffer(ids, "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
        assert encoder.known.nbytes + encoder.ids.nbytes < 4000


def test_scan_and_heap_agree():
    coder = BytePairs(open(TOKENIZER, encoding="utf-8").read())
    for word in ("international", "aaaaaaaaaaaaaaaa", "xqzxqz", "therethere"):
        parts = [coder.byte_ids[b] for b in word.encode()]
        assert coder.merge_short(parts.copy()) == coder.merge_long(parts.copy())


def test_empty_table(spark):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
