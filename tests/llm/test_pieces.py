"""Piece encoding: exact round trips, and the ids of the model's library."""

import random

import pytest
import sentencepiece

from textsieve.llm.pieces import (PieceTable, _read, decode, default_model, encode, encode_and_verify,
                                   encode_documents)

TEXTS = ["", " ", "  a\n\tb  c ", "Hello, world!", "naïve café ▁ ▁x", "日本語のテキスト 🎉🎉", "\n\n x\r\n",
         "the international cooperation of universities", "\x00\x1f", "a" * 3000, " " * 50, "x" * 17 + " y"]


@pytest.fixture(scope="module")
def table():
    return PieceTable(_read(default_model()))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_round_trip(table):
    for text, ids in zip(TEXTS, table.encode(TEXTS)):
        assert table.decode(ids.tolist()) == text


def test_ids_are_those_of_the_library(table, library, monkeypatch):
    draw = random.Random(2)
    texts = ["".join(draw.choice("etaoins thr.,-=é\n ") for _ in range(draw.randrange(400))) for _ in range(200)]
    # A space sign in a text stays one here, so that decoding restores it.
    texts += [t for t in TEXTS if "▁" not in t] + ["the government announced international cooperation"]
    assert [ids.tolist() for ids in table.encode(texts)] == library.encode(texts)
    monkeypatch.setattr("textsieve.llm.pieces.LONG", 2)
    assert [ids.tolist() for ids in table.encode(texts)] == library.encode(texts)


def test_columns(frame, monkeypatch):
    monkeypatch.setattr("textsieve.llm.tables.SLICE", 20)
    rows = frame([*enumerate(TEXTS), (98, None), (1, " ")], "doc_id long, text string")
    ids = encode(rows.text, default_model())
    assert rows.where(~decode(ids, default_model()).eqNullSafe(rows.text)).count() == 0
    both = rows.select(ids.alias("ids"), encode_and_verify(rows.text, default_model()).alias("own"))
    assert both.where("own.restored and own.token_ids <=> ids").count() == rows.count()
    got = {r.doc_id: r.n_tokens for r in encode_documents(rows, default_model()).collect()}
    assert got[0] == 0 and got[98] is None and got[3] > 0
    assert encode_documents(rows.limit(0), default_model()).count() == 0
