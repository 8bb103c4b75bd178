"""Pieces against the library that defines them, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from tests.llm.frames import documents, random_texts
from tourbillon.llm.pieces import PieceModel, decode_texts, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.isfile(MODEL), reason="no merge model")


def samples():
    rng = random.Random(5)
    alphabets = ["ab", "aeinrst ", " ", "\n\t ab", "the cat and then ", "▁ x", "éñ漢字 a", "𝔘\x00<s>a", "0123456789 .,-"]
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 80))) for alphabet in alphabets for _ in range(60)]
    long = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(30000))
    return random_texts(2, 30) + made + [long, "a" * 20000, " " * 5000, "internationalization" * 300, "<unk><s></s><0x41>"]


def test_ids_and_decoded_texts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = samples()
    encoded = encode_texts(documents(spark, texts), MODEL)
    rows = decode_texts(encoded, MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True), text[:60]
        assert row["text"] == library.decode(ids) == text.replace("▁", " ")


def test_decoding_of_broken_bytes_equals_the_library():
    library, model = sentencepiece.SentencePieceProcessor(model_file=MODEL), PieceModel(MODEL)
    rng = random.Random(1)
    for _ in range(300):
        ids = [rng.choice((1, 2, 0, rng.randrange(3, 259), rng.randrange(3, 259), rng.randrange(259, 32000)))
               for _ in range(rng.randrange(8))]
        assert model.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_empty_tables_and_clashing_columns(spark):
    docs = documents(spark, ["a b"]).selectExpr("*", "1 as id", "'x' as ids")
    assert decode_texts(encode_texts(docs, MODEL), MODEL).first()["text"] == "a b"
    assert encode_texts(docs.limit(0), MODEL).count() == 0
