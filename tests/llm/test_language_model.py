"""The automaton against counts and formulas written out in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.frames import documents, random_texts
from tourbillon.llm.language_model import score_texts, walk


def tokens(text):
    return [*(text or "").translate({c: c + 32 for c in range(65, 91)}).split(), None]


def expected(texts, training, strength):
    learned = [tokens(t) for t, yes in zip(texts, training) if yes]
    word = Counter(w for ws in learned for w in ws)
    pair = Counter(p for ws in learned for p in zip([None, *ws], ws))
    triple = Counter(t for ws in learned for t in zip([None, *ws], ws, ws[1:]))
    n, v = sum(word.values()), len(word)
    once, twice = (sum(c == k for c in word.values()) for k in (1, 2))
    discount = (once + 0.5) / (once + 2 * twice + 1)
    for text in texts:
        base = score = 0.0
        ws = tokens(text)
        for t, u, w in zip(["", None, *ws], [None, *ws], ws):  # a text starts after an end, and nothing before that
            base += math.log10((word[w] + 1) / (n + v + 1))
            root = ((word[w] - discount) / n if word[w] else discount * v / n) if n else 1
            after_one = (pair[u, w] + strength * root) / (word[u] + strength)
            history = pair[t, u] if t != "" else 0
            score += math.log10((triple[t, u, w] + strength * after_one) / (history + strength))
        yield len(ws), sum(word[w] > 0 for w in ws), n, base, score


@pytest.mark.parametrize("share,fan_bits", [(0, 10), (3, 10), (1, 1)])
def test_scores_follow_the_formulas(spark, share, fan_bits):
    texts = ["The cat sat", "the CAT ran", *random_texts(1, 40)]
    training = [bool(share) and i % share == 0 for i in range(len(texts))]
    docs = documents(spark, texts)
    flag = F.col("doc_id") % share == 0 if share else F.lit(None).cast("boolean")
    got = {r["id"]: r for r in score_texts(docs, flag, strength=3.0, block_bytes=2000, fan_bits=fan_bits).collect()}
    assert len(got) == len(texts)
    for i, (n_tokens, n_known, n, base, score) in enumerate(expected(texts, training, 3.0)):
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (n_tokens, n_known, n)
        assert row["base_score"] == pytest.approx(base, abs=1e-6)
        assert row["score"] == pytest.approx(score, abs=1e-6)


def test_failures_lead_from_two_words_to_one_to_none():
    """Four tokens: arcs from one and then two remembered words, then two failures in a row, then the root."""
    arcs = np.array([[1, 1, 1, 1], [1, 1, 0, 1], [0, 1, 0, 1]], dtype=bool)
    weights = np.array([[1000, 2000, 3000, 4000], [100, 200, 300, 400], [10, 20, 30, 40]], dtype=float)
    failures = np.array([[0, 0, 0, 0], [.1, .2, .3, .4], [.01, .02, .03, .04]])
    known = np.array([True, True, False, True])
    at, size = np.array([0]), np.array([4])
    assert walk(at, size, known, arcs, weights, failures)[0] == pytest.approx(100 + 20 + .03 + .3 + 3000 + 4000)
    known[2] = True  # then the last step starts with one word remembered
    assert walk(at, size, known, arcs, weights, failures)[0] == pytest.approx(100 + 20 + .03 + .3 + 3000 + 400)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b", "a b", None], ids=[None, 1, 1])
    rows = score_texts(docs, F.lit(True)).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 3, 3]
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
