"""Removal of repeated passages against a direct search over all windows."""

from __future__ import annotations

import pytest

from tests.llm.frames import documents, random_texts
from tourbillon.llm.repeats import remove_repeats


def expected(texts, length):
    seen, kept = {}, []
    words = [(t or "").split() for t in texts]
    for i, ws in enumerate(words):
        for s in range(len(ws) - length + 1):
            seen.setdefault(tuple(ws[s:s + length]), (i, s))
    for i, ws in enumerate(words):
        gone = set()
        for s in range(len(ws) - length + 1):
            if seen[tuple(ws[s:s + length])] != (i, s):
                gone.update(range(s, s + length))
        kept.append((len(ws), len(gone), " ".join(w for j, w in enumerate(ws) if j not in gone)))
    return kept


@pytest.mark.parametrize("seed,length,vocabulary", [(1, 20, 30), (2, 8, 5), (3, 5, 2), (4, 3, 40), (5, 1, 200)])
def test_equals_a_search_over_all_windows(spark, seed, length, vocabulary):
    texts = random_texts(seed, 80, vocabulary)
    got = remove_repeats(documents(spark, texts), length=length, block_bytes=4000,
                         fan_bits=1 + seed % 2 * 9).collect()
    assert len(got) == len(texts)
    wanted = expected(texts, length)
    for row in got:
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == wanted[row["id"]]


def test_rows_sharing_an_id_keep_their_words_and_missing_ids_come_last(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = documents(spark, [text, text, text], ids=[7, 7, None])
    got = sorted((r["id"] is None, r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [(False, 0), (False, 0), (True, 30)]
    assert remove_repeats(docs.limit(0)).collect() == []
