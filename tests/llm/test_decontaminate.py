"""Benchmark passages against a direct comparison of windows."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.frames import documents, random_texts
from tourbillon.llm import decontaminate
from tourbillon.llm.decontaminate import find_overlaps, remove_overlaps


def words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, window):
    doc, hit, found = words(text), set(), set()
    for i, item in items:
        ws = words(item)
        n = min(window, len(ws))
        for s in range(len(ws) - n + 1) if n else ():
            for d in range(len(doc) - n + 1):
                if doc[d:d + n] == ws[s:s + n]:
                    hit.update(range(d, d + n))
                    found.add(str(i))
    return len(doc), hit, sorted(found)


@pytest.mark.parametrize("window,group_bytes", [(10, 4 << 20), (4, 4 << 20), (4, 300)])
def test_spans_equal_all_windows(spark, monkeypatch, window, group_bytes):
    monkeypatch.setattr(decontaminate, "_ITEM_BYTES", group_bytes)
    rng = random.Random(window)
    texts = random_texts(11, 80, vocabulary=12)
    items = [(100 + i, " ".join((rng.choice(texts) or "").split()[:rng.randrange(1, 25)])) for i in range(25)]
    items += [(1, None), (2, "--"), (3, "W3-w4"), (3, "w5"), (9, texts[0])]
    table = spark.createDataFrame(items, "item_id long, text string")
    for row in find_overlaps(documents(spark, texts), table, window=window).collect():
        n, hit, found = expected(texts[row["id"]], items, window)
        assert row["n_words"] == n and row["items"] == found
        assert {w for s in row["spans"] for w in range(s["first"], s["after"])} == hit


def test_removal_cuts_spans_and_drops_covered_rows(spark):
    item = " ".join(f"q{i}" for i in range(12))
    clean = " ".join(f"c{i}" for i in range(40))
    texts = [clean, f"{clean} {item.upper()}! {clean}", item, None, "", f"{clean} q0 q1 q2 {item} " + item[9:]]
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["text"] for r in remove_overlaps(docs, table).collect()}
    assert got.pop(1) == f"{clean} ! {clean}"
    assert not expected(got.pop(5), [(1, item)], 10)[1]
    assert got == {0: clean, 3: None, 4: ""}
    assert remove_overlaps(docs, table).schema == docs.schema
    assert remove_overlaps(docs.limit(0), table).collect() == []
    assert remove_overlaps(docs, table.limit(0)).count() == len(texts)


def test_removal_judges_all_items_together(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "_ITEM_BYTES", 40)  # about one item a group
    items = [(i, " ".join(f"{letter}{k}" for k in range(12))) for i, letter in enumerate("pqrstu")]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert spark.read.parquet(decontaminate.write_automata(table)).count() > 2
    clean = " ".join(f"c{k}" for k in range(48))
    texts = [f"{clean} {' '.join(text for _, text in items)}"]  # 60% of its words match, 10% each item
    for _, outer in items:  # cutting one item joins the halves of another
        for _, inner in items:
            texts.append(f"{clean} {outer[:15]}{inner} {outer[15:]} {clean}")
    got = {r["doc_id"]: r["text"] for r in remove_overlaps(documents(spark, texts), table).collect()}
    assert set(got) == set(range(1, len(texts)))
    assert not any(expected(text, items, 10)[1] for text in got.values())
