"""Targets against step-by-step resharing, and the drawn rows against the plan."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.llm.frames import documents
from tourbillon.llm.mixing import draw_mix, plan_mix


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = {}, share * sum(sizes.values())
    while open_ := [s for s in names if s not in target]:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        for s in full or open_:
            target[s] = most * sizes[s] if full else weight[s] * unit
        left -= sum(target[s] for s in full)
    return target


def rows(seed):
    rng = random.Random(seed)
    sources = [rng.choice(["b", "a", "a", "a", "é", "Z", None, "tiny"]) for _ in range(150)]
    texts = [" ".join("w" * rng.randrange(1, 4) for _ in range(1 if s == "tiny" else rng.randrange(40))) for s in sources]
    return texts + [None, "", "p q r", "p q r"], sources + ["a", None, "b", "b"]


@pytest.mark.parametrize("seed", [1, 2])
def test_plan_meets_every_target(spark, seed):
    texts, sources = rows(seed)
    ids = [*range(len(texts) - 2), 9_999, 9_999]
    sizes, taken = defaultdict(int), defaultdict(int)
    for text, source in zip(texts, sources):
        sizes[source] += len((text or "").split())
    target = expected_targets(sizes)
    plan = plan_mix(documents(spark, texts, ids, sources)).collect()
    assert len(plan) == len(texts)
    for row in plan:
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(target[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[row["source"]] += row["taken"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(documents(spark, texts, ids, sources).repartition(5)).collect()))


def test_drawn_rows_follow_the_plan(spark):
    texts, sources = rows(3)
    docs = documents(spark, texts, sources=sources)
    plan = {r["id"]: r["taken"] for r in plan_mix(docs).collect() if r["taken"]}
    drawn = defaultdict(int)
    for row in draw_mix(docs).collect():
        words = (row["text"] or "").split()
        assert len(words) == row["n_words"] and words == (texts[row["doc_id"]] or "").split()[:len(words)]
        drawn[row["doc_id"]] += len(words)
    assert drawn == plan
    assert draw_mix(docs.limit(0)).collect() == []
