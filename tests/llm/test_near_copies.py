"""Fingerprints and groups against direct bit counts and pair comparisons."""

from __future__ import annotations

import random

import pytest
import xxhash

from tests.llm.frames import documents, random_texts
from tourbillon.llm.components import components
from tourbillon.llm.near_copies import covering_masks, group_near_copies


def expected_print(text, n=3):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, near):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("radius", [1, 2])
def test_groups_equal_all_pairs(spark, radius):
    texts = random_texts(7, 60)
    base = " ".join(f"t{i}" for i in range(400))
    texts += [base, *(base.replace(f"t{i} ", "") for i in range(0, 300, 7))]
    texts += [t.upper() for t in texts[:5]]
    prints = [expected_print(t) for t in texts]
    wanted = roots(prints, lambda a, b: (a ^ b).bit_count() <= radius)
    assert len(set(wanted)) < len(set(prints))  # some groups hold different fingerprints
    for row in group_near_copies(documents(spark, texts), radius=radius).collect():
        assert row["fingerprint"] % (1 << 64) == prints[row["id"]]
        assert row["component_id"] == wanted[row["id"]]


def test_masks_cover_every_pair_within_the_radius():
    for radius in (1, 2):
        for i in range(64):
            for j in range(i + 1 if radius == 2 else i, 64 if radius == 2 else i + 1):
                difference = 1 << i | 1 << j
                assert any(not difference & mask for mask in covering_masks(radius))


def test_components_of_chains_and_random_graphs(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(rng.randrange(50, 150), rng.randrange(50, 150)) for _ in range(60)]
    got = {r["a"]: r["b"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = roots(list(range(150)), lambda a, b: (a, b) in {*links, *((b, a) for a, b in links)})
    assert got == {i: g for i, g in enumerate(wanted) if i != g}


def test_missing_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b c", "A b  c", None], ids=[None, 5, None])
    assert sorted((r["fingerprint"] == 0, r["component_id"]) for r in group_near_copies(docs).collect()
                  if r["component_id"]) == [(False, 5), (False, 5)]
    assert group_near_copies(docs.limit(0)).collect() == []
