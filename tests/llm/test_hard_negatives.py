"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tourbillon.llm.hard_negatives import mine_hard_negatives, packed_products


@pytest.mark.parametrize("size", [1, 200, 1 << 16, 1 << 24])
def test_products_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, rows = (rng.integers(-size, size + 1, (n, 24)) for n in (7, 11))
    assert (packed_products(anchors, rows) == anchors @ rows.T).all()
    assert packed_products(-np.full((1, 24), size), np.full((3, 24), size)).tolist() == [[-24 * size * size] * 3]


def expected(rows, anchor):
    usable = sorted({(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
                     if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)})
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = []
    for a in filter(anchor, usable):
        ranked = sorted((-score(a, b), b[0]) for b in usable if b[1] == a[1] and b[0] != a[0])
        for p, positive in ranked[:5]:
            near = sorted((-score(a, b), b[0]) for b in usable if b[1] != a[1] and -50 * p <= 100 * score(a, b) <= -95 * p)
            found += [(a[0], positive, rank, b, -p, -s) for rank, (s, b) in enumerate(near[:3], 1)]
    return sorted(found)


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    centers = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(3)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centers)], rng.randrange(3)) for i in range(150)]
    rows += [(200, rows[10][1], rows[10][2]), (201, rows[10][1], (rows[10][2] + 1) % 3)]       # ties
    rows += [(205, [0.0] * 8, 1), (210, None, 1), (None, [1.0] * 8, 1), (215, [1.0] * 8, None),  # odd rows
             (220, [float("nan")] + [1.0] * 7, 1), (225, [None] + [1.0] * 7, 1), (230, [1.0], 2), (235, [], 2), rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    table = table.selectExpr("*", "1 as id", "2 as anchor", "3 as x")
    wanted = expected(rows, lambda a: a[0] % 5 == 0)
    assert len(wanted) > 100
    for block_rows in (16384, 20):
        got = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, block_rows=block_rows)
        assert sorted(map(tuple, got.collect())) == wanted
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
