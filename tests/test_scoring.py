"""Quantile binning equals pandas qcut on random data, for several bin counts."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tourbillon.operators import scoring


@pytest.mark.parametrize("q", [3, 4, 5, 7])
def test_value_bins_match_qcut(spark, q):
    rng = random.Random(q)
    values = [rng.uniform(0, 1000) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "customer_id long, v double")
    got = {r["customer_id"]: r["score"] for r in scoring.score_by_value(df, "v", q).collect()}
    expected, edges = pd.qcut(pd.Series(values), q, labels=False, retbins=True)
    # a value sitting on an edge whose position is a whole number may fall on
    # either side in floating point; those are left out
    clear = [i for i, v in enumerate(values) if min(abs(v - e) for e in edges) > 1e-9]
    assert len(clear) >= len(values) - (q + 1)
    assert {i: got[i] for i in clear} == {i: int(expected[i]) + 1 for i in clear}
    rev = {r["customer_id"]: r["score"] for r in scoring.score_by_value(df, "v", q, reverse=True).collect()}
    assert {i: rev[i] for i in clear} == {i: q - int(expected[i]) for i in clear}


@pytest.mark.parametrize("n,q", [(2, 5), (9, 5), (150, 5), (1500, 5), (37, 4)])
def test_rank_bins_match_qcut_of_ranks(spark, n, q):
    rng = random.Random(n)
    rows = [(i, rng.randrange(0, 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id long, frequency long")
    got = {r["customer_id"]: r["score"] for r in
           scoring.score_by_rank(df, "frequency", "customer_id", q).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    ranks = pd.Series(range(1, n + 1), dtype="float64")
    bins = pd.qcut(ranks, q, labels=False) + 1
    assert got == {cid: int(bins[pos]) for pos, (cid, _) in enumerate(order)}
