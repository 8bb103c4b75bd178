"""Distributed running sums and ranks equal their single-threaded definitions."""

from __future__ import annotations

import random

from tourbillon.operators.ordering import ordinal_rank, running_totals


def test_running_totals_with_a_hot_key(spark):
    rng = random.Random(7)
    # key 0 holds about a third of the rows
    rows = [(i, 0 if rng.random() < 0.34 else rng.randrange(1, 20), rng.randrange(0, 50),
             rng.choice([None, rng.randrange(-5, 10)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, key int, ts int, v int")
    got = {r["id"]: r["v_before"] for r in
           running_totals(df, ["ts", "id"], ["v"], partition_by=["key"], num_partitions=7).collect()}
    expected, acc = {}, {}
    for i, key, ts, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        expected[i] = acc.get(key, 0)
        acc[key] = acc.get(key, 0) + (v or 0)
    assert got == expected


def test_ordinal_rank_breaks_ties_by_the_second_key(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(0, 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id long, frequency long")
    got = {r["customer_id"]: r["rank"] for r in
           ordinal_rank(df, ["frequency", "customer_id"], num_partitions=5).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {cid: pos for pos, (cid, _) in enumerate(order, start=1)}
