"""Stock admission in rounds equals the sequential first-come rule."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tourbillon.operators import intake
from tourbillon.sources import schemas

ITEM = "array<struct<product_id:bigint,quantity:int,unit_price:decimal(18,2)>>"


def sequential(products, requests):
    stock = {p: (10 if s is None else s) for p, s in products}
    out = {}
    for rid, at, items in sorted(requests, key=lambda r: (r[1], r[0])):
        need = {}
        for p, q, _ in items:
            need[p] = need.get(p, 0) + q
        ok = all(q <= stock[p] for p, q in need.items())
        if ok:
            for p, q in need.items():
                stock[p] -= q
        out[rid] = ok
    return out


def test_rounds_equal_sequential_under_contention(spark):
    rng = random.Random(11)
    products = [(p, rng.choice([None, 0, 1, 3, 5, 8])) for p in range(1, 7)]
    start = dt.datetime(2024, 1, 1)
    requests = []
    for rid in range(1, 400):
        n = rng.choice([0, 1, 1, 2, 3])
        items = [(rng.choice([1, 1, 2, 3, 4, 5, 6]), rng.randrange(1, 4), Decimal("1.00")) for _ in range(n)]
        # some requests share an arrival time; request id breaks the tie
        requests.append((rid, start + dt.timedelta(minutes=rng.randrange(0, 300)), items))
    pdf = spark.createDataFrame([(p, f"P{p}", "sport", Decimal("1.00"), s, None, None) for p, s in products],
                                schemas.PRODUCTS)
    cdf = spark.createDataFrame(requests, f"request_id long, received_at timestamp, items {ITEM}")
    got = {r["request_id"]: r["admitted"] for r in intake.admit_orders(cdf, pdf).collect()}
    assert got == sequential(products, requests)


def test_products_that_serve_all_open_requests_need_no_round(spark):
    at = dt.datetime(2024, 1, 1)
    one = lambda product, qty: (product, qty, Decimal("1.00"))
    products = spark.createDataFrame([(p, f"P{p}", "sport", Decimal("1.00"), s, None, None) for p, s in [(1, 6), (2, 3)]],
                                     schemas.PRODUCTS)

    def admitted(requests, max_rounds):
        rows = spark.createDataFrame([(i, at, items) for i, items in enumerate(requests)],
                                     f"request_id long, received_at timestamp, items {ITEM}")
        return {r["request_id"]: r["admitted"] for r in intake.admit_orders(rows, products, max_rounds).collect()}

    # six of product 1 and three of product 2 are asked for in all, just what is there
    assert set(admitted([[one(1, 2)], [one(1, 4), one(2, 1)], [one(2, 2)]], max_rounds=0).values()) == {True}
    # product 2 falls short, so the second request takes none of product 1 either
    assert admitted([[one(2, 3)], [one(1, 4), one(2, 1)], [one(1, 2)]], max_rounds=2) == {0: True, 1: False, 2: True}
