"""Cart replay equals a step-by-step replay of the action log."""

from __future__ import annotations

import random
from decimal import Decimal

from tourbillon.operators import carts
from tourbillon.sources import schemas


def replay(rows):
    seen, lines = set(), {}
    for session, seq, action, product, price in sorted(rows, key=lambda r: (r[0], r[1])):
        if (session, seq) in seen:
            continue
        seen.add((session, seq))
        cart = lines.setdefault(session, {})
        if action == "checkout":
            cart.clear()
            continue
        if product is None:
            continue
        if action == "add":
            qty, p = cart.get(product, (0, price))
            cart[product] = (qty + 1, p)
        elif action == "inc" and product in cart:
            cart[product] = (cart[product][0] + 1, cart[product][1])
        elif action == "dec" and product in cart:
            qty, p = cart[product]
            if qty == 1:
                del cart[product]
            else:
                cart[product] = (qty - 1, p)
        elif action == "remove":
            cart.pop(product, None)
    return {(s, p): v for s, c in lines.items() for p, v in c.items()}


def test_replay_matches_step_by_step(spark):
    rng = random.Random(5)
    actions = ["add", "add", "inc", "dec", "dec", "remove", "checkout", "ADD", "inc ", "clear"]
    rows = []
    for s in range(40):
        for seq in range(1, rng.randrange(2, 30)):
            product = rng.choice([None, 1, 2, 3])
            price = rng.choice([None, Decimal("10.00"), Decimal("12.50")])
            rows.append((f"s{s}", seq, rng.choice(actions), product, price))
    rows += rows[:15]  # repeated rows are copies
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, schemas.CART_ACTIONS)
    got = {(r["session_id"], r["product_id"]): (r["qty"], r["unit_price"])
           for r in carts.cart_lines(df).collect()}
    assert got == replay(rows)
    totals = {r["session_id"]: r["item_count"] for r in carts.cart_totals(carts.cart_lines(df)).collect()}
    for (session, _), (qty, _) in got.items():
        assert totals[session] >= qty


def test_multi_level_fold_matches_step_by_step(spark, monkeypatch):
    # a fan-out of 3 forces several fold levels over these long sessions
    monkeypatch.setattr(carts, "FANOUT", 3)
    rng = random.Random(9)
    rows = []
    for s in range(6):
        for seq in range(1, 200):
            action = rng.choice(["add", "inc", "dec", "dec", "add", "remove"] if seq % 50 else ["checkout"])
            rows.append((f"long{s}", seq, action, rng.choice([1, 2]),
                         rng.choice([Decimal("5.00"), Decimal("7.00"), None])))
    df = spark.createDataFrame(rows, schemas.CART_ACTIONS)
    got = {(r["session_id"], r["product_id"]): (r["qty"], r["unit_price"])
           for r in carts.cart_lines(df).collect()}
    assert got == replay(rows)


def outcomes(rows):
    """Units added, bought, removed and abandoned, and abandoned value, by walking the log."""
    carts_now, found = {}, {}
    for session, seq, action, product, price in sorted(set(rows), key=lambda r: (r[0], r[1])):
        cart = carts_now.setdefault(session, {})
        if action == "checkout":
            for held, (qty, _) in cart.items():
                found[held][1] += qty
            cart.clear()
            continue
        qty, paid = cart.get(product, (0, price))
        if product is None or action not in ("add", "inc", "dec", "remove") or not (qty or action == "add"):
            continue
        counts = found.setdefault(product, [0, 0, 0, 0, Decimal(0)])
        after = {"add": qty + 1, "inc": qty + 1, "dec": qty - 1, "remove": 0}[action]
        counts[0 if after > qty else 2] += abs(after - qty)
        cart[product] = (after, paid)
        if not after:
            del cart[product]
    for cart in carts_now.values():
        for held, (qty, paid) in cart.items():
            found[held][3] += qty
            found[held][4] += qty * (paid or 0)
    return {product: tuple(counts) for product, counts in found.items()}


def test_outcomes_match_a_walk_of_the_log_in_chunks_of_any_size(spark, monkeypatch):
    rng = random.Random(8)
    actions = ["add", "add", "add", "inc", "inc", "dec", "dec", "remove", "checkout", "ADD", None]
    rows = [(f"s{s}", seq, rng.choice(actions), rng.choice([None, 1, 2]), rng.choice([None, Decimal("9.50"), Decimal("4.00")]))
            for s in range(12) for seq in range(5, rng.randrange(7, 60))]
    log = spark.createDataFrame(rows + rows[:20], schemas.CART_ACTIONS).repartition(3)
    for fanout in (1024, 4):
        monkeypatch.setattr(carts, "FANOUT", fanout)
        found = carts.cart_outcomes(log).collect()
        assert {r.product_id: tuple(r[2:]) for r in found} == outcomes(rows)
    assert carts.cart_outcomes(log.limit(0)).collect() == []
