"""Intake invariants on the odd tables (repeated requests, dirty bodies, contention)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tourbillon.plans import jobs


def test_order_intake_accounts_for_every_request(spark, odd_root):
    results = jobs.ingest_orders(spark, odd_root)
    distinct = jobs._read(spark, odd_root, "order_requests").select("request_id").distinct().count()
    assert results.count() == results.select("request_id").distinct().count() == distinct
    accepted = results.where("accepted")
    assert accepted.where(F.col("order_id").isNull() | F.col("customer_id").isNull()
                          | F.col("total_chf").isNull() | F.col("reject_reason").isNotNull()).count() == 0
    rejected = results.where(~F.col("accepted"))
    assert rejected.where(F.col("order_id").isNotNull() | F.col("reject_reason").isNull()).count() == 0
    assert accepted.select("order_id").distinct().count() == accepted.count()
    existing = jobs._read(spark, odd_root, "shop_orders").select(F.col("id").alias("order_id"))
    assert accepted.join(existing, "order_id", "left_semi").count() == 0


def test_stock_never_negative_and_matches_admitted_lines(spark, odd_root):
    stock = {r["id"]: r["stock"] for r in jobs.decrement_stock(spark, odd_root).collect()}
    assert min(stock.values()) >= 0
    start = {r["id"]: (10 if r["stock"] is None else r["stock"])
             for r in jobs._read(spark, odd_root, "products").collect()}
    taken = {}
    for r in jobs.create_order_items(spark, odd_root).collect():
        taken[r["product_id"]] = taken.get(r["product_id"], 0) + r["quantity"]
    assert all(stock[p] == start[p] - taken.get(p, 0) for p in start)


def test_new_customers_are_unique_and_fresh(spark, odd_root):
    resolved = jobs.resolve_customers(spark, odd_root)
    new = resolved.where("is_new")
    assert new.select("customer_id").distinct().count() == new.count()
    known = jobs._read(spark, odd_root, "customers").select(F.col("id").alias("customer_id"))
    assert new.join(known, "customer_id", "left_semi").count() == 0
    assert resolved.select("customer_email").distinct().count() == resolved.count()


def test_event_intake_ids_are_unique(spark, odd_root):
    results = jobs.ingest_events(spark, odd_root)
    distinct = jobs._read(spark, odd_root, "event_requests").select("request_id").distinct().count()
    assert results.count() == distinct
    assert results.where("accepted and created_at is null").count() == 0
