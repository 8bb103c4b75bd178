"""Forecasts and backtests look only at the past; every order with a revenue gap is written with its cause."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tourbillon.operators import backtest
from tourbillon.plans import demand_job, revenue_job
from tourbillon.sources import tables


def sales(spark, root):
    return [tables.read_table(spark, root, name) for name in ("shop_orders", "order_items", "products")]


def test_demand_of_the_past_year_is_forecast_without_it(spark, mid_root, scratch):
    orders, items, products = sales(spark, mid_root)
    found = demand_job.demand_forecast(spark, orders, items, products, f"{scratch}/all").collect()
    past = {(r.product_id, r.month): r for r in found if r.as_of == "past"}
    assert len(found) == 24 * products.count() == 2 * len(past)
    error = spark.read.parquet(f"{scratch}/all/demand_forecast_error.parquet").first()
    assert error.root_mean_squared_error < error.error_of_the_mean

    latest = orders.agg(F.max("created_at")).first()[0]
    early = orders.where((F.col("created_at") < F.lit(dt.datetime(latest.year, 1, 1))) | (F.col("created_at") == latest))
    again = demand_job.demand_forecast(spark, early, items, products, f"{scratch}/early").where("as_of = 'past'").collect()
    assert latest.month == 12
    assert all(abs(r.expected_units - past[r.product_id, r.month].expected_units) < 1e-9 for r in again)
    assert sum(r.actual_units for r in again) < sum(r.actual_units for r in past.values())

    for product in {r.product_id for r in found}:
        left = [r.stock_left for r in sorted((r for r in found if r.as_of == "now" and r.product_id == product),
                                             key=lambda r: r.month)]
        assert left == sorted(left, reverse=True) and left[-1] >= 0


def test_demand_without_dated_orders_has_no_rows(spark, small_root, scratch):
    orders, items, products = sales(spark, small_root)
    assert demand_job.demand_forecast(spark, orders.where("created_at IS NULL"), items, products, scratch).count() == 0


def test_best_sellers_skip_what_a_customer_owns(spark):
    rows = [(1, 10, 5), (1, 11, 1), (2, 12, 4), (2, 13, 4), (3, 14, 0), (4, 10, 1), (4, 11, 1), (4, 12, 1), (4, 13, 1)]
    matrix = spark.createDataFrame(rows, "customer_id long, product_id long, quantity long")
    found = {}
    for customer, product in backtest.best_sellers(matrix).collect():
        found.setdefault(customer, set()).add(product)
    # by units: 10, 12, 13, 11, 14
    assert found == {1: {12, 13, 14}, 2: {10, 11, 14}, 3: {10, 12, 13}, 4: {14}}


def test_backtest_offers_follow_from_earlier_orders(spark, small_root):
    orders, items, products = sales(spark, small_root)
    latest = orders.agg(F.max("created_at")).first()[0]
    cutoff = latest - dt.timedelta(days=backtest.DAYS)
    found = {r.method: r for r in backtest.recommendation_backtest(orders, items, products).collect()}
    lines = items.join(orders.select(F.col("id").alias("order_id"), "customer_id", "created_at"), "order_id").join(
        products.select(F.col("id").alias("product_id")), "product_id").where("created_at IS NOT NULL").collect()
    owned, later = {}, {}
    for line in lines:
        (owned if line.created_at <= cutoff else later).setdefault(line.customer_id, set()).add(line.product_id)
    judged = {c for c in owned if later.get(c, set()) - owned[c]}
    assert {r.customers for r in found.values()} == {len(judged)}
    assert all(r.hits <= r.served <= r.customers for r in found.values())
    assert found["similar"].hits > 0


def test_each_gap_has_its_first_cause(spark, scratch):
    time = dt.datetime(2024, 3, 1)
    price = Decimal("10.00")
    orders = spark.createDataFrame([(i, time if i != 6 else None, Decimal(total)) for i, total in (
        (1, 20), (2, 20), (3, 20), (4, 20), (5, 15), (6, 0))], "id long, created_at timestamp, total_chf decimal(18,2)")
    items = spark.createDataFrame(
        [(1, 7, 2, price), (3, 7, 1, price), (3, None, 1, price), (3, 7, None, price), (4, 7, 1, price), (4, 7, None, price),
         (5, 7, 2, price), (99, 7, 1, price)], "order_id long, product_id long, quantity int, unit_price decimal(18,2)")
    products = spark.createDataFrame([(7,)], "id long")
    totals = {(r.year, r.cause): r.gap for r in revenue_job.revenue_gap(spark, orders, items, products, scratch).collect()}
    assert totals == {(2024, "none"): 0, (2024, "no_lines"): 20, (2024, "unknown_product"): 10, (2024, "no_quantity"): 10,
                      (2024, "other"): -5, (None, "none"): 0}
    written = spark.read.parquet(f"{scratch}/order_gaps.parquet")
    assert {(r.order_id, r.cause) for r in written.collect()} == {
        (2, "no_lines"), (3, "unknown_product"), (4, "no_quantity"), (5, "other")}
