"""Segments per year end and session depth equal a plain recomputation; intake reaches the warehouse once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tourbillon.operators import behaviour, scoring
from tourbillon.plans import forecast_job, shop_job
from tourbillon.sources import schemas, tables


def test_each_year_end_is_scored_on_its_own(spark, small_root):
    orders = tables.read_table(spark, small_root, "shop_orders")
    found = {(r.year, r.customer_id): r.segment for r in scoring.yearly_segments(orders).collect()}
    want = {}
    for year in {year for year, _ in found}:
        until = scoring.mart_rfm(orders.where((F.year("created_at") <= year)))
        want |= {(year, r.customer_id): r.segment for r in until.collect()}
    assert found == want


def test_moves_chain_from_year_to_year(spark, small_root):
    moves = behaviour.segment_migration(tables.read_table(spark, small_root, "shop_orders")).collect()
    first = min(m.year for m in moves)
    assert {m.from_segment for m in moves if m.year == first} == {"New"}
    for year in {m.year for m in moves} - {first}:
        for segment in {m.to_segment for m in moves if m.year == year - 1}:
            assert (sum(m.customers for m in moves if m.year == year - 1 and m.to_segment == segment)
                    == sum(m.customers for m in moves if m.year == year and m.from_segment == segment))


def test_depth_follows_the_funnel_in_order(spark, odd_root):
    events = tables.read_table(spark, odd_root, "web_events")
    depth = {}
    kept = events.where("session_id IS NOT NULL AND created_at IS NOT NULL").collect()
    for row in sorted(kept, key=lambda r: (r.created_at, r.id)):
        reached = depth.setdefault(row.session_id, 0)
        if schemas.FUNNEL_STAGES[reached:reached + 1] == (row.event_type,):
            depth[row.session_id] += 1
    found = behaviour.session_journeys(events).collect()
    assert {r.session_id: r.depth for r in found} == depth
    assert sum(r.events for r in found) == len(kept)


def test_one_long_session_spans_tasks(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    stages = ["purchase", "page_view", "cart", "product_view", "page_view", "add_to_cart", None, "purchase"]
    rows = [(i, None, 7, stages[i // 50], "s", start + dt.timedelta(seconds=i)) for i in range(400)]
    found = behaviour.session_journeys(spark.createDataFrame(rows, schemas.WEB_EVENTS).repartition(3)).first()
    assert (found.depth, found.products, found.events, found.purchased) == (3, 1, 400, True)


def test_accepted_requests_reach_the_warehouse_once(spark, small_root, scratch):
    stored = tables.read_raw(spark, small_root)
    logs = [tables.read_table(spark, small_root, name) for name in ("event_requests", "order_requests")]
    first = shop_job.intake_to_warehouse(spark, stored, *logs, scratch).collect()
    taken = spark.read.parquet(f"{scratch}/intake/orders/orders")
    events = spark.read.parquet(f"{scratch}/intake/events/events")
    assert taken.count() > 0
    assert sum(r.orders for r in first) == taken.count() + stored["shop_orders"].where("created_at IS NOT NULL").count()
    assert sum(r.events for r in first) == (
        taken.count() + events.count() + stored["web_events"].where("created_at IS NOT NULL").count())
    facts = spark.read.parquet(f"{scratch}/warehouse/fact_events.parquet")
    assert facts.select("id").distinct().count() == facts.count()
    assert sorted(shop_job.intake_to_warehouse(spark, stored, *logs, scratch).collect()) == sorted(first)


def test_forecast_features_end_before_the_outcome(spark, small_root, scratch):
    orders = tables.read_table(spark, small_root, "shop_orders")
    found = forecast_job.forecast_customers(spark, orders, scratch).collect()
    latest = orders.agg(F.max("created_at")).first()[0]
    cutoff = latest - dt.timedelta(days=forecast_job.DAYS)
    rows = orders.where("created_at IS NOT NULL").collect()
    past = {r.customer_id: r for r in found if r.as_of == "past"}
    assert set(past) == {r.customer_id for r in rows if r.created_at <= cutoff}
    for customer, row in past.items():
        mine = [r for r in rows if r.customer_id == customer]
        assert row.frequency == sum(r.created_at <= cutoff for r in mine)
        assert row.churned == (not any(r.created_at > cutoff for r in mine))
        assert row.next_spend == sum(r.total_chf for r in mine if r.created_at > cutoff)
    assert all(0 <= r.churn_probability <= 1 for r in found)
