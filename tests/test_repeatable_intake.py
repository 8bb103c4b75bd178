"""Repeated runs, exact field typing and empty tables; all request bodies are made up."""

from __future__ import annotations

import datetime as dt

from tourbillon.operators import intake
from tourbillon.plans import jobs, warehouse_job
from tourbillon.session import prepare
from tourbillon.sources import tables


def test_integers_and_repeated_keys(spark):
    values = {'"3"': 3, '"3\\n"': None, "3.0000000000000000001": None, "3.00": 3, "1e2": 100}
    rows = [(i, dt.datetime(2024, 1, 1), f'{{"event_type": "page_view", "product_id": {v}}}') for i, v in enumerate(values)]
    rows.append((99, dt.datetime(2024, 1, 1), '{"event_type": "x", "event_type": "page_view"}'))
    requests = prepare(spark).createDataFrame(rows, "request_id long, received_at timestamp, body string")
    got = {r["request_id"]: (r["product_id"], r["reject_reason"]) for r in intake.parse_event_requests(requests).collect()}
    assert got.pop(99) == (None, None)
    assert [got[i][0] for i in range(len(values))] == list(values.values())
    assert [got[i][1] for i in range(len(values))] == [None if v else "bad_product_id" for v in values.values()]


def test_default_time_is_utc_in_any_zone():
    assert jobs.DEFAULT_NOW.utcoffset() == dt.timedelta(0)


def test_warehouse_without_events_and_seeding(spark, small_root, scratch):
    raw = tables.read_raw(prepare(spark), small_root)
    for name, df in raw.items():
        (df.limit(0) if name == "web_events" else df).write.parquet(f"{scratch}/raw/{name}.parquet")
    counts = {r["table_name"]: r["row_count"] for r in
              warehouse_job.build_warehouse(spark, f"{scratch}/raw", f"{scratch}/wh").collect()}
    assert counts["fact_events"] == counts["mart_funnel"] == 0 < counts["fact_orders"]
    path, catalog = f"{scratch}/products", raw["products"]
    assert tables.seed_table(spark, catalog.limit(3), path).count() == 3
    assert tables.seed_table(spark, catalog, path).count() == 3
