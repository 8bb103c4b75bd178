"""Typed parsing of request bodies; the bodies below are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tourbillon.operators import intake
from tourbillon.sources import schemas

AT = dt.datetime(2024, 1, 1)

EVENT_CASES = [
    ('{"event_type": "page_view"}', None, None),
    ('{"event_type": "page_view", "product_id": "42"}', None, 42),
    ('{"event_type": "page_view", "product_id": 42.0}', None, 42),
    ('{"event_type": "page_view", "product_id": 1e2}', None, 100),
    ('{"event_type": "page_view", "product_id": 1.5}', "bad_product_id", None),
    ('{"event_type": "page_view", "product_id": " 4"}', "bad_product_id", None),
    ('{"event_type": "page_view", "product_id": 99999999999999999999}', "bad_product_id", None),
    ('{"event_type": "page_view", "product_id": null}', None, None),
    ('{"event_type": "Page_View"}', "unknown_event_type", None),
    ('{"event_type": "page_view "}', "unknown_event_type", None),
    ('{"event_type": 3}', "unknown_event_type", None),
    ('{"event_type": null}', "missing_event_type", None),
    ('{"session_id": "x"}', "missing_event_type", None),
    ('{"event_type": "purchase", "customer_id": true}', "bad_customer_id", None),
    ('{"event_type": "purchase", "session_id": 12}', "bad_session_id", None),
    ('{"event_type": "purchase"', "bad_json", None),
    ('[1, 2]', "bad_json", None),
    ('', "bad_json", None),
    (None, "bad_json", None),
]


def test_event_reasons(spark):
    rows = [(i, AT, body) for i, (body, _, _) in enumerate(EVENT_CASES)]
    got = {r["request_id"]: r for r in
           intake.parse_event_requests(spark.createDataFrame(rows, schemas.REQUESTS)).collect()}
    for i, (body, reason, product) in enumerate(EVENT_CASES):
        assert got[i]["reject_reason"] == reason, body
        assert got[i]["product_id"] == product, body


def test_order_fields_and_items(spark):
    bodies = [
        '{"customer_name": "A", "customer_email": "a@x", "items": [{"product_id": 1, "quantity": "2", '
        '"unit_price": "10.005"}], "total": 1}',
        '{"customer_name": "A", "customer_email": "a@x", "items": []}',
        '{"customer_name": "A", "customer_email": "a@x", "items": [{"product_id": 1, "quantity": 1.5, '
        '"unit_price": 1}]}',
        '{"customer_name": "A", "customer_email": "a@x", "items": [5]}',
        '{"customer_name": "A", "items": []}',
        '{"customer_name": "A", "customer_email": "a@x", "customer_city": 7, "items": []}',
        '{"customer_name": "A", "customer_email": "a@x", "items": {"product_id": 1}}',
    ]
    rows = [(i, AT, b) for i, b in enumerate(bodies)]
    got = {r["request_id"]: r for r in
           intake.parse_order_requests(spark.createDataFrame(rows, schemas.REQUESTS)).collect()}
    assert got[0]["reject_reason"] is None
    assert [tuple(x) for x in got[0]["items"]] == [(1, 2, Decimal("10.01"))]
    assert got[1]["reject_reason"] is None and got[1]["items"] == []
    assert [got[i]["reject_reason"] for i in range(2, 7)] == ["bad_field"] * 5
    assert got[2]["items"] is None


def test_ids_are_checked_without_repeated_conversions(spark, capsys):
    """A repeated conversion makes the generated code too long for the JVM to compile."""
    requests = spark.createDataFrame([(1, AT, '{"event_type": "page_view", "product_id": 7}')], schemas.REQUESTS)
    intake.parse_event_requests(requests, dedupe=False).explain()
    assert capsys.readouterr().out.count("as decimal(38,18)") == 2  # one for each of the two ids
