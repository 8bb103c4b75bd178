"""Worked example: expected values follow from the shop's rules on a tiny made-up shop."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tourbillon.operators import intake, models, recommend, reports, scoring, warehouse
from tourbillon.session import pin


@pytest.fixture(scope="module")
def shop(spark):
    return fixtures.shop(spark)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_rfm_scores_and_segments(shop):
    _, _, orders, _ = shop
    rfm = by_key(scoring.mart_rfm(orders), "customer_id")
    expected = {
        1: (536, 1, "8900.00", 1, 1, 1, "Lost"),
        2: (366, 1, "24900.00", 1, 1, 5, "Potential"),
        3: (365, 1, "9800.00", 2, 2, 1, "At Risk"),
        4: (197, 1, "21400.00", 3, 3, 4, "Loyal"),
        5: (121, 1, "9800.00", 4, 4, 2, "Loyal"),
        6: (59, 2, "27600.00", 5, 5, 5, "Champions"),
        7: (0, 1, "12500.00", 5, 5, 3, "Champions"),
    }
    assert set(rfm) == set(expected)
    for cid, (rec, freq, money, r, f, m, seg) in expected.items():
        row = rfm[cid]
        assert (row["recency"], row["frequency"], row["monetary"]) == (rec, freq, Decimal(money))
        assert (row["r_score"], row["f_score"], row["m_score"], row["segment"]) == (r, f, m, seg)


def test_recency_edges_example(spark):
    base = spark.createDataFrame([(i, r) for i, r in enumerate([0, 59, 121, 197, 365, 366, 536])],
                                 "customer_id long, recency int")
    edges = scoring.recency_edges(base)
    got = spark.range(1).select(edges.alias("e")).first()["e"]
    assert got == pytest.approx([71.4, 151.4, 297.8, 365.8])


def test_rank_scores_for_seven_rows(spark):
    base = spark.createDataFrame([(i, 1, Decimal(i)) for i in range(1, 8)],
                                 "customer_id long, frequency long, monetary decimal(28,2)")
    got = [r["m_score"] for r in scoring.rank_scores(base).orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_churn_uses_whole_days(shop):
    _, _, orders, _ = shop
    labels = by_key(models.churn_labels(scoring.mart_rfm(orders)), "customer_id")
    assert {c: labels[c]["churned"] for c in labels} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0}


def test_sales_kpis_and_calendar(shop):
    _, _, orders, _ = shop
    facts = warehouse.fact_orders(orders)
    kpis = reports.sales_kpis(facts).first()
    assert kpis["revenue"] == Decimal("114900.00")
    assert (kpis["orders"], kpis["buyers"]) == (8, 7)
    assert kpis["aov"] == pytest.approx(14362.5)
    assert kpis["aov_text"] == "CHF 14,362"
    assert warehouse.dim_date(orders).count() == 538


def test_product_perf_and_first_order(shop):
    products, _, orders, items = shop
    facts = warehouse.fact_order_items(items, warehouse.fact_orders(orders), products)
    perf = by_key(warehouse.mart_product_perf(facts), "product_id")
    assert {p: (perf[p]["units_sold"], perf[p]["total_revenue"], perf[p]["n_orders"]) for p in perf} == {
        1: (4, Decimal("35600.00"), 3), 2: (2, Decimal("25000.00"), 2),
        3: (3, Decimal("29400.00"), 3), 4: (1, Decimal("24900.00"), 1)}
    ltv = by_key(models.ltv_features(orders, scoring.mart_rfm(orders)), "customer_id")
    assert ltv[6]["first_order_value"] == Decimal("17800.00")


def test_similarity_and_zero_padding(shop):
    products, _, orders, items = shop
    facts = warehouse.fact_order_items(items, warehouse.fact_orders(orders), products)
    matrix = recommend.purchase_matrix(facts)
    sim = {(r["product_id"], r["other_product_id"]): r["similarity"]
           for r in recommend.product_similarity(matrix).collect()}
    assert sim[(1, 3)] == pytest.approx(0.471405, abs=1e-6)
    assert sim[(3, 1)] == pytest.approx(0.471405, abs=1e-6)
    assert sim[(1, 2)] == pytest.approx(0.288675, abs=1e-6)
    assert len(sim) == 4
    top = recommend.top_similar_products(recommend.product_similarity(matrix), matrix)
    got = {}
    for r in top.collect():
        got.setdefault(r["product_id"], {})[r["rank"]] = r["recommended_product_id"]
    assert got == {1: {1: 3, 2: 2, 3: 4}, 2: {1: 1, 2: 3, 3: 4},
                   3: {1: 1, 2: 2, 3: 4}, 4: {1: 1, 2: 2, 3: 3}}


def test_funnel_conversion_example(spark):
    funnel = spark.createDataFrame(
        [("page_view", 8, 1), ("product_view", 3, 2), ("add_to_cart", 1, 3),
         ("checkout_start", 2, 4), ("purchase", 1, 5)], "event_type string, count long, order int")
    rows = reports.funnel_conversion(funnel).orderBy("order").collect()
    assert [r["conversion_from_top"] for r in rows] == [100.0, 37.5, 12.5, 25.0, 12.5]
    assert [r["step_conversion"] for r in rows] == [None, 37.5, 33.3, 200.0, 50.0]
    assert rows[2]["stage"] == "Add To Cart"


def test_order_intake_example(spark, shop):
    products, customers, _, _ = shop
    parsed = intake.parse_order_requests(fixtures.intake_requests(spark))
    checked = by_key(intake.validate_order_lines(parsed, products), "request_id")
    assert checked[4]["line_reason"] == "unknown_product"
    assert checked[5]["line_reason"] == "out_of_stock"
    assert checked[6]["line_reason"] == "bad_quantity"
    candidates = pin(intake.admissible_requests(parsed, products))
    decided = pin(intake.admit_orders(candidates, products))
    decisions = by_key(decided, "request_id")
    assert {k: v["admitted"] for k, v in decisions.items()} == {1: True, 2: False, 3: True, 7: True}
    admitted = candidates.join(decided.where("admitted").select("request_id"), "request_id", "left_semi")
    resolved_df = pin(intake.resolve_customers(admitted, customers, 9))
    resolved = by_key(resolved_df, "customer_email")
    assert resolved["new@example.test"]["is_new"]
    assert resolved["new@example.test"]["customer_id"] == 9 + 3
    assert resolved["c1@example.test"]["customer_id"] == 1
    stock = by_key(intake.decrement_stock(products, admitted), "id")
    assert {k: v["stock"] for k, v in stock.items()} == {1: 15, 2: 10, 3: 20, 4: 0, 5: 8}
    orders_df = intake.create_orders(admitted, resolved_df, 100)
    orders = by_key(orders_df, "request_id")
    assert orders[7]["total_chf"] == Decimal("0.00")
    assert orders[1]["order_id"] == 101 and orders[1]["status"] == "confirmed"
    lines = intake.create_order_items(admitted, orders_df)
    assert lines.where(F.col("request_id") == 7).count() == 0


def test_wide_purchase_matrix(shop):
    products, _, orders, items = shop
    facts = warehouse.fact_order_items(items, warehouse.fact_orders(orders), products)
    wide = by_key(recommend.purchase_matrix_wide(recommend.purchase_matrix(facts), [1, 3, 5]), "customer_id")
    assert wide[6] == {"customer_id": 6, "1": 2, "3": 1, "5": 0}
    assert wide[2] == {"customer_id": 2, "1": 0, "3": 0, "5": 0}
