"""Queries with reference SQL match DuckDB on the odd tables (nulls, repeats, orphans)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tourbillon.operators import (
    backtest, behaviour, carts, catalog, intake, models, recommend, reports, rules, scoring, warehouse)
from tourbillon.plans import jobs, merge_job, revenue_job, warehouse_job
from tourbillon.sources import tables

CASES = {
    "table_row_counts": (jobs.table_row_counts, tables.TABLE_ROW_COUNTS_SQL),
    "check_constraints": (jobs.check_constraints, rules.CHECK_CONSTRAINTS_SQL),
    "apply_defaults": (jobs.apply_defaults, rules.APPLY_DEFAULTS_SQL),
    "list_products": (jobs.list_products, catalog.LIST_PRODUCTS_SQL),
    "lookup_products": (jobs.lookup_products, catalog.LOOKUP_PRODUCTS_SQL),
    "filter_collection": (jobs.filter_collection, catalog.FILTER_COLLECTION_SQL),
    "cart_lines": (jobs.cart_lines, carts.CART_LINES_SQL),
    "cart_totals": (jobs.cart_totals, carts.CART_TOTALS_SQL),
    "coerce_timestamps": (jobs.coerce_timestamps, warehouse.COERCE_TIMESTAMPS_SQL),
    "dim_customers": (jobs.dim_customers, warehouse.DIM_CUSTOMERS_SQL),
    "dim_products": (jobs.dim_products, warehouse.DIM_PRODUCTS_SQL),
    "dim_date": (jobs.dim_date, warehouse.DIM_DATE_SQL),
    "fact_orders": (jobs.fact_orders, warehouse.FACT_ORDERS_SQL),
    "fact_order_items": (jobs.fact_order_items, warehouse.FACT_ORDER_ITEMS_SQL),
    "fact_events": (jobs.fact_events, warehouse.FACT_EVENTS_SQL),
    "rfm_base": (jobs.rfm_base, scoring.RFM_BASE_SQL),
    "recency_scores": (jobs.recency_scores, scoring.RECENCY_SCORES_SQL),
    "rank_scores": (jobs.rank_scores, scoring.RANK_SCORES_SQL),
    "mart_rfm": (jobs.mart_rfm, scoring.MART_RFM_SQL),
    "mart_funnel": (jobs.mart_funnel, warehouse.MART_FUNNEL_SQL),
    "mart_monthly_revenue": (jobs.mart_monthly_revenue, warehouse.MART_MONTHLY_REVENUE_SQL),
    "mart_product_perf": (jobs.mart_product_perf, warehouse.MART_PRODUCT_PERF_SQL),
    "order_years": (jobs.order_years, reports.ORDER_YEARS_SQL),
    "orders_in_years": (jobs.orders_in_years, reports.ORDERS_IN_YEARS_SQL),
    "sales_kpis": (jobs.sales_kpis, reports.SALES_KPIS_SQL),
    "revenue_trend": (jobs.revenue_trend, reports.REVENUE_TREND_SQL),
    "revenue_by_collection": (jobs.revenue_by_collection, reports.REVENUE_BY_COLLECTION_SQL),
    "orders_by_status": (jobs.orders_by_status, reports.ORDERS_BY_STATUS_SQL),
    "top_countries": (jobs.top_countries, reports.TOP_COUNTRIES_SQL),
    "product_kpis": (jobs.product_kpis, reports.PRODUCT_KPIS_SQL),
    "product_ranking": (jobs.product_ranking, reports.PRODUCT_RANKING_SQL),
    "product_table": (jobs.product_table, reports.PRODUCT_TABLE_SQL),
    "customer_kpis": (jobs.customer_kpis, reports.CUSTOMER_KPIS_SQL),
    "rfm_points": (jobs.rfm_points, reports.RFM_POINTS_SQL),
    "new_customers_per_month": (jobs.new_customers_per_month, reports.NEW_CUSTOMERS_PER_MONTH_SQL),
    "funnel_conversion": (jobs.funnel_conversion, reports.FUNNEL_CONVERSION_SQL),
    "events_per_month": (jobs.events_per_month, reports.EVENTS_PER_MONTH_SQL),
    "session_funnel": (jobs.session_funnel, reports.SESSION_FUNNEL_SQL),
    "peak_month": (jobs.peak_month, reports.PEAK_MONTH_SQL),
    "purchase_matrix": (jobs.purchase_matrix, recommend.PURCHASE_MATRIX_SQL),
    "product_similarity": (jobs.product_similarity, recommend.PRODUCT_SIMILARITY_SQL),
    "top_similar_products": (jobs.top_similar_products, recommend.TOP_SIMILAR_PRODUCTS_SQL),
    "customer_recommendations": (jobs.customer_recommendations, recommend.CUSTOMER_RECOMMENDATIONS_SQL),
    "recommendation_map": (jobs.recommendation_map, reports.RECOMMENDATION_MAP_SQL),
    "cross_sell_summary": (jobs.cross_sell_summary, recommend.CROSS_SELL_SUMMARY_SQL),
    "churn_labels": (jobs.churn_labels, models.CHURN_LABELS_SQL),
    "ltv_features": (jobs.ltv_features, models.LTV_FEATURES_SQL),
    "parse_event_requests": (jobs.parse_event_requests, intake.PARSE_EVENT_REQUESTS_SQL),
    "ingest_events": (jobs.ingest_events, intake.INGEST_EVENTS_SQL),
    "parse_order_requests": (jobs.parse_order_requests, intake.PARSE_ORDER_REQUESTS_SQL),
    "validate_order_lines": (jobs.validate_order_lines, intake.VALIDATE_ORDER_LINES_SQL),
    "stream_funnel": (jobs.stream_funnel, reports.STREAM_FUNNEL_SQL),
    "monthly_buyers": (jobs.monthly_buyers, reports.MONTHLY_BUYERS_SQL),
    "segment_churn_matrix": (jobs.segment_churn_matrix, reports.SEGMENT_CHURN_MATRIX_SQL),
    "build_warehouse": (jobs.build_warehouse, warehouse_job.BUILD_WAREHOUSE_SQL),
    "standardize_rfm": (jobs.standardize_rfm, models.STANDARDIZE_RFM_SQL),
    "admit_orders": (jobs.admit_orders, intake.ADMIT_ORDERS_SQL),
    "decrement_stock": (jobs.decrement_stock, intake.DECREMENT_STOCK_SQL),
    "resolve_customers": (jobs.resolve_customers, intake.RESOLVE_CUSTOMERS_SQL),
    "create_orders": (jobs.create_orders, intake.CREATE_ORDERS_SQL),
    "create_order_items": (jobs.create_order_items, intake.CREATE_ORDER_ITEMS_SQL),
    "purchase_events": (jobs.purchase_events, intake.PURCHASE_EVENTS_SQL),
    "purchase_events_line": (jobs.purchase_events_line, intake.PURCHASE_EVENTS_LINE_SQL),
    "cohort_retention": (jobs.cohort_retention, behaviour.COHORT_RETENTION_SQL),
    "merge_customers": (jobs.merge_customers, merge_job.MERGE_CUSTOMERS_SQL),
    "cart_outcomes": (jobs.cart_outcomes, carts.CART_OUTCOMES_SQL),
    "revenue_gap": (jobs.revenue_gap, revenue_job.REVENUE_GAP_SQL),
    "recommendation_backtest": (jobs.recommendation_backtest, backtest.RECOMMENDATION_BACKTEST_SQL),
    "ingest_orders": (jobs.ingest_orders, intake.INGEST_ORDERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd_root, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd_root), duck(odd_root), sql)
