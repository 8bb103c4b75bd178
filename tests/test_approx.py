"""Sketch-based queries stay within their stated error of the exact answers."""

from __future__ import annotations

from tourbillon.plans import jobs


def test_distinct_counts_within_bounds(spark, mid_root):
    exact = {r["event_type"]: r["sessions"] for r in jobs.session_funnel(spark, mid_root).collect()}
    approx = {r["event_type"]: r["sessions"] for r in jobs.approx_session_funnel(spark, mid_root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_recency_edges_within_rank_error(spark, mid_root):
    values = sorted(r["recency"] for r in jobs.rfm_base(spark, mid_root).collect())
    n = len(values)
    for r in jobs.approx_recency_edges(spark, mid_root).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["edge"]]
        assert ranks, r
        target = r["quantile"] * n
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_buyers_within_bounds(spark, mid_root):
    exact = {(r["year"], r["month"]): r["buyers"] for r in jobs.monthly_buyers(spark, mid_root).collect()}
    approx = {(r["year"], r["month"]): r["buyers"] for r in jobs.approx_distinct_buyers(spark, mid_root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)
