"""Storage rules: write and read back, missing tables, seeding, defaults, run commits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests import fixtures
from tourbillon.operators import rules
from tourbillon.plans import refresh, warehouse_job
from tourbillon.session import prepare
from tourbillon.sources import tables


def test_warehouse_round_trip_and_rerun(spark, small_root, tmp_path):
    out = str(tmp_path / "wh")
    first = {r["table_name"]: r["row_count"] for r in warehouse_job.build_warehouse(spark, small_root, out).collect()}
    again = {r["table_name"]: r["row_count"] for r in warehouse_job.build_warehouse(spark, small_root, out).collect()}
    assert first == again and len(first) == 10
    facts = spark.read.parquet(tables.table_path(out, "fact_orders"))
    assert facts.count() == spark.read.parquet(f"{small_root}/shop_orders.parquet").count()


def test_missing_tables_read_as_empty(spark, tmp_path):
    inputs = refresh.load_dashboard_inputs(spark, str(tmp_path / "none"), str(tmp_path / "none"))
    assert all(df.count() == 0 for df in inputs.values())
    elements = refresh.dashboard_elements(inputs)
    assert elements["churn_histogram"].count() == 20
    assert elements["sales_kpis"].count() == 0


def test_seed_only_into_an_empty_table(spark):
    products, _, _, _ = fixtures.shop(spark)
    empty = products.where(F.lit(False))
    assert rules.seed_if_empty(empty, products).count() == products.count()
    one = products.where("id = 1")
    assert [r["id"] for r in rules.seed_if_empty(one, products).collect()] == [1]


def test_defaults_fill_only_missing_values(spark):
    df = spark.createDataFrame(
        [(1, 1, None, Decimal(10), None), (2, 1, "CONFIRMED", Decimal(10), dt.datetime(2024, 1, 1))],
        "id long, customer_id long, status string, total_chf decimal(18,2), created_at timestamp")
    got = {r["id"]: r for r in rules.apply_defaults(df, dt.datetime(2025, 1, 1)).collect()}
    assert got[1]["status"] == "confirmed" and got[1]["created_at"] == dt.datetime(2025, 1, 1)
    assert got[2]["status"] == "CONFIRMED" and got[2]["created_at"] == dt.datetime(2024, 1, 1)


def test_fact_tables_are_written_without_sorting_their_rows(spark, tmp_path):
    prepare(spark)
    spark.sql(f"CREATE TABLE rows_by_year (id BIGINT, year INT) USING parquet PARTITIONED BY (year) "
              f"LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO rows_by_year SELECT id, CAST(id % 4 AS INT) FROM range(100)").first()[0]
        assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    finally:
        spark.sql("DROP TABLE rows_by_year")
