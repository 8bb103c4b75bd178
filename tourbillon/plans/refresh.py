"""Dashboard and nightly refresh jobs.

``dashboard_refresh`` recomputes every dashboard element for one year
selection from stored warehouse and model tables; a table that was never
written reads as an empty table of its declared schema, so the elements
built on it come out empty instead of failing.

``nightly_refresh`` chains the warehouse build, model training and the
dashboard.  Each stage records completion under ``_stages`` and the next
stage starts only from completed output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourbillon.operators import recommend, reports
from tourbillon.plans import training_job, warehouse_job
from tourbillon.session import prepare
from tourbillon.sources import tables

# Declared schemas of the derived tables, used when a table is missing.
TABLE_SCHEMAS = {
    "dim_customers": "customer_id bigint, name string, email string, country string, city string, "
                     "first_seen_at timestamp",
    "dim_products": "product_id bigint, name string, collection string, price_chf decimal(18,2), stock int",
    "dim_date": "date date, year int, month int, month_name string, quarter int, day_of_week string, "
                "is_weekend boolean, date_id int",
    "fact_orders": "order_id bigint, customer_id bigint, status string, total_chf decimal(18,2), "
                   "created_at timestamp, date_id int, year int, month int",
    "fact_order_items": "id bigint, order_id bigint, product_id bigint, quantity int, "
                        "unit_price decimal(18,2), customer_id bigint, date_id int, year int, month int, "
                        "name string, collection string, revenue decimal(29,2)",
    "fact_events": "id bigint, customer_id bigint, product_id bigint, event_type string, session_id string, "
                   "created_at timestamp, date_id int, year int, month int, hour int",
    "mart_rfm": "customer_id bigint, recency int, frequency bigint, monetary decimal(28,2), r_score int, "
                "f_score int, m_score int, rfm_score int, segment string",
    "mart_funnel": "event_type string, count bigint, order int",
    "mart_monthly_revenue": "year int, month int, revenue decimal(28,2), orders bigint, aov double, "
                            "period string",
    "mart_product_perf": "product_id bigint, name string, collection string, units_sold bigint, "
                         "total_revenue decimal(38,2), n_orders bigint, avg_revenue_per_order double",
    "ml_segments": "customer_id bigint, recency int, frequency bigint, monetary decimal(28,2), cluster int, "
                   "segment_label string",
    "ml_churn": "customer_id bigint, churn_probability double, churn_prediction int",
    "ml_ltv": "customer_id bigint, ltv decimal(28,2), predicted_ltv double",
    "ml_recommendations": "product_id bigint, recommended_product_id bigint, rank int, "
                          "similarity_score double",
}


def _schema(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


def load_dashboard_inputs(spark: SparkSession, warehouse_root: str, model_root: str
                          ) -> dict[str, DataFrame]:
    """Warehouse and model tables; missing ones are empty with their schema."""
    schemas = {name: _schema(ddl) for name, ddl in TABLE_SCHEMAS.items()}
    wh_names = [n for n in TABLE_SCHEMAS if not n.startswith("ml_")]
    ml_names = [n for n in TABLE_SCHEMAS if n.startswith("ml_")]
    out = tables.read_warehouse(spark, warehouse_root, wh_names, schemas)
    out.update(tables.read_warehouse(spark, model_root, ml_names, schemas))
    return out


def dashboard_elements(t: Mapping[str, DataFrame], years: Sequence[int] | None = None
                       ) -> dict[str, DataFrame]:
    """Every dashboard element as a DataFrame; only order- and event-based ones take years."""
    facts, items, perf = t["fact_orders"], t["fact_order_items"], t["mart_product_perf"]
    risk = reports.customer_risk_value(t["ml_segments"], t["ml_churn"], t["ml_ltv"])
    matrix = recommend.purchase_matrix(items)
    customer_recs = recommend.customer_recommendations(matrix, t["ml_recommendations"])
    return {
        "order_years": reports.order_years(facts),
        "sales_kpis": reports.sales_kpis(facts, years),
        "revenue_trend": reports.revenue_trend(t["mart_monthly_revenue"], years),
        "revenue_by_collection": reports.revenue_by_collection(items, years),
        "orders_by_status": reports.orders_by_status(facts, years),
        "top_countries": reports.top_countries(facts, t["dim_customers"], years),
        "peak_month": reports.peak_month(reports.orders_in_years(t["mart_monthly_revenue"], years)),
        "product_kpis": reports.product_kpis(perf),
        "product_ranking_units": reports.product_ranking(perf, "units_sold"),
        "product_ranking_revenue": reports.product_ranking(perf, "total_revenue"),
        "product_table": reports.product_table(perf),
        "recommendation_map": reports.recommendation_map(t["ml_recommendations"], t["dim_products"]),
        "customer_kpis": reports.customer_kpis(t["mart_rfm"]),
        "segment_distribution": reports.segment_distribution(t["ml_segments"]),
        "segment_summary": reports.segment_summary(t["ml_segments"]),
        "rfm_points": reports.rfm_points(t["mart_rfm"]),
        "new_customers_per_month": reports.new_customers_per_month(t["dim_customers"]),
        "funnel_conversion": reports.funnel_conversion(t["mart_funnel"]),
        "events_per_month": reports.events_per_month(t["fact_events"], years),
        "churn_histogram": reports.churn_histogram(t["ml_churn"]),
        "high_risk_customers": reports.high_risk_customers(t["ml_churn"]),
        "ltv_actual_vs_predicted": reports.ltv_actual_vs_predicted(t["ml_ltv"]),
        "customer_risk_value": risk,
        "segment_intelligence": reports.segment_intelligence(risk),
        "ltv_overview": reports.ltv_overview(risk),
        "cross_sell_summary": recommend.cross_sell_summary(t["mart_rfm"], customer_recs,
                                                           t["ml_recommendations"]),
    }


def dashboard_refresh(spark: SparkSession, warehouse_root: str, model_root: str, out_root: str,
                      years: Sequence[int] | None = None) -> DataFrame:
    """Write every dashboard element under ``out_root``; returns (element, row_count)."""
    prepare(spark)
    elements = dashboard_elements(load_dashboard_inputs(spark, warehouse_root, model_root), years)
    tables.write_tables(elements, out_root)
    return tables.table_row_counts(
        {name: spark.read.parquet(tables.table_path(out_root, name)) for name in elements}
    ).withColumnRenamed("table_name", "element")


STAGES = ("warehouse", "models", "dashboard")


def _mark_done(spark: SparkSession, out_root: str, stage: str) -> None:
    (spark.range(1).select(F.lit(stage).alias("stage"), F.current_timestamp().alias("done_at"))
     .write.mode("overwrite").parquet(f"{out_root}/_stages/{stage}"))


def _require_done(spark: SparkSession, out_root: str, stage: str) -> None:
    try:
        spark.read.parquet(f"{out_root}/_stages/{stage}").count()
    except AnalysisException as err:
        raise RuntimeError(f"stage {stage!r} has not completed under {out_root}") from err


def nightly_refresh(spark: SparkSession, raw_root: str, out_root: str,
                    years: Sequence[int] | None = None) -> DataFrame:
    """Raw tables -> warehouse -> models -> dashboard; returns (stage, table_name, row_count)."""
    prepare(spark)
    out_root = out_root.rstrip("/")
    wh, ml, dash = (f"{out_root}/{s}" for s in STAGES)
    counts = [warehouse_job.build_warehouse(spark, raw_root, wh).withColumn("stage", F.lit("warehouse"))]
    _mark_done(spark, out_root, "warehouse")
    _require_done(spark, out_root, "warehouse")
    counts.append(training_job.train_models(spark, wh, ml).withColumn("stage", F.lit("models")))
    _mark_done(spark, out_root, "models")
    _require_done(spark, out_root, "models")
    counts.append(dashboard_refresh(spark, wh, ml, dash, years)
                  .withColumnRenamed("element", "table_name").withColumn("stage", F.lit("dashboard")))
    _mark_done(spark, out_root, "dashboard")
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out.select("stage", "table_name", "row_count")
