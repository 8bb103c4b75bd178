"""Runnable queries over a folder of raw shop tables.

Each function takes a SparkSession and the folder that holds the raw tables
(``<root>/<table>.parquet``), reads what it needs with fixed schemas and
returns the result DataFrame without collecting it.  Parameters keep the
shop's defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.operators import (
    approx, backtest, behaviour, carts, catalog, intake, models, recommend, reports, rules, scoring,
    warehouse)
from tourbillon.plans import (
    demand_job, forecast_job, intake_jobs, merge_job, refresh, refresh_job, revenue_job, shop_job, training_job,
    warehouse_job)
from tourbillon.session import pin, prepare, scratch_path
from tourbillon.sources import tables
from tourbillon.sources.runs import RunFolder
from tourbillon.streaming import jobs as streams

# Creation time filled into order headers that lack one.
DEFAULT_NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return tables.read_table(spark, root, name)


# Sources and table rules -------------------------------------------------

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.table_row_counts(tables.read_raw(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return rules.check_constraints(tables.read_raw(spark, root))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return rules.apply_defaults(_read(spark, root, "shop_orders"), now=DEFAULT_NOW)


# Catalog and carts -----------------------------------------------------------

def list_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_products(_read(spark, root, "products"))


def lookup_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.lookup_products(_read(spark, root, "web_events"), _read(spark, root, "products"))


def filter_collection(spark: SparkSession, root: str, collection: str = "sport") -> DataFrame:
    """Products of one collection, compared exactly; 'all' keeps everything."""
    return catalog.filter_collection(_read(spark, root, "products"), collection)


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    return carts.cart_lines(_read(spark, root, "cart_actions"))


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    return carts.cart_totals(carts.cart_lines(_read(spark, root, "cart_actions")))


def cart_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Units put in carts per product, and whether they were bought, removed or abandoned."""
    return carts.cart_outcomes(_read(spark, root, "cart_actions"))


# Warehouse -----------------------------------------------------------------

def coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.coerce_timestamps(_read(spark, root, "customers"))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_customers(_read(spark, root, "customers"))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_products(_read(spark, root, "products"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_date(_read(spark, root, "shop_orders"))


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_orders(_read(spark, root, "shop_orders"))


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_order_items(
        _read(spark, root, "order_items"),
        warehouse.fact_orders(_read(spark, root, "shop_orders")),
        _read(spark, root, "products"),
    )


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_events(_read(spark, root, "web_events"))


def rfm_base(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rfm_base(_read(spark, root, "shop_orders"))


def recency_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.recency_scores(scoring.rfm_base(_read(spark, root, "shop_orders")))


def rank_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rank_scores(scoring.rfm_base(_read(spark, root, "shop_orders")))


def mart_rfm(spark: SparkSession, root: str) -> DataFrame:
    return scoring.mart_rfm(_read(spark, root, "shop_orders"))


def mart_funnel(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.mart_funnel(_read(spark, root, "web_events"))


def mart_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.mart_monthly_revenue(
        warehouse.fact_orders(_read(spark, root, "shop_orders")))


def mart_product_perf(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.mart_product_perf(fact_order_items(spark, root))


# Reports -------------------------------------------------------------------

def _facts(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_orders(_read(spark, root, "shop_orders"))


def _perf(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.mart_product_perf(fact_order_items(spark, root))


def order_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_years(_facts(spark, root))


def orders_in_years(spark: SparkSession, root: str,
                    years: Sequence[int] | None = (2023, 2024)) -> DataFrame:
    """Order facts of the selected years (2023 and 2024 unless given)."""
    return reports.orders_in_years(_facts(spark, root), years)


def sales_kpis(spark: SparkSession, root: str, years: Sequence[int] | None = None) -> DataFrame:
    return reports.sales_kpis(_facts(spark, root), years)


def revenue_trend(spark: SparkSession, root: str, years: Sequence[int] | None = None) -> DataFrame:
    return reports.revenue_trend(warehouse.mart_monthly_revenue(_facts(spark, root)), years)


def revenue_by_collection(spark: SparkSession, root: str,
                          years: Sequence[int] | None = None) -> DataFrame:
    return reports.revenue_by_collection(fact_order_items(spark, root), years)


def orders_by_status(spark: SparkSession, root: str, years: Sequence[int] | None = None) -> DataFrame:
    return reports.orders_by_status(_facts(spark, root), years)


def top_countries(spark: SparkSession, root: str, years: Sequence[int] | None = None,
                  n: int = 10) -> DataFrame:
    return reports.top_countries(
        _facts(spark, root), warehouse.dim_customers(_read(spark, root, "customers")), years, n)


def product_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_kpis(_perf(spark, root))


def product_ranking(spark: SparkSession, root: str, by: str = "units_sold") -> DataFrame:
    """Sold products ascending by units (or by revenue with by='total_revenue')."""
    return reports.product_ranking(_perf(spark, root), by)


def product_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_table(_perf(spark, root))


def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_kpis(rfm_base(spark, root))


def rfm_points(spark: SparkSession, root: str) -> DataFrame:
    return reports.rfm_points(mart_rfm(spark, root))


def new_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_customers_per_month(dim_customers(spark, root))


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_conversion(mart_funnel(spark, root))


def events_per_month(spark: SparkSession, root: str, years: Sequence[int] | None = None) -> DataFrame:
    return reports.events_per_month(fact_events(spark, root), years)


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_funnel(_read(spark, root, "web_events"))


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_month(warehouse.mart_monthly_revenue(_facts(spark, root)))


def monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_buyers(_facts(spark, root))


def segment_churn_matrix(spark: SparkSession, root: str) -> DataFrame:
    rfm = pin(mart_rfm(spark, root))
    return reports.segment_churn_matrix(
        models.churn_labels(rfm).join(rfm.select("customer_id", "segment"), "customer_id"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.cohort_retention(_read(spark, root, "shop_orders"))


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.segment_migration(_read(spark, root, "shop_orders"))


def session_journeys(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.session_journeys(_read(spark, root, "web_events"))


# Approximate variants --------------------------------------------------------

def approx_recency_edges(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_recency_edges(rfm_base(spark, root))


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers(_facts(spark, root))


def approx_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_session_funnel(_read(spark, root, "web_events"))


# Recommendations -------------------------------------------------------------

def purchase_matrix(spark: SparkSession, root: str) -> DataFrame:
    return recommend.purchase_matrix(fact_order_items(spark, root))


def product_similarity(spark: SparkSession, root: str) -> DataFrame:
    return recommend.product_similarity(purchase_matrix(spark, root))


def top_similar_products(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    matrix = purchase_matrix(spark, root)
    return recommend.top_similar_products(recommend.product_similarity(matrix), matrix, k)


def recommendation_map(spark: SparkSession, root: str) -> DataFrame:
    return reports.recommendation_map(top_similar_products(spark, root), dim_products(spark, root))


def _matrix_and_similar(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The purchase matrix and the similar products of each product, computed once for all uses."""
    matrix = pin(purchase_matrix(spark, root))
    return matrix, pin(recommend.top_similar_products(pin(recommend.product_similarity(matrix)), matrix))


def customer_recommendations(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    matrix, recs = _matrix_and_similar(spark, root)
    return recommend.customer_recommendations(matrix, recs, n)


def cross_sell_summary(spark: SparkSession, root: str) -> DataFrame:
    matrix, recs = _matrix_and_similar(spark, root)
    return recommend.cross_sell_summary(
        rfm_base(spark, root), recommend.customer_recommendations(matrix, recs), recs)


def _sales(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(_read(spark, root, name) for name in ("shop_orders", "order_items", "products"))


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations of a year ago against later purchases, beside those of the best sellers."""
    return backtest.recommendation_backtest(*_sales(spark, root))


def revenue_gap(spark: SparkSession, root: str) -> DataFrame:
    """Difference between order and product revenue per month and cause."""
    return revenue_job.revenue_gap(spark, *_sales(spark, root), scratch_path(spark, "revenue-gap"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units expected per product and month, for the past year and the next."""
    return demand_job.demand_forecast(spark, *_sales(spark, root), scratch_path(spark, "demand"))


# Intake ------------------------------------------------------------------------

def _next_id(df: DataFrame) -> Column:
    """One above the largest existing id, as a scalar subquery (1 when empty)."""
    return F.coalesce(df.agg(F.max("id")).scalar(), F.lit(0)) + 1


def parse_event_requests(spark: SparkSession, root: str) -> DataFrame:
    return intake.parse_event_requests(_read(spark, root, "event_requests"))


def parse_order_requests(spark: SparkSession, root: str) -> DataFrame:
    return intake.parse_order_requests(_read(spark, root, "order_requests"))


def validate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return intake.validate_order_lines(pin(parse_order_requests(spark, root)), _read(spark, root, "products"))


def _admission(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(parsed requests, admitted requests with their fields, admission decisions)."""
    products = _read(spark, root, "products")
    parsed = pin(parse_order_requests(spark, root))
    candidates = pin(intake.admissible_requests(parsed, products))
    decisions = intake.admit_orders(candidates, products)
    admitted = candidates.join(decisions.where("admitted").select("request_id"), "request_id", "left_semi")
    return parsed, admitted, decisions


def admit_orders(spark: SparkSession, root: str) -> DataFrame:
    return _admission(spark, root)[2]


def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    customers = _read(spark, root, "customers")
    _, admitted, _ = _admission(spark, root)
    return intake.resolve_customers(admitted, customers, _next_id(customers)).drop("first_request_id")


def create_orders(spark: SparkSession, root: str) -> DataFrame:
    customers = _read(spark, root, "customers")
    _, admitted, _ = _admission(spark, root)
    resolved = intake.resolve_customers(admitted, customers, _next_id(customers))
    return intake.create_orders(admitted, resolved, _next_id(_read(spark, root, "shop_orders")))


def create_order_items(spark: SparkSession, root: str) -> DataFrame:
    customers = _read(spark, root, "customers")
    _, admitted, _ = _admission(spark, root)
    resolved = intake.resolve_customers(admitted, customers, _next_id(customers))
    orders = intake.create_orders(admitted, resolved, _next_id(_read(spark, root, "shop_orders")))
    return intake.create_order_items(admitted, orders)


def decrement_stock(spark: SparkSession, root: str) -> DataFrame:
    _, admitted, _ = _admission(spark, root)
    return intake.decrement_stock(_read(spark, root, "products"), admitted)


def purchase_events_line(spark: SparkSession, root: str) -> DataFrame:
    return purchase_events(spark, root, grain="line")


def purchase_events(spark: SparkSession, root: str, grain: str = "order") -> DataFrame:
    """Purchase events of admitted order requests, one per order (or per line)."""
    customers = _read(spark, root, "customers")
    _, admitted, _ = _admission(spark, root)
    resolved = intake.resolve_customers(admitted, customers, _next_id(customers))
    return intake.purchase_events(admitted, resolved, grain)


# Models --------------------------------------------------------------------------

def standardize_rfm(spark: SparkSession, root: str) -> DataFrame:
    rfm = pin(rfm_base(spark, root))
    return models.standardize(rfm, models.scaler_stats(rfm))


def cluster_customers(spark: SparkSession, root: str) -> DataFrame:
    z = pin(standardize_rfm(spark, root))
    return models.assign_clusters(models.fit_clusters(z).model, z)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    rfm = pin(mart_rfm(spark, root))
    z = pin(models.standardize(rfm, models.scaler_stats(rfm)))
    clusters = models.assign_clusters(models.fit_clusters(z).model, z)
    return models.customer_segments(rfm, clusters)


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_labels(mart_rfm(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return models.train_test_split(churn_labels(spark, root)).select("customer_id", "is_test")


def _churn_fit(spark: SparkSession, root: str):
    labelled = pin(models.train_test_split(churn_labels(spark, root)))
    model = models.fit_churn(labelled.where(~F.col("is_test")))
    return labelled, model


def churn_model_report(spark: SparkSession, root: str) -> DataFrame:
    labelled, model = _churn_fit(spark, root)
    return models.classification_report(models.score_churn(model, labelled.where("is_test")))


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    _, model = _churn_fit(spark, root)
    return models.feature_importances(model)


def churn_scores(spark: SparkSession, root: str) -> DataFrame:
    labelled, model = _churn_fit(spark, root)
    return models.score_churn(model, labelled).select("customer_id", "churn_probability", "churn_prediction")


def ltv_features(spark: SparkSession, root: str) -> DataFrame:
    return models.ltv_features(_read(spark, root, "shop_orders"), mart_rfm(spark, root))


def _ltv_fit(spark: SparkSession, root: str):
    features = pin(models.train_test_split(ltv_features(spark, root)))
    return features, models.fit_ltv(features.where(~F.col("is_test")))


def ltv_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    features, model = _ltv_fit(spark, root)
    return models.regression_metrics(models.score_ltv(model, features.where("is_test")))


def ltv_scores(spark: SparkSession, root: str) -> DataFrame:
    features, model = _ltv_fit(spark, root)
    return models.score_ltv(model, features).select("customer_id", "ltv", "predicted_ltv")


def churn_scores_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Customers and mean churn probability of the churn model per RFM segment."""
    scores = churn_scores(spark, root).select("customer_id", "churn_probability")
    return mart_rfm(spark, root).join(scores, "customer_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_probability").alias("avg_churn_probability"))


# Jobs that write tables ------------------------------------------------------------
# Each writes to a fresh folder under the session's shared folder and returns
# what it wrote, read back from storage.

def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Write the ten warehouse tables to a fresh folder; returns their row counts."""
    return warehouse_job.build_warehouse(spark, root, scratch_path(spark, "warehouse"))


def _trained(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folders of a freshly built warehouse and of the models trained on it."""
    wh, ml = scratch_path(spark, "warehouse"), scratch_path(spark, "models")
    warehouse_job.build_warehouse(spark, root, wh)
    training_job.train_models(spark, wh, ml)
    return wh, ml


def train_models(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then fit and save the four models; returns model table counts."""
    _, ml = _trained(spark, root)
    return tables.table_row_counts(
        {name: spark.read.parquet(tables.table_path(ml, name)) for name in training_job.MODEL_TABLES})


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse, models and dashboard in sequence; returns every written table's count."""
    return refresh.nightly_refresh(spark, root, scratch_path(spark, "nightly"))


def dashboard_refresh(spark: SparkSession, root: str, years: Sequence[int] | None = None) -> DataFrame:
    """Dashboard over a freshly built warehouse and the models trained on it."""
    wh, ml = _trained(spark, root)
    return refresh.dashboard_refresh(spark, wh, ml, scratch_path(spark, "dashboard"), years)


def model_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Train the models and return the figures of the segment, churn and value elements."""
    _, ml = _trained(spark, root)
    written = (spark.read.parquet(tables.table_path(ml, name)) for name in ("ml_segments", "ml_churn", "ml_ltv"))
    return reports.model_figures(*written)


def customer_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next year's churn and spend per customer, now and as seen a year ago."""
    return forecast_job.forecast_customers(spark, _read(spark, root, "shop_orders"), scratch_path(spark, "forecast"))


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite orders and events under one id per person; returns one row per person."""
    return merge_job.merge_customers(spark, tables.read_raw(spark, root), scratch_path(spark, "merged"))


def intake_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Take in both request logs and rebuild the warehouse; returns monthly totals."""
    return shop_job.intake_to_warehouse(
        spark, tables.read_raw(spark, root), _read(spark, root, "event_requests"),
        _read(spark, root, "order_requests"), scratch_path(spark, "shop"))


def refresh_after_intake(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, take in both request logs, and write the years they add to again; returns rows by year."""
    stored, out = tables.read_raw(spark, root), scratch_path(spark, "refreshed")
    refresh_job.refresh_warehouse(spark, stored, f"{out}/intake", f"{out}/warehouse")
    shop_job.take_in(spark, stored, _read(spark, root, "event_requests"), _read(spark, root, "order_requests"),
                     f"{out}/intake")
    return refresh_job.refresh_warehouse(spark, stored, f"{out}/intake", f"{out}/warehouse")


def _event_id_base(spark: SparkSession, root: str) -> Column:
    return intake_jobs.next_id(_read(spark, root, "web_events"))


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """One batch intake run of the event request log; returns the per-request results."""
    out = scratch_path(spark, "event-intake")
    run = intake_jobs.ingest_events(spark, _read(spark, root, "event_requests"), out,
                                    _event_id_base(spark, root))
    return RunFolder(spark, out).read("event_results", only=run).select(*intake_jobs.EVENT_RESULT_COLUMNS)


def _order_bases(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "base_products": _read(spark, root, "products"),
        "base_customers": _read(spark, root, "customers"),
        "base_orders": _read(spark, root, "shop_orders"),
        "base_items": _read(spark, root, "order_items"),
        "base_events": _read(spark, root, "web_events"),
    }


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """One batch intake run of the order request log; returns the per-request results."""
    out = scratch_path(spark, "order-intake")
    run = intake_jobs.ingest_orders(spark, _read(spark, root, "order_requests"), out,
                                    **_order_bases(spark, root))
    return RunFolder(spark, out).read("order_results", only=run).select(*intake_jobs.ORDER_RESULT_COLUMNS)


def _log_source(root: str, name: str) -> dict[str, str]:
    """Where a stream finds a stored table, which may be one file or a folder of files.

    The braces make the path a pattern: Spark takes a file as a stream's source only by a pattern.
    """
    return {"source_dir": f"{root.rstrip('/')}/{{{name}.parquet}}", "glob": "*"}


def stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the event intake stream over the log until caught up; returns its results."""
    prepare(spark)
    work = scratch_path(spark, "event-stream")
    query = streams.stream_events(spark, out_root=f"{work}/out", checkpoint=f"{work}/checkpoint",
                                  event_id_base=_event_id_base(spark, root), **_log_source(root, "event_requests"))
    query.awaitTermination()
    return RunFolder(spark, f"{work}/out").read("event_results").select(*intake_jobs.EVENT_RESULT_COLUMNS)


def stream_orders(spark: SparkSession, root: str) -> DataFrame:
    """Run the order intake stream over the log until caught up; returns its results."""
    prepare(spark)
    work = scratch_path(spark, "order-stream")
    query = streams.stream_orders(spark, out_root=f"{work}/out", checkpoint=f"{work}/checkpoint",
                                  **_log_source(root, "order_requests"), **_order_bases(spark, root))
    query.awaitTermination()
    return RunFolder(spark, f"{work}/out").read("order_results").select(*intake_jobs.ORDER_RESULT_COLUMNS)


def stream_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Run the funnel count stream over the event table; returns the current counts."""
    prepare(spark)
    work = scratch_path(spark, "funnel-stream")
    query = streams.stream_funnel(spark, out_root=f"{work}/out", checkpoint=f"{work}/checkpoint",
                                  **_log_source(root, "web_events"))
    query.awaitTermination()
    return streams.current_funnel_counts(spark, f"{work}/out")
