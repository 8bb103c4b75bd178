"""Dashboard reports: each function returns the data behind one element.

Only reports taking ``years`` obey the year filter.  Whole-table figures
(totals for shares, the axis maximum) are scalar subqueries; windows without
a partition key appear only over results whose size is bounded by the catalog
or by the five funnel stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourbillon.functions.columns import funnel_stage, keep_years, title_stage, whole_number_text
from tourbillon.sources.schemas import FUNNEL_STAGES
from tourbillon.operators.recommend import TOP_SIMILAR_PRODUCTS_SQL as _TOP_SIMILAR
from tourbillon.operators.scoring import MART_RFM_SQL as _RFM
from tourbillon.operators.warehouse import (
    DIM_CUSTOMERS_SQL as _DIMC,
    FACT_EVENTS_SQL as _FE,
    FACT_ORDER_ITEMS_SQL as _FOI,
    FACT_ORDERS_SQL as _FO,
    MART_FUNNEL_SQL as _FUN,
    MART_MONTHLY_REVENUE_SQL as _MMR,
    MART_PRODUCT_PERF_SQL as _PERF,
)


def order_years(facts: DataFrame) -> DataFrame:
    """Distinct order years offered by the year filter."""
    return facts.where(F.col("year").isNotNull()).select("year").distinct()


def orders_in_years(facts: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Order facts of the selected years, as the year-filtered reports see them."""
    return keep_years(facts, years)


def sales_kpis(facts: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Revenue, order count, mean order value and distinct buyers; no row when empty."""
    kept = keep_years(facts, years)
    kpis = kept.agg(
        F.sum("total_chf").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
    ).where(F.col("orders") > 0)
    aov = F.col("revenue").cast("double") / F.col("orders")
    return kpis.select(
        "revenue", "orders", aov.alias("aov"), "buyers",
        F.concat(F.lit("CHF "), whole_number_text(F.col("revenue"))).alias("revenue_text"),
        F.concat(F.lit("CHF "), whole_number_text(aov)).alias("aov_text"),
    )


def revenue_trend(monthly: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Monthly revenue in time order, one series per year."""
    return (keep_years(monthly, years)
            .select("year", "month", F.col("period").alias("label"), "revenue")
            .orderBy("year", "month"))


def revenue_by_collection(item_facts: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Line revenue and its share per stored collection value."""
    per = (keep_years(item_facts, years).groupBy("collection")
           .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    total = per.agg(F.sum("revenue")).scalar()
    return per.select(
        "collection", "revenue",
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("share"))


def orders_by_status(facts: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Order count per stored status value; null statuses are not counted."""
    return (keep_years(facts, years).where(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("orders")))


def top_countries(facts: DataFrame, customers_dim: DataFrame,
                  years: Sequence[int] | None = None, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest order value, ranked from 1.

    Orders are summed per customer first, so a customer with very many orders
    is one row in the join; orders of unknown customers drop out there.
    """
    spent = (keep_years(facts, years).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("total_chf").alias("total_chf")))
    joined = spent.join(customers_dim.select("customer_id", "country"), "customer_id", "inner")
    per = joined.groupBy("country").agg(F.sum("total_chf").cast("decimal(28,2)").alias("revenue"))
    top = per.orderBy(F.desc("revenue"), F.asc("country")).limit(n)
    ordered = Window.orderBy(F.desc("revenue"), F.asc("country"))
    return top.select("country", "revenue", F.row_number().over(ordered).cast("int").alias("rank"))


def product_kpis(perf: DataFrame) -> DataFrame:
    """Total units, total revenue and the top-revenue product (lowest id on ties)."""
    best = F.max_by(F.struct("product_id", "name"),
                    F.struct(F.col("total_revenue"), (-F.col("product_id")).alias("neg_id")))
    kpis = perf.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        best.alias("_best"),
    ).where(F.col("_n") > 0)
    return kpis.select(
        "total_units", "total_revenue",
        F.col("_best.product_id").alias("top_product_id"),
        F.col("_best.name").alias("top_product_name"),
    )


def product_ranking(perf: DataFrame, by: str = "units_sold") -> DataFrame:
    """Products ascending by ``units_sold`` or ``total_revenue``, numbered from 1.

    One row per sold product: the catalog bounds the size, so a single
    ordered window is fine here.
    """
    if by not in ("units_sold", "total_revenue"):
        raise ValueError(f"cannot rank products by {by!r}")
    value = F.col(by).cast("double")
    ordered = Window.orderBy(value.asc(), F.col("product_id").asc())
    return perf.select(
        "product_id", "name", value.alias("value"),
        F.row_number().over(ordered).cast("int").alias("position"))


def product_table(perf: DataFrame) -> DataFrame:
    """Product performance with money as whole-number text."""
    return perf.select(
        "product_id", "name", "collection", "units_sold",
        whole_number_text(F.col("total_revenue")).alias("total_revenue_text"),
        whole_number_text(F.col("avg_revenue_per_order")).alias("avg_order_value_text"),
    )


def recommendation_map(recs: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Recommendations with product names on both sides and a 3-decimal score."""
    names = products_dim.select("product_id", "name")
    src = names.select(F.col("product_id"), F.col("name").alias("from_product"))
    dst = names.select(F.col("product_id").alias("recommended_product_id"),
                       F.col("name").alias("to_product"))
    joined = recs.join(src, "product_id", "inner").join(dst, "recommended_product_id", "inner")
    return joined.select(
        "product_id", "rank", "from_product", "to_product",
        F.bround("similarity_score", 3).alias("similarity_score"))


def customer_kpis(rfm: DataFrame) -> DataFrame:
    """Buyers and their mean recency, order count and spend; no row when empty."""
    return rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
    ).where(F.col("customers") > 0)


def rfm_points(rfm: DataFrame) -> DataFrame:
    """Points of the RFM scatter chart."""
    return rfm.select("customer_id", "recency", "monetary", "frequency", "rfm_score")


def new_customers_per_month(customers_dim: DataFrame) -> DataFrame:
    """Customers by UTC month of first_seen_at; unknown times form a null month."""
    return (customers_dim.groupBy(F.date_format("first_seen_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Conversion from the first and from the previous stage present, in percent.

    The funnel mart has at most five rows, so the ordered window is tiny.
    """
    ordered = Window.orderBy("order")
    top = F.first("count").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("count").over(ordered)
    return funnel.select(
        "order",
        title_stage(F.col("event_type")).alias("stage"),
        F.col("count").alias("events"),
        F.bround(F.col("count") * 100.0 / top, 1).alias("conversion_from_top"),
        F.bround(F.col("count") * 100.0 / prev, 1).alias("step_conversion"),
    )


def events_per_month(event_facts: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Event count per year, month and exact funnel stage."""
    kept = keep_years(event_facts, years).where(
        F.col("year").isNotNull() & F.col("event_type").isin(*FUNNEL_STAGES))
    return kept.groupBy("year", "month", "event_type").agg(F.count(F.lit(1)).alias("events"))


def churn_histogram(churn: DataFrame, bins: int = 20) -> DataFrame:
    """Customers per equal-width bin of churn probability on [0, 1].

    Bin b covers [(b-1)/bins, b/bins); a probability of 1 joins the last bin.
    Every bin is present, empty ones with 0.  The arithmetic follows the
    type of ``churn_probability``, so a decimal probability bins exactly.
    """
    p = F.col("churn_probability")
    counted = (churn.where(p.isNotNull())
               .select(F.least(F.floor(p * bins) + 1, F.lit(bins)).cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("customers")))
    spark = churn.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    joined = all_bins.join(counted, "bin", "left")
    return joined.select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("bin") / F.lit(float(bins))).alias("upper"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def high_risk_customers(churn: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Customers with churn probability strictly above ``threshold``, and all scored."""
    return churn.agg(
        F.count_if(F.col("churn_probability") > F.lit(threshold)).alias("high_risk"),
        F.count(F.lit(1)).alias("customers"),
    )


def ltv_actual_vs_predicted(ltv: DataFrame) -> DataFrame:
    """Actual against predicted value, with the largest value on either axis."""
    pairs = ltv.select(
        "customer_id", F.col("ltv").cast("double").alias("ltv"),
        F.col("predicted_ltv").cast("double").alias("predicted_ltv"))
    axis_max = pairs.agg(F.max(F.greatest("ltv", "predicted_ltv"))).scalar()
    return pairs.select("customer_id", "ltv", "predicted_ltv", axis_max.alias("axis_max"))


def customer_risk_value(segments: DataFrame, churn: DataFrame, ltv: DataFrame) -> DataFrame:
    """Segment, RFM values, churn risk and predicted value per customer in all three."""
    joined = (segments.select("customer_id", "segment_label", "recency", "frequency", "monetary")
              .join(churn.select("customer_id", "churn_probability"), "customer_id", "inner")
              .join(ltv.select("customer_id", "predicted_ltv"), "customer_id", "inner"))
    return joined.select(
        "customer_id", "segment_label", "recency", "frequency", "monetary",
        F.col("churn_probability").cast("double").alias("churn_probability"),
        F.col("predicted_ltv").cast("double").alias("predicted_ltv"))


def segment_intelligence(risk_value: DataFrame) -> DataFrame:
    """Per label: customers, mean churn risk (3 dp), mean predicted value and spend (1 dp)."""
    return risk_value.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.bround(F.avg("churn_probability"), 3).alias("avg_churn_risk"),
        F.bround(F.avg("predicted_ltv"), 1).alias("avg_predicted_ltv"),
        F.bround(F.avg(F.col("monetary").cast("double")), 1).alias("avg_spend"),
    )


def model_figures(segments: DataFrame, churn: DataFrame, ltv: DataFrame) -> DataFrame:
    """Unrounded figures behind the segment, churn and value elements, one row per figure."""
    def figures(df: DataFrame, element: str, item: Column, *measures: str) -> DataFrame:
        wide = df.select(F.lit(element).alias("element"), item.cast("string").alias("item"),
                         *[F.col(m).cast("double").alias(m) for m in measures])
        return wide.unpivot(["element", "item"], list(measures), "measure", "value")

    per_segment = customer_risk_value(segments, churn, ltv).groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_probability").alias("avg_churn_risk"),
        F.avg("predicted_ltv").alias("avg_predicted_ltv"), F.avg(F.col("monetary").cast("double")).alias("avg_spend"))
    means = ltv.agg(F.avg(F.col("ltv").cast("double")).alias("ltv"), F.avg("predicted_ltv").alias("predicted_ltv"))
    risk = high_risk_customers(churn).select(F.col("high_risk").alias("customers"))
    return (figures(per_segment, "segment", F.col("segment_label"),
                    "customers", "avg_churn_risk", "avg_predicted_ltv", "avg_spend")
            .unionByName(figures(churn_histogram(churn), "churn_bin", F.col("bin"), "customers"))
            .unionByName(figures(risk, "high_risk", F.lit("all"), "customers"))
            .unionByName(figures(means, "value", F.lit("all"), "ltv", "predicted_ltv")))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per label: customers and mean recency, orders and spend, to 1 decimal."""
    return segments.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.bround(F.avg(F.col("recency").cast("double")), 1).alias("avg_recency"),
        F.bround(F.avg(F.col("frequency").cast("double")), 1).alias("avg_orders"),
        F.bround(F.avg(F.col("monetary").cast("double")), 1).alias("avg_spend"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers and share of all labelled customers per label."""
    per = segments.groupBy("segment_label").agg(F.count(F.lit(1)).alias("customers"))
    total = per.agg(F.sum("customers")).scalar()
    return per.select("segment_label", "customers",
                      (F.col("customers") / total.cast("double")).alias("share"))


def ltv_overview(risk_value: DataFrame) -> DataFrame:
    """Mean predicted value per label plus one overall row (label null)."""
    rolled = risk_value.rollup("segment_label").agg(
        F.grouping("segment_label").alias("_g"),
        F.count(F.lit(1)).alias("customers"),
        F.avg("predicted_ltv").alias("avg_predicted_ltv"),
    )
    return rolled.select("segment_label", (F.col("_g") == 1).alias("is_total"),
                         "customers", "avg_predicted_ltv")


def session_funnel(events: DataFrame) -> DataFrame:
    """Distinct non-null sessions that reached each exact funnel stage."""
    counted = (events.where(F.col("event_type").isin(*FUNNEL_STAGES) & F.col("session_id").isNotNull())
               .groupBy("event_type").agg(F.count_distinct("session_id").alias("sessions")))
    return counted.select("event_type", funnel_stage(F.col("event_type")).alias("order"), "sessions")


def monthly_buyers(facts: DataFrame) -> DataFrame:
    """Exact distinct buyers per month of orders (all statuses, unknown customers included)."""
    return (facts.where(F.col("year").isNotNull()).groupBy("year", "month")
            .agg(F.count_distinct("customer_id").alias("buyers")))


def segment_churn_matrix(labelled: DataFrame) -> DataFrame:
    """Customers per RFM segment and churn label, with the churned share of the segment.

    ``labelled`` holds one row per buyer with ``segment`` and ``churned``
    (the RFM mart joined to the churn labels).  Segments are few, so the
    per-segment total is a window over the grouped result.
    """
    cells = labelled.groupBy("segment", "churned").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("segment"))
    return cells.select("segment", "churned", "customers",
                        (F.col("customers") / total).alias("share_of_segment"))


def peak_month(monthly: DataFrame) -> DataFrame:
    """The month with the highest revenue, the earlier month on ties."""
    return (monthly.orderBy(F.desc("revenue"), F.asc("year"), F.asc("month")).limit(1)
            .select("year", "month", "period", "revenue"))


# Reference SQL (DuckDB) over the raw tables, with each report's default
# parameters.  Derived inputs are rebuilt from the warehouse statements.

ORDER_YEARS_SQL = f"SELECT DISTINCT year FROM ({_FO}) WHERE year IS NOT NULL"

ORDERS_IN_YEARS_SQL = f"SELECT * FROM ({_FO}) WHERE year IN (2023, 2024)"

SALES_KPIS_SQL = f"""
SELECT sum(total_chf)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS orders,
       sum(total_chf)::DOUBLE / count(*) AS aov, count(DISTINCT customer_id)::BIGINT AS buyers,
       'CHF ' || format('{{:,}}', round_even(sum(total_chf), 0)::BIGINT) AS revenue_text,
       'CHF ' || format('{{:,}}', round_even(sum(total_chf)::DOUBLE / count(*), 0)::BIGINT) AS aov_text
FROM ({_FO}) HAVING count(*) > 0
"""

REVENUE_TREND_SQL = f"SELECT year, month, period AS label, revenue FROM ({_MMR})"

REVENUE_BY_COLLECTION_SQL = f"""
WITH per AS (SELECT collection, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue
             FROM ({_FOI}) GROUP BY collection)
SELECT collection, revenue,
       CASE WHEN (SELECT sum(revenue) FROM per) = 0 THEN NULL
            ELSE revenue::DOUBLE / (SELECT sum(revenue) FROM per)::DOUBLE END AS share
FROM per
"""

ORDERS_BY_STATUS_SQL = f"""
SELECT status, count(*)::BIGINT AS orders FROM ({_FO}) WHERE status IS NOT NULL GROUP BY status
"""

TOP_COUNTRIES_SQL = f"""
WITH per AS (SELECT c.country, sum(o.total_chf)::DECIMAL(28,2) AS revenue
             FROM ({_FO}) o JOIN ({_DIMC}) c ON o.customer_id = c.customer_id GROUP BY c.country)
SELECT country, revenue, rank FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, country ASC)::INT AS rank FROM per)
WHERE rank <= 10
"""

PRODUCT_KPIS_SQL = f"""
SELECT sum(units_sold)::BIGINT AS total_units, sum(total_revenue)::DECIMAL(38,2) AS total_revenue,
       arg_max(product_id, (total_revenue, -product_id)) AS top_product_id,
       arg_max(name, (total_revenue, -product_id)) AS top_product_name
FROM ({_PERF}) HAVING count(*) > 0
"""

PRODUCT_RANKING_SQL = f"""
SELECT product_id, name, units_sold::DOUBLE AS value,
       row_number() OVER (ORDER BY units_sold::DOUBLE, product_id)::INT AS position
FROM ({_PERF})
"""

PRODUCT_TABLE_SQL = f"""
SELECT product_id, name, collection, units_sold,
       format('{{:,}}', round_even(total_revenue, 0)::BIGINT) AS total_revenue_text,
       format('{{:,}}', round_even(avg_revenue_per_order, 0)::BIGINT) AS avg_order_value_text
FROM ({_PERF})
"""

CUSTOMER_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS customers, avg(recency::DOUBLE) AS avg_recency,
       avg(frequency::DOUBLE) AS avg_frequency, avg(monetary::DOUBLE) AS avg_monetary
FROM ({_RFM}) HAVING count(*) > 0
"""

RFM_POINTS_SQL = f"SELECT customer_id, recency, monetary, frequency, rfm_score FROM ({_RFM})"

NEW_CUSTOMERS_PER_MONTH_SQL = f"""
SELECT strftime(first_seen_at, '%Y-%m') AS month, count(*)::BIGINT AS new_customers
FROM ({_DIMC}) GROUP BY 1
"""

FUNNEL_CONVERSION_SQL = f"""
SELECT "order", initcap_stage AS stage, count AS events,
       round_even(count * 100.0 / first_value(count) OVER (ORDER BY "order"), 1)::DOUBLE AS conversion_from_top,
       round_even(count * 100.0 / lag(count) OVER (ORDER BY "order"), 1)::DOUBLE AS step_conversion
FROM (SELECT *, CASE event_type WHEN 'page_view' THEN 'Page View' WHEN 'product_view' THEN 'Product View'
                  WHEN 'add_to_cart' THEN 'Add To Cart' WHEN 'checkout_start' THEN 'Checkout Start'
                  WHEN 'purchase' THEN 'Purchase' END AS initcap_stage FROM ({_FUN}))
"""

EVENTS_PER_MONTH_SQL = f"""
SELECT year, month, event_type, count(*)::BIGINT AS events FROM ({_FE})
WHERE year IS NOT NULL
  AND event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')
GROUP BY ALL
"""

SESSION_FUNNEL_SQL = """
SELECT event_type,
       CASE event_type WHEN 'page_view' THEN 1 WHEN 'product_view' THEN 2 WHEN 'add_to_cart' THEN 3
                       WHEN 'checkout_start' THEN 4 WHEN 'purchase' THEN 5 END AS "order",
       count(DISTINCT session_id)::BIGINT AS sessions
FROM web_events
WHERE event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')
  AND session_id IS NOT NULL
GROUP BY event_type
"""

PEAK_MONTH_SQL = f"""
SELECT year, month, period, revenue FROM ({_MMR}) ORDER BY revenue DESC, year, month LIMIT 1
"""

RECOMMENDATION_MAP_SQL = f"""
SELECT t.product_id, t.rank, a.name AS from_product, b.name AS to_product,
       round_even(t.similarity_score, 3) AS similarity_score
FROM ({_TOP_SIMILAR}) t JOIN products a ON a.id = t.product_id JOIN products b ON b.id = t.recommended_product_id
"""

STREAM_FUNNEL_SQL = EVENTS_PER_MONTH_SQL

MONTHLY_BUYERS_SQL = f"""
SELECT year, month, count(DISTINCT customer_id)::BIGINT AS buyers FROM ({_FO})
WHERE year IS NOT NULL GROUP BY year, month
"""

SEGMENT_CHURN_MATRIX_SQL = f"""
WITH c AS (SELECT segment, (recency > 365)::INT AS churned, count(*)::BIGINT AS customers
           FROM ({_RFM}) GROUP BY 1, 2)
SELECT segment, churned, customers, customers::DOUBLE / sum(customers) OVER (PARTITION BY segment)
       AS share_of_segment
FROM c
"""
