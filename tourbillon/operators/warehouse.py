"""Star schema: three dimensions, three facts and four marts.

Each function maps raw or fact DataFrames to one derived table.  Joins are
equi-joins on keys, aggregates are partial + final, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.functions.columns import date_key, funnel_stage, parse_timestamp_text
from tourbillon.sources.schemas import FUNNEL_STAGES


def coerce_timestamps(customers: DataFrame) -> DataFrame:
    """Registration text parsed to a UTC timestamp; unparsable text is null."""
    return customers.select("id", parse_timestamp_text(F.col("created_at")).alias("created_at"))


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension; a missing country or city reads 'Unknown'."""
    return customers.select(
        F.col("id").alias("customer_id"),
        "name",
        "email",
        F.coalesce("country", F.lit("Unknown")).alias("country"),
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        parse_timestamp_text(F.col("created_at")).alias("first_seen_at"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension: the catalog projected and renamed."""
    return products.select(
        F.col("id").alias("product_id"), "name", "collection", "price_chf", "stock")


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last order date.

    Only the two bounds travel: a global min/max aggregate, then a generator
    that expands the day range.  Days are UTC dates, so the last day is never
    lost to a time-of-day offset.
    """
    bounds = orders.where(F.col("created_at").isNotNull()).agg(
        F.to_date(F.min("created_at")).alias("lo"), F.to_date(F.max("created_at")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        date_key(d).alias("date_id"),
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """Order headers with their UTC date key, year and month."""
    ts = F.col("created_at")
    return orders.select(
        F.col("id").alias("order_id"), "customer_id", "status", "total_chf", "created_at",
        date_key(ts).alias("date_id"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
    )


def fact_order_items(items: DataFrame, facts: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines joined to their order and product; orphans are dropped.

    Both joins are inner equi-joins.  The product side is a catalog of fixed
    size, so the optimizer broadcasts it once its size is known; the order
    side is joined by shuffle on order_id.
    """
    order_cols = facts.select("order_id", "customer_id", "date_id", "year", "month")
    product_cols = products.select(F.col("id").alias("product_id"), "name", "collection")
    joined = items.join(order_cols, "order_id", "inner").join(product_cols, "product_id", "inner")
    return joined.select(
        "id", "order_id", "product_id", "quantity", "unit_price",
        "customer_id", "date_id", "year", "month", "name", "collection",
        (F.col("unit_price") * F.col("quantity")).alias("revenue"),
    )


def fact_events(events: DataFrame) -> DataFrame:
    """Every logged event with its UTC date key, year, month and hour."""
    ts = F.col("created_at")
    return events.select(
        "id", "customer_id", "product_id", "event_type", "session_id", "created_at",
        date_key(ts).alias("date_id"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.hour(ts).alias("hour"),
    )


def mart_funnel(events: DataFrame) -> DataFrame:
    """Event count per exact funnel stage, with its stage number."""
    counted = (events.where(F.col("event_type").isin(*FUNNEL_STAGES))
               .groupBy("event_type").agg(F.count(F.lit(1)).alias("count")))
    return counted.select(
        "event_type", "count", funnel_stage(F.col("event_type")).alias("order"))


def mart_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, order count and mean order value per calendar month."""
    monthly = (facts.where(F.col("year").isNotNull())
               .groupBy("year", "month")
               .agg(F.sum("total_chf").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    return monthly.select(
        "year", "month", "revenue", "orders",
        (F.col("revenue").cast("double") / F.col("orders")).alias("aov"),
        F.format_string("%04d-%02d", "year", "month").alias("period"),
    )


def mart_product_perf(item_facts: DataFrame) -> DataFrame:
    """Units, revenue, distinct orders and revenue per order for each sold product.

    Grouping on product_id alone lets the partial aggregate collapse each
    task's lines first; a hot product then sends one row per task, not one
    per line.  Name and collection are functions of the product id.
    """
    perf = item_facts.groupBy("product_id").agg(
        F.first("name").alias("name"),
        F.first("collection").alias("collection"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    return perf.select(
        "product_id", "name", "collection", "units_sold", "total_revenue", "n_orders",
        (F.col("total_revenue").cast("double") / F.col("n_orders")).alias("avg_revenue_per_order"),
    )


# Reference SQL (DuckDB) over the raw tables, one statement per table above.
# Times are read as UTC wall-clock timestamps.

COERCE_TIMESTAMPS_SQL = r"""
SELECT id,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at
FROM customers
"""

DIM_CUSTOMERS_SQL = r"""
SELECT id AS customer_id, name, email,
       coalesce(country, 'Unknown') AS country,
       coalesce(city, 'Unknown') AS city,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(created_at AS TIMESTAMP) END AS first_seen_at
FROM customers
"""

DIM_PRODUCTS_SQL = """
SELECT id AS product_id, name, collection, price_chf, stock FROM products
"""

DIM_DATE_SQL = """
WITH b AS (
  SELECT min(created_at AT TIME ZONE 'UTC')::DATE AS lo, max(created_at AT TIME ZONE 'UTC')::DATE AS hi
  FROM shop_orders WHERE created_at IS NOT NULL
), d AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b WHERE lo IS NOT NULL
)
SELECT date, year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%B') AS month_name,
       quarter(date)::INT AS quarter, strftime(date, '%A') AS day_of_week,
       isodow(date) >= 6 AS is_weekend, strftime(date, '%Y%m%d')::INT AS date_id
FROM d
"""

FACT_ORDERS_SQL = """
SELECT id AS order_id, customer_id, status, total_chf, created_at AT TIME ZONE 'UTC' AS created_at,
       strftime(created_at AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_id,
       year(created_at AT TIME ZONE 'UTC')::INT AS year,
       month(created_at AT TIME ZONE 'UTC')::INT AS month
FROM shop_orders
"""

FACT_ORDER_ITEMS_SQL = """
SELECT i.id, i.order_id, i.product_id, i.quantity, i.unit_price, o.customer_id,
       strftime(o.created_at AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_id,
       year(o.created_at AT TIME ZONE 'UTC')::INT AS year,
       month(o.created_at AT TIME ZONE 'UTC')::INT AS month,
       p.name, p.collection,
       (i.unit_price * i.quantity)::DECIMAL(29,2) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
"""

FACT_EVENTS_SQL = """
SELECT id, customer_id, product_id, event_type, session_id, created_at AT TIME ZONE 'UTC' AS created_at,
       strftime(created_at AT TIME ZONE 'UTC', '%Y%m%d')::INT AS date_id,
       year(created_at AT TIME ZONE 'UTC')::INT AS year,
       month(created_at AT TIME ZONE 'UTC')::INT AS month,
       hour(created_at AT TIME ZONE 'UTC')::INT AS hour
FROM web_events
"""

MART_FUNNEL_SQL = """
SELECT event_type, count(*)::BIGINT AS count,
       CASE event_type WHEN 'page_view' THEN 1 WHEN 'product_view' THEN 2 WHEN 'add_to_cart' THEN 3
                       WHEN 'checkout_start' THEN 4 WHEN 'purchase' THEN 5 END AS "order"
FROM web_events
WHERE event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')
GROUP BY event_type
"""

MART_MONTHLY_REVENUE_SQL = """
SELECT year(created_at AT TIME ZONE 'UTC')::INT AS year, month(created_at AT TIME ZONE 'UTC')::INT AS month,
       sum(total_chf)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS orders,
       sum(total_chf)::DOUBLE / count(*) AS aov,
       strftime(min(created_at AT TIME ZONE 'UTC'), '%Y-%m') AS period
FROM shop_orders WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""

MART_PRODUCT_PERF_SQL = """
SELECT i.product_id, any_value(p.name) AS name, any_value(p.collection) AS collection,
       coalesce(sum(i.quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(i.unit_price * i.quantity), 0)::DECIMAL(38,2) AS total_revenue,
       count(DISTINCT i.order_id)::BIGINT AS n_orders,
       coalesce(sum(i.unit_price * i.quantity), 0)::DOUBLE / count(DISTINCT i.order_id) AS avg_revenue_per_order
FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
GROUP BY i.product_id
"""
