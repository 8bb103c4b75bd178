"""Why order revenue and product revenue differ: every order with a gap, and totals by month and cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.sources import tables


def order_gaps(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order's total, the revenue of its lines, and the first cause that explains a difference.

    ``none``: no difference; ``no_lines``: the order has no lines;
    ``unknown_product``: a line's product is not in the catalog;
    ``no_quantity``: a line has no quantity; ``other``, such as a discount.
    Lines of unknown products earn nothing, as in the product reports.
    """
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    revenue = F.when(F.col("known"), F.col("unit_price") * F.col("quantity"))
    lines = items.join(known, "product_id", "left").groupBy(F.col("order_id").alias("id")).agg(
        F.sum(revenue).alias("revenue"), F.count_if(F.col("known").isNull()).alias("unknown"),
        F.count_if(F.col("quantity").isNull()).alias("unfilled"))
    line_revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")
    cause = (F.when(line_revenue == F.col("total_chf"), "none").when(F.col("unknown").isNull(), "no_lines")
             .when(F.col("unknown") > 0, "unknown_product").when(F.col("unfilled") > 0, "no_quantity").otherwise("other"))
    return orders.join(lines, "id", "left").select(
        F.col("id").alias("order_id"), F.year("created_at").alias("year"), F.month("created_at").alias("month"),
        cause.alias("cause"), F.col("total_chf").alias("order_revenue"), line_revenue.alias("line_revenue"))


def revenue_gap(spark: SparkSession, orders: DataFrame, items: DataFrame, products: DataFrame,
                out_root: str) -> DataFrame:
    """Write the orders that have a gap to ``order_gaps``; return totals per month and cause."""
    found = order_gaps(orders, items, products)
    tables.write_tables({"order_gaps": found.where("cause <> 'none'")}, out_root)
    totals = found.groupBy("year", "month", "cause").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").cast("decimal(38,2)").alias("order_revenue"),
        F.sum("line_revenue").cast("decimal(38,2)").alias("line_revenue"))
    return totals.withColumn("gap", (F.col("order_revenue") - F.col("line_revenue")).cast("decimal(38,2)"))


# Reference SQL (DuckDB) over the raw tables.

REVENUE_GAP_SQL = """
WITH f AS (
  SELECT year(created_at)::INT AS year, month(created_at)::INT AS month, total_chf,
         coalesce((SELECT sum(unit_price * quantity) FROM order_items i
                   WHERE i.order_id = o.id AND i.product_id IN (SELECT id FROM products)), 0)::DECIMAL(38,2) AS revenue,
         (SELECT count(*) FROM order_items i WHERE i.order_id = o.id) AS lines,
         (SELECT count(*) FROM order_items i JOIN products p ON p.id = i.product_id WHERE i.order_id = o.id) AS known,
         (SELECT count(quantity) FROM order_items i WHERE i.order_id = o.id) AS filled
  FROM shop_orders o)
SELECT year, month,
       CASE WHEN revenue = total_chf THEN 'none' WHEN lines = 0 THEN 'no_lines' WHEN known < lines THEN 'unknown_product'
            WHEN filled < lines THEN 'no_quantity' ELSE 'other' END AS cause,
       count(*) AS orders, sum(total_chf)::DECIMAL(38,2) AS order_revenue, sum(revenue)::DECIMAL(38,2) AS line_revenue,
       (sum(total_chf) - sum(revenue))::DECIMAL(38,2) AS gap
FROM f GROUP BY ALL
"""
