"""Backtest of the product recommendations: what they would have offered a year ago against what was bought since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourbillon.operators import recommend, warehouse
from tourbillon.session import pin

DAYS = 366
OFFERS = 3  # products offered to each customer


def best_sellers(matrix: DataFrame, n: int = OFFERS) -> DataFrame:
    """The ``n`` best-selling products that each customer of the matrix does not own.

    A customer who owns k products finds them among the first k + n, so the
    ranks to offer follow from the owned ranks alone.
    """
    sold = matrix.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    # one row per sold product: bounded by the catalog
    ranked = pin(sold.select("product_id", F.row_number().over(
        Window.orderBy(F.col("units").desc(), "product_id")).alias("place")))
    owned = matrix.join(ranked, "product_id").groupBy("customer_id").agg(F.collect_set("place").alias("owned"))
    places = F.sequence(F.lit(1), F.size("owned") + n)
    offered = owned.select("customer_id", F.explode(F.slice(F.array_except(places, "owned"), 1, n)).alias("place"))
    return offered.join(ranked, "place").select("customer_id", "product_id")


def recommendation_backtest(orders: DataFrame, items: DataFrame, products: DataFrame, days: int = DAYS) -> DataFrame:
    """How often recommendations from orders up to ``days`` before the latest foresee a later purchase.

    Judged are customers with earlier products who later buy one they did not
    own.  One row for the similarity-based recommendations and one for the
    best sellers, with the customers judged, served and hit, the hit rate
    (null without customers) and the number of distinct products offered.
    """
    latest = orders.agg(F.max("created_at")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(latest) - days * 86_400_000_000)

    def matrix(rows: DataFrame) -> DataFrame:
        return pin(recommend.purchase_matrix(warehouse.fact_order_items(items, warehouse.fact_orders(rows), products)))

    past, later = matrix(orders.where(F.col("created_at") <= cutoff)), matrix(orders.where(F.col("created_at") > cutoff))
    bought = pin(later.select("customer_id", "product_id")
                 .join(past, ["customer_id", "product_id"], "left_anti").join(past, "customer_id", "left_semi"))
    similar = recommend.top_similar_products(pin(recommend.product_similarity(past)), past)
    offers = {"similar": recommend.customer_recommendations(past, pin(similar), OFFERS), "best_sellers": best_sellers(past)}

    judged = bought.select("customer_id").distinct()
    results = []
    for method, offered in offers.items():
        offered = pin(offered.select("customer_id", "product_id").join(judged, "customer_id", "left_semi"))
        hits = offered.join(bought, ["customer_id", "product_id"]).select("customer_id").distinct()
        count = lambda rows: rows.agg(F.count(F.lit(1))).scalar()
        results.append(judged.agg(F.count(F.lit(1)).alias("customers")).select(
            F.lit(method).alias("method"), "customers", count(offered.select("customer_id").distinct()).alias("served"),
            count(hits).alias("hits"), count(offered.select("product_id").distinct()).alias("products")))
    return results[0].unionByName(results[1]).select(
        "method", "customers", "served", "hits",
        F.try_divide(F.col("hits").cast("double"), F.col("customers").cast("double")).alias("hit_rate"), "products")


# Reference SQL (DuckDB): the recommendation queries see only the earlier orders under the name shop_orders.

RECOMMENDATION_BACKTEST_SQL = f"""
WITH past_orders AS (SELECT * FROM shop_orders
                     WHERE created_at <= (SELECT max(created_at) FROM shop_orders) - INTERVAL {DAYS * 24} HOUR),
later_orders AS (SELECT * FROM shop_orders
                 WHERE created_at > (SELECT max(created_at) FROM shop_orders) - INTERVAL {DAYS * 24} HOUR),
past AS (SELECT * FROM (WITH shop_orders AS (SELECT * FROM past_orders) {recommend.PURCHASE_MATRIX_SQL})),
later AS (SELECT * FROM (WITH shop_orders AS (SELECT * FROM later_orders) {recommend.PURCHASE_MATRIX_SQL})),
bought AS (SELECT customer_id, product_id FROM later
           WHERE customer_id IN (SELECT customer_id FROM past)
             AND (customer_id, product_id) NOT IN (SELECT (customer_id, product_id) FROM past)),
judged AS (SELECT DISTINCT customer_id FROM bought),
sold AS (SELECT product_id, sum(quantity) AS units FROM past GROUP BY 1),
offers AS (
  SELECT 'similar' AS method, customer_id, product_id
  FROM (SELECT * FROM (WITH shop_orders AS (SELECT * FROM past_orders) SELECT * FROM ({recommend.CUSTOMER_RECOMMENDATIONS_SQL})))
  WHERE customer_id IN (SELECT customer_id FROM judged)
  UNION ALL
  SELECT 'best_sellers', customer_id, product_id FROM judged, sold
  WHERE (customer_id, product_id) NOT IN (SELECT (customer_id, product_id) FROM past)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, product_id) <= {OFFERS}),
found AS (SELECT method, count(DISTINCT o.customer_id) AS served, count(DISTINCT b.customer_id) AS hits,
                 count(DISTINCT o.product_id) AS products
          FROM offers o LEFT JOIN bought b USING (customer_id, product_id) GROUP BY 1)
SELECT m.method, (SELECT count(*) FROM judged) AS customers, coalesce(served, 0) AS served, coalesce(hits, 0) AS hits,
       coalesce(hits, 0) / nullif((SELECT count(*) FROM judged), 0)::DOUBLE AS hit_rate, coalesce(products, 0) AS products
FROM (VALUES ('similar'), ('best_sellers')) m(method) LEFT JOIN found USING (method)
"""
