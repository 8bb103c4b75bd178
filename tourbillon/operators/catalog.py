"""Storefront catalog: listing, lookup by id and the collection filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUBLIC_COLUMNS = ("id", "name", "collection", "price_chf", "stock", "description")


def list_products(products: DataFrame) -> DataFrame:
    """Every product with its public fields, exactly as stored."""
    return products.select(*PUBLIC_COLUMNS)


def lookup_products(ids: DataFrame, products: DataFrame) -> DataFrame:
    """Look up distinct ``product_id`` values; unknown ids get found = false."""
    wanted = ids.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    catalog = products.select(F.col("id").alias("product_id"), "name", "collection", "price_chf",
                              "stock", F.lit(True).alias("_hit"))
    joined = wanted.join(catalog, "product_id", "left")
    return joined.select("product_id", F.coalesce("_hit", F.lit(False)).alias("found"),
                         "name", "collection", "price_chf", "stock")


def filter_collection(products: DataFrame, collection: str = "sport") -> DataFrame:
    """Products of one collection, compared exactly; 'all' keeps everything."""
    listed = list_products(products)
    if collection == "all":
        return listed
    return listed.where(F.col("collection") == F.lit(collection))


# Reference SQL (DuckDB); the collection filter uses its default, 'sport'.

LIST_PRODUCTS_SQL = "SELECT id, name, collection, price_chf, stock, description FROM products"

LOOKUP_PRODUCTS_SQL = """
SELECT e.product_id, p.id IS NOT NULL AS found, p.name, p.collection, p.price_chf, p.stock
FROM (SELECT DISTINCT product_id FROM web_events WHERE product_id IS NOT NULL) e
LEFT JOIN products p ON p.id = e.product_id
"""

FILTER_COLLECTION_SQL = """
SELECT id, name, collection, price_chf, stock, description FROM products WHERE collection = 'sport'
"""
