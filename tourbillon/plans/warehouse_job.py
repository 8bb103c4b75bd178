"""Warehouse build: five raw tables in, three dimensions, three facts and four marts out.

Dimensions and facts are written first; the marts are then computed from the
facts as written, so they read compact year-partitioned Parquet instead of
re-deriving the facts, and every table reflects the same completed facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tourbillon.functions.columns import in_years
from tourbillon.operators import scoring, warehouse
from tourbillon.session import prepare
from tourbillon.sources import tables

DIMENSIONS_AND_FACTS = ("dim_customers", "dim_products", "dim_date",
                        "fact_orders", "fact_order_items", "fact_events")
MARTS = ("mart_rfm", "mart_funnel", "mart_monthly_revenue", "mart_product_perf")
WAREHOUSE_TABLES = DIMENSIONS_AND_FACTS + MARTS


def dimensions_and_facts(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six star-schema tables as lazy DataFrames."""
    facts = warehouse.fact_orders(raw["shop_orders"])
    return {
        "dim_customers": warehouse.dim_customers(raw["customers"]),
        "dim_products": warehouse.dim_products(raw["products"]),
        "dim_date": warehouse.dim_date(raw["shop_orders"]),
        "fact_orders": facts,
        "fact_order_items": warehouse.fact_order_items(raw["order_items"], facts, raw["products"]),
        "fact_events": warehouse.fact_events(raw["web_events"]),
    }


def marts(facts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts computed from (written) fact tables."""
    return {
        "mart_rfm": scoring.mart_rfm(facts["fact_orders"]),
        "mart_funnel": warehouse.mart_funnel(facts["fact_events"]),
        "mart_monthly_revenue": warehouse.mart_monthly_revenue(facts["fact_orders"]),
        "mart_product_perf": warehouse.mart_product_perf(facts["fact_order_items"]),
    }


def _stored(spark: SparkSession, built: Mapping[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """The tables as written; one without rows has no files to take a schema from."""
    return {name: spark.read.schema(df.schema).parquet(tables.table_path(out_root, name)) for name, df in built.items()}


def write_marts(spark: SparkSession, written: dict[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Replace the marts by those of the facts as written; returns all tables."""
    summaries = marts(written)
    tables.write_tables(summaries, out_root)
    return written | _stored(spark, summaries, out_root)


def write_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Replace the ten derived tables under ``out_root``; returns them as written.

    Facts are partitioned by year.  A rerun overwrites every table, so
    nothing is appended twice.
    """
    built = dimensions_and_facts(raw)
    tables.write_tables(built, out_root)
    return write_marts(spark, _stored(spark, built, out_root), out_root)


def rewrite_years(spark: SparkSession, raw: Mapping[str, DataFrame], years: Mapping[str, Sequence[int | None]],
                  out_root: str) -> dict[str, DataFrame]:
    """Bring a warehouse up to date with ``raw``, of which only ``years`` of each fact table have changed.

    Only the files of those years are replaced, from the raw rows of the same
    years, so a repeated call leaves the same tables.  Null stands for rows
    without a time.  Dimensions and marts are small beside the facts and are
    replaced as a whole.
    """
    changed = {"shop_orders": years["fact_orders"], "web_events": years["fact_events"]}
    recent = {name: raw[name].where(in_years("created_at", which)) for name, which in changed.items()}
    facts = dimensions_and_facts({**raw, **recent})
    built = facts | {"dim_date": warehouse.dim_date(raw["shop_orders"])}
    tables.write_tables({name: df for name, df in built.items() if name not in tables.PARTITION_COLUMNS}, out_root)
    for name, column in tables.PARTITION_COLUMNS.items():
        if years[name]:
            (built[name].write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(column).parquet(tables.table_path(out_root, name)))
    return write_marts(spark, _stored(spark, built, out_root), out_root)


def build_warehouse(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Build the warehouse from the raw tables under ``raw_root``; returns its row counts."""
    prepare(spark)
    written = write_warehouse(spark, tables.read_raw(spark, raw_root), out_root)
    return tables.table_row_counts({name: written[name] for name in WAREHOUSE_TABLES})


# Reference SQL (DuckDB): the row count of each table the build writes.
BUILD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM ({sql})"
    for name, sql in (
        ("dim_customers", warehouse.DIM_CUSTOMERS_SQL), ("dim_products", warehouse.DIM_PRODUCTS_SQL),
        ("dim_date", warehouse.DIM_DATE_SQL), ("fact_orders", warehouse.FACT_ORDERS_SQL),
        ("fact_order_items", warehouse.FACT_ORDER_ITEMS_SQL), ("fact_events", warehouse.FACT_EVENTS_SQL),
        ("mart_rfm", scoring.MART_RFM_SQL), ("mart_funnel", warehouse.MART_FUNNEL_SQL),
        ("mart_monthly_revenue", warehouse.MART_MONTHLY_REVENUE_SQL),
        ("mart_product_perf", warehouse.MART_PRODUCT_PERF_SQL),
    ))
