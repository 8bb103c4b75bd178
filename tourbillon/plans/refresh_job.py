"""Warehouse refresh: only the years that new orders and events fall in are written.

``bring_in`` appends rows that arrived by any way.  ``refresh_warehouse`` follows
the runs of the intake jobs: the warehouse remembers which intake runs it holds.  A refresh looks at the
rows of later runs, finds their years, and replaces the fact files of those
years.  What it holds is recorded last, so a refresh that dies half-way is
simply done again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.operators import warehouse
from tourbillon.plans import shop_job, warehouse_job
from tourbillon.session import pin, prepare
from tourbillon.sources import schemas, tables
from tourbillon.sources.runs import RunFolder

HELD = "held"
_HELD_SCHEMA = "orders long, events long"


def _years(rows: DataFrame) -> list[int | None]:
    """Years of the rows; a log spans few of them."""
    return [r["year"] for r in rows.select(F.year("created_at").alias("year")).distinct().collect()]


def changed_years(spark: SparkSession, intake_root: str, held: Mapping[str, int],
                  newest: Mapping[str, int]) -> dict[str, list[int | None]]:
    """Years of each fact table that intake runs after ``held``, up to ``newest``, added rows to.

    Lines belong to the year of their order, and a run writes both.
    """
    def added(log: str, table: str, schema) -> DataFrame:
        return RunFolder(spark, f"{intake_root}/{log}").read(table, schema, after=held[log], before=newest[log] + 1)

    orders = _years(added("orders", "orders", schemas.SHOP_ORDERS))
    events = _years(added("events", "events", schemas.WEB_EVENTS)
                    .unionByName(added("orders", "purchase_events", schemas.WEB_EVENTS)))
    return {"fact_orders": orders, "fact_order_items": orders, "fact_events": events}


def refresh_warehouse(spark: SparkSession, stored: Mapping[str, DataFrame], intake_root: str,
                      out_root: str) -> DataFrame:
    """Bring the warehouse under ``out_root`` up to date with all committed intake runs.

    The first call builds it in full.  ``stored`` must be the same tables in
    every call; changes to them need a full build.  Returns one row per fact
    table and year: table_name, year (null: rows without a time), row_count
    and rewritten, whether this call wrote the year's files.
    """
    prepare(spark)
    newest = {log: -1 if run is None else run for log, run in (
        (log, RunFolder(spark, f"{intake_root}/{log}").last_run()) for log in ("orders", "events"))}
    log = RunFolder(spark, f"{out_root}/refreshes")
    last = log.latest(HELD)
    shop = shop_job.current_shop(spark, stored, intake_root, newest["orders"] + 1, newest["events"] + 1)
    if last is None:
        years = None
        written = warehouse_job.write_warehouse(spark, shop, out_root)
    else:
        years = changed_years(spark, intake_root, last.first().asDict(), newest)
        written = warehouse_job.rewrite_years(spark, shop, years, out_root)
    run = log.next_run()
    log.write(spark.createDataFrame([(newest["orders"], newest["events"])], _HELD_SCHEMA), HELD, run)
    log.commit(run)
    return _year_counts(written, years)


def bring_in(spark: SparkSession, new: Mapping[str, DataFrame], products: DataFrame, customers: DataFrame,
             out_root: str) -> DataFrame:
    """Append new rows of shop_orders, order_items and web_events to the warehouse under ``out_root``.

    ``products`` and ``customers`` are complete.  Rows whose id the warehouse
    holds are left out, so a call that failed half-way, or rows that arrive
    again, add nothing twice.  Files already written stay as they are;
    dimensions and marts are replaced.  Returns one row per fact table and
    year (null: rows without a time): table_name, year, row_count, added_rows
    and rewritten, whether anything was written for that year.
    """
    prepare(spark)
    ids = {"fact_orders": "order_id", "fact_order_items": "id", "fact_events": "id"}
    stored = {name: spark.read.parquet(tables.table_path(out_root, name)) for name in warehouse_job.DIMENSIONS_AND_FACTS}
    added = {}

    def append(name: str, rows: DataFrame) -> None:
        held = stored[name].select(ids[name])
        added[name] = pin(rows.join(held, ids[name], "left_anti").select(*stored[name].columns))
        added[name].write.mode("append").partitionBy("year").parquet(tables.table_path(out_root, name))
        stored[name] = spark.read.schema(stored[name].schema).parquet(tables.table_path(out_root, name))

    append("fact_orders", warehouse.fact_orders(new["shop_orders"]))
    append("fact_order_items", warehouse.fact_order_items(new["order_items"], stored["fact_orders"], products))
    append("fact_events", warehouse.fact_events(new["web_events"]))
    tables.write_tables({
        "dim_customers": warehouse.dim_customers(customers), "dim_products": warehouse.dim_products(products),
        "dim_date": warehouse.dim_date(stored["fact_orders"])}, out_root)
    warehouse_job.write_marts(spark, stored, out_root)

    counts = None
    for name in ids:
        rows = stored[name].groupBy("year").agg(F.count(F.lit(1)).alias("row_count")).alias("all")
        fresh = added[name].groupBy("year").agg(F.count(F.lit(1)).alias("added_rows")).alias("new")
        rows = rows.join(fresh, F.col("all.year").eqNullSafe(F.col("new.year")), "left").select(
            F.lit(name).alias("table_name"), "all.year", "row_count", F.coalesce("added_rows", F.lit(0)).alias("added_rows"),
            F.col("added_rows").isNotNull().alias("rewritten"))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def _year_counts(written: Mapping[str, DataFrame], years: Mapping[str, list[int | None]] | None) -> DataFrame:
    counts = []
    for name in tables.PARTITION_COLUMNS:
        rewritten = F.lit(True)
        if years is not None:
            rewritten = F.lit(False)
            for year in years[name]:
                rewritten |= F.col("year").eqNullSafe(F.lit(year))
        counts.append(written[name].groupBy("year").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "year", "row_count", rewritten.alias("rewritten")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
