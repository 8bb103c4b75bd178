"""Request logs into the shop tables, and from there into the warehouse.

The stored tables stay as they are.  What intake creates is appended run by
run beside them, and the shop as it stands now is the stored rows together
with those of all committed runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.plans import intake_jobs, warehouse_job
from tourbillon.session import prepare
from tourbillon.sources import schemas
from tourbillon.sources.runs import RunFolder


def current_shop(spark: SparkSession, stored: Mapping[str, DataFrame], intake_root: str,
                 orders_before: int | None = None, events_before: int | None = None) -> dict[str, DataFrame]:
    """The five shop tables with everything that committed intake runs (below the given ones) added or changed."""
    orders, events = RunFolder(spark, f"{intake_root}/orders"), RunFolder(spark, f"{intake_root}/events")
    stock = orders.latest("products", schemas.PRODUCTS, orders_before)
    added = lambda table, schema: orders.read(table, schema, orders_before)
    return {
        "products": stored["products"] if stock is None else stock,
        "customers": stored["customers"].unionByName(added("customers", schemas.CUSTOMERS)),
        "shop_orders": stored["shop_orders"].unionByName(added("orders", schemas.SHOP_ORDERS)),
        "order_items": stored["order_items"].unionByName(added("order_items", schemas.ORDER_ITEMS)),
        "web_events": stored["web_events"].unionByName(events.read("events", schemas.WEB_EVENTS, events_before))
                                          .unionByName(added("purchase_events", schemas.WEB_EVENTS)),
    }


def free_ids(shop: Mapping[str, DataFrame]) -> dict[str, int]:
    """First id of each kind above all ids and foreign keys of the shop tables, so orphans stay orphans."""
    uses = {
        "customer": (("customers", "id"), ("shop_orders", "customer_id"), ("web_events", "customer_id")),
        "order": (("shop_orders", "id"), ("order_items", "order_id")),
        "line": (("order_items", "id"),),
        "event": (("web_events", "id"),),
    }
    spark = shop["customers"].sparkSession
    largest = lambda table, column: F.coalesce(shop[table].agg(F.max(column)).scalar(), F.lit(0))
    row = spark.range(1).select(*[
        F.array_max(F.array(*[largest(*use) for use in used])).alias(kind) for kind, used in uses.items()]).first()
    return {kind: row[kind] + 1 for kind in uses}


def first_free_range(ids: DataFrame, start: int, width: int) -> int:
    """Where the first run of ``width`` unused ids begins, in steps of ``width`` from ``start``.

    ``ids`` has the used ones in its only column.  Of used steps, only one that
    is followed by an unused one matters, so no ids are sorted or gathered.
    """
    used = ids.toDF("id").where(F.col("id") >= start).select(
        F.expr(f"(id - {start}L) div {width}L").alias("step")).distinct()
    after = used.select((F.col("step") + 1).alias("step")).union(ids.sparkSession.range(1))
    return start + width * after.join(used, "step", "left_anti").agg(F.min("step")).first()[0]


def take_in(spark: SparkSession, stored: Mapping[str, DataFrame], event_requests: DataFrame,
            order_requests: DataFrame, intake_root: str) -> dict[str, DataFrame]:
    """Take in what both logs hold and earlier runs did not; return the shop tables as they stand then.

    Orders of an email that several customers share go to the lowest id.  New
    customers get ids that no row names, those of event requests included.
    """
    bases = free_ids(current_shop(spark, stored, intake_root))
    intake_jobs.ingest_events(spark, event_requests, f"{intake_root}/events", bases["event"])
    events = current_shop(spark, stored, intake_root)["web_events"]
    bases["event"] = events.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    # a new customer's id is the base plus the request's number
    width = order_requests.agg(F.coalesce(F.max("request_id"), F.lit(0)) + 1).first()[0]
    bases["customer"] = first_free_range(events.select("customer_id"), bases["customer"], max(width, 1))
    customers = stored["customers"]
    row = F.min_by(F.struct(*customers.columns), "id").alias("row")
    one_per_email = customers.where(F.col("email").isNotNull()).groupBy("email").agg(row).select("row.*")
    intake_jobs.ingest_orders(
        spark, order_requests, f"{intake_root}/orders", base_products=stored["products"],
        base_customers=one_per_email, base_orders=stored["shop_orders"], base_items=stored["order_items"],
        base_events=stored["web_events"], bases=bases)
    return current_shop(spark, stored, intake_root)


def monthly_totals(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, buyers, revenue, line revenue and events of each month with an order or event."""
    def monthly(name: str, **values) -> DataFrame:
        rows = facts[name].where(F.col("year").isNotNull() & F.col("month").isNotNull())
        return rows.groupBy("year", "month").agg(*[value.alias(column) for column, value in values.items()])

    count = F.count(F.lit(1))
    found = monthly("fact_orders", orders=count, buyers=F.count_distinct("customer_id"), revenue=F.sum("total_chf"))
    found = found.join(monthly("fact_order_items", line_revenue=F.sum("revenue")), ["year", "month"], "left")
    found = found.join(monthly("fact_events", events=count), ["year", "month"], "full")
    number = lambda column, kind: F.coalesce(column, F.lit(0)).cast(kind).alias(column)
    return found.select(
        "year", "month", number("orders", "bigint"), number("buyers", "bigint"), number("revenue", "decimal(38,2)"),
        number("line_revenue", "decimal(38,2)"), number("events", "bigint"))


def intake_to_warehouse(spark: SparkSession, stored: Mapping[str, DataFrame], event_requests: DataFrame,
                        order_requests: DataFrame, out_root: str) -> DataFrame:
    """Take in both request logs, rebuild the warehouse from the result, and sum it up by month.

    Intake runs are kept under ``<out_root>/intake`` and the ten warehouse
    tables under ``<out_root>/warehouse``.  A request is taken once, also
    across calls, so a second call over the same logs changes nothing.
    """
    prepare(spark)
    shop = take_in(spark, stored, event_requests, order_requests, f"{out_root}/intake")
    return monthly_totals(warehouse_job.write_warehouse(spark, shop, f"{out_root}/warehouse"))
