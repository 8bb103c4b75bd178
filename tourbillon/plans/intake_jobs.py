"""Batch intake jobs: the event and order request logs into shop tables.

One function per log processes one run: everything a run writes goes to
its run folder and becomes visible at commit.  The streaming jobs call the
same functions once per micro-batch, with the state (remaining stock,
customers created so far) read from the committed runs before their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourbillon.operators import intake
from tourbillon.operators.ordering import ordinal_rank
from tourbillon.session import pin
from tourbillon.sources import schemas
from tourbillon.sources.runs import RunFolder

EVENT_RESULT_COLUMNS = ("request_id", "accepted", "reject_reason", "event_type", "product_id",
                        "customer_id", "session_id", "created_at")
ORDER_RESULT_COLUMNS = ("request_id", "accepted", "reject_reason", "is_new_customer", "customer_id",
                        "order_id", "total_chf")

NEW_CUSTOMER = schemas.CUSTOMERS
PRODUCT_STOCK = schemas.PRODUCTS


def next_id(df: DataFrame, column: str = "id") -> Column:
    """One above the largest value of ``column`` (1 when empty), as a scalar subquery."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0)) + 1


def id_bases(base_customers: DataFrame, base_orders: DataFrame, base_items: DataFrame,
             base_events: DataFrame) -> dict[str, int]:
    """First free id of each stored table, computed once (one small row).

    New ids of a run are offsets from these, so a long-running stream does
    not rescan the stored tables for every micro-batch; the stored tables are
    never written by intake, so a restart computes the same values.
    """
    spark = base_orders.sparkSession
    row = spark.range(1).select(
        next_id(base_customers).alias("customer"), next_id(base_orders).alias("order"),
        next_id(base_items).alias("line"), next_id(base_events).alias("event")).first()
    return {k: int(row[k]) for k in ("customer", "order", "line", "event")}


def untaken(folder: RunFolder, parsed: DataFrame, results: str, run: int) -> DataFrame:
    """Parsed requests that no committed run before ``run`` has a result for."""
    ids = T.StructType([T.StructField("request_id", T.LongType())])
    return parsed.join(folder.read(results, ids, before=run), "request_id", "left_anti")


# Events ---------------------------------------------------------------------------------

def process_events(requests: DataFrame | None, event_id_base: Column | int,
                   parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Results, accepted events and quarantined requests of one run.

    Takes raw ``requests`` or already ``parsed`` ones (one row per request,
    with the body of rejected requests).  Each accepted request becomes one
    event with id ``event_id_base + request_id``: unique because a request is
    taken once, and stable when a run is replayed.
    """
    if parsed is None:
        parsed = intake.parse_event_requests(requests, keep_rejected_body=True)
    results = intake.ingest_event_rows(parsed)
    events = results.where("accepted").select(
        (F.lit(event_id_base) + F.col("request_id")).cast("bigint").alias("id"),
        "customer_id", "product_id", "event_type", "session_id", "created_at", "request_id")
    quarantine = (parsed.where(F.col("reject_reason").isNotNull())
                  .select("request_id", "received_at", "body", "reject_reason"))
    return {"event_results": results, "events": events, "event_quarantine": quarantine}


def ingest_events(spark: SparkSession, requests: DataFrame, out_root: str,
                  event_id_base: Column | int, run: int | None = None) -> int:
    """Write one intake run of event requests and commit it; returns the run id.

    Requests that an earlier run took are left out, and a run that is already
    committed is left as it is, so repeating a run changes nothing.
    """
    folder = RunFolder(spark, out_root)
    run = folder.next_run() if run is None else run
    if folder.is_committed(run):
        return run
    parsed = intake.parse_event_requests(requests, keep_rejected_body=True)
    tables = process_events(None, event_id_base, parsed=pin(untaken(folder, parsed, "event_results", run)))
    for name, df in tables.items():
        folder.write(df, name, run)
    folder.commit(run)
    return run


# Orders -----------------------------------------------------------------------------------

def process_orders(requests: DataFrame | None, products: DataFrame, customers: DataFrame,
                   order_id_base: Column | int, customer_id_base: Column | int,
                   line_id_base: Column | int, event_id_base: Column | int,
                   parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every output of one order intake run.

    ``products`` carries the stock left before the run and ``customers`` every
    customer known before it (stored and created by earlier runs).  Requests
    are taken in arrival order; the outputs are the per-request results, new
    order headers, order lines, new customers, the product table with reduced
    stock, purchase events and the quarantine.
    """
    parsed = pin(parsed if parsed is not None
                 else intake.parse_order_requests(requests, keep_rejected_body=True))
    checked = intake.validate_order_lines(parsed, products)
    candidates = pin(parsed.where(F.col("reject_reason").isNull())
                     .join(checked.where(F.col("line_reason").isNull()).select("request_id"),
                           "request_id", "left_semi"))
    decisions = pin(intake.admit_orders(candidates, products))
    admitted = candidates.join(decisions.where("admitted").select("request_id"), "request_id", "left_semi")
    resolved = pin(intake.resolve_customers(admitted, customers, customer_id_base))
    orders = intake.create_orders(admitted, resolved, order_id_base)

    reason = F.coalesce(
        F.col("reject_reason"), F.col("line_reason"),
        F.when(F.col("admitted") == F.lit(False), F.lit("out_of_stock")))
    status = (parsed.select("request_id", "reject_reason", "customer_email")
              .join(checked.select("request_id", "line_reason"), "request_id", "left")
              .join(decisions, "request_id", "left")
              .select("request_id", "customer_email", reason.alias("reject_reason")))
    accepted = F.col("reject_reason").isNull()
    results = (status
               .join(orders.select("request_id", "order_id", "customer_id", "total_chf"), "request_id", "left")
               .join(resolved.select(F.col("first_request_id").alias("request_id"),
                                     F.col("is_new").alias("creates")), "request_id", "left")
               .select("request_id", accepted.alias("accepted"), "reject_reason",
                       (accepted & F.coalesce(F.col("creates"), F.lit(False))).alias("is_new_customer"),
                       F.when(accepted, F.col("customer_id")).alias("customer_id"),
                       F.when(accepted, F.col("order_id")).alias("order_id"),
                       F.when(accepted, F.col("total_chf")).alias("total_chf")))

    lines = intake.create_order_items(admitted, orders)
    numbered = ordinal_rank(lines, ["order_id", "line_no"], name="_pos")
    order_items = numbered.select(
        (F.lit(line_id_base) + F.col("_pos") - 1).cast("bigint").alias("id"),
        "order_id", "product_id", "quantity", "unit_price", "request_id", "line_no")
    new_customers = (resolved.where("is_new")
                     .join(admitted.select(F.col("request_id").alias("first_request_id"),
                                           "received_at"), "first_request_id")
                     .select(F.col("customer_id").alias("id"), "name",
                             F.col("customer_email").alias("email"), "country", "city",
                             F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("created_at")))
    stock = intake.decrement_stock(products, admitted)
    product_table = (products.drop("stock").join(stock, "id", "inner")
                     .select(*[f.name for f in schemas.PRODUCTS]))
    events = intake.purchase_events(admitted, resolved, "order").select(
        (F.lit(event_id_base) + F.col("request_id")).cast("bigint").alias("id"),
        "customer_id", "product_id", "event_type", "session_id", "created_at", "request_id")
    # malformed requests keep their raw body; well-formed ones that failed
    # line or stock checks are kept in parsed form
    quarantine = (results.where(~F.col("accepted")).select("request_id", "reject_reason")
                  .join(parsed.select("request_id", "received_at", "body", "customer_email", "items"),
                        "request_id"))
    return {
        "order_results": results,
        "orders": orders.select(F.col("order_id").alias("id"), "customer_id", "status", "total_chf",
                                "created_at", "request_id"),
        "order_items": order_items,
        "customers": new_customers,
        "products": product_table,
        "purchase_events": events,
        "order_quarantine": quarantine,
    }


KNOWN_CUSTOMERS = "known_customers"
#: Every so many runs, all customers created so far are written together.
RUNS_PER_SNAPSHOT = 32


def created_customers(folder: RunFolder, before: int | None = None) -> DataFrame:
    """Customers that committed runs (before ``before``) created.

    Reads the last snapshot and the runs since, so a long-running stream opens
    at most ``RUNS_PER_SNAPSHOT`` folders however many runs came before.
    """
    if before is None:
        before = folder.next_run()
    snapshot = before - before % RUNS_PER_SNAPSHOT - 1
    if snapshot < 0 or not folder.wrote(KNOWN_CUSTOMERS, snapshot):
        return folder.read("customers", NEW_CUSTOMER, before=before)
    known = folder.read(KNOWN_CUSTOMERS, NEW_CUSTOMER, only=snapshot)
    return known.unionByName(folder.read("customers", NEW_CUSTOMER, after=snapshot, before=before))


def order_state(spark: SparkSession, out_root: str, base_products: DataFrame,
                base_customers: DataFrame, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(products with remaining stock, all known customers) before run ``before``."""
    folder = RunFolder(spark, out_root)
    latest = folder.latest("products", PRODUCT_STOCK, before=before)
    products = latest if latest is not None else base_products
    return products, base_customers.unionByName(created_customers(folder, before))


LINE_IDS = "next_line_id"


def ingest_orders(spark: SparkSession, requests: DataFrame, out_root: str,
                  base_products: DataFrame, base_customers: DataFrame, base_orders: DataFrame,
                  base_items: DataFrame, base_events: DataFrame, run: int | None = None,
                  bases: dict[str, int] | None = None, parsed: DataFrame | None = None) -> int:
    """Write one order intake run and commit it; returns the run id.

    Orders, customers and events take ids offset from the stored tables'
    first free id by the request id: unique, and the same when a run is
    replayed.  Order lines continue from the next free line id recorded by
    the latest committed run before this one.  Requests that an earlier run
    took are left out of a batch run, and a committed run is left as it is.
    """
    folder = RunFolder(spark, out_root)
    run = folder.next_run() if run is None else run
    if folder.is_committed(run):
        return run
    if parsed is None:
        parsed = intake.parse_order_requests(requests, keep_rejected_body=True)
        parsed = untaken(folder, parsed, "order_results", run)
    bases = bases or id_bases(base_customers, base_orders, base_items, base_events)
    products, customers = order_state(spark, out_root, base_products, base_customers, before=run)
    carried = folder.latest(LINE_IDS, before=run)
    line_base = carried.select("next_id").scalar() if carried is not None else F.lit(bases["line"])
    tables = process_orders(
        requests, products, customers,
        order_id_base=bases["order"], customer_id_base=bases["customer"],
        line_id_base=line_base, event_id_base=bases["event"], parsed=parsed)
    for name, df in tables.items():
        folder.write(df, name, run)
    written = folder.path("order_items", run)
    folder.write(spark.read.parquet(written).agg(F.max("id").alias("m"))
                 .select(F.coalesce(F.col("m") + 1, line_base).cast("bigint").alias("next_id")),
                 LINE_IDS, run)
    if (run + 1) % RUNS_PER_SNAPSHOT == 0:
        created = spark.read.parquet(folder.path("customers", run)).select(*NEW_CUSTOMER.names)
        folder.write(created_customers(folder, run).unionByName(created), KNOWN_CUSTOMERS, run)
    folder.commit(run)
    return run
