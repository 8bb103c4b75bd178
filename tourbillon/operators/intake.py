"""Order and event intake, re-aimed from one request at a time to request logs.

Requests carry ``request_id`` and ``received_at``; (received_at, request_id)
fixes the arrival order.  JSON bodies are parsed once into VARIANT values,
which keep the JSON type of every field, so "3", 3, 3.0 and 1.5 can be told
apart without a Python parser.  Every check turns into a reject reason
column instead of an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourbillon.operators.ordering import prefix_sums, stage_ranges
from tourbillon.session import pin
from tourbillon.sources.schemas import FUNNEL_STAGES

# Stock assumed for a catalog row whose stock is unknown.
DEFAULT_STOCK = 10
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number without a fraction, as text; typed readings keep only 18 places.
_WHOLE_DECIMAL = r"^-?[0-9]+(\.0*)?\z"


# Typed field readers ---------------------------------------------------------
# A field is read in two steps: ``json_parts`` finds the field and its JSON type
# once; the ``*_of`` helpers then take the one reading that fits the type.
# Readings are costly, so none is taken that the type makes needless.

def _field(v: Column, name: str) -> Column:
    """The JSON value under ``name``; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def json_parts(x: Column) -> Column:
    """One JSON value with its type and presence."""
    return F.struct(
        F.schema_of_variant(x).alias("t"),
        (x.isNotNull() & ~F.is_variant_null(x)).alias("present"),
        x.alias("v"),
    )


def _reading(p: Column, kind: str) -> Column:
    return F.try_variant_get(p["v"], "$", kind)


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def string_of(p: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(p["t"] == "STRING", _reading(p, "string"))


def integer_of(p: Column, kind: str) -> Column:
    """An integral JSON number (3, 3.0, 1e2) or integer text ('+7') that fits the integer type ``kind``.

    Anything else (1.5, '1.5', ' 3', true, objects, out of range) is null.
    Every value is used once: the code that Spark generates for a repeated one
    grows too long for the JVM to compile, and parsing takes many times longer.
    """
    t, text, double = p["t"], _reading(p, "string"), _reading(p, "double")
    is_whole_text = (((t == "STRING") & text.rlike(_INTEGER_TEXT))
                     | (t.startswith("DECIMAL") & text.rlike(_WHOLE_DECIMAL)))
    is_whole_double = (t == "DOUBLE") & (double == F.floor(double))
    other = F.when(is_whole_text, text.try_cast("decimal(38,18)")).when(is_whole_double, _reading(p, "decimal(38,18)"))
    return F.when(t == "BIGINT", _reading(p, "bigint").try_cast(kind)).otherwise(other.try_cast(kind))


def money_of(p: Column) -> Column:
    """A JSON number or numeric text as decimal(18,2), rounded half away from zero."""
    raw = (F.when(_is_number(p["t"]), _reading(p, "decimal(38,18)"))
           .when(p["t"] == "STRING", _reading(p, "string").try_cast("decimal(38,18)")))
    return F.round(raw, 2).try_cast("decimal(18,2)")


# Parsing -----------------------------------------------------------------------

def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def take_once(requests: DataFrame) -> DataFrame:
    """One row per request_id: repeated rows of a request are copies."""
    return requests.dropDuplicates(["request_id"])


EVENT_FIELDS = ("event_type", "product_id", "customer_id", "session_id")


def parse_event_requests(requests: DataFrame, keep_rejected_body: bool = False,
                         dedupe: bool = True) -> DataFrame:
    """Typed event requests with the first failed check as ``reject_reason``.

    Every row is parsed where it lies and the typed rows are deduplicated
    afterwards, so the shuffle carries typed fields rather than JSON text;
    with ``keep_rejected_body`` the raw body travels only for rejected
    requests (for the quarantine).  A stream passes ``dedupe=False`` and
    deduplicates with its own state instead.
    """
    v = F.col("v")
    staged = (requests
              .select("request_id", "received_at", "body", F.try_parse_json("body").alias("v"))
              .select("request_id", "received_at", "body", is_object(v).alias("is_obj"),
                      *[json_parts(_field(v, k)).alias(k) for k in EVENT_FIELDS]))
    typed = staged.select(
        "request_id", "received_at", "body", "is_obj",
        F.col("event_type.present").alias("has_type"),
        string_of(F.col("event_type")).alias("event_type"),
        F.col("product_id.present").alias("has_product"),
        integer_of(F.col("product_id"), "bigint").alias("product_id"),
        F.col("customer_id.present").alias("has_customer"),
        integer_of(F.col("customer_id"), "bigint").alias("customer_id"),
        F.col("session_id.present").alias("has_session"),
        string_of(F.col("session_id")).alias("session_id"))
    c = F.col
    reason = _first_failure([
        (~c("is_obj"), "bad_json"),
        (~c("has_type"), "missing_event_type"),
        (c("event_type").isNull() | ~c("event_type").isin(*FUNNEL_STAGES), "unknown_event_type"),
        (c("has_product") & c("product_id").isNull(), "bad_product_id"),
        (c("has_customer") & c("customer_id").isNull(), "bad_customer_id"),
        (c("has_session") & c("session_id").isNull(), "bad_session_id"),
    ])
    assessed = typed.select("*", reason.alias("reject_reason"))
    ok = c("reject_reason").isNull()
    body = [F.when(~ok, c("body")).alias("body")] if keep_rejected_body else []
    typed_rows = assessed.select(
        "request_id", "received_at",
        *[F.when(ok, c(k)).alias(k) for k in EVENT_FIELDS],
        "reject_reason", *body)
    return take_once(typed_rows) if dedupe else typed_rows


ORDER_FIELDS = ("customer_name", "customer_email", "customer_country", "customer_city", "session_id")


def parse_order_requests(requests: DataFrame, keep_rejected_body: bool = False,
                         dedupe: bool = True) -> DataFrame:
    """Typed order requests: customer fields and an item list, or a reject reason.

    Parsed row by row before deduplication, like ``parse_event_requests``.
    """
    v = F.col("v")
    staged = (requests
              .select("request_id", "received_at", "body", F.try_parse_json("body").alias("v"))
              .select("request_id", "received_at", "body", is_object(v).alias("is_obj"),
                      *[json_parts(_field(v, k)).alias(k) for k in ORDER_FIELDS],
                      F.try_variant_get(v, "$.items", "array<variant>").alias("raw_items")))
    # items: fields and their types first, typed values second
    read_items = staged.withColumn("raw_items", F.transform("raw_items", lambda e: F.struct(
        is_object(e).alias("is_obj"),
        json_parts(_field(e, "product_id")).alias("pid"),
        json_parts(_field(e, "quantity")).alias("qty"),
        json_parts(_field(e, "unit_price")).alias("price"))))
    typed_items = read_items.withColumn("raw_items", F.transform("raw_items", lambda e: F.struct(
        e["is_obj"],
        integer_of(e["pid"], "bigint").alias("product_id"),
        integer_of(e["qty"], "int").alias("quantity"),
        money_of(e["price"]).alias("unit_price"))))
    c = F.col
    fields = typed_items.select(
        "request_id", "received_at", "body", "is_obj", "raw_items",
        *[string_of(c(k)).alias(k) for k in ORDER_FIELDS],
        *[c(f"{k}.present").alias(f"has_{k}") for k in ORDER_FIELDS])
    optional_bad = F.lit(False)
    for k in ("customer_country", "customer_city", "session_id"):
        optional_bad = optional_bad | (c(f"has_{k}") & c(k).isNull())
    bad_item = F.exists("raw_items", lambda it: ~it["is_obj"] | it["product_id"].isNull()
                        | it["quantity"].isNull() | it["unit_price"].isNull())
    field_bad = (c("customer_name").isNull() | c("customer_email").isNull() | optional_bad
                 | c("raw_items").isNull() | bad_item)
    reason = _first_failure([(~c("is_obj"), "bad_json"), (field_bad, "bad_field")])
    assessed = fields.select("*", reason.alias("reject_reason"))
    ok = c("reject_reason").isNull()
    items = F.transform("raw_items", lambda it: F.struct(
        it["product_id"].alias("product_id"), it["quantity"].alias("quantity"),
        it["unit_price"].alias("unit_price")))
    body = [F.when(~ok, c("body")).alias("body")] if keep_rejected_body else []
    typed_rows = assessed.select(
        "request_id", "received_at",
        *[F.when(ok, c(k)).alias(k) for k in ORDER_FIELDS],
        F.when(ok, items).alias("items"),
        "reject_reason", *body,
    )
    return take_once(typed_rows) if dedupe else typed_rows


def parse_requests(requests: DataFrame, kind: str, keep_rejected_body: bool = False) -> DataFrame:
    """Parse a request log of ``kind`` 'event' or 'order'."""
    parsers = {"event": parse_event_requests, "order": parse_order_requests}
    if kind not in parsers:
        raise ValueError(f"unknown request kind {kind!r}")
    return parsers[kind](requests, keep_rejected_body=keep_rejected_body)


# Line checks and stock admission ---------------------------------------------------

def catalog_stock(products: DataFrame) -> DataFrame:
    """(product_id, stock) with unknown stock counted as the default."""
    return products.select(F.col("id").alias("product_id"),
                           F.coalesce("stock", F.lit(DEFAULT_STOCK)).alias("stock"))


def request_lines(requests: DataFrame) -> DataFrame:
    """One row per request line with its 0-based position."""
    return requests.select(
        "request_id", "received_at",
        F.posexplode("items").alias("pos", "line")).select(
        "request_id", "received_at", "pos",
        F.col("line.product_id").alias("product_id"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.unit_price").alias("unit_price"))


def validate_order_lines(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Per well-formed request: the reason its lines fail, or null.

    In item order the first failing line decides (unknown product before bad
    quantity).  Otherwise quantities summed per product must fit that
    product's starting stock.
    """
    good = parsed.where(F.col("reject_reason").isNull())
    stock = catalog_stock(products)
    lines = request_lines(good).join(stock, "product_id", "left")
    line_reason = (F.when(F.col("stock").isNull(), F.lit("unknown_product"))
                   .when(F.col("quantity") <= 0, F.lit("bad_quantity")))
    first_bad = (lines.where(line_reason.isNotNull())
                 .groupBy("request_id").agg(F.min_by(line_reason, F.col("pos")).alias("first_bad")))
    per_product = (lines.groupBy("request_id", "product_id")
                   .agg(F.sum("quantity").alias("qty"), F.first("stock").alias("stock")))
    short = (per_product.where(F.col("qty") > F.col("stock")).select("request_id").distinct()
             .withColumn("short", F.lit(True)))
    shape = good.select(
        "request_id",
        F.size("items").cast("int").alias("n_lines"),
        F.size(F.array_distinct(F.transform("items", lambda it: it["product_id"]))).cast("int")
        .alias("n_products"))
    joined = shape.join(first_bad, "request_id", "left").join(short, "request_id", "left")
    reason = F.coalesce(F.col("first_bad"), F.when(F.col("short"), F.lit("out_of_stock")))
    return joined.select("request_id", reason.alias("line_reason"), "n_lines", "n_products")


def admissible_requests(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Requests that pass parsing and line checks, with their arrival time."""
    checked = validate_order_lines(parsed, products)
    return (parsed.where(F.col("reject_reason").isNull())
            .join(checked.where(F.col("line_reason").isNull()).select("request_id"), "request_id",
                  "left_semi"))


def admit_orders(candidates: DataFrame, products: DataFrame, max_rounds: int | None = None
                 ) -> DataFrame:
    """Decide in arrival order which requests the stock can serve.

    Equals the sequential rule (admit when every product's summed quantity
    fits the stock left by earlier admitted requests; a rejected request
    takes nothing) but works in rounds over all open requests at once.  With
    running sums in arrival order per product:

    * an open request is *rejected* when some line does not fit even after
      only the already admitted earlier requests;
    * it is *admitted* when every line fits even if all earlier open
      requests were admitted too.

    Both tests are safe, and the earliest open request is always decided, so
    every round makes progress.  Decided lines leave the rounds: what was
    admitted is taken from the stock that the open lines see.  That also holds
    for open requests that arrived before an admitted one, since it was
    admitted only because all earlier ones fit beside it.  Each round is
    checkpointed.

    Before the first round and after each one, the lines of products that can
    serve all that is still open leave as well: they decide nothing, so most
    of a well-stocked catalog is never sorted.  A request left without lines
    is admitted.  ``candidates`` holds request_id, received_at and items, with
    quantities above zero.
    """
    lines = (request_lines(candidates).groupBy("request_id", "received_at", "product_id")
             .agg(F.sum("quantity").cast("bigint").alias("qty"))
             .join(catalog_stock(products), "product_id", "inner")
             .withColumn("stock", F.col("stock").cast("bigint")))
    arrival = ["received_at", "request_id"]
    demand = lines.groupBy("product_id").agg(F.sum("qty").alias("demand"))
    lines = lines.join(demand, "product_id").where(F.col("demand") > F.col("stock")).select(*lines.columns)
    # the arrival order never changes, so lines are range-partitioned once
    lines = stage_ranges(lines, arrival, partition_by=["product_id"])
    request = Window.partitionBy("request_id")
    cannot = F.bool_or(F.col("qty") > F.col("stock")).over(request)
    sure = F.bool_and(F.col("qty_before") + F.col("qty") <= F.col("stock")).over(request)
    settled = []
    while not lines.isEmpty():
        if len(settled) == max_rounds:
            raise RuntimeError(f"stock admission did not settle within {max_rounds} rounds")
        sums = prefix_sums(lines, arrival, ["qty"], partition_by=["product_id"])
        judged = pin(sums.select(*lines.columns, F.when(cannot, False).when(sure, True).alias("admitted")))
        settled.append(judged.where(F.col("admitted").isNotNull()).select("request_id", "admitted"))
        is_open = F.col("admitted").isNull()
        totals = judged.groupBy("product_id").agg(
            F.coalesce(F.sum(F.when(F.col("admitted"), F.col("qty"))), F.lit(0)).alias("taken"),
            F.sum(F.when(is_open, F.col("qty"))).alias("demand"))
        lines = (judged.where(is_open).join(totals, "product_id")
                 .withColumn("stock", F.col("stock") - F.col("taken"))
                 .where(F.col("demand") > F.col("stock")).select(*lines.columns))
    requests = candidates.select("request_id")
    if not settled:
        return requests.withColumn("admitted", F.lit(True))
    decided = reduce(DataFrame.unionByName, settled).distinct()
    # a request without contested lines always fits
    return requests.join(decided, "request_id", "left").select(
        "request_id", F.coalesce("admitted", F.lit(True)).alias("admitted"))


# Creating customers, orders, lines, stock and events ---------------------------------

def resolve_customers(admitted: DataFrame, customers: DataFrame, id_base: Column | int) -> DataFrame:
    """Get or create the customer of each email among admitted requests.

    Existing customers match on the exact stored email and are returned as
    stored.  A new email takes name, country and city from its earliest
    admitted request and the id ``id_base + request_id`` of that request,
    which is unique because request ids are.
    """
    earliest = admitted.groupBy(F.col("customer_email")).agg(F.min_by(
        F.struct("request_id", "customer_name", "customer_country", "customer_city"),
        F.struct("received_at", "request_id")).alias("first"))
    known = customers.select(F.col("email").alias("customer_email"), F.col("id").alias("known_id"),
                             F.col("name").alias("known_name"), F.col("country").alias("known_country"),
                             F.col("city").alias("known_city"))
    joined = earliest.join(known, "customer_email", "left")
    is_new = F.col("known_id").isNull()
    return joined.select(
        "customer_email",
        is_new.alias("is_new"),
        F.when(is_new, F.lit(id_base) + F.col("first.request_id")).otherwise(F.col("known_id"))
        .cast("bigint").alias("customer_id"),
        F.when(is_new, F.col("first.customer_name")).otherwise(F.col("known_name")).alias("name"),
        F.when(is_new, F.col("first.customer_country")).otherwise(F.col("known_country")).alias("country"),
        F.when(is_new, F.col("first.customer_city")).otherwise(F.col("known_city")).alias("city"),
        F.col("first.request_id").alias("first_request_id"),
    )


def order_total(items: Column) -> Column:
    """Sum of unit_price x quantity over the request lines, exact; 0 when empty."""
    zero = F.lit(0).cast("decimal(38,2)")
    total = F.aggregate(items, zero, lambda acc, it: acc + it["unit_price"] * it["quantity"])
    return total.cast("decimal(28,2)")


def create_orders(admitted: DataFrame, resolved: DataFrame, id_base: Column | int) -> DataFrame:
    """One confirmed order header per admitted request; id = id_base + request_id."""
    joined = admitted.join(resolved.select("customer_email", "customer_id"), "customer_email", "left")
    return joined.select(
        "request_id",
        (F.lit(id_base) + F.col("request_id")).cast("bigint").alias("order_id"),
        "customer_id",
        F.lit("confirmed").alias("status"),
        order_total(F.col("items")).alias("total_chf"),
        F.col("received_at").alias("created_at"),
    )


def create_order_items(admitted: DataFrame, orders: DataFrame) -> DataFrame:
    """One order line per request line, numbered from 1 in item order."""
    lines = request_lines(admitted)
    return lines.join(orders.select("request_id", "order_id"), "request_id").select(
        "request_id", (F.col("pos") + 1).cast("int").alias("line_no"), "order_id",
        "product_id", "quantity", "unit_price")


def decrement_stock(products: DataFrame, admitted: DataFrame) -> DataFrame:
    """Stock per product after the quantities of all admitted lines."""
    taken = (request_lines(admitted).groupBy("product_id")
             .agg(F.sum("quantity").cast("bigint").alias("taken")))
    start = catalog_stock(products).withColumnRenamed("product_id", "id")
    joined = start.join(taken.withColumnRenamed("product_id", "id"), "id", "left")
    left = F.col("stock") - F.coalesce("taken", F.lit(0))
    return joined.select("id", left.cast("int").alias("stock"))


def purchase_events(admitted: DataFrame, resolved: DataFrame, grain: str = "order") -> DataFrame:
    """Purchase events of admitted requests at order grain or line grain."""
    if grain == "order":
        joined = admitted.join(resolved.select("customer_email", "customer_id"), "customer_email", "left")
        return joined.select(
            "request_id", F.lit(None).cast("int").alias("line_no"), F.lit("purchase").alias("event_type"),
            "customer_id", F.lit(None).cast("bigint").alias("product_id"), "session_id",
            F.col("received_at").alias("created_at"))
    if grain == "line":
        lines = admitted.select("request_id", "session_id", "received_at",
                                F.posexplode("items").alias("pos", "line"))
        return lines.select(
            "request_id", (F.col("pos") + 1).cast("int").alias("line_no"),
            F.lit("purchase").alias("event_type"), F.lit(None).cast("bigint").alias("customer_id"),
            F.col("line.product_id").alias("product_id"), "session_id",
            F.col("received_at").alias("created_at"))
    raise ValueError(f"unknown purchase event grain {grain!r}")


def ingest_event_rows(parsed: DataFrame) -> DataFrame:
    """Per request: accepted flag, reason and the event fields of accepted rows."""
    ok = F.col("reject_reason").isNull()
    return parsed.select(
        "request_id", ok.alias("accepted"), "reject_reason", "event_type", "product_id",
        "customer_id", "session_id", F.when(ok, F.col("received_at")).alias("created_at"))


# Reference SQL (DuckDB) for event request parsing and batch event intake.

_JSON_INTEGER = """CASE
  WHEN json_type({x}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({x}, '$') AS BIGINT)
  WHEN json_type({x}) = 'DOUBLE' AND {x}::DOUBLE = floor({x}::DOUBLE)
       AND {x}::DOUBLE >= -9223372036854775808.0 AND {x}::DOUBLE < 9223372036854775807.0
    THEN {x}::DOUBLE::BIGINT
  WHEN json_type({x}) = 'VARCHAR' AND regexp_full_match(json_extract_string({x}, '$'), '[+-]?[0-9]+')
    THEN TRY_CAST(json_extract_string({x}, '$') AS BIGINT)
END"""

PARSE_EVENT_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM event_requests),
j AS (SELECT request_id, received_at, TRY_CAST(body AS JSON) AS js FROM r),
f AS (SELECT request_id, received_at, coalesce(json_type(js) = 'OBJECT', false) AS is_obj,
             json_extract(js, '$.event_type') AS et, json_extract(js, '$.product_id') AS pid,
             json_extract(js, '$.customer_id') AS cid, json_extract(js, '$.session_id') AS sid
      FROM j),
t AS (SELECT *,
        CASE WHEN json_type(et) = 'VARCHAR' THEN json_extract_string(et, '$') END AS et_v,
        {_JSON_INTEGER.format(x="pid")} AS pid_v,
        {_JSON_INTEGER.format(x="cid")} AS cid_v,
        CASE WHEN json_type(sid) = 'VARCHAR' THEN json_extract_string(sid, '$') END AS sid_v
      FROM f),
c AS (SELECT *, CASE
        WHEN NOT is_obj THEN 'bad_json'
        WHEN et IS NULL OR json_type(et) = 'NULL' THEN 'missing_event_type'
        WHEN et_v IS NULL OR et_v NOT IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')
          THEN 'unknown_event_type'
        WHEN pid IS NOT NULL AND json_type(pid) <> 'NULL' AND pid_v IS NULL THEN 'bad_product_id'
        WHEN cid IS NOT NULL AND json_type(cid) <> 'NULL' AND cid_v IS NULL THEN 'bad_customer_id'
        WHEN sid IS NOT NULL AND json_type(sid) <> 'NULL' AND sid_v IS NULL THEN 'bad_session_id'
      END AS reject_reason FROM t)
SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN reject_reason IS NULL THEN et_v END AS event_type,
       CASE WHEN reject_reason IS NULL THEN pid_v END AS product_id,
       CASE WHEN reject_reason IS NULL THEN cid_v END AS customer_id,
       CASE WHEN reject_reason IS NULL THEN sid_v END AS session_id,
       reject_reason
FROM c
"""

INGEST_EVENTS_SQL = f"""
SELECT request_id, reject_reason IS NULL AS accepted, reject_reason, event_type, product_id, customer_id,
       session_id, CASE WHEN reject_reason IS NULL THEN received_at END AS created_at
FROM ({PARSE_EVENT_REQUESTS_SQL})
"""

_JSON_INT32 = """CASE
  WHEN json_type({x}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({x}, '$') AS INTEGER)
  WHEN json_type({x}) = 'DOUBLE' AND {x}::DOUBLE = floor({x}::DOUBLE)
       AND {x}::DOUBLE >= -2147483648.0 AND {x}::DOUBLE <= 2147483647.0
    THEN {x}::DOUBLE::INTEGER
  WHEN json_type({x}) = 'VARCHAR' AND regexp_full_match(json_extract_string({x}, '$'), '[+-]?[0-9]+')
    THEN TRY_CAST(json_extract_string({x}, '$') AS INTEGER)
END"""

_JSON_MONEY = """CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
  THEN TRY_CAST(round(TRY_CAST(json_extract_string({x}, '$') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END"""

_TEXT_OR_NULL = "({x} IS NULL OR json_type({x}) IN ('NULL', 'VARCHAR'))"

PARSE_ORDER_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM order_requests),
j AS (SELECT request_id, received_at, TRY_CAST(body AS JSON) AS js FROM r),
f AS (SELECT request_id, received_at, coalesce(json_type(js) = 'OBJECT', false) AS is_obj,
             json_extract(js, '$.customer_name') AS nm, json_extract(js, '$.customer_email') AS em,
             json_extract(js, '$.customer_country') AS co, json_extract(js, '$.customer_city') AS ci,
             json_extract(js, '$.session_id') AS se, json_extract(js, '$.items') AS it
      FROM j),
g AS (SELECT *, CASE WHEN json_type(it) = 'ARRAY' THEN list_transform(json_extract(it, '$[*]'), lambda e: {{
          'ok': json_type(e) = 'OBJECT',
          'product_id': {_JSON_INTEGER.format(x="json_extract(e, '$.product_id')")},
          'quantity': {_JSON_INT32.format(x="json_extract(e, '$.quantity')")},
          'unit_price': {_JSON_MONEY.format(x="json_extract(e, '$.unit_price')")}}}) END AS its
      FROM f),
c AS (SELECT *, CASE
        WHEN NOT is_obj THEN 'bad_json'
        WHEN coalesce(json_type(nm), '') <> 'VARCHAR' OR coalesce(json_type(em), '') <> 'VARCHAR'
          OR NOT {_TEXT_OR_NULL.format(x="co")} OR NOT {_TEXT_OR_NULL.format(x="ci")}
          OR NOT {_TEXT_OR_NULL.format(x="se")} OR its IS NULL
          OR coalesce(list_bool_or(list_transform(its, lambda x: NOT x.ok OR x.product_id IS NULL
                                                  OR x.quantity IS NULL OR x.unit_price IS NULL)), false)
          THEN 'bad_field'
      END AS reject_reason FROM g)
SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN reject_reason IS NULL THEN json_extract_string(nm, '$') END AS customer_name,
       CASE WHEN reject_reason IS NULL THEN json_extract_string(em, '$') END AS customer_email,
       CASE WHEN reject_reason IS NULL AND json_type(co) = 'VARCHAR' THEN json_extract_string(co, '$') END
         AS customer_country,
       CASE WHEN reject_reason IS NULL AND json_type(ci) = 'VARCHAR' THEN json_extract_string(ci, '$') END
         AS customer_city,
       CASE WHEN reject_reason IS NULL AND json_type(se) = 'VARCHAR' THEN json_extract_string(se, '$') END
         AS session_id,
       CASE WHEN reject_reason IS NULL THEN list_transform(its, lambda x: {{
         'product_id': x.product_id, 'quantity': x.quantity, 'unit_price': x.unit_price}}) END AS items,
       reject_reason
FROM c
"""

VALIDATE_ORDER_LINES_SQL = f"""
WITH good AS (SELECT * FROM ({PARSE_ORDER_REQUESTS_SQL}) WHERE reject_reason IS NULL),
l AS (SELECT request_id, generate_subscripts(items, 1) AS pos, unnest(items) AS x FROM good),
k AS (SELECT l.request_id, l.pos, x.product_id AS product_id, x.quantity AS quantity,
             p.id IS NOT NULL AS known, coalesce(p.stock, 10) AS stock
      FROM l LEFT JOIN products p ON p.id = x.product_id),
bad AS (SELECT request_id, arg_min(CASE WHEN NOT known THEN 'unknown_product' ELSE 'bad_quantity' END, pos) AS r
        FROM k WHERE NOT known OR quantity <= 0 GROUP BY request_id),
short AS (SELECT DISTINCT request_id FROM (
            SELECT request_id, product_id, sum(quantity) AS q, any_value(stock) AS stock FROM k
            GROUP BY request_id, product_id) WHERE q > stock)
SELECT g.request_id,
       coalesce(bad.r, CASE WHEN short.request_id IS NOT NULL THEN 'out_of_stock' END) AS line_reason,
       len(g.items)::INT AS n_lines,
       len(list_distinct(list_transform(g.items, lambda x: x.product_id)))::INT AS n_products
FROM good g LEFT JOIN bad USING (request_id) LEFT JOIN short USING (request_id)
"""

# Sequential admission as a recursive walk in arrival order; the stock left is
# carried as a map from product id to units.
_ADMISSION_WALK_SQL = f"""
WITH RECURSIVE
parsed AS ({PARSE_ORDER_REQUESTS_SQL}),
valid AS ({VALIDATE_ORDER_LINES_SQL}),
cand AS (SELECT p.request_id, p.received_at, p.items FROM parsed p JOIN valid v USING (request_id)
         WHERE p.reject_reason IS NULL AND v.line_reason IS NULL),
need AS (SELECT request_id, x.product_id AS p, sum(x.quantity) AS q
         FROM (SELECT request_id, unnest(items) AS x FROM cand) GROUP BY 1, 2),
seq AS (SELECT c.request_id, row_number() OVER (ORDER BY c.received_at, c.request_id) AS k,
               coalesce(list({{'p': n.p, 'q': n.q}}) FILTER (WHERE n.p IS NOT NULL), []) AS lines
        FROM cand c LEFT JOIN need n USING (request_id) GROUP BY c.request_id, c.received_at),
start AS (SELECT map_from_entries(list({{'key': id, 'value': coalesce(stock, 10)::BIGINT}})) AS m FROM products),
walk(k, m, request_id, admitted) AS (
  SELECT 0::BIGINT, (SELECT m FROM start), NULL::BIGINT, NULL::BOOLEAN
  UNION ALL
  SELECT s.k, CASE WHEN f.ok THEN map_from_entries(list_transform(map_entries(w.m), lambda e: {{
             'key': e.key,
             'value': e.value - coalesce(list_sum(list_transform(list_filter(s.lines, lambda l: l.p = e.key),
                                                                 lambda l: l.q)), 0)}}))
           ELSE w.m END,
         s.request_id, f.ok
  FROM walk w JOIN seq s ON s.k = w.k + 1,
       LATERAL (SELECT coalesce(list_bool_and(list_transform(s.lines, lambda l: w.m[l.p] >= l.q)), true) AS ok) f
)
"""

ADMIT_ORDERS_SQL = _ADMISSION_WALK_SQL + """
SELECT request_id, admitted FROM walk WHERE k > 0
"""

DECREMENT_STOCK_SQL = _ADMISSION_WALK_SQL + """
, taken AS (SELECT n.p, sum(n.q) AS q FROM need n JOIN walk w ON w.request_id = n.request_id
            WHERE w.admitted GROUP BY n.p)
SELECT id, (coalesce(stock, 10) - coalesce(taken.q, 0))::INT AS stock
FROM products LEFT JOIN taken ON taken.p = products.id
"""

_ADMITTED_SQL = _ADMISSION_WALK_SQL + """
, admitted AS (SELECT p.* FROM parsed p JOIN walk w ON w.request_id = p.request_id WHERE w.admitted),
first_req AS (SELECT customer_email, arg_min(request_id, (received_at, request_id)) AS first_request_id
              FROM admitted GROUP BY customer_email),
resolved AS (
  SELECT f.customer_email, c.id IS NULL AS is_new,
         CASE WHEN c.id IS NULL THEN (SELECT coalesce(max(id), 0) + 1 FROM customers) + f.first_request_id
              ELSE c.id END AS customer_id,
         CASE WHEN c.id IS NULL THEN a.customer_name ELSE c.name END AS name,
         CASE WHEN c.id IS NULL THEN a.customer_country ELSE c.country END AS country,
         CASE WHEN c.id IS NULL THEN a.customer_city ELSE c.city END AS city,
         f.first_request_id
  FROM first_req f JOIN admitted a ON a.request_id = f.first_request_id
  LEFT JOIN customers c ON c.email = f.customer_email),
orders AS (
  SELECT a.request_id, (SELECT coalesce(max(id), 0) + 1 FROM shop_orders) + a.request_id AS order_id,
         r.customer_id, 'confirmed' AS status,
         coalesce(list_sum(list_transform(a.items, lambda x: x.unit_price * x.quantity)), 0)::DECIMAL(28,2)
           AS total_chf,
         a.received_at AT TIME ZONE 'UTC' AS created_at
  FROM admitted a JOIN resolved r USING (customer_email))
"""

RESOLVE_CUSTOMERS_SQL = _ADMITTED_SQL + """
SELECT customer_email, is_new, customer_id, name, country, city FROM resolved
"""

CREATE_ORDERS_SQL = _ADMITTED_SQL + """
SELECT request_id, order_id, customer_id, status, total_chf, created_at FROM orders
"""

CREATE_ORDER_ITEMS_SQL = _ADMITTED_SQL + """
, l AS (SELECT request_id, generate_subscripts(items, 1) AS line_no, unnest(items) AS x FROM admitted)
SELECT l.request_id, l.line_no::INT AS line_no, o.order_id, x.product_id AS product_id,
       x.quantity AS quantity, x.unit_price AS unit_price
FROM l JOIN orders o USING (request_id)
"""

PURCHASE_EVENTS_SQL = _ADMITTED_SQL + """
SELECT a.request_id, NULL::INT AS line_no, 'purchase' AS event_type, r.customer_id, NULL::BIGINT AS product_id,
       a.session_id, a.received_at AT TIME ZONE 'UTC' AS created_at
FROM admitted a JOIN resolved r USING (customer_email)
"""

PURCHASE_EVENTS_LINE_SQL = _ADMITTED_SQL + """
, l AS (SELECT request_id, session_id, received_at, generate_subscripts(items, 1) AS line_no,
               unnest(items) AS x FROM admitted)
SELECT request_id, line_no::INT AS line_no, 'purchase' AS event_type, NULL::BIGINT AS customer_id,
       x.product_id AS product_id, session_id, received_at AT TIME ZONE 'UTC' AS created_at
FROM l
"""

INGEST_ORDERS_SQL = _ADMITTED_SQL + """
SELECT p.request_id,
       coalesce(p.reject_reason, v.line_reason, CASE WHEN w.admitted = false THEN 'out_of_stock' END) IS NULL
         AS accepted,
       coalesce(p.reject_reason, v.line_reason, CASE WHEN w.admitted = false THEN 'out_of_stock' END)
         AS reject_reason,
       coalesce(w.admitted AND r.is_new AND r.first_request_id = p.request_id, false) AS is_new_customer,
       CASE WHEN w.admitted THEN r.customer_id END AS customer_id,
       o.order_id, o.total_chf
FROM parsed p LEFT JOIN valid v USING (request_id) LEFT JOIN walk w ON w.request_id = p.request_id
LEFT JOIN resolved r ON r.customer_email = p.customer_email AND w.admitted
LEFT JOIN orders o ON o.request_id = p.request_id
"""
