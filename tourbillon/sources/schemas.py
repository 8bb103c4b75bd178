"""Fixed schemas of the raw shop tables, the request logs and the cart log.

Reading with a declared schema keeps the plan independent of file footers and
lets a missing or extra file column surface as a null or be pruned.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("price_chf", MONEY),
    T.StructField("stock", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    # registration time arrives as text and is parsed by coerce_timestamps
    T.StructField("created_at", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_chf", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
])

WEB_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CART_ACTIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("unit_price", MONEY),
])

ORDER_LINE = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
])

RAW_TABLES = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "web_events": WEB_EVENTS,
}

LOG_TABLES = {
    "event_requests": REQUESTS,
    "order_requests": REQUESTS,
    "cart_actions": CART_ACTIONS,
}

ALL_TABLES = {**RAW_TABLES, **LOG_TABLES}

# Allowed values of the declared enums.
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
# Event types in funnel order; the position + 1 is the stage number.
FUNNEL_STAGES = ("page_view", "product_view", "add_to_cart", "checkout_start", "purchase")
COLLECTIONS = ("classic", "sport", "grand", "ladies")
