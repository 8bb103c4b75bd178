"""A small made-up shop for worked examples: five products, eight customers, eight orders.

The names, emails and amounts are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tourbillon.sources import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


PRODUCTS = [
    (1, "Classic One", "classic", Decimal("8900.00"), 15, None, None),
    (2, "Classic Two", "classic", Decimal("12500.00"), 10, None, None),
    (3, "Sport Three", "sport", Decimal("9800.00"), 20, None, None),
    (4, "Grand Four", "grand", Decimal("24900.00"), 3, None, None),
    (5, "Ladies Five", "ladies", Decimal("14500.00"), 8, None, None),
]

CUSTOMERS = [
    (i, f"Customer {i}", f"c{i}@example.test", None if i == 8 else "CH", None if i == 8 else "Basel",
     "2022-01-01 00:00:00")
    for i in range(1, 9)
]

# order id, customer, status, total, created_at, lines [(product, quantity)]
ORDERS = [
    (1, 1, "delivered", "8900", "2023-01-10 22:00", [(1, 1)]),
    (2, 2, "cancelled", "24900", "2023-06-30 08:00", [(4, 1)]),
    (3, 3, "confirmed", "9800", "2023-06-30 10:00", [(3, 1)]),
    (4, 4, "shipped", "21400", "2023-12-15 12:00", [(1, 1), (2, 1)]),
    (5, 5, "pending", "9800", "2024-02-29 12:00", [(3, 1)]),
    (6, 6, "confirmed", "17800", "2024-05-01 12:00", [(1, 2)]),
    (7, 6, "confirmed", "9800", "2024-05-01 12:00", [(3, 1)]),
    (8, 7, "confirmed", "12500", "2024-06-30 09:00", [(2, 1)]),
]

PRICES = {p[0]: p[3] for p in PRODUCTS}


def shop(spark):
    """(products, customers, shop_orders, order_items) DataFrames."""
    orders = [(o, c, s, Decimal(t), ts(at)) for o, c, s, t, at, _ in ORDERS]
    items = []
    line_id = 1
    for o, _, _, _, _, lines in ORDERS:
        for product, qty in lines:
            items.append((line_id, o, product, qty, PRICES[product]))
            line_id += 1
    return (spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
            spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
            spark.createDataFrame(orders, schemas.SHOP_ORDERS),
            spark.createDataFrame(items, schemas.ORDER_ITEMS))


def order_request(email: str, lines, name: str = "New Person") -> str:
    items = [{"product_id": p, "quantity": q, "unit_price": float(PRICES.get(p, Decimal("1.00")))}
             for p, q in lines]
    return json.dumps({"customer_name": name, "customer_email": email, "customer_country": "CH",
                       "customer_city": None, "items": items, "session_id": "s-1"})


# request id, email, lines; arrival order = request id order
INTAKE = [
    (1, "c1@example.test", [(4, 2)]),
    (2, "new@example.test", [(4, 2), (5, 1)]),
    (3, "new@example.test", [(4, 1)]),
    (4, "c2@example.test", [(99, 1)]),
    (5, "c2@example.test", [(5, 5), (5, 5)]),
    (6, "c2@example.test", [(1, -1)]),
    (7, "c3@example.test", []),
]


def intake_requests(spark):
    rows = [(rid, dt.datetime(2024, 7, 1, 10, 0) + dt.timedelta(minutes=rid), order_request(email, lines))
            for rid, email, lines in INTAKE]
    return spark.createDataFrame(rows, schemas.REQUESTS)
