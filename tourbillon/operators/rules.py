"""Table rules of the raw shop tables: constraint audit, defaults, seeding.

The audit reads each table once for its key, not-null and enum rules (one
grouping on the key carrying a conditional count per rule), plus once per
foreign key (an anti-join) and once for the unique email rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.sources.schemas import COLLECTIONS, FUNNEL_STAGES, ORDER_STATUSES

NOT_NULL = {
    "products": ("name", "collection", "price_chf"),
    "customers": ("name", "email"),
    "shop_orders": ("customer_id", "total_chf"),
    "order_items": ("order_id", "product_id", "unit_price"),
    "web_events": ("event_type",),
}

DEFAULT_ENUMS = {
    ("products", "collection"): COLLECTIONS,
    ("shop_orders", "status"): ORDER_STATUSES,
    ("web_events", "event_type"): FUNNEL_STAGES,
}

FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers"),
    ("web_events", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("web_events", "product_id", "products"),
)

TABLE_ORDER = ("products", "customers", "shop_orders", "order_items", "web_events")


def _rule_rows(table: str, rule: str, counts: dict[str, F.Column], source: DataFrame) -> DataFrame:
    """One aggregate over ``source`` turned into (table, rule, column, violations) rows."""
    agg = source.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    stacked = F.stack(
        F.lit(len(counts)),
        *[x for i, name in enumerate(counts) for x in (F.lit(name), F.col(f"c{i}"))])
    return agg.select(stacked.alias("column_name", "violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        "column_name", F.col("violations").cast("bigint"))


def _duplicates(table: str, rule: str, column: str, df: DataFrame, count_nulls: bool) -> DataFrame:
    """Rows whose ``column`` repeats (plus null rows when ``count_nulls``)."""
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(column).isNull(), F.col("n") if count_nulls else F.lit(0)) \
        .when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))
    return _rule_rows(table, rule, {column: F.coalesce(F.sum(bad), F.lit(0))}, groups)


def _table_rules(table: str, df: DataFrame, enums: Mapping[tuple[str, str], Sequence[str]]) -> DataFrame:
    """Primary-key, not-null and enum violations of one table from a single scan.

    Rows are grouped on the key once (the key check needs that shuffle
    anyway); each group carries its row count and its per-rule violation
    counts, which a global sum then adds up.
    """
    checks = {f"nn_{c}": F.col(c).isNull() for c in NOT_NULL[table]}
    table_enums = {col: vals for (t, col), vals in enums.items() if t == table}
    checks.update({f"en_{c}": F.col(c).isNotNull() & ~F.col(c).isin(*vals)
                   for c, vals in table_enums.items()})
    groups = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"),
                                  *[F.count_if(cond).alias(name) for name, cond in checks.items()])
    key_bad = F.when(F.col("id").isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    totals = groups.agg(F.coalesce(F.sum(key_bad), F.lit(0)).alias("pk"),
                        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in checks])
    rows = [("primary_key", "id", "pk")]
    rows += [("not_null", c, f"nn_{c}") for c in NOT_NULL[table]]
    rows += [("enum", c, f"en_{c}") for c in table_enums]
    stacked = F.stack(F.lit(len(rows)), *[x for rule, col, name in rows
                                          for x in (F.lit(rule), F.lit(col), F.col(name))])
    return totals.select(stacked.alias("rule", "column_name", "violations")).select(
        F.lit(table).alias("table_name"), "rule", "column_name", F.col("violations").cast("bigint"))


def check_constraints(raw: Mapping[str, DataFrame],
                      enums: Mapping[tuple[str, str], Sequence[str]] | None = None) -> DataFrame:
    """Violating row counts per declared rule; every rule appears, even at 0."""
    enums = dict(DEFAULT_ENUMS if enums is None else enums)
    parts = [_table_rules(table, raw[table], enums) for table in TABLE_ORDER]
    parts.append(_duplicates("customers", "unique", "email", raw["customers"].select("email"),
                             count_nulls=False))
    for table, column, target in FOREIGN_KEYS:
        keys = raw[target].select(F.col("id").alias(column)).where(F.col(column).isNotNull())
        # one row per referenced value: a value on many rows is joined once
        used = raw[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        orphans = used.join(keys, column, "left_anti")
        parts.append(_rule_rows(table, "foreign_key", {column: F.coalesce(F.sum("rows"), F.lit(0))}, orphans))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Declared column defaults; "now" stands for the creation time of the row.
COLUMN_DEFAULTS = {
    "products": {"stock": 10, "created_at": "now"},
    "customers": {"created_at": "now"},
    "shop_orders": {"status": "confirmed", "created_at": "now"},
    "order_items": {"quantity": 1},
    "web_events": {"created_at": "now"},
}


def apply_defaults(df: DataFrame, now: dt.datetime | None = None, table: str = "shop_orders") -> DataFrame:
    """Fill the declared defaults of ``table`` into its missing values.

    Stored values, odd ones included, are kept; no row is added or removed.
    For order headers that is status 'confirmed' and created_at ``now``.
    A text time column (customers) gets ``now`` as 'yyyy-MM-dd HH:mm:ss'.
    """
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    filled = {}
    for column, default in COLUMN_DEFAULTS[table].items():
        value = stamp if default == "now" else F.lit(default)
        if default == "now" and dict(df.dtypes).get(column) == "string":
            value = F.date_format(stamp, "yyyy-MM-dd HH:mm:ss")
        filled[column] = F.coalesce(F.col(column), value.cast(dict(df.dtypes)[column]))
    out = df.withColumns(filled)
    if table == "shop_orders":
        return out.select("id", "customer_id", "status", "total_chf", "created_at")
    return out


def seed_if_empty(existing: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog when ``existing`` has no rows, else ``existing`` unchanged.

    The emptiness test is an uncorrelated EXISTS subquery, evaluated once.
    """
    added = catalog.select(*existing.columns).where(~existing.exists())
    return existing.unionByName(added)


# Reference SQL (DuckDB) for the audit and the defaults (now = 2025-01-01 UTC).

CHECK_CONSTRAINTS_SQL = """
WITH pk AS (
  SELECT 'products' t, id FROM products UNION ALL SELECT 'customers', id FROM customers
  UNION ALL SELECT 'shop_orders', id FROM shop_orders UNION ALL SELECT 'order_items', id FROM order_items
  UNION ALL SELECT 'web_events', id FROM web_events),
pkc AS (SELECT t, id, count(*) n FROM pk GROUP BY t, id),
pkv AS (SELECT t AS table_name, 'primary_key' AS rule, 'id' AS column_name,
               sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END)::BIGINT AS violations FROM pkc GROUP BY t)
SELECT * FROM pkv
UNION ALL SELECT 'products', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'collection', count(*) FILTER (WHERE collection IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'price_chf', count(*) FILTER (WHERE price_chf IS NULL) FROM products
UNION ALL SELECT 'customers', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'email', count(*) FILTER (WHERE email IS NULL) FROM customers
UNION ALL SELECT 'shop_orders', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'not_null', 'total_chf', count(*) FILTER (WHERE total_chf IS NULL) FROM shop_orders
UNION ALL SELECT 'order_items', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM order_items
UNION ALL SELECT 'web_events', 'not_null', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM web_events
UNION ALL SELECT 'customers', 'unique', 'email',
  coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)), 0)
UNION ALL SELECT 'products', 'enum', 'collection',
  count(*) FILTER (WHERE collection IS NOT NULL AND collection NOT IN ('classic', 'sport', 'grand', 'ladies')) FROM products
UNION ALL SELECT 'shop_orders', 'enum', 'status',
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'))
  FROM shop_orders
UNION ALL SELECT 'web_events', 'enum', 'event_type',
  count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN
    ('page_view', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')) FROM web_events
UNION ALL SELECT 'shop_orders', 'foreign_key', 'customer_id',
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL))
  FROM shop_orders
UNION ALL SELECT 'web_events', 'foreign_key', 'customer_id',
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL))
  FROM web_events
UNION ALL SELECT 'order_items', 'foreign_key', 'order_id',
  count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL))
  FROM order_items
UNION ALL SELECT 'order_items', 'foreign_key', 'product_id',
  count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL))
  FROM order_items
UNION ALL SELECT 'web_events', 'foreign_key', 'product_id',
  count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL))
  FROM web_events
"""

APPLY_DEFAULTS_SQL = """
SELECT id, customer_id, coalesce(status, 'confirmed') AS status, total_chf,
       coalesce(created_at AT TIME ZONE 'UTC', TIMESTAMP '2025-01-01 00:00:00') AS created_at
FROM shop_orders
"""
