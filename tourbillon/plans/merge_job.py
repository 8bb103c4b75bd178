"""Bring the repeated registrations of one person together under one customer id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.session import pin, prepare
from tourbillon.sources import tables

#: Characters removed from both ends of an email.
_BLANKS = " \t\r\n"


def people(customers: DataFrame) -> DataFrame:
    """Customer rows with ``person``: cleaned email, or the id where no email is left."""
    email = F.lower(F.btrim("email", F.lit(_BLANKS)))
    alone = F.when(F.coalesce(email, F.lit("")) == "", F.col("id"))
    return customers.select("id", email.alias("email"), F.struct(email.alias("email"), alone.alias("id")).alias("person"))


def kept_ids(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """(id, kept_id) for every customer id; persons without an email keep their own id."""
    shared = rows.where(F.col("person.id").isNull()).select("id", "email").join(
        persons.where(F.col("person.id").isNull()).select("email", "customer_id"), "email")
    alone = rows.where(F.col("person.id").isNotNull()).select("id", F.col("id").alias("customer_id"))
    return shared.select("id", "customer_id").unionByName(alone).groupBy("id").agg(F.min("customer_id").alias("kept_id"))


def with_kept_ids(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` with customer_id replaced by the kept id; unknown and missing ids stay.

    Rows without a customer, most of an event log, take no part in the join.
    """
    known = rows.where(F.col("customer_id").isNotNull()).join(kept, F.col("customer_id") == kept["id"], "left")
    moved = known.select(*[F.coalesce("kept_id", "customer_id").alias(c) if c == "customer_id" else rows[c]
                           for c in rows.columns])
    return moved.unionByName(rows.where(F.col("customer_id").isNull()))


def merge_customers(spark: SparkSession, raw: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write customer_ids, shop_orders and web_events under kept ids; return one row per person."""
    prepare(spark)
    rows = people(raw["customers"])
    persons = pin(rows.groupBy("person").agg(
        F.min("id").alias("customer_id"), F.first("email").alias("email"), F.count(F.lit(1)).alias("registrations")))
    tables.write_tables({"customer_ids": kept_ids(rows, persons)}, out_root)
    kept = spark.read.parquet(tables.table_path(out_root, "customer_ids"))
    tables.write_tables({name: with_kept_ids(raw[name], kept) for name in ("shop_orders", "web_events")}, out_root)
    orders = tables.read_table(spark, out_root, "shop_orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_chf").alias("spend"), F.max("created_at").alias("last_order_at"))
    events = tables.read_table(spark, out_root, "web_events").groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"))
    found = persons.join(orders, "customer_id", "left").join(events, "customer_id", "left")
    return found.select(
        "customer_id", "email", "registrations", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"), "last_order_at",
        F.coalesce("events", F.lit(0)).alias("events"))


# Reference SQL (DuckDB) over the raw tables.
MERGE_CUSTOMERS_SQL = """
WITH c AS (SELECT id, lower(trim(email, chr(32) || chr(9) || chr(10) || chr(13))) AS email FROM customers),
p AS (SELECT id, email, CASE WHEN coalesce(email, '') = '' THEN id
             ELSE min(id) OVER (PARTITION BY email) END AS kept FROM c),
o AS (SELECT kept, count(*) AS orders, sum(total_chf) AS spend, max(created_at) AS last_order_at
      FROM shop_orders JOIN p ON customer_id = p.id GROUP BY kept),
e AS (SELECT kept, count(*) AS events FROM web_events JOIN p ON customer_id = p.id GROUP BY kept)
SELECT kept AS customer_id, any_value(email) AS email, count(*) AS registrations,
       coalesce(any_value(orders), 0) AS orders, coalesce(any_value(spend), 0)::DECIMAL(28,2) AS spend,
       any_value(last_order_at) AS last_order_at, coalesce(any_value(events), 0) AS events
FROM p LEFT JOIN o USING (kept) LEFT JOIN e USING (kept) GROUP BY kept
"""
