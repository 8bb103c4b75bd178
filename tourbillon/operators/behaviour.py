"""How customers behave over time: cohorts, moves between segments, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourbillon.functions.columns import funnel_stage
from tourbillon.operators.ordering import RANGE_PART, stage_ranges
from tourbillon.operators.scoring import yearly_segments
from tourbillon.sources.schemas import FUNNEL_STAGES


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Buyers and revenue of each month's first-time customers in every later month.

    Orders are summed per customer and month first.  A cohort's months travel
    as one map, so that months without orders appear as zeros without a join.
    """
    timed = orders.where(F.col("created_at").isNotNull())
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    monthly = timed.groupBy("customer_id", month.alias("month")).agg(F.sum("total_chf").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))
    cohorts = cells.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("buyers", "revenue")))).alias("cells"))
    months = cohorts.select("*", F.explode(F.sequence("cohort", timed.agg(F.max(month)).scalar())).alias("month"))
    cell, size = F.try_element_at("cells", F.col("month")), F.try_element_at("cells", F.col("cohort"))["buyers"]
    buyers = F.coalesce(cell["buyers"], F.lit(0))
    return months.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
        size.alias("cohort_size"), buyers.alias("buyers"), (buyers / size).alias("retention"),
        F.coalesce(cell["revenue"], F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def segment_migration(orders: DataFrame) -> DataFrame:
    """Customers per year by their RFM segment at its end and at the end of the year before.

    Customers without an order by the end of the year before come from 'New'.
    """
    before = F.lag("segment", 1, "New").over(Window.partitionBy("customer_id").orderBy("year"))
    moves = yearly_segments(orders).select("year", before.alias("from_segment"), F.col("segment").alias("to_segment"))
    counted = moves.groupBy("year", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("year", "from_segment"))
    return counted.select("*", (F.col("customers") / total).alias("share"))


def session_journeys(events: DataFrame) -> DataFrame:
    """One row per session: times, customer, products viewed and depth in the funnel.

    Depth rises by one at each event of the next funnel stage.  Events are
    dealt by ranges of (session, time), so a session of any length may span
    several tasks.  Each task finds, for every depth a session may arrive with,
    the depth it leaves with; chaining these answers gives the final depth.
    """
    rows = events.where(F.col("session_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "session_id", "created_at", "id", "customer_id", "product_id", "event_type",
        funnel_stage(F.col("event_type")).alias("stage"))
    staged = stage_ranges(rows, ["created_at", "id"], partition_by=["session_id"])
    sessions = staged.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("event_type") == "product_view", F.col("product_id"))).alias("products"),
        F.bool_or(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchased"))
    stages = F.array_sort(F.collect_list(F.struct("created_at", "id", "stage")))
    arrivals = F.array(*[F.lit(depth) for depth in range(len(FUNNEL_STAGES) + 1)])
    leaves = F.aggregate(stages, arrivals, lambda depths, event: F.transform(
        depths, lambda depth: F.when(event["stage"] == depth + 1, depth + 1).otherwise(depth)))
    parts = staged.where(F.col("stage").isNotNull()).groupBy("session_id", RANGE_PART).agg(leaves.alias("leaves"))
    depth = F.aggregate(F.array_sort(F.collect_list(F.struct(RANGE_PART, "leaves"))), F.lit(0),
                        lambda depth, part: F.get(part["leaves"], depth))
    depths = parts.groupBy("session_id").agg(depth.alias("depth"))
    return sessions.join(depths, "session_id", "left").select(
        "session_id", "customer_id", "started_at", "ended_at", "events", "products",
        F.coalesce("depth", F.lit(0)).alias("depth"), "purchased")


# Reference SQL (DuckDB) over the raw tables.

COHORT_RETENTION_SQL = """
WITH t AS (SELECT customer_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS m, total_chf
           FROM shop_orders WHERE created_at IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM t GROUP BY customer_id),
s AS (SELECT c, count(*) AS n FROM f GROUP BY c),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM t),
per AS (SELECT c, m, count(DISTINCT customer_id) AS buyers, sum(total_chf) AS revenue
        FROM t JOIN f USING (customer_id) GROUP BY c, m)
SELECT strftime(s.c, '%Y-%m') AS cohort, date_diff('month', s.c, months.m)::INT AS months_later,
       n AS cohort_size, coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / n AS retention,
       coalesce(revenue, 0)::DECIMAL(28,2) AS revenue
FROM s JOIN months ON months.m >= s.c LEFT JOIN per ON per.c = s.c AND per.m = months.m
"""
