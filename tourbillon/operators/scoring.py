"""Recency, frequency and monetary (RFM) scoring.

Scalars computed over the whole table (the snapshot time, the quintile edges,
the row count) are uncorrelated scalar subqueries: Spark evaluates each once
and inlines it as a literal, so no row-by-row cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourbillon.functions.columns import whole_days
from tourbillon.operators.ordering import ordinal_rank, running_totals
from tourbillon.session import pin

QUINTILES = [0.2, 0.4, 0.6, 0.8]


def rfm_base(orders: DataFrame) -> DataFrame:
    """Per buying customer: whole days since the last order, orders and spend.

    Only orders with a time count, every status included.  Recency is measured
    against the latest order time in the data.  Takes raw ``shop_orders`` or
    ``fact_orders`` (``id`` or ``order_id`` is not needed).
    """
    timed = orders.where(F.col("created_at").isNotNull())
    snapshot = timed.agg(F.max("created_at")).scalar()
    per_customer = timed.groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_chf").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        whole_days(F.col("last_order_at"), snapshot).alias("recency"),
        "frequency",
        "monetary",
    )


def quantile_points(q: int) -> list[float]:
    """The inner cut points 1/q, 2/q, ... (q-1)/q."""
    return [i / q for i in range(1, q)]


def value_edges(df: DataFrame, column: str, q: int = 5) -> Column:
    """Exact inner quantile edges of ``column`` as one array scalar.

    ``percentile`` interpolates linearly at p(n-1) and keeps a value -> count
    map, whose size is the number of distinct values (for recency: days, not
    customers).
    """
    return df.agg(F.percentile(F.col(column).cast("double"), quantile_points(q))).scalar()


def recency_edges(base: DataFrame, column: str = "recency") -> Column:
    """The exact 20/40/60/80th percentiles of ``column``."""
    return value_edges(base, column, len(QUINTILES) + 1)


def _edges_below(value: Column, edges: Column, n_edges: int) -> Column:
    v = value.cast("double")
    return sum(F.when(edges[i] < v, 1).otherwise(0) for i in range(n_edges))


def score_by_value(df: DataFrame, column: str, q: int = 5, reverse: bool = False,
                   name: str = "score") -> DataFrame:
    """Bin ``column`` into q quantile bins closed on the right; ties share a bin.

    Bin 1 holds the lowest values, or the highest when ``reverse``.  Repeated
    edges simply leave a bin empty.
    """
    edges = value_edges(df, column, q)
    below = _edges_below(F.col(column), edges, q - 1)
    score = (F.lit(q) - below) if reverse else (F.lit(1) + below)
    return df.withColumn(name, score.cast("int"))


def recency_scores(base: DataFrame) -> DataFrame:
    """Recency score 1-5 from quintile edges; the most recent score 5.

    A value equal to an edge falls in the lower bin, and repeated edges just
    leave a score unused.
    """
    scored = score_by_value(base.select("customer_id", "recency"), "recency", 5, reverse=True,
                            name="r_score")
    return scored.select("customer_id", "recency", "r_score")


def quintile_of_rank(rank: Column, n: Column, q: int = 5) -> Column:
    """Bin 1..q of ordinal rank ``rank`` among ``n`` rows, equal-count bins.

    Equals ceil(q (rank - 1) / (n - 1)) floored at 1, the bins that quantile
    cuts of the ranks 1..n produce; 1 when n is 1.
    """
    score = F.greatest(F.lit(1), F.floor((q * (rank - 1) + n - 2) / (n - 1)))
    return F.when(n <= 1, F.lit(1)).otherwise(score).cast("int")


def score_by_rank(df: DataFrame, column: str, key: str, q: int = 5, name: str = "score") -> DataFrame:
    """Bin the ordinal rank of ``column`` (ties by lower ``key``) into q equal-count bins.

    Equal values can land in different bins.  The rank is distributed (see
    ``ordering.ordinal_rank``).
    """
    n = df.agg(F.count(F.lit(1))).scalar()
    ranked = ordinal_rank(df, [column, key], name="_rank")
    return ranked.withColumn(name, quintile_of_rank(F.col("_rank"), n, q)).drop("_rank")


def rank_scores(base: DataFrame) -> DataFrame:
    """Frequency and spend scores 1-5 from quintiles of their ordinal rank."""
    slim = base.select("customer_id", "frequency", "monetary")
    f = score_by_rank(slim.select("customer_id", "frequency"), "frequency", "customer_id", 5, "f_score")
    m = score_by_rank(slim.select("customer_id", "monetary"), "monetary", "customer_id", 5, "m_score")
    return f.join(m, "customer_id", "inner").select(
        "customer_id", "frequency", "monetary", "f_score", "m_score")


def segment_of_score(total: Column) -> Column:
    """Named RFM segment of a total score 3..15."""
    return (F.when(total >= 13, "Champions")
            .when(total >= 10, "Loyal")
            .when(total >= 7, "Potential")
            .when(total >= 4, "At Risk")
            .otherwise("Lost"))


def mart_rfm(orders: DataFrame) -> DataFrame:
    """RFM mart: values, three scores, total score and segment per buyer.

    The per-customer base feeds three branches (values, edges, ranks), so it
    is materialized once instead of re-aggregating the orders three times.
    """
    base = pin(rfm_base(orders))
    r = recency_scores(base).select("customer_id", "r_score")
    fm = rank_scores(base).select("customer_id", "f_score", "m_score")
    scored = base.join(r, "customer_id").join(fm, "customer_id")
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.select(
        "customer_id", "recency", "frequency", "monetary",
        "r_score", "f_score", "m_score",
        total.alias("rfm_score"),
        segment_of_score(total).alias("segment"),
    )


def yearly_segments(orders: DataFrame) -> DataFrame:
    """The RFM segment of every customer at the end of each UTC year since their first order.

    Each year end is scored as ``mart_rfm`` would score the orders up to then.
    All years are scored together; what holds for a whole year (its latest
    order, its edges, its number of customers) is looked up in a map with one
    entry per year.
    """
    timed = orders.where(F.col("created_at").isNotNull())
    year = F.year("created_at")
    yearly = timed.groupBy("customer_id", year.alias("ordered")).agg(
        F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_chf").alias("monetary"))
    ends = yearly.select("*", F.explode(F.sequence("ordered", timed.agg(F.max(year)).scalar())).alias("year"))
    base = pin(ends.groupBy("year", "customer_id").agg(
        F.max("last_order_at").alias("last_order_at"), F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"), F.lit(1).cast("long").alias("rank")))

    def of_year(df: DataFrame, value: Column) -> Column:
        found = df.groupBy("year").agg(value.alias("value"))
        entries = F.map_from_entries(F.collect_list(F.struct("year", "value")))
        return F.try_element_at(found.agg(entries).scalar(), F.col("year"))

    recency = whole_days(F.col("last_order_at"), of_year(base, F.max("last_order_at")))
    recent = pin(base.withColumn("recency", recency))
    edges = of_year(recent, F.percentile(F.col("recency").cast("double"), QUINTILES))
    n = of_year(recent, F.count(F.lit(1)))
    ranked = running_totals(recent, ["frequency", "customer_id"], ["rank"], ["year"], suffix="_f")
    ranked = running_totals(ranked, ["monetary", "customer_id"], ["rank"], ["year"], suffix="_m")
    r_score = len(QUINTILES) + 1 - _edges_below(F.col("recency"), edges, len(QUINTILES))
    total = r_score + quintile_of_rank(F.col("rank_f") + 1, n) + quintile_of_rank(F.col("rank_m") + 1, n)
    return ranked.select("year", "customer_id", segment_of_score(total).alias("segment"))


# Reference SQL (DuckDB) over the raw shop_orders table.

RFM_BASE_SQL = """
WITH timed AS (SELECT * FROM shop_orders WHERE created_at IS NOT NULL),
snap AS (SELECT max(created_at) AS s FROM timed)
SELECT customer_id,
       ((epoch_us((SELECT s FROM snap)) - epoch_us(max(created_at))) // 86400000000)::INT AS recency,
       count(*)::BIGINT AS frequency, sum(total_chf)::DECIMAL(28,2) AS monetary
FROM timed GROUP BY customer_id
"""

RECENCY_SCORES_SQL = """
WITH base AS (""" + RFM_BASE_SQL + """),
e AS (SELECT quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS q FROM base)
SELECT customer_id, recency,
       (5 - ((q[1] < recency)::INT + (q[2] < recency)::INT + (q[3] < recency)::INT + (q[4] < recency)::INT))::INT
         AS r_score
FROM base, e
"""

RANK_SCORES_SQL = """
WITH base AS (""" + RFM_BASE_SQL + """),
r AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS fr,
             row_number() OVER (ORDER BY monetary, customer_id) AS mr,
             count(*) OVER () AS n FROM base)
SELECT customer_id, frequency, monetary,
       (CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END)::INT AS f_score,
       (CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END)::INT AS m_score
FROM r
"""

MART_RFM_SQL = """
WITH r AS (""" + RECENCY_SCORES_SQL + """), fm AS (""" + RANK_SCORES_SQL + """),
b AS (""" + RFM_BASE_SQL + """),
s AS (SELECT b.customer_id, b.recency, b.frequency, b.monetary, r.r_score, fm.f_score, fm.m_score,
             (r.r_score + fm.f_score + fm.m_score)::INT AS rfm_score
      FROM b JOIN r USING (customer_id) JOIN fm USING (customer_id))
SELECT *, CASE WHEN rfm_score >= 13 THEN 'Champions' WHEN rfm_score >= 10 THEN 'Loyal'
               WHEN rfm_score >= 7 THEN 'Potential' WHEN rfm_score >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM s
"""
