"""Approximate variants for very large inputs: sketches instead of exact sets.

``approx_count_distinct`` keeps a HyperLogLog++ register array per group and
the buyer counts use stored, mergeable HLL sketches (fixed size, merged
map-side); ``percentile_approx`` keeps a mergeable quantile summary.  None of
them grows with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.functions.columns import funnel_stage
from tourbillon.operators.scoring import QUINTILES
from tourbillon.sources.schemas import FUNNEL_STAGES

# Relative standard deviation of the distinct-count sketches: about 1% error,
# well inside a 5% bound at three standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_recency_edges(base: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Recency quintile edges from a quantile summary; each edge is a data value."""
    edges = base.agg(
        F.percentile_approx(F.col("recency").cast("double"), QUINTILES, accuracy).alias("edges"))
    return edges.select(F.posexplode("edges").alias("pos", "edge")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUINTILES]), F.col("pos") + 1).alias("quantile"),
        "edge")


# log2 of the HyperLogLog sketch buckets: 4096 buckets, about 1.6% error.
SKETCH_LG_K = 12


def daily_buyer_sketches(facts: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of buyer ids per order day.

    Stored once, these sketches answer distinct-buyer questions for any set of
    days (months, quarters, rolling windows) by union, without rescanning
    the orders.
    """
    return (facts.where(F.col("year").isNotNull())
            .groupBy("year", "month", "date_id")
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch")))


def buyers_from_sketches(sketches: DataFrame, by=("year", "month")) -> DataFrame:
    """Union daily sketches per group and estimate distinct buyers."""
    return (sketches.groupBy(*by)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")))


def approx_distinct_buyers(facts: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buyers per month of orders, from daily sketches."""
    return buyers_from_sketches(daily_buyer_sketches(facts, lg_k))


def approx_session_funnel(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct sessions per exact funnel stage."""
    counted = (events.where(F.col("event_type").isin(*FUNNEL_STAGES) & F.col("session_id").isNotNull())
               .groupBy("event_type").agg(F.approx_count_distinct("session_id", rsd).alias("sessions")))
    return counted.select("event_type", funnel_stage(F.col("event_type")).alias("order"), "sessions")
