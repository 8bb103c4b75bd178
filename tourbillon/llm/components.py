"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.session import pin


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: hang larger neighbours on the smallest, then smaller ones too."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest member reachable from each node that has a link.

    ``links`` has integer columns a and b, in any direction.  Returns a and b,
    where b is the smallest node of a's component; smallest nodes themselves
    have no row.  No group of neighbours is ever gathered: each contraction is
    made of minima and joins, and is written to the checkpoint folder.
    """
    links = pin(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, after = None, links.select(state).first()[0]
    while before != after:
        links = pin(_stars(links))
        before, after = after, links.select(state).first()[0]
    return links
