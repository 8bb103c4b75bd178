"""Ordered scans that stay distributed: running totals and ordinal ranks.

A window without ``partitionBy`` (or one partitioned by a key that holds a
third of all rows) runs in a single task.  These helpers compute the same
prefix sums in parallel:

1. range-partition the rows on (partition key, order key) and record each
   row's partition id; the result is checkpointed because range bounds are
   sampled and must not change between the two uses below or after a retry;
2. sum within each (partition id, key) slice with an ordinary window, which
   now shuffles on the pair and so splits a hot key over many tasks;
3. add, per key, the totals of all earlier partition ids; that table has at
   most (partitions + distinct keys) rows.

The order key must identify rows uniquely within a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourbillon.session import pin

RANGE_PART = "_range_part"


def _num_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage_ranges(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition rows on (partition key, order key) and pin the partition ids.

    The result can feed ``prefix_sums`` any number of times, e.g. once per
    round of an iterative job whose values change but whose order does not.
    """
    keys = [*partition_by, *order_by]
    n = _num_partitions(df, num_partitions)
    return pin(df.repartitionByRange(n, *keys).withColumn(RANGE_PART, F.spark_partition_id()))


def prefix_sums(
    staged: DataFrame,
    order_by: Sequence[str | Column],
    values: Sequence[str],
    partition_by: Sequence[str] = (),
    suffix: str = "_before",
) -> DataFrame:
    """Running sums over rows staged by ``stage_ranges`` (same keys).

    Adds ``<value><suffix>``, the sum over strictly earlier rows of the same
    ``partition_by`` group; keeps the staging column for reuse.
    """
    earlier = (Window.partitionBy(RANGE_PART, *partition_by).orderBy(*order_by)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = staged.select(
        "*",
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_local_{v}") for v in values],
    )
    totals = staged.groupBy(RANGE_PART, *partition_by).agg(
        *[F.coalesce(F.sum(v), F.lit(0)).alias(f"_total_{v}") for v in values])
    before_part = (Window.partitionBy(*partition_by).orderBy(RANGE_PART)
                   .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        RANGE_PART, *partition_by,
        *[F.coalesce(F.sum(f"_total_{v}").over(before_part), F.lit(0)).alias(f"_offset_{v}")
          for v in values],
    )
    joined = local.join(offsets, on=[RANGE_PART, *partition_by], how="inner")
    return joined.select(
        *staged.columns,
        *[(F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(f"{v}{suffix}") for v in values],
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    values: Sequence[str],
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over strictly earlier rows.

    Rows are ordered by ``order_by`` within each ``partition_by`` group; nulls
    in ``values`` count as 0.
    """
    staged = stage_ranges(df, order_by, partition_by, num_partitions)
    summed = prefix_sums(staged, order_by, values, partition_by, suffix)
    return summed.drop(RANGE_PART)


def ordinal_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    Equivalent to ``row_number().over(Window.orderBy(*order_by))`` for a
    unique ordering, without funnelling every row through one task.
    """
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(counted, order_by, ["_one"], num_partitions=num_partitions)
    return ranked.select(*df.columns, (F.col("_one_before") + 1).alias(name))
