"""Mixing sources to target weights, exact to the word.

Documents of a source are put in random order, by a hash of their ids.  Prefix
sums of their sizes, computed over ranges in parallel, tell at which hash the
source's budget ends.  A budget above the source's size repeats the whole source
first.  That cut is all that drawing the mix needs to know of other documents,
so texts are taken where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourbillon.llm.quality_rules import words_of
from tourbillon.operators.ordering import ordinal_rank, running_totals
from tourbillon.session import pin, scratch_path


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_epochs: int) -> DataFrame:
    """Add number (from 1), and target: the words to take from each source.

    ``sizes`` has one row per source with columns source and source_size.
    Sources are numbered by code point, null last, and take the ``weights`` in
    turn.  Targets are proportional to the weights and add up to ``share``
    times all sizes, but none exceeds ``max_epochs`` times its source.
    """
    numbered = ordinal_rank(sizes, [F.col("source").isNull(), F.col("source")], name="number")
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights)).cast("int")).cast("long")
    limited = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    # sources that reach their limit first come first; the level is what one unit of weight gets
    limited = limited.withColumn("filled_at", F.col("most") / F.col("weight"))
    filled = running_totals(limited, ["filled_at", "number"], ["most", "weight"])
    totals = limited.agg((F.sum("source_size") * share).alias("words"), F.sum("weight").alias("weight"))
    words, weight = (totals.select(c).scalar() for c in ("words", "weight"))
    level = filled.agg(F.max((words - F.col("most_before")) / (weight - F.col("weight_before")))).scalar()
    target = F.least(F.col("most").cast("double"), F.col("weight") * level)
    return limited.select("source", "source_size", "number", target.alias("target"))


def _measured(doc_id: str, text: str, source: str, seed: int) -> tuple[Column, Column, Column]:
    """Source, size in words and random key of a row; rows of equal id and size share a key."""
    size = F.size(words_of(F.col(text))).cast("long")
    return F.col(source).alias("source"), size.alias("size"), F.xxhash64(F.col(doc_id), size, F.lit(seed)).alias("key")


def find_cuts(rows: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """Where the budget of each source ends: one row per source.

    ``rows`` has columns source, size and key.  Returns of (the source),
    source_size, target, epochs (how often the whole source is taken), cut (rows
    with smaller keys are taken once more), and cut_words, which each row at the
    cut adds.  The table is written and read back, so Spark knows its size.
    """
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = pin(targets.select(F.col("source").alias("of"), "source_size", "target", epochs.alias("epochs"),
                                 (budget - epochs * F.col("source_size")).alias("rest")))

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = rows.groupBy("source", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    ranges = pin(groups.repartitionByRange(partitions, "source", "key").withColumn("range", F.spark_partition_id()))
    totals = ranges.groupBy("source", "range").agg(F.sum("words").alias("total"))
    earlier = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value, order: F.coalesce(F.sum(value).over(earlier.orderBy(order)), F.lit(0))
    holds = lambda start, length: (F.col(start) <= F.col("rest")) & (F.col("rest") < F.col(start) + F.col(length))
    # the budget ends in one range of each source; only there are single rows summed up
    ends = totals.withColumn("before", before("total", "range")).join(targets, F.col("source").eqNullSafe(F.col("of"))).where(
        holds("before", "total")).select("of", F.col("range").alias("in"), "before", "rest")
    inside = ranges.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    cuts = inside.withColumn("start", F.col("before") + before("words", "key")).where(holds("start", "words")).select(
        F.col("of").alias("cut_of"), F.col("key").alias("cut"),
        F.floor((F.col("rest") - F.col("start")) / F.col("rows")).alias("cut_words"))
    path = scratch_path(rows.sparkSession, "mix")
    targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "rest").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _taken() -> Column:
    """Words that the mix takes of a row, joined with the cut of its source."""
    more = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.col("cut_words"))
    return F.col("epochs") * F.col("size") + F.coalesce(more, F.lit(0))


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """How many words of every row the mix takes.

    Returns id, source, size (words), source_size, target and taken.  The taken
    words of a source add up to its target, rounded: where the budget ends
    within a document, only its first words are taken.  Rows without a source
    form a source of their own; null and empty texts have size 0.  The order
    depends on ids, sizes and ``seed`` alone, so reruns agree.  Rows that agree
    in id and size are taken alike; if the budget ends among them, each gives an
    equal part of what is left, rounded down.
    """
    rows = pin(docs.select(F.col(doc_id).alias("id"), *_measured(doc_id, text, source, seed)))
    cuts = find_cuts(rows, weights, share, max_epochs)
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", _taken().alias("taken"))


def draw_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, once per epoch that takes them.

    Adds epoch (from 1) and n_words, replacing columns of these names.  The
    text of a document that is taken in part is cut after its last taken word.
    Settings are those of ``plan_mix``.
    """
    docs = docs.drop("epoch", "n_words")
    measured = _measured(doc_id, text, source, seed)
    cuts = find_cuts(pin(docs.select(*measured)), weights, share, max_epochs)
    rows = docs.select(F.struct("*").alias("row"), *measured)
    drawn = rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).withColumn("taken", _taken()).where("taken > 0")
    drawn = drawn.select("row", "size", "taken", F.explode(
        F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("epoch"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    columns = [F.when(words < F.col("size"), _first_words(F.col("row")[text], words)).otherwise(
        F.col("row")[text]).alias(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return drawn.select(*columns, F.col("epoch"), words.alias("n_words"))


def _first_words(text: Column, count: Column) -> Column:
    """The first ``count`` words, joined by single spaces."""
    return F.array_join(F.slice(words_of(text), F.lit(1), count.cast("int")), " ")
