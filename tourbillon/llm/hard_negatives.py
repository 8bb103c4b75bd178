"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are integer inner products, and every anchor is compared with every row.
Anchors and rows are dealt into blocks, and one task multiplies one block of
each.  There, the components of several rows are shifted to be positive and
packed into separate fields of one wide number, so that one multiplication per
component of the anchor advances the scores of all of them.  Fields are wide
enough for the largest possible sum, so the unpacked scores are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LARGEST = 1 << 24     # size of a scaled component; up to 2^14 of them keep a score within 63 bits
_NONE = np.iinfo(np.int64).min
_AT_ONCE = 1 << 22     # scores that a task holds at once


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of every anchor with every row, both integer matrices of equal width."""
    width = anchors.shape[1]
    shift_a, shift_r = (int(np.abs(m).max(initial=0)) for m in (anchors, rows))
    bits = max(width * 4 * shift_a * shift_r, 1).bit_length()
    kind, room = (np.float64, 53) if bits <= 53 else (np.int64, 63)  # floats hold integers up to 2^53 exactly
    fields = room // bits if bits <= room else 1
    positive = np.zeros((-(-len(rows) // fields) * fields, width), np.int64)
    positive[:len(rows)] = rows + shift_r
    wide = sum(positive[field::fields] << bits * field for field in range(fields))
    products = ((anchors + shift_a).astype(kind) @ wide.astype(kind).T).astype(np.int64)
    scores = np.empty((len(anchors), len(positive)), np.int64)
    for field in range(fields):
        scores[:, field::fields] = products >> bits * field & (1 << bits) - 1
    # take back what the shifts added
    scores = scores[:, :len(rows)]
    scores -= shift_r * anchors.sum(axis=1)[:, None] + shift_a * rows.sum(axis=1) + width * shift_a * shift_r
    return scores


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of the ``count`` highest allowed scores per anchor; the first row wins ties."""
    left, found = np.where(allowed, scores, _NONE), []
    every = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        at = left.argmax(axis=1)
        best = left[every, at]
        hit = best > _NONE
        found.append((every[hit], at[hit], best[hit]))
        left[every, at] = _NONE
    return tuple(map(np.concatenate, zip(*found)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def _compare(anchors: pa.Table, rows: pa.Table):
    """Per few anchors: their first number, their scores with all rows, and which rows differ in label or id."""
    rows = rows.sort_by("id")
    width = max(int(pc.max(pc.list_value_length(t["x"])).as_py() or 0) for t in (anchors, rows))
    known, vectors = _matrix(anchors["x"], width), _matrix(rows["x"], width)
    labels = [t["label"].to_numpy() for t in (anchors, rows)]
    ids = [t["id"].to_numpy() for t in (anchors, rows)]
    step = max(1, _AT_ONCE // len(rows))
    for at in range(0, len(known), step):
        part = slice(at, at + step)
        yield (at, packed_products(known[part], vectors), labels[0][part, None] != labels[1],
               ids[0][part, None] != ids[1], ids[1])


def _positives(count: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(anchors) and len(rows):
            for at, scores, unlike, other, ids in _compare(anchors, rows):
                anchor, row, score = _best(scores, ~unlike & other, count)
                found.append((anchor + at, ids[row], score))
        anchor, row, score = map(np.concatenate, zip(*found))
        return pa.table({"anchor_id": anchors["id"].take(pa.array(anchor)), "key": anchors["key"].take(pa.array(anchor)),
                         "positive_id": row, "positive_score": score})
    return find


def _negatives(count: int, least: int, most: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if len(anchors) and len(rows):
            positives = anchors["positives"].to_pylist()
            for at, scores, unlike, _, ids in _compare(anchors, rows):
                for nth in range(max(map(len, positives[at:at + len(scores)]))):
                    score = np.array([p[nth]["positive_score"] if nth < len(p) else -1
                                      for p in positives[at:at + len(scores)]])[:, None]  # nothing lies below -1
                    low, high = -(-least * score // 100), most * score // 100
                    anchor, row, best = _best(scores, unlike & (scores >= low) & (scores <= high), count)
                    found.append((anchor + at, np.full(len(row), nth), ids[row], best))
        anchor, nth, row, score = map(np.concatenate, zip(*found))
        positive = [positives[a][n] for a, n in zip(anchor.tolist(), nth.tolist())] if len(anchor) else []
        return pa.table({"anchor_id": anchors["id"].take(pa.array(anchor)), "key": anchors["key"].take(pa.array(anchor)),
                         **{k: pa.array([p[k] for p in positive], pa.int64()) for k in ("positive_id", "positive_score")},
                         "negative_id": row, "negative_score": score})
    return find


def mine_hard_negatives(vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, scale: int = 256,
                        least: int = 50, most: int = 95, block_rows: int = 16384) -> DataFrame:
    """The hardest negatives for each of an anchor's best positives.

    ``anchors`` says which rows are anchors.  A component x counts as
    floor(scale * x), and a score is the inner product of two rows.  An anchor's
    positives are its ``positives`` best other rows of the same label.  For each,
    the ``negatives`` best rows of other labels are returned whose score is
    between ``least`` and ``most`` percent of the positive's score.  Ties go to
    the smaller id.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows without an id, a label or a vector, or with a component that is null,
    not finite or beyond 2^24 once scaled take no part.  Shorter vectors are
    continued with zeros.  Rows that are equal throughout count once; a row is
    never compared with rows of the same id.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.forall(F.col(vector).cast("array<double>"), lambda x: F.coalesce(
        ~F.isnan(x) & (F.floor(x * scale) >= -_LARGEST) & (F.floor(x * scale) <= _LARGEST), F.lit(False)))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(vec_id).cast("long").alias("id"), F.xxhash64(F.col(label)).alias("label"),
        scaled.cast("array<int>").alias("x"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    chosen = rows.where("anchor").drop("anchor").withColumn("key", F.xxhash64("label", "x"))
    total, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    # squares of anchors and rows copy the least data; small tables still fill all tasks
    slices = max(-(-total // block_rows), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = max(-(-asked // block_rows), 1)
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    cells = rows.drop("anchor").withColumn("slice", part(slices)).withColumn("block", every(blocks)).groupBy("block", "slice")

    def compared(with_anchors: DataFrame, find, schema: str) -> DataFrame:
        dealt = with_anchors.withColumn("block", part(blocks)).withColumn("slice", every(slices))
        dealt = dealt.toDF(*dealt.columns)  # columns of their own, as both sides come from the same rows
        return dealt.groupBy("block", "slice").cogroup(cells).applyInArrow(find, schema).distinct()

    def first(found: DataFrame, count: int, name: str, *group: str) -> DataFrame:
        order = Window.partitionBy("anchor_id", "key", *group).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    pairs = "anchor_id long, key long, positive_id long, positive_score long"
    good = first(compared(chosen, _positives(positives), pairs), positives, "positive")
    good = good.groupBy(F.col("anchor_id").alias("id"), "key").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = compared(chosen.join(good, ["id", "key"]), _negatives(negatives, least, most),
                    f"{pairs}, negative_id long, negative_score long")
    return first(hard, negatives, "negative", "positive_id", "positive_score").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
