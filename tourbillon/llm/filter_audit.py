"""How filters interact: what each removes at each place of every possible order.

A document's failures form a mask with one bit per filter.  The mask alone
decides what happens to the document in every order of the filters, so each
mask is written out once as a wide integer: one 64-bit field per order and step,
which holds 1 where the outcome occurs.  Adding these integers adds all fields
at once, and a field holds any number of documents without running into the
next one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourbillon.llm.quality_rules import words_of
from tourbillon.session import pin

_FIELD = 64


@lru_cache(maxsize=4)
def outcome_words(filters: int) -> dict[str, list[int]]:
    """By outcome and mask, the wide integer that marks where the outcome occurs.

    Outcomes are removed (the step's filter is the first that fails), redundant
    (it fails, but an earlier one did too) and alone (no other filter fails).
    Field ``filters * order + step`` belongs to that step of that order.
    """
    words = {outcome: [0] * (1 << filters) for outcome in ("removed", "redundant", "alone")}
    for place, order in enumerate(permutations(range(filters))):
        for step, at in enumerate(order):
            field = 1 << _FIELD * (filters * place + step)
            earlier = sum(1 << other for other in order[:step])
            for mask in range(1 << filters):
                if mask >> at & 1:
                    words["redundant" if mask & earlier else "removed"][mask] |= field
                if mask == 1 << at:
                    words["alone"][mask] |= field
    return words


def _fields(total: int, filters: int, orders: int) -> np.ndarray:
    """The fields of a sum of wide integers, one row per order."""
    data = total.to_bytes(orders * filters * _FIELD // 8, "little")
    return np.frombuffer(data, dtype="<i8").reshape(orders, filters)


def audit_filters(docs: DataFrame, failures: Mapping[str, Column], part: Column,
                  marks: Mapping[str, Column]) -> DataFrame:
    """Outcome of every step of every order of the filters, per part of the rows.

    ``failures`` says by one-letter name when a row fails a filter, and
    ``marks`` names further conditions whose losses are counted.  Returns part,
    filter_order (the letters in order), step (from 1), and as numbers of rows:
    kept (after the step), removed (by it), redundant (fail it but are gone),
    unique_fails (fail only this filter), ``<mark>_lost`` (marked and removed
    by it), and shapley (removed by the step's filter, summed over all orders).

    A null condition counts as false, repeated rows count each, and without
    rows there are no parts.  All orders are listed, so more than seven filters
    are refused.
    """
    letters, names = list(failures), list(marks)
    if not 1 <= len(letters) <= 7:
        raise ValueError("between one and seven filters can be audited")
    holds = lambda condition: F.coalesce(condition, F.lit(False))
    bits = [holds(fails).cast("int") * (1 << i) for i, fails in enumerate(failures.values())]
    kinds = docs.select(part.alias("part"), sum(bits[1:], bits[0]).alias("mask"),
                        *[holds(marked).alias(f"mark_{i}") for i, marked in enumerate(marks.values())])
    kinds = kinds.groupBy(*kinds.columns).agg(F.count("*").alias("n"))  # a few rows per part
    lost = [f"{name}_lost" for name in names]
    counts = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def audit(rows: pa.Table) -> pa.Table:
        orders = list(permutations(range(len(letters))))
        words = outcome_words(len(letters))
        found = rows.to_pylist()

        def total(outcome: str, mark: str | None = None) -> np.ndarray:
            chosen = (row for row in found if mark is None or row[mark])
            return _fields(sum(row["n"] * words[outcome][row["mask"]] for row in chosen), len(letters), len(orders))

        removed, order = total("removed"), np.array(orders)
        by_filter = np.bincount(order.ravel(), weights=removed.ravel()).astype(np.int64)
        columns = [
            sum(row["n"] for row in found) - np.cumsum(removed, axis=1), removed, total("redundant"), total("alone"),
            *[total("removed", f"mark_{i}") for i in range(len(names))], by_filter[order]]
        named = ["".join(letters[at] for at in places) for places in orders]
        return pa.table({
            "part": pa.array([found[0]["part"]] * removed.size, rows.schema.field("part").type),
            "filter_order": np.repeat(named, len(letters)),
            "step": pa.array(np.tile(np.arange(1, len(letters) + 1), len(orders)), pa.int32()),
            **{name: column.ravel() for name, column in zip(counts, columns)}})

    schema = (f"part {kinds.schema['part'].dataType.simpleString()}, filter_order string, step int, "
              + ", ".join(f"`{name}` long" for name in counts))
    return kinds.groupBy("part").applyInArrow(audit, schema)


def mark_repeats(rows: DataFrame, doc_id: str, digest: str, name: str) -> DataFrame:
    """Add ``name``: whether a row with a smaller id has the same digest.

    Every row looks for its own id among the smallest ones, so the rows of a
    large group of copies spread over many tasks.  A missing id comes after all
    others; rows that share the smallest id are no repeats of each other.
    """
    first = rows.groupBy(F.col(digest).alias("of")).agg(F.min(doc_id).alias("first"))
    same = F.col(digest).eqNullSafe(F.col("of")) & F.col(doc_id).eqNullSafe(F.col("first"))
    return rows.join(first, same, "left").withColumn(name, F.isnull("of")).drop("of", "first")


def count_failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Columns id, part and one boolean per text filter, A to E, of every row.

    A: under 200 words.  B: under half of the words are different.  C: over 3%
    of the characters are A-Z.  D: any of ``#$%&*|`` occurs.  E: a row with a
    smaller id has the same text.  Null texts count as empty, a null part as "".
    The result is written to the checkpoint folder, as texts are read only once.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = words_of(whole)
    rows = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
        F.sha2(whole.cast("binary"), 256).alias("digest"),
        (F.size(words) < 200).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * F.length(F.regexp_replace(whole, "[^A-Z]+", "")) > 3 * F.length(whole)).alias("C"),
        whole.rlike(r"[#$%&*|]").alias("D"))
    return mark_repeats(pin(rows), "id", "digest", "E").drop("digest")
