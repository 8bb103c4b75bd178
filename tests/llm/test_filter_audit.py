"""Filter audit against a walk of every document through every order."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.frames import random_texts
from tourbillon.llm.filter_audit import audit_filters
from tourbillon.llm.jobs import filter_interactions


def failures(rows):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, lang in rows:
        text = text or ""
        words = text.split()
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                  "D": any(c in "#$%&*|" for c in text), "E": i > first[text]}
        yield i, lang or "", {k for k, v in failed.items() if v}


def expected(rows, labels):
    found = {}
    documents = list(failures(rows))
    for part in {lang for _, lang, _ in documents}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, lang, f in documents if lang == part]
            every = left
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[letter] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(letter in f for _, f in every) - len(gone), sum(f == {letter} for _, f in every),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in found.items()}


def test_equals_a_walk_through_all_orders(spark, scratch):
    texts = random_texts(8, 40) + ["Big WORDS " * 150, "$ " + " ".join(map(str, range(250))), " ".join(map(str, range(250)))]
    texts += texts[-3:] + texts[:9] + ["x " * 100000]
    rows = [(i, t, (None, "en", "de", "")[i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, i % 3) for i in range(0, len(rows), 2)} | {1: (None, 1)}
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filter_interactions(spark, scratch).collect()}
    assert got == expected(rows, labels)


def test_null_conditions_empty_tables_and_too_many_filters(spark):
    rows = spark.createDataFrame([(True, None), (None, True), (True, True)], "a boolean, part boolean")
    audit = lambda table: audit_filters(table, {"X": F.col("a"), "Y": F.col("part")}, F.lit("all"), {}).collect()
    assert [tuple(r)[1:] for r in audit(rows) if r["filter_order"] == "XY"] == [("XY", 1, 1, 2, 0, 1, 3), ("XY", 2, 0, 1, 1, 1, 3)]
    assert audit(rows.limit(0)) == []
    with pytest.raises(ValueError):
        audit_filters(rows, dict.fromkeys("ABCDEFGH", F.lit(True)), F.lit(1), {})
