"""Line model on held-out rows, and rule counts against plain Python."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.frames import documents, random_texts
from tourbillon.llm import licences
from tourbillon.llm.licences import TEMPLATES, scan_licences
from tourbillon.llm.line_quality import LineModel, fit_line_model, quality, read_lines, score_quality
from tourbillon.llm.quality_rules import apply_rules, likely_trusted


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    lines = read_lines(pa.array(["Ab\ncd!\n\ne f|\nAb", None, "x"]))
    model = LineModel(rng.normal(size=lines.features.shape[1]), rng.normal(size=(2, 2)))
    got = quality(model, lines)
    for text, (a, b) in enumerate(zip(lines.first, lines.first[1:])):
        own, good, total = lines.features[a:b] @ model.weights, np.zeros(b - a), 0.0
        for states in product((0, 1), repeat=b - a):
            weight = np.exp(sum(o for o, s in zip(own, states) if s)
                            + sum(model.moves[s, t] for s, t in zip(states, states[1:])))
            good += weight * np.array(states)
            total += weight
        assert np.isclose(got[text], (good / total * lines.length[a:b]).sum() / lines.length[a:b].sum())


def test_model_separates_held_out_rows(spark):
    rng = random.Random(2)  # made-up prose and deliberately damaged lines
    prose = lambda: " ".join(rng.choice(["the", "old", "clock", "keeps", "time"]) for _ in range(12)) + "."
    junk = lambda: " ".join(rng.choice(["BUY###", "NOW***", "| $$$", "%%%"]) for _ in range(12))
    good = [rng.random() < 0.6 for _ in range(300)]
    texts = ["\n".join([prose()] + [prose() if g else junk() for _ in range(rng.randrange(1, 6))]) for g in good]
    texts += [None, "", "\n\n"]
    labels = spark.createDataFrame([(i, int(g), 0) for i, g in enumerate(good[:200])] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    model = fit_line_model(docs, labels)
    rows = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in rows.values())
    assert all((rows[i] >= 0.5) == good[i] for i in range(200, 300))
    assert score_quality(docs.limit(0), fit_line_model(docs, labels.limit(0))).collect() == []


def test_rules_equal_plain_counts(spark):
    texts = random_texts(9, 60, vocabulary=15) + ["a b c a b c", "# x\n# x\n \n \n<y>\r\n<y>\r", "q " * 80]
    docs = documents(spark, texts)
    got = {r["id"]: r for r in apply_rules(docs, docs.where("doc_id < 20")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"],
                row["base_failed"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(lines) - len(set(lines)), len(again), failed)
        assert not (row["kept"] and failed)
    assert apply_rules(docs.limit(0), docs).collect() == []
    assert apply_rules(docs, docs.limit(0)).count() == len(texts)


def test_few_other_texts_are_moved_to_find_the_trusted_ones(spark):
    docs = spark.range(5000).selectExpr("if(id = 7, null, cast(id as int)) as id", "cast(id as string) as text")
    trusted = spark.range(0, 9000, 9).union(spark.range(0, 90, 9)).union(spark.sql("select cast(null as long)"))
    found = {r["id"] for r in likely_trusted(docs, trusted).collect()}
    assert found >= set(range(0, 5000, 9)) and len(found) < 600 and None not in found


def test_ratio_rejects_what_trusted_texts_avoid(spark):
    rng = random.Random(4)  # made-up prose and deliberately damaged words
    word = lambda: rng.choice(["the", "old", "clock", "keeps", "good", "time", "and", "strikes"]) + rng.choice("abcdefgh")
    good = [i % 3 > 0 for i in range(240)]
    texts = [" ".join(word() + ("" if g else rng.choice(["***", "###"])) for _ in range(70)) for g in good]
    docs = documents(spark, texts)
    trusted = spark.createDataFrame([(i,) for i in range(120) if good[i]], "doc_id long")
    kept = {r["id"]: r["kept"] for r in apply_rules(docs, trusted).collect() if not r["base_failed"]}
    assert kept and all(kept[i] == good[i] for i in kept)


def test_licences(spark):
    texts = [None, "", "Some prose about a licence of no kind.", *(f"Intro\n{notice}\nend" for _, notice in TEMPLATES),
             "x\n\nthis work is licensed under the gnu\ngeneral public license (version 3)\n\ny",
             "word " * 5000 + "\nReleased under the MIT License"]
    rows = {r["id"]: r for r in scan_licences(documents(spark, texts)).collect()}
    assert [rows[i]["licences"] for i in range(3)] == [[], [], []] and rows[0]["best_dice"] is None
    for i, (licence, _) in enumerate(TEMPLATES, 3):
        assert rows[i]["licences"] == [licence] and rows[i]["best_dice"] > 0.95
    assert rows[len(texts) - 2]["licences"] == ["GPL-3.0"] and rows[len(texts) - 1]["licences"] == ["MIT"]


def test_licences_inside_longer_lines_and_comments(spark):
    by_licence = {licence: notice for licence, notice in TEMPLATES if len(notice) > 600}
    wrapped = lambda notice: "\n".join(f"# {line}\n#" for line in textwrap.wrap(notice, 70))
    header = next(notice for _, notice in TEMPLATES if notice.startswith("This program is free software"))
    texts = {  # names are made up
        "Copyright 2023 Jane Doe. Released under the MIT License. See LICENSE for details.": ["MIT"],
        f"#!/bin/sh\n# tool\n#\n{wrapped(header)}\n# This program is distributed in the hope that it will be useful": ["GPL-3.0"],
        "This project is licensed under the Sleepy Clock License. All of it is free.": [],
        **{f"Copyright 2023 Jane Doe\n\n{wrapped(notice)}\nimport os": [licence] for licence, notice in by_licence.items()}}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"} <= set(by_licence)
    rows = {r["id"]: r for r in scan_licences(documents(spark, list(texts))).collect()}
    for i, names in enumerate(texts.values()):
        assert rows[i]["licences"] == names and rows[i]["n_notices"] == len(names)


def test_overlapping_matches_keep_the_best_in_texts_of_any_length(spark):
    rng = random.Random(4)
    texts = [[(-rng.choice([0.8, 0.9, 1.0]), -rng.randrange(1, 9), rng.choice("ab"), rng.randrange(limit)) for _ in range(count)]
             for limit, count in ((1, 0), (5, 1), (60, 25), (400, 60), (9000, 1500))]
    match = "struct<rank: double, shorter: int, licence: string, first: int>"
    rows = spark.createDataFrame(list(enumerate(texts)), f"id int, matches array<{match}>")
    found = {r.id: sorted(map(tuple, r.kept)) for r in rows.select("id", licences._apart(F.col("matches")).alias("kept")).collect()}
    for i, matches in enumerate(texts):
        kept = []
        for m in sorted(matches):
            if all(m[3] > k[3] - k[1] or k[3] > m[3] - m[1] for k in kept):
                kept.append(m)
        assert found[i] == sorted(kept)
