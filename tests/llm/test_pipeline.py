"""The corpus pipeline on a small corpus; all texts and addresses are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.frames import documents


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    clean = [prose(80) for _ in range(60)]
    junk = [" ".join(f"{word().upper()}###" for _ in range(80)) for _ in range(30)]
    item = prose(20)
    extra = [clean[0], f"{prose(60)} {item} {prose(60)}", f"{prose(70)} ann@example.org {prose(9)}"]
    texts = clean + junk + extra
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(kept[0]) == {*range(60), 90, 91, 92} and set(kept[1]) == {*range(60), 91, 92}
    assert item not in kept[2][91] and set(kept[2]) == set(kept[1])
    assert "<EMAIL>" in kept[3][92] and all(kept[3][i] == clean[i] for i in range(60))
    mixed = corpus_pipeline.run(spark, scratch)
    words = sum(len(text.split()) for text in kept[3].values())
    assert abs(sum(len(r["text"].split()) for r in mixed.collect()) - 1.5 * words) <= 1
