"""Small document tables that the tests build themselves."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None, sources=None):
    """A documents table over three partitions; ids count from 0 unless given."""
    rows = [(ids[i] if ids else i, t, "en", sources[i] if sources else "a", len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def random_texts(seed: int, count: int, vocabulary: int = 30, longest: int = 60) -> list[str | None]:
    """Texts of common words with passages copied between them, plus odd ones."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(count):
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(longest))]
        if texts and rng.random() < 0.5 and (other := (rng.choice(texts) or "").split()):
            at, start = rng.randrange(len(words) + 1), rng.randrange(len(other))
            words[at:at] = other[start:start + rng.randrange(1, 40)]
        texts.append(rng.choice((" ", "  ", "\n", "\t")).join(words))
    return texts + [None, "", "   ", "a " * 90, "a b " * 50, "é ñ " * 30, "x" * 3000 + " y", texts[0], texts[1]]
