"""Quality rules for whole texts: counted defects and a likelihood ratio.

The ratio compares two distributions of words and word pairs, both over hashed
buckets: that of trusted texts and that of the whole corpus.  Its mean over the
words and pairs of a text is negative where the text uses what trusted texts
avoid.  Everything here runs as Spark expressions; a text is never exploded
except for counting buckets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
PRIOR = 20.0       # trusted words and pairs that a bucket is assumed to have beyond its counts
MIN_RATIO = -0.08  # texts with a lower mean log ratio are rejected
MIN_WORDS = 50
MAX_REPEATED = 0.5
MARKS = 1 << 26    # marks for ids of trusted texts; every task holds them, as 8 MB of bits


def _blanked(text: Column) -> Column:
    """The text with each of the six ASCII blanks as a space; null as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """Words between ASCII blanks; null has none."""
    return F.array_remove(F.split(_blanked(text), " "), "")


def _bucket(buckets: int, *words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")


def _buckets(words: Column, buckets: int) -> Column:
    """Buckets of all words, then of all pairs of neighbouring words."""
    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(before, F.slice(words, 2, 1 << 30), lambda a, b: _bucket(buckets, a, b))
    return F.concat(F.transform(words, lambda word: _bucket(buckets, word)), pairs)


def likely_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every row of ``docs`` with an id in ``trusted``, and a few others whose hashed id is marked as well.

    Each task tells them apart on the spot, so other texts need not be moved to
    be left out.  The marks do not grow; beyond tens of millions of trusted ids
    they let more of the other texts through.
    """
    kind = docs.select("id").union(trusted.select("id")).schema["id"].dataType  # equal ids must have equal hashes
    mark = F.pmod(F.xxhash64(F.col("id").cast(kind)), F.lit(MARKS))
    part, place = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = trusted.where(F.col("id").isNotNull()).groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(marks), part == F.col("part")).where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return found.select(*docs.columns)


def bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, prior: float = PRIOR) -> np.ndarray:
    """Log ratio of the trusted share to the share of all words and pairs, by bucket.

    ``docs`` has columns id and text, ``trusted`` ids.  Buckets without enough
    trusted words to tell stay near 0.  Spark counts; the driver sees one row
    per bucket and side.
    """
    counts = np.zeros((2, buckets))
    # Spark would do a semi join first, and so move every text
    good_docs = likely_trusted(docs, trusted).join(trusted.distinct().hint("merge"), "id")
    for side, rows in enumerate((good_docs, docs)):
        # one row per word, so that words are hashed in generated code; the last word has no next one
        words = rows.select(words_of(F.col("text")).alias("word"))
        pairs = words.select(F.inline(F.arrays_zip("word", F.slice("word", 2, 1 << 30).alias("next"))).alias("word", "next"))
        hashed = pairs.select(F.stack(F.lit(2), _bucket(buckets, F.col("word")), F.when(
            F.col("next").isNotNull(), _bucket(buckets, F.col("word"), F.col("next")))).alias("bucket"))
        for bucket, count in hashed.where(F.col("bucket").isNotNull()).groupBy("bucket").count().collect():
            counts[side, bucket] = count
    good, every = counts
    expected = every * good.sum() / max(every.sum(), 1)
    return np.log((good + prior) / (expected + prior)).round(4)


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in three-word windows that occur twice or more in ``words``."""
    rows = rows.withColumn("windows", F.expr(
        "transform(slice(words, 1, greatest(size(words) - 2, 0)),"
        " (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"))
    rows = rows.withColumn("sorted", F.expr(
        "if(size(array_distinct(windows)) < size(windows),"
        " sort_array(transform(windows, (hash, i) -> struct(hash, i as at))), null)")).drop("windows")
    rows = rows.withColumn("found", F.expr(
        "sort_array(transform(filter(sorted, (w, i) -> w.hash <=> get(sorted, i - 1).hash"
        " or w.hash <=> get(sorted, i + 1).hash), w -> w.at))")).drop("sorted")
    return rows.withColumn("n_repeat_words", F.expr(
        "coalesce(aggregate(transform(found, (at, i) -> least(3, coalesce(get(found, i + 1) - at, 3))),"
        " 0L, (sum, n) -> sum + n), 0L)")).drop("found")


def apply_rules(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
                buckets: int = BUCKETS, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts, likelihood ratio and verdict for every row.

    ``trusted`` has the ids of trusted rows in a column named like ``doc_id``.
    Returns id, n_words, word_chars, n_symbols (of ``#*$%&|<>``), n_dup_lines,
    n_repeat_words, log_ratio (mean per word and pair), base_failed (fewer than 50 words,
    or more than half of them in repeated windows) and kept.

    Null and empty texts have no words, a ratio of 0, and fail.  Repeated rows
    get equal answers.  Without trusted rows the ratio decides nothing.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    ratios = bucket_ratios(texts, trusted.select(F.col(doc_id).alias("id")), buckets)

    blank = _blanked(F.col("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = texts.select(
        "id", words_of(F.col("text")).alias("words"),
        F.length(F.replace(blank, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.coalesce(F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(lines, F.array().cast("array<string>")).alias("lines"))
    rows = rows.select(
        "id", "words", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(_buckets(F.col("words"), buckets), F.lit(0.0), lambda sum, at: sum + F.get(F.lit(ratios), at)).alias("ratio"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    log_ratio = F.col("ratio") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    return _repeated_words(rows).select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", log_ratio.alias("log_ratio"),
        failed.alias("base_failed"), (~failed & (log_ratio >= min_ratio)).alias("kept"))
