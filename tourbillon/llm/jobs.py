"""One function per job over a folder of text tables, with production settings.

Each reads ``<root>/<table>.parquet``, applies an operator of this package to
the whole table, and returns one row per document or page.  Texts and spans are
summarised by digests, so results stay small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourbillon.llm.archives import plan_records, read_archives, write_archives
from tourbillon.llm.decontaminate import find_overlaps
from tourbillon.llm.filter_audit import audit_filters, count_failures
from tourbillon.llm.language_model import score_texts
from tourbillon.llm.licences import scan_licences
from tourbillon.llm.line_quality import fit_line_model, score_quality
from tourbillon.llm.mixing import plan_mix
from tourbillon.llm.near_copies import group_near_copies
from tourbillon.llm.personal_data import PLAIN_KINDS, find_personal_data
from tourbillon.llm.pieces import decode_texts, encode_texts
from tourbillon.llm.quality_rules import apply_rules
from tourbillon.llm.repeats import remove_repeats
from tourbillon.session import scratch_path

MIN_QUALITY = 0.3  # documents with a lower score are rejected


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, by the checksum of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, with one fold in seven held out of the model."""
    held_out = _fold(F.col("doc_id"), 7) == 2
    scores = score_texts(_table(spark, root, "documents"), ~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Emails, addresses, cards, phone numbers and further personal data per document."""
    found = find_personal_data(_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in PLAIN_KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, _digest(listed(plain)).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    return plan_mix(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = group_near_copies(_table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items concerned."""
    found = find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts and verdict for every document; well-labelled documents are the trusted ones."""
    trusted = _table(spark, root, "labels").where("quality = 1")
    rules = apply_rules(_table(spark, root, "documents"), trusted)
    return rules.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "log_ratio")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences whose notices appear in each document."""
    found = scan_licences(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_notices", F.array_join("licences", ",").alias("licences"), "best_dice")


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one fold in five is held out of the model."""
    documents = _table(spark, root, "documents")
    held_out = _fold(F.col("doc_id"), 5) == 0
    model = fit_line_model(documents, _table(spark, root, "labels").where(~held_out))
    scores = score_quality(documents.select("doc_id", "text"), model)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen earlier."""
    kept = remove_repeats(_table(spark, root, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and describe the records read back from them."""
    pages = _table(spark, root, "pages")
    folder = scratch_path(spark, "archives")
    paths = write_archives(plan_records(pages), folder)
    kind = pages.schema["page_id"].dataType
    return read_archives(paths, folder, payloads=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def piece_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document as subword pieces, and the text that they give back.

    ``model_file`` defaults to the merge model in the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(_table(spark, root, "documents"), model_file)
    both = decode_texts(encoded, model_file)
    return both.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), _digest(F.col("text")).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove at each place of all their orders, per language."""
    labels = _table(spark, root, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = count_failures(_table(spark, root, "documents")).join(labels, "id", "left")
    return audit_filters(docs, {letter: F.col(letter) for letter in "ABCDE"}, F.col("part"),
                         {"good": F.col("good"), "toxic": F.col("toxic")})
