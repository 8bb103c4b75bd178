"""Groups of near-copies: SimHash fingerprints linked by covering bit masks.

A fingerprint summarises the word shingles of a text in 64 bits; near-copies
differ in few of them.  Covering masks find every pair within the radius: each
bit gets a non-zero label of ``radius + 1`` bits, and mask v keeps the bits
whose label has odd overlap with v.  Any ``radius`` labels leave some v that is
even with all of them, so two fingerprints that differ only there agree under
mask v.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.llm.components import components
from tourbillon.session import pin

_STEP = 1 << 15  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of each bit over the XXH64 (seed 42) of all shingles; no words: 0."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and the six ASCII blanks
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = min(shingle, len(words))
    spans = list(zip(starts[:len(words) - length + 1].tolist(), ends[length - 1:].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), _STEP):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans[at:at + _STEP]])
        ones += np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """Columns id and fingerprint (64 bits as a signed number) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int64())], ["id", "fingerprint"])
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, "id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """2^(radius + 1) - 1 masks; any two numbers within ``radius`` bits agree under one of them."""
    labels = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(64) if ((bit % labels + 1) & v).bit_count() % 2)
            for v in range(1, labels + 1)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a-b that connect all distinct fingerprints within ``radius`` (1 or 2) bits.

    Fingerprints that agree under a mask are candidates.  Each candidate names
    itself and every number one bit away; two fingerprints share a name exactly
    if they differ in at most two bits.  At most 65 share one, so no pairs of a
    large group are formed.  For radius 1 only the names that are fingerprints
    themselves connect.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("masked"))
    met = keyed.groupBy("table", "masked").agg(F.count("*").alias("members")).where("members > 1")
    candidates = keyed.join(met.drop("members"), ["table", "masked"], "left_semi").select("fingerprint").distinct()
    near = F.array(F.lit(0), *[F.lit(_signed(1 << bit)) for bit in range(64)])
    named = candidates.select("fingerprint", F.explode(near).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("name"))
    groups = named.groupBy("name").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    if radius == 1:
        return groups.where(F.array_contains("members", F.col("name"))).select(
            F.col("name").alias("a"), F.explode("members").alias("b"))
    return groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and group of every row.

    Returns id, fingerprint (signed 64 bits) and component_id, the smallest id
    that links of at most ``radius`` (1 or 2) differing bits reach.  Only A-Z
    are lowered.  Texts with fewer words than a shingle count as one shingle;
    null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows get equal answers; a missing id is no component_id unless the
    group has no other.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    rows = pin(fingerprints(docs, doc_id, text, shingle))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = components(near_links(prints, radius))
    rooted = pin(prints.join(roots.toDF("fingerprint", "root"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group; all columns stay.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    groups = group_near_copies(docs, doc_id, text, shingle, radius)
    dropped = groups.where("id != component_id").select(F.col("id").alias(doc_id)).distinct()
    return docs.join(dropped, doc_id, "left_anti").select(*docs.columns)
