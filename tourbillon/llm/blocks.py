"""Blocks of documents that exchange facts about hashed items.

Some jobs need corpus-wide facts about every word sequence or word window of a
document: how often it occurs, or where it occurs first.  One shuffled row per
item would outweigh the texts many times over.  Instead documents are gathered
into blocks of bounded size; a block sends its *distinct* items as sorted,
delta-coded hash lists, one packet per range of hashes.  An item that fills a
third of the corpus is still one entry per block.

A block never sends more than ``2 ** FAN_BITS`` packets, however large the
corpus.  With more blocks than that, as many neighbouring blocks as that are
merged per range first.  Each merged list is about as long as one block's own;
it passes as a block of its own through the next, finer split of the ranges, and
the answers take the same way back.  So the number of packets grows in
proportion to the texts, and no task holds more than a few blocks' items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKET = "range long, block int, n long, hashes binary, facts binary"
REPLY = "range long, block int, n long, facts binary, summary array<long>"
FAN_BITS = 10

_CODEC = pa.Codec("zstd", compression_level=1)


def into_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int,
                **extra: Column) -> tuple[DataFrame, int]:
    """Columns block, id, text and ``extra`` of every row, and the number of blocks.

    Blocks are dealt by a hash of id and text, so rows without an id spread as
    well, and hold ``block_bytes`` of text on average; there are at least as
    many as shuffle partitions.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(least, -(-size // block_bytes))
    block = F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(count)).cast("int")
    return docs.select(block.alias("block"), F.col(doc_id).alias("id"), F.col(text).alias("text"),
                       *[column.alias(name) for name, column in extra.items()]), count


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an integer array, after its length; byte planes keep equal high bytes together."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(4, "little") + _CODEC.compress(planes, asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The array that ``pack`` was given, as unsigned integers."""
    n = int.from_bytes(packed[:4], "little")
    planes = np.frombuffer(_CODEC.decompress(packed[4:], 8 * n, asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def range_bits(blocks: int, fan_bits: int = FAN_BITS) -> int:
    """Leading bits of a hash that name its range, when ``blocks`` blocks exchange items."""
    return min(fan_bits, (blocks - 1).bit_length())


def packets(block: int, hashes: np.ndarray, facts: np.ndarray, bits: int) -> pa.Table:
    """One packet per range that has any of the sorted, distinct ``hashes``.

    ``facts`` has one row of numbers for each hash.
    """
    ranges = hashes >> np.uint64(64 - bits) if bits else np.zeros(len(hashes), np.uint64)
    lows = np.flatnonzero(np.diff(ranges, prepend=~ranges[:1]))  # only ranges with a hash cost time
    rows = [(int(ranges[low]), block, high - low,
             pack(np.diff(hashes[low:high], prepend=np.uint64(0))), pack(facts[low:high].T.ravel()))
            for low, high in zip(lows.tolist(), [*lows[1:].tolist(), len(hashes)])]
    return _table(rows, ("range", "block", "n", "hashes", "facts"),
                  (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))


def _table(rows: list[tuple], names: tuple, types: tuple) -> pa.Table:
    columns = zip(*rows) if rows else ([] for _ in names)
    return pa.table({k: pa.array(v, t) for k, v, t in zip(names, columns, types)})


def _opened(received: pa.Table) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """Packets in the order of range and block, with all their hashes and facts in a row."""
    rows = received.sort_by([("range", "ascending"), ("block", "ascending")]).to_pylist()
    hashes = [np.cumsum(unpack(row["hashes"]), dtype=np.uint64) for row in rows]
    facts = [unpacked_facts(row) for row in rows]
    return rows, np.concatenate(hashes), np.concatenate(facts)


def unpacked_facts(row: dict) -> np.ndarray:
    """Facts of a packet or reply, one row per hash."""
    return unpack(row["facts"]).astype(np.int64).reshape(-1, row["n"]).T


def answers(replies: pa.Table) -> np.ndarray:
    """What a block learns about each of its distinct hashes, in their order, one row of numbers each."""
    rows = replies.sort_by("range").to_pylist()
    return np.concatenate([unpacked_facts(row) for row in rows]) if rows else np.zeros((0, 1), np.int64)


def _merged(hashes: np.ndarray, facts: np.ndarray, least: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, where each given one is among them, and their facts: summed, or the least row."""
    distinct, at = np.unique(hashes, return_inverse=True)
    if least:
        order = np.lexsort((*facts.T[::-1], hashes))
        return distinct, at, facts[order[np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))]]
    total = np.zeros((len(distinct), facts.shape[1]), np.int64)
    np.add.at(total, at, facts)
    return distinct, at, total


def _replies(rows: list[dict], facts: np.ndarray, at: np.ndarray, merged: np.ndarray, above: np.ndarray | None,
             least: bool, summary: list[int] | None) -> pa.Table:
    """One reply per packet: the sums, or whether a smaller row of facts exists."""
    if least:
        found = (facts != merged[at]).any(axis=1, keepdims=True) | (False if above is None else above[at] > 0)
    else:
        found = (merged if above is None else above)[at]
    cuts = np.cumsum([row["n"] for row in rows])[:-1]
    made = [(row["range"], row["block"], row["n"], pack(part.T.ravel().astype(np.int64)), summary if not i else None)
            for i, (row, part) in enumerate(zip(rows, np.split(found, cuts)))]
    return _table(made, ("range", "block", "n", "facts", "summary"),
                  (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64())))


def exchange(asked: DataFrame, blocks: int, least: bool = False, summarize=None, fan_bits: int = FAN_BITS,
             used: int = 0) -> DataFrame:
    """Replies to the packets of all blocks, each aligned with the hashes of its packet.

    Packets are cut at ``range_bits(blocks)`` bits.  A reply holds the sums of a
    hash's facts over all blocks; with ``least``, it is 1 where another block
    sent a smaller row of facts, else 0.  ``summarize(hashes, sums)`` returns a
    few numbers about distinct hashes, which add up over column ``summary``.
    """
    bits = used + range_bits(blocks, fan_bits)
    if blocks <= 1 << fan_bits:
        def reply(received: pa.Table) -> pa.Table:
            rows, hashes, facts = _opened(received)
            distinct, at, merged = _merged(hashes, facts, least)
            summary = summarize(distinct, merged) if summarize else None
            return _replies(rows, facts, at, merged, None, least, summary)
        return asked.groupBy("range").applyInArrow(reply, REPLY)

    above = -(-blocks // (1 << fan_bits))
    more = range_bits(above, fan_bits)
    cells = asked.withColumn("cell", F.shiftright("block", fan_bits))

    def merge(key: tuple, received: pa.Table) -> pa.Table:
        _, hashes, facts = _opened(received)
        distinct, _, merged = _merged(hashes, facts, least)
        return packets(key[1].as_py(), distinct, merged, bits + more)

    def back(received: pa.Table, replies: pa.Table) -> pa.Table:
        rows, hashes, facts = _opened(received)
        _, at, merged = _merged(hashes, facts, least)
        known = [s for s in replies["summary"].to_pylist() if s]
        return _replies(rows, facts, at, merged, answers(replies), least, [sum(s) for s in zip(*known)] or None)

    merged = cells.groupBy("range", "cell").applyInArrow(merge, PACKET)
    replies = exchange(merged, above, least, summarize, fan_bits, bits).withColumn(
        "cell", F.col("block")).withColumn("coarse", F.shiftright("range", more))
    return cells.groupBy("range", "cell").cogroup(replies.groupBy("coarse", "cell")).applyInArrow(back, REPLY)
