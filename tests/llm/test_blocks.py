"""Exchange of hashed items between blocks, over one and several levels of merging."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tourbillon.llm.blocks import PACKET, exchange, into_blocks, packets, range_bits, unpacked_facts

FAN_BITS = 2


def asked(spark, blocks, width):
    """Packets of ``blocks`` blocks, each with 300 of 3,000 hashes, and all of them by block."""
    items = np.random.default_rng(0).integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    bits = range_bits(blocks, FAN_BITS)

    def draw(block):
        rng = np.random.default_rng(block)
        return np.sort(rng.choice(items, 300, replace=False)), rng.integers(0, 3, (300, width))

    rows = spark.range(blocks).select(F.col("id").cast("int").alias("block"))
    made = rows.groupBy("block").applyInArrow(lambda key, _: packets(key[0].as_py(), *draw(key[0].as_py()), bits), PACKET)
    return made, {block: draw(block) for block in range(blocks)}


@pytest.mark.parametrize("blocks", [1, 4, 23])
@pytest.mark.parametrize("least", [False, True])
def test_replies_are_aligned_with_each_packet(spark, blocks, least):
    sent, drawn = asked(spark, blocks, 2 if least else 1)
    every = {}
    for hashes, facts in drawn.values():
        for item, row in zip(hashes.tolist(), facts.tolist()):
            every.setdefault(item, []).append(row)
    replies = exchange(sent, blocks, least, lambda hashes, sums: [len(hashes), int(sums.sum())], FAN_BITS).collect()
    for block, (hashes, facts) in drawn.items():
        found = np.concatenate([unpacked_facts(r)[:, 0] for r in sorted(replies, key=lambda r: r["range"]) if r["block"] == block])
        wanted = [int(min(every[h]) < own) if least else sum(f[0] for f in every[h])
                  for h, own in zip(hashes.tolist(), facts.tolist())]
        assert found.tolist() == wanted
    summary = np.sum([r["summary"] for r in replies if r["summary"]], axis=0)
    assert summary[0] == len(every)


def test_packets_grow_in_proportion_to_blocks(spark):
    few, many = (asked(spark, blocks, 1)[0].count() for blocks in (32, 64))
    assert few == 32 << FAN_BITS and many == 2 * few


def test_rows_without_an_id_are_spread(spark):
    rows = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    blocks, _ = into_blocks(rows, "doc_id", "text", 100)
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 200
