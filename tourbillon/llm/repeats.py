"""Removal of passages that already occurred earlier in the corpus.

A passage is a window of consecutive words.  Comparing every window of a corpus
with every other one would mean shuffling a row per word, so long repeats are
first revealed by recompression: in each round, runs of one token and adjacent
pairs of tokens are replaced by a new token.  Names are hashes of the content,
so all tasks use the same names without agreeing on them.  Whether two tokens
merge depends only on them and their neighbours, so two equal passages are
compressed alike except near their borders.

Each window is represented by the highest-level symbol that its own words
determine.  Equal windows therefore share it, and windows whose symbol occurs
once in the corpus cannot repeat.  Only the rest are compared as a whole, by
where their word sequence starts first.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.llm.blocks import FAN_BITS, PACKET, answers, exchange, into_blocks, packets, range_bits
from tourbillon.llm.words import hash_words, mix, split_words, window_hashes

_LAST = np.iinfo(np.int64).max  # stands for a missing id: such rows come last
_SIGN = np.uint64(1 << 63)


class _Symbols:
    """One level of the compressed texts: symbols in text order.

    A symbol covers words begin..stop-1; the words low..high-1 determine it.
    """

    def __init__(self, name, begin, stop, low, high, text):
        self.name, self.begin, self.stop, self.low, self.high = name, begin, stop, low, high
        new = text[begin[1:]] != text[begin[:-1]]
        self.opens = np.concatenate(([True], new))   # first symbol of its text
        self.closes = np.concatenate((new, [True]))  # last symbol of its text

    def merge_runs(self, text: np.ndarray) -> "_Symbols":
        """Name each maximal run of one token; its borders are seen by both neighbours."""
        changes = self.opens.copy()
        changes[1:] |= self.name[1:] != self.name[:-1]
        head = np.flatnonzero(changes)
        last = np.append(head[1:], len(changes)) - 1
        length = last - head + 1
        name = self.name[head]
        name[length > 1] = mix(name[length > 1], length[length > 1].astype(np.uint64))
        low = np.where(self.opens[head], self.begin[head] - 1, self.low[head - 1])
        high = np.where(self.closes[last], self.stop[last] + 1, self.high[(last + 1) % len(changes)])
        return _Symbols(name, self.begin[head], self.stop[last], low, high, text)

    def merge_pairs(self, level: int, text: np.ndarray) -> "_Symbols":
        """Join each left token with a right token after it; a hash bit tells left from right."""
        left = mix(self.name, np.full(1, level, np.uint64)) >= _SIGN
        pair = np.flatnonzero(left[:-1] & ~left[1:] & ~self.closes[:-1])
        # a left token looks at its successor, a right one at its predecessor
        low, high, stop, name = self.low.copy(), self.high.copy(), self.stop.copy(), self.name.copy()
        low[1:] = np.where(left[1:], self.low[1:], self.low[:-1])
        high[:-1] = np.where(left[:-1], self.high[1:], self.high[:-1])
        low[self.opens & ~left] = self.begin[self.opens & ~left] - 1
        high[self.closes & left] = self.stop[self.closes & left] + 1
        low[pair], high[pair], stop[pair] = self.low[pair], self.high[pair + 1], self.stop[pair + 1]
        name[pair] = mix(self.name[pair], self.name[pair + 1])
        keep = np.ones(len(name), dtype=bool)
        keep[pair + 1] = False
        return _Symbols(name[keep], self.begin[keep], stop[keep], low[keep], high[keep], text)


def window_symbols(words: np.ndarray, text: np.ndarray, starts: np.ndarray,
                   length: int, levels: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Name and first word of the symbol that represents each window of ``length`` words.

    ``words`` are word hashes, ``text`` the text number of each word, and
    ``starts`` the first words of the windows.
    """
    begin = np.arange(len(words))
    found = [_Symbols(words, begin, begin + 1, begin, begin + 1, text)]
    runs = found[0].merge_runs(text)
    found.append(runs)
    for level in range(levels):
        found.append(found[-1].merge_pairs(level, text))
    name, where = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
    todo = np.arange(len(starts))
    for symbols in reversed(found):
        at = np.searchsorted(symbols.low, starts[todo])
        first = np.minimum(at, len(symbols.low) - 1)
        inside = (at < len(symbols.low)) & (symbols.high[first] <= starts[todo] + length)
        name[todo[inside]], where[todo[inside]] = symbols.name[first[inside]], symbols.begin[first[inside]]
        todo = todo[~inside]
    return name, where


class _Block:
    """Words and windows of a block's texts, in the order of their ids."""

    def __init__(self, block: pa.Table, length: int):
        ids = block["id"].combine_chunks().fill_null(_LAST).to_numpy(zero_copy_only=False)
        self.order = np.argsort(ids, kind="stable")
        self.texts = block["text"].take(pa.array(self.order))
        self.ids = ids[self.order]
        words = split_words(self.texts)
        self.first = words.first
        self.hashes = hash_words(words)
        self.text = np.repeat(np.arange(len(self.ids)), np.diff(words.first))
        self.starts = np.flatnonzero(self.text[length - 1:] == self.text[:max(len(self.text) - length + 1, 0)])
        self.windows = window_hashes(self.hashes, length)[self.starts]
        self.symbol, self.where = (window_symbols(self.hashes, self.text, self.starts, length)
                                   if len(self.starts) else (np.zeros(0, np.uint64), np.zeros(0, np.int64)))

    def positions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id of the text and offset in it, for windows given by number."""
        start = self.starts[windows]
        return self.ids[self.text[start]], start - self.first[self.text[start]]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _symbols_of(block: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct symbols of the windows, and how often each occurs in the block."""
    new = np.diff(block.where, prepend=-1) != 0  # windows in a row share a symbol
    new[1:] |= block.symbol[1:] != block.symbol[:-1]
    return np.unique(block.symbol[new], return_counts=True)


def _name_symbols(length: int, bits: int):
    def name(key: tuple, table: pa.Table) -> pa.Table:
        names, many = _symbols_of(_Block(table, length))
        return packets(key[0].as_py(), names, many[:, None], bits)
    return name


def _first_places(block: _Block, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the windows whose symbol occurs twice or more, and the first window of each."""
    names, _ = _symbols_of(block)
    maybe = np.flatnonzero(_among(block.symbol, names[counts > 1]))
    distinct, first = np.unique(block.windows[maybe], return_index=True)
    return distinct, maybe[first]


def _place_windows(length: int, bits: int):
    def place(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, length)
        distinct, first = _first_places(block, answers(replies)[:, 0])
        return packets(key[0].as_py(), distinct, np.column_stack(block.positions(first)), bits)
    return place


def _cut(length: int):
    def cut(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, length)
        symbols, places = (answers(replies.filter(pc.equal(replies["round"], i)))[:, 0] for i in (1, 2))
        repeated, _ = _first_places(block, symbols)
        elsewhere = _among(block.windows, repeated[places > 0])
        distinct, first, at = np.unique(block.windows, return_index=True, return_inverse=True)
        ids, offsets = block.positions(np.arange(len(block.windows)))
        here = (ids != ids[first[at]]) | (offsets != offsets[first[at]]) if len(at) else elsewhere
        edges = np.zeros(len(block.hashes) + 1, dtype=np.int64)
        gone = block.starts[elsewhere | here]
        edges[gone] += 1
        edges[gone + length] -= 1
        kept = np.cumsum(edges[:-1]) == 0
        removed = np.diff(np.concatenate(([0], np.cumsum(~kept)))[block.first])
        texts = []
        for i, text in enumerate(block.texts.to_pylist()):
            words = (text or "").encode().split()  # at the same blanks as split_words
            if removed[i]:
                words = compress(words, kept[block.first[i]:block.first[i + 1]].tolist())
            texts.append(b" ".join(words).decode())
        return pa.table({"id": table["id"].take(pa.array(block.order)), "n_words": np.diff(block.first),
                         "n_removed": removed, "kept_text": pa.array(texts, pa.string())})
    return cut


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = 20, block_bytes: int = 8 << 20, fan_bits: int = FAN_BITS) -> DataFrame:
    """Cut every word that lies in a window of ``length`` words seen earlier.

    Earlier means in a row with a smaller id, or further ahead in the same
    text; windows are judged on the texts as given.  Returns id, n_words,
    n_removed and kept_text, the remaining words joined by single spaces.

    Ids are integers; rows without one come last.  Rows that share an id count
    as one text: they do not remove each other's words.  Null and empty texts
    have no words; texts shorter than a window lose nothing.
    """
    rows, count = into_blocks(docs, doc_id, text, block_bytes)
    texts, bits = rows.groupBy("block"), range_bits(count, fan_bits)
    symbols = exchange(texts.applyInArrow(_name_symbols(length, bits), PACKET), count, fan_bits=fan_bits)
    symbols = symbols.repartition("block")  # an exchange of its own, which both uses below share
    windows = texts.cogroup(symbols.groupBy("block")).applyInArrow(_place_windows(length, bits), PACKET)
    places = exchange(windows, count, least=True, fan_bits=fan_bits)
    replies = symbols.withColumn("round", F.lit(1)).union(places.withColumn("round", F.lit(2)))
    return texts.cogroup(replies.groupBy("block")).applyInArrow(
        _cut(length), "id long, n_words long, n_removed long, kept_text string")
