"""Benchmark passages in training texts, found with a suffix automaton.

The automaton holds every word sequence of the benchmark items.  Reading a
training text word by word, it tracks the longest sequence that ends at the
current word and occurs in some item; sequences of at least one window are
spans to remove.

Spark tasks build the automata, one for about a megabyte of items, and write
them as flat arrays to the shared folder.  Tasks that read training texts take
one automaton after the other from there and keep a few of them, so neither the
driver nor a worker ever holds a large benchmark.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.llm.words import NOT_ALPHANUMERIC, Words, hash_words, split_words
from tourbillon.session import scratch_path

_ITEM_BYTES = 1 << 20   # items of one automaton
_TEXT_BYTES = 32 << 20  # texts that pass through all automata together

_ARRAYS = {"known": "u8", "root": "i4", "word": "i4", "target": "i4", "link": "i4", "length": "i4",
           "keys": "i8", "targets": "i4", "holders": "i8", "whole": "i8"}


class SuffixAutomaton:
    """Generalised suffix automaton of word-number sequences, while it is built."""

    def __init__(self, sequences: list[list[int]], window: int):
        self.arcs: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        whole, holders = set(), set()  # (state, item): of items shorter than a window, and of windows
        for item, sequence in enumerate(sequences):
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        for item, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence, 1):
                state = self.arcs[state][word]
                if at >= window:
                    holders.add((self.shortest(state, window), item))
            if 0 < len(sequence) < window:
                whole.add((state, item))
        self.whole, self.holders = sorted(whole), sorted(holders)

    def shortest(self, state: int, window: int) -> int:
        """The state of the last ``window`` words of what ``state`` has read."""
        while self.length[self.link[state]] >= window:
            state = self.link[state]
        return state

    def _add(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.arcs) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly ``state``'s longest sequence and then ``word``."""
        target = self.arcs[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.arcs[state].get(word) == target:
            self.arcs[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.arcs[last]:
            self.arcs[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def arrays(self, words: int) -> dict[str, np.ndarray]:
        """Flat form: one arc with each state, the root's arcs by word, and further arcs as a sorted list."""
        root = np.zeros(words, np.int64)
        root[list(self.arcs[0])] = list(self.arcs[0].values())
        one = [next(iter(arcs.items()), (-1, 0)) for arcs in self.arcs]
        more = sorted((state << 32 | word, target) for state, arcs in enumerate(self.arcs[1:], 1) if len(arcs) > 1
                      for word, target in arcs.items())
        packed = lambda pairs: np.array([state << 32 | item for state, item in pairs], np.int64)
        return {"root": root, "word": np.array([w for w, _ in one]), "target": np.array([t for _, t in one]),
                "link": np.array(self.link), "length": np.array(self.length), "keys": np.array([k for k, _ in more], np.int64),
                "targets": np.array([t for _, t in more], np.int64), "holders": packed(self.holders), "whole": packed(self.whole)}


class Benchmark:
    """Some items, ready to be searched for in texts; all arrays are views of the stored bytes."""

    def __init__(self, row: dict):
        self.ids, self.window, self.least = row["ids"], row["window"], row["least"]
        self.known = np.frombuffer(row["known"], "u8")
        flat = {name: memoryview(row[name]).cast(kind[0] if kind == "i4" else "q") for name, kind in _ARRAYS.items()
                if name != "known"}
        self.root, self.word, self.target, self.link, self.length, self.keys, self.targets, self.holders, self.whole = (
            flat.values())

    @staticmethod
    def build(ids: list[str | None], texts: pa.ChunkedArray, window: int) -> dict:
        """The row that stores an automaton of ``texts``."""
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        known, numbers = np.unique(hash_words(words), return_inverse=True)
        sequences = [part.tolist() for part in np.split(numbers, words.first[1:-1])]
        arrays = {"known": known, **SuffixAutomaton(sequences, window).arrays(len(known))}
        return {"ids": ids, "window": window, "least": min([window, *(len(s) for s in sequences if s)]),
                **{name: arrays[name].astype(kind).tobytes() for name, kind in _ARRAYS.items()}}

    def _arc(self, state: int, word: int) -> int:
        """Where ``word`` leads from ``state``; 0 if nowhere."""
        if not state:
            return self.root[word]
        if self.word[state] == word:
            return self.target[state]
        at = bisect_left(self.keys, state << 32 | word)
        return self.targets[at] if at < len(self.keys) and self.keys[at] == state << 32 | word else 0

    def _listed(self, pairs: memoryview, state: int) -> set[int]:
        at, found = bisect_left(pairs, state << 32), set()
        while at < len(pairs) and pairs[at] >> 32 == state:
            found.add(pairs[at] & 0xFFFFFFFF)
            at += 1
        return found

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, word after the last, items) of each match that ends at a word."""
        state = length = 0
        for at, word in enumerate(words, 1):
            after = self._arc(state, word)
            while state and not after:
                state = self.link[state]
                length = self.length[state]
                after = self._arc(state, word)
            if not after:
                continue
            state, length = after, length + 1
            above = state
            if length >= self.window:
                while self.length[self.link[above]] >= self.window:
                    above = self.link[above]
                yield at - length, at, self._listed(self.holders, above)
            while len(self.whole) and above > 0:
                if self.length[above] <= length and (items := self._listed(self.whole, above)):
                    yield at - self.length[above], at, items
                above = self.link[above]

    def matches(self, words: Words) -> dict[int, list[tuple[int, int, set[int]]]]:
        """By text number: spans (first word, word after the last, items), words counted per text."""
        found: dict[int, list[tuple[int, int, set[int]]]] = {}
        if not len(self.known) or not len(words.start):
            return found
        hashes = hash_words(words)
        numbers = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        known = self.known[numbers] == hashes
        # only stretches of benchmark words can match, and only within one text
        opens = np.zeros(len(known), dtype=bool)
        opens[words.first[:-1][words.first[:-1] < len(known)]] = True
        edge = np.flatnonzero(opens | np.diff(known, prepend=~known[:1]))
        size = np.diff(np.append(edge, len(known)))
        long = known[edge] & (size >= self.least)
        texts = np.searchsorted(words.first, edge[long], side="right") - 1
        for at, n, text in zip(edge[long].tolist(), size[long].tolist(), texts.tolist()):
            shift = at - int(words.first[text])
            for low, high, items in self.scan(numbers[at:at + n].tolist()):
                found.setdefault(text, []).append((low + shift, high + shift, items))
        return found


def write_automata(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10) -> str:
    """Write the automata of all items to the shared folder; return the folder."""
    size = items.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    group = F.pmod(F.xxhash64(F.col(item_id), F.col(text)), F.lit(size // _ITEM_BYTES + 1))
    rows = items.where(F.col(text).isNotNull()).select(
        group.alias("group"), F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))

    def build(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([Benchmark.build(group["id"].to_pylist(), group["text"], window)])

    folder = scratch_path(items.sparkSession, "benchmark")
    schema = ", ".join(["ids array<string>, window long, least long", *(f"{name} binary" for name in _ARRAYS)])
    rows.groupBy("group").applyInArrow(build, schema).write.option("maxRecordsPerFile", 1).parquet(folder)
    return folder


@lru_cache(maxsize=16)
def _benchmark(folder: str, path: str) -> Benchmark:
    store, _ = fs.FileSystem.from_uri(folder)
    with store.open_input_file(path) as file:
        return Benchmark(pq.read_table(file).to_pylist()[0])


@lru_cache(maxsize=4)
def _paths(folder: str) -> list[str]:
    """One file per automaton; a file without any stands for an empty benchmark."""
    store, root = fs.FileSystem.from_uri(folder)
    found = [info for info in store.get_file_info(fs.FileSelector(root)) if info.path.endswith(".parquet")]
    return sorted(info.path for info in found if pq.read_metadata(info.path, filesystem=store).num_rows)


def _matches(folder: str, words: Words) -> dict[int, list[tuple[int, int, set[str | None]]]]:
    """By text number: spans of the passages of all items, with the ids of the items."""
    found: dict[int, list[tuple[int, int, set[str | None]]]] = {}
    for path in _paths(folder):
        benchmark = _benchmark(folder, path)
        for row, spans in benchmark.matches(words).items():
            found.setdefault(row, []).extend((low, high, {benchmark.ids[i] for i in items}) for low, high, items in spans)
    return found


def _together(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches that hold about ``_TEXT_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _TEXT_BYTES, prepend=0))
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if high > low:
                yield batch.slice(low, high - low)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged


def find_overlaps(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Words of every row that repeat a benchmark passage of ``window`` words.

    Returns id, n_words, spans (word numbers, merged where they touch) and
    items, the ids as text of all items with a passage in the row.  An item of
    fewer words is one passage.  Words are runs of letters and digits, with A-Z
    lowered; null and empty texts have none, and items without words or without
    an id are matched by no text or listed under no id.  Repeated rows get
    equal answers.
    """
    folder = write_automata(items, item_id, item_text, window)
    span = pa.struct([("first", pa.int64()), ("after", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches, 1):
            words = split_words(batch["text"], NOT_ALPHANUMERIC, lower=True)
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            listed: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for row, matches in _matches(folder, words).items():
                spans[row] = [{"first": low, "after": high} for low, high in _merged([m[:2] for m in matches])]
                listed[row] = sorted(set().union(*(m[2] for m in matches)) - {None})
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(words.first), pa.int64()), pa.array(spans, pa.list_(span)),
                 pa.array(listed, pa.list_(pa.string()))], ["id", "n_words", "spans", "items"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(search, f"id {docs.schema[doc_id].dataType.simpleString()}, n_words long, "
                                   "spans array<struct<first: long, after: long>>, items array<string>")


def remove_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """The rows of ``docs`` without benchmark passages; all columns stay.

    Matching spans are cut out of the text, until none is left.  A row of which
    more than ``max_coverage`` of the words matches, whichever items they come
    from, is dropped.  Other rows, null and empty texts included, stay as they
    are.
    """
    folder, column = write_automata(items, item_id, item_text, window), docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches, column):
            field = batch.schema.field(column)
            texts, changed = batch.column(column), {}
            rows = list(range(batch.num_rows))
            while rows:  # a cut can bring the two halves of another passage together
                words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
                hits = _matches(folder, words)
                for at, spans in hits.items():
                    changed[rows[at]] = _without(texts[at].as_py(), words, at, _merged([s[:2] for s in spans]), max_coverage)
                rows = [rows[at] for at in hits if changed[rows[at]] is not None]
                texts = pa.array([changed[row] for row in rows], field.type)
            if changed:
                values = batch.column(column).to_pylist()
                for row, value in changed.items():
                    values[row] = value
                keep = pa.array([row not in changed or changed[row] is not None for row in range(batch.num_rows)])
                batch = batch.set_column(column, field, pa.array(values, field.type)).filter(keep)
            yield batch
    return docs.mapInArrow(cut, docs.schema)


def _without(text: str, words: Words, number: int, spans: list[tuple[int, int]], max_coverage: float) -> str | None:
    """The text without its spans; null if they cover too many of its words."""
    first, after, start = int(words.first[number]), int(words.first[number + 1]), int(words.offset[number])
    if sum(high - low for low, high in spans) > max_coverage * (after - first):
        return None
    whole, parts, at = text.encode(), [], 0
    for low, high in spans:
        parts.append(whole[at:words.start[first + low] - start])
        at = words.end[first + high - 1] - start
    return b"".join([*parts, whole[at:]]).decode()
