"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe its own characters and those
of the lines before and after it; transitions let neighbours agree.  Forward
and backward passes give each line's marginal probability of being good, and a
document's quality is their mean, weighted by line length.

Both states need only one number per line: messages are kept as log odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourbillon.llm.words import LINE_ENDS, byte_set, hash_words, mix, split_words

SAMPLE_ROWS = 4000  # labelled rows that the model is fitted on

_CLASSES = (
    byte_set((0x41, 0x5A)),                                                  # capitals
    byte_set((0x30, 0x39)),                                                  # digits
    byte_set((0x21, 0x21), (0x3F, 0x3F)),                                    # ! ?
    byte_set((0x7C, 0x7C)),                                                  # |
    byte_set((0x23, 0x26), (0x2A, 0x2A), (0x3C, 0x3C), (0x3E, 0x3E), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E)),
    byte_set((0x20, 0x20), (0x09, 0x0D)),                                    # blanks
    byte_set((0x2C, 0x2E), (0x3A, 0x3B)),                                    # , - . : ;
)
_OWN = len(_CLASSES) + 4


class Lines(NamedTuple):
    """Lines of texts 0..n-1; those of text i are first[i] to first[i + 1] - 1, at least one."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    """Features of each line that is not empty; a text without any counts as one line without characters."""
    found = split_words(texts, LINE_ENDS)
    count = np.diff(found.first)
    first = np.concatenate(([0], np.cumsum(np.maximum(count, 1))))
    own = np.zeros((first[-1], _OWN), dtype=np.float32)
    length = np.ones(first[-1], dtype=np.float32)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(found.start)) - found.first[text] + first[text]
    size = found.end - found.start
    length[at] = size
    own[:, 0] = 1
    own[at, 1] = np.log1p(size) / 5
    if len(at):
        edges = np.column_stack((found.start, found.end)).ravel()
        for k, members in enumerate(_CLASSES):
            own[at, 2 + k] = np.add.reduceat(members[found.data], edges, dtype=np.int32)[::2] / size
        line = mix(text.astype(np.uint64), hash_words(found))
        _, earlier = np.unique(line, return_index=True)
        repeated = np.ones(len(line), dtype=bool)
        repeated[earlier] = False
        own[at, 2 + len(_CLASSES)] = repeated
        words = split_words(texts)
        hashes = hash_words(words)
        again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1  # words that repeat the one before
        line_of = np.searchsorted(found.start, words.start, side="right") - 1
        own[at, 3 + len(_CLASSES)] = (np.bincount(line_of[again], minlength=len(at))
                                      / np.maximum(np.bincount(line_of, minlength=len(at)), 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return Lines(np.hstack((own, before, after)), length, first)


class LineModel(NamedTuple):
    """Weights of the features for "good", and of the transitions, as scores[from][to]."""

    weights: np.ndarray
    moves: np.ndarray


def _step(odds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log odds of the next state before its own evidence."""
    return np.logaddexp(odds + moves[1, 1], moves[0, 1]) - np.logaddexp(odds + moves[1, 0], moves[0, 0])


def _messages(model: LineModel, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's own log odds, those with all lines before it, and what follows adds."""
    own = (lines.features @ model.weights).astype(np.float64)
    forward, backward = own.copy(), np.zeros_like(own)
    count = np.diff(lines.first)
    order = np.argsort(-count, kind="stable")
    begin, stop, count = lines.first[:-1][order], lines.first[1:][order], count[order]
    for k in range(1, int(count[0]) if len(count) else 0):
        n = int(np.searchsorted(-count, -k, side="left"))  # texts with more than k lines
        at = begin[:n] + k
        forward[at] += _step(forward[at - 1], model.moves)
        at = stop[:n] - 1 - k
        backward[at] = _step(own[at + 1] + backward[at + 1], model.moves.T)
    return own, forward, backward


def _good(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def quality(model: LineModel, lines: Lines) -> np.ndarray:
    """Length-weighted mean of each text's line marginals."""
    _, forward, backward = _messages(model, lines)
    weighted = np.add.reduceat(_good(forward + backward) * lines.length, lines.first[:-1])
    return np.clip(weighted / np.add.reduceat(lines.length, lines.first[:-1]), 0, 1)


def fit(lines: Lines, labels: np.ndarray, steps: int = 150, rate: float = 0.2, decay: float = 1e-5) -> LineModel:
    """Maximum likelihood of the texts' labels, given to each of their lines; gradient steps with momentum."""
    count = np.diff(lines.first)
    state = np.repeat(labels.astype(np.float64), count)
    share = np.repeat(1 / count, count) / len(count)  # every text weighs the same
    inner = np.ones(len(state), dtype=bool)
    inner[lines.first[:-1]] = False
    to = np.flatnonzero(inner)
    scale = np.maximum(lines.features.std(axis=0), 1e-3)  # features that hardly vary keep small weights
    scale[0] = 1
    lines = lines._replace(features=lines.features / scale)
    weights, moves = np.zeros(lines.features.shape[1]), np.zeros((2, 2))
    mean, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, steps + 1):
        own, forward, backward = _messages(LineModel(weights, moves), lines)
        slope = lines.features.T @ ((state - _good(forward + backward)) * share) - decay * weights
        pair = np.zeros((2, 2))
        if len(to):
            joint = np.array([[a * forward[to - 1] + b * (own[to] + backward[to]) + moves[a, b] for b in (0, 1)]
                              for a in (0, 1)])
            joint = np.exp(joint - joint.max(axis=(0, 1)))
            joint /= joint.sum(axis=(0, 1))
            for a in (0, 1):
                for b in (0, 1):
                    seen = (state[to - 1] == a) & (state[to] == b)
                    pair[a, b] = ((seen - joint[a, b]) * share[to]).sum()
        slope = np.concatenate((slope, (pair - decay * moves).ravel()))
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, moves = weights + move[:-4], moves + move[-4:].reshape(2, 2)
    return LineModel(weights / scale, moves)


def fit_line_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> LineModel:
    """Fit on at most ``sample_rows`` labelled rows, those whose ids hash lowest.

    Rows without id, label or text row are not used; without any labelled row
    the model answers 0.5 everywhere.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = read_lines(batch["text"])
            parts = [slice(a, b) for a, b in zip(lines.first, lines.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array([lines.features[p, :].tobytes() for p in parts], pa.binary()),
                 pa.array([lines.length[p].tobytes() for p in parts], pa.binary())],
                ["id", "label", "features", "length"])
    found = rows.mapInArrow(read, "id long, label int, features binary, length binary").collect()
    if not found:
        return LineModel(np.zeros(3 * _OWN), np.zeros((2, 2)))
    found.sort(key=lambda row: (row["id"], row["label"], row["features"]))  # the same sums in every run
    length = [np.frombuffer(row["length"], dtype=np.float32) for row in found]
    features = np.frombuffer(b"".join(row["features"] for row in found), dtype=np.float32).reshape(-1, 3 * _OWN)
    lines = Lines(features, np.concatenate(length), np.concatenate(([0], np.cumsum([len(x) for x in length]))))
    return fit(lines, np.array([row["label"] for row in found]))


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", score: str = "score") -> DataFrame:
    """The rows of ``docs`` with a quality between 0 and 1 in the column ``score``.

    Null and empty texts count as one empty line.  Repeated rows get equal
    scores.  A column that is already named ``score`` is replaced.
    """
    docs = docs.drop(score)
    column = docs.columns.index(text)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(quality(model, read_lines(part.column(column))))],
                    [*part.schema.names, score])
    return docs.mapInArrow(rate, docs.select("*", F.lit(0.0).alias(score)).schema)
