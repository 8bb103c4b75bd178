"""Words of many texts at once: byte positions and 64-bit hashes as arrays.

A Python task receives its texts as Arrow columns.  These helpers find the
words of a whole column with array operations instead of one string at a time,
so a task spends tens of nanoseconds per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 byte values; ranges include both ends."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


BLANKS = byte_set((0x20, 0x20), (0x09, 0x0D))
LINE_ENDS = byte_set((0x0A, 0x0A))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_K1, _K2, _K3 = (np.uint64(k) for k in (
    0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


class Words(NamedTuple):
    """Words of texts 0..n-1; those of text i are numbered first[i] to first[i + 1] - 1."""

    data: np.ndarray    # bytes of all texts, then eight spare bytes
    offset: np.ndarray  # text i begins at byte offset[i]
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    first: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = BLANKS,
                lower: bool = False) -> Words:
    """Words of every text (null: none); with ``lower``, A-Z are lowered first."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    empty, stop = (pa.scalar(x, pa.large_string()) for x in ("", chr(np.flatnonzero(separators)[0])))
    ended = pc.binary_join_element_wise(filled, empty, stop)  # no word runs into the next text
    _, offsets, content = ended.buffers()
    offset = np.frombuffer(offsets, dtype=np.int64)[ended.offset:ended.offset + len(ended) + 1]
    size = int(offset[-1]) if len(ended) else 0
    data = np.zeros(size + 8, dtype=np.uint8)
    if size:
        source = np.frombuffer(content, dtype=np.uint8)[:size]
        data[:size] = _LOWER[source] if lower else source
    inside = ~separators[data[:size]]
    change = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = change[0::2], change[1::2]
    return Words(data, offset, start, end, np.searchsorted(start, offset))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hash of each ordered pair (a, b)."""
    x = a * _K1 + b
    x ^= x >> np.uint64(32)
    x *= _K2
    x ^= x >> np.uint64(29)
    x *= _K3
    x ^= x >> np.uint64(32)
    return x


def hash_words(words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes, eight bytes at a time."""
    size = words.end - words.start
    chunks = np.ndarray((max(len(words.data) - 7, 0),), dtype="<u8", buffer=words.data, strides=(1,))
    keep = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
    hashes = size.astype(np.uint64)
    at, left, rows = words.start, size, None
    while len(at):
        part = chunks[at] & keep[np.minimum(left, 8)]
        if rows is None:
            hashes = mix(hashes, part)
            rows = np.flatnonzero(left > 8)
        else:
            hashes[rows] = mix(hashes[rows], part)
            rows = rows[left > 8]
        at, left = at[left > 8] + 8, left[left > 8] - 8
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive items, by doubling."""
    done, covered, power, width = None, 0, hashes, 1
    while True:
        if length & width:
            if done is None:
                done, covered = power, width
            else:
                n = min(len(done), max(len(power) - covered, 0))
                done, covered = mix(done[:n], power[covered:covered + n]), covered + width
        width *= 2
        if width > length:
            return done[:max(len(hashes) - length + 1, 0)]
        half = width // 2
        power = mix(power[:max(len(power) - half, 0)], power[half:])
