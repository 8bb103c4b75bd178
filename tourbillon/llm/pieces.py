"""Texts to subword pieces and back, as a SentencePiece merge model defines them.

A merge model joins neighbouring pieces, best score first, until none can be
joined.  The same pieces are found from left to right: take the longest piece
that begins here; if merging it anew together with the piece before it would
cut the two differently, take the next shorter one; if none is left, go back
and remember that no piece ends here.  Time is linear in the text, however long
a text without blanks is.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

_MARK = "▁"  # stands for a blank in pieces
_PARTS = re.compile(f"{_MARK}*[^{_MARK}]+|{_MARK}+")
_REMEMBERED = 1 << 18

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class _Remembered(dict):
    """Results by key, worked out when first asked for; the first ``_REMEMBERED`` are kept."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        found = self.work(key)
        if len(self) < _REMEMBERED:
            self[key] = found
        return found


class PieceModel:
    """Vocabulary and merges of a model file; one object serves a whole Python worker."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, training, kinds = model.normalizer_spec, model.trainer_spec, model.SentencePiece
        if (training.model_type != training.BPE or not training.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or training.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in model.pieces)):
            raise ValueError(f"{path}: only merge models with byte pieces and unchanged texts are supported")
        self.prefix = _MARK if rules.add_dummy_prefix else ""
        self.begin, self.end = ([i for i, p in enumerate(model.pieces) if p.piece == name][0]
                                for name in (training.bos_piece, training.eos_piece))
        self.numbers = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        if not {c for piece in self.numbers for c in piece} <= self.numbers.keys():
            raise ValueError(f"{path}: a character of a piece is no piece itself")
        self.surfaces = [p.piece.replace(_MARK, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        for byte, number in self.bytes.items():
            self.surfaces[number] = bytes([byte])
        self.silent = [i for i, p in enumerate(model.pieces) if p.type == kinds.CONTROL]
        unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.surfaces[unknown] = training.unk_surface.encode()
        self.marked = {number for piece, number in self.numbers.items() if piece[0] == _MARK}
        self.automaton = ahocorasick.Automaton()
        for piece in self.numbers:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        # pieces have marks only at their front, so a text falls apart before each run of marks
        self.apart = not any(_MARK in piece.lstrip(_MARK) for piece in self.numbers)
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.numbers), None)
                        for piece in self.numbers}  # the longest other piece that each begins with
        self.packed = {piece: number.to_bytes(4, "little") for piece, number in self.numbers.items()}
        self.characters = frozenset(piece for piece in self.numbers if len(piece) == 1)
        self.stay = _Remembered(lambda pair: self.merge("".join(pair)) == [p for p in pair if p])
        self.coded = _Remembered(self._packed)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: best score first, then leftmost."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def split(self, text: str) -> list[str]:
        """Pieces of a text all of whose characters are pieces."""
        size, stay, shorter = len(text), self.stay, self.shorter
        longest = [""] * (size + 1)
        for last, (before, piece) in self.automaton.iter(text):
            longest[last - before] = piece  # longer pieces end later
        failed = bytearray(size // 8 + 1)   # one bit per position where no piece can end
        found, at, piece, previous = [], 0, longest[0], ""
        while at < size:
            after = at + len(piece)
            if not failed[after >> 3] >> (after & 7) & 1 and stay[previous, piece]:
                found.append(piece)
                at, piece, previous = after, longest[after], piece
                continue
            piece = shorter[piece]
            while piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                piece, previous = shorter[piece], found[-1] if found else ""
        return found

    def _packed(self, text: str) -> bytes:
        """Ids of a part of a text; characters that are no pieces become their bytes."""
        if self.characters.issuperset(text):
            return b"".join(map(self.packed.__getitem__, self.split(text)))
        found = []
        for known, part in groupby(text, self.characters.__contains__):
            if known:
                found += map(self.packed.__getitem__, self.split("".join(part)))
            else:
                found += (self.bytes[byte].to_bytes(4, "little") for byte in "".join(part).encode())
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text between begin and end id, as little-endian 32-bit numbers."""
        text = (self.prefix + text.replace(" ", _MARK)) if text else ""
        parts = _PARTS.findall(text) if self.apart else [text]
        known = (self.coded[part] if len(part) <= 64 else self._packed(part) for part in parts)
        edge = lambda number: number.to_bytes(4, "little")
        return b"".join([edge(self.begin), *known, edge(self.end)])

    def decode(self, ids: bytes | None) -> str:
        """Text of packed ids; bytes that form no character become U+FFFD, one each."""
        numbers = np.frombuffer(ids or b"", dtype="<u4")
        stops = np.flatnonzero(np.isin(numbers, self.silent))  # characters don't continue across these
        runs = [run.tolist() for run in np.split(numbers, stops)]
        text = "".join([b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "each_byte") for run in runs])
        first = next((n for run in runs for n in run if self.surfaces[n]), None)
        return text[1:] if self.prefix and first in self.marked else text


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def _with_column(rows: DataFrame, source: str, target: str, kind: pa.DataType, schema: str, convert) -> DataFrame:
    """``rows`` with one more column, worked out per value of ``source`` by what ``convert`` returns."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = convert()
        for batch in batches:
            yield batch.append_column(target, pa.array((one(value.as_py()) for value in batch.column(source)), kind))
    columns = [f"{field.name} {field.dataType.simpleString()}" for field in rows.schema]
    return rows.mapInArrow(work, ", ".join([*columns, f"{target} {schema}"]))


def encode_texts(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns id and ids: the whole text as packed ids, begin and end id included.

    ``ids`` holds little-endian unsigned 32-bit numbers, as token files do.
    ``model_file`` is a path that every worker can read.  Null and empty texts
    have only the begin and the end id; repeated rows get equal answers.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return _with_column(rows, "text", "ids", pa.binary(), "binary", lambda: piece_model(model_file).encode).drop("text")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Rows that ``encode_texts`` returned, with the text of their ids; null ids give an empty text."""
    return _with_column(encoded.select("id", "ids"), "ids", "text", pa.string(), "string",
                        lambda: piece_model(model_file).decode)
