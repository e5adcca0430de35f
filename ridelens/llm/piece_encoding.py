"""SentencePiece encoding that tells which bytes of the original text each piece covers.

The text is normalised by the model's compiled character map: at each place the longest
prefix that the map knows is replaced, and every normalised byte records the original byte it
came from. Pieces are then projected back over that record. Decoding gives the text of the ids.

A null text counts as empty; it has only the begin and end ids, which cover no bytes.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.llm.characters import slices
from ridelens.llm.word_cache import ID, WordCache

SPACE_MARK = "▁".encode()
RESULT = "ids array<int>, starts array<int>, ends array<int>, decoded string"


class CharacterMap:
    """A model's compiled character map: a double-array trie over bytes, and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        found = None
        node = self._child(0)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._child_offset(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found

    def _child(self, node: int) -> int:
        return node ^ self._child_offset(self.units[node])

    @staticmethod
    def _child_offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


@dataclass(frozen=True)
class Rules:
    """How a model normalises."""

    characters: CharacterMap | None
    add_space: bool
    trim_spaces: bool


def normalise(text: str, rules: Rules) -> tuple[bytes, np.ndarray]:
    """The normalised bytes (spaces as the space mark) and the original byte position of each, and of the end."""
    source = text.encode()
    if rules.characters is None:
        plain, origin = np.frombuffer(source, np.uint8), np.arange(len(source))
    else:
        plain, origin = _replaced(source, rules.characters)
    end = len(source)
    if rules.trim_spaces:
        space = plain == 32
        keep = ~(space & np.concatenate([[True], space[:-1]])[: len(space)])
        last = np.flatnonzero(~space)
        keep[last[-1] + 1 if len(last) else 0 :] = False
        if not len(last) or last[-1] + 1 < len(origin):
            end = int(origin[last[-1] + 1]) if len(last) else 0
        plain, origin = plain[keep], origin[keep]
    if rules.add_space and len(plain):
        plain, origin = np.concatenate([[np.uint8(32)], plain]), np.concatenate([origin[:1], origin])
    origin = np.repeat(origin, np.where(plain == 32, len(SPACE_MARK), 1))
    return plain.tobytes().replace(b" ", SPACE_MARK), np.append(origin, end)


def _replaced(source: bytes, characters: CharacterMap) -> tuple[np.ndarray, np.ndarray]:
    out, origin, at = bytearray(), [], 0
    while at < len(source):
        if found := characters.longest_prefix(source, at):
            length, new = found
        else:
            length = next((n for n in (1, 2, 3, 4) if at + n >= len(source) or source[at + n] & 0xC0 != 0x80), 1)
            new = source[at : at + length]
        out += new
        origin += [at] * len(new)
        at += length
    return np.frombuffer(bytes(out), np.uint8), np.array(origin, np.int64)


class Encoder:
    """One model, ready to encode and decode in a Python worker."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.processor = SentencePieceProcessor(model_file=model_file)
        model = ModelProto.FromString(self.processor.serialized_model_proto())
        spec = model.normalizer_spec
        compiled = spec.precompiled_charsmap
        self.rules = Rules(CharacterMap(compiled) if compiled else None, spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        pieces = [p.piece.encode() for p in model.pieces]
        kind = type(model.pieces[0])
        self.lengths = np.array(
            [1 if p.type == kind.BYTE else 0 if p.type == kind.CONTROL else len(b) for p, b in zip(model.pieces, pieces, strict=True)]
        )
        # Words can be encoded alone if no piece goes on over a space and each word gets the leading space.
        apart = not any(SPACE_MARK in b.lstrip(SPACE_MARK) for b in pieces)
        self.by_word = apart and not compiled and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
        self.unknown = self.processor.unk_id()
        self.words = WordCache(lambda words: [array("I", x).tobytes() for x in self.processor.encode(words, num_threads=1)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids without begin and end, the same as the library's.

        Texts with several spaces in a row, or with the space mark itself, are encoded whole: pieces can hold several marks.
        """
        simple = [self.by_word and bool(t) and "  " not in t and "▁" not in t and t[0] != " " != t[-1] for t in texts]
        words = iter(self.words.ids([t for t, s in zip(texts, simple, strict=True) if s]))
        others = iter(self.processor.encode([t for t, s in zip(texts, simple, strict=True) if not s], num_threads=1))
        return [next(words) if s else np.array(next(others), ID) for s in simple]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte in ``text`` of each id's piece."""
        normal, origin = normalise(text, self.rules)
        lengths = self.lengths[ids]
        if self.unknown in ids:
            lengths = self._with_unknown(normal, ids)
        after = np.cumsum(lengths)
        if len(ids) and after[-1] != len(normal):
            raise ValueError("the pieces don't cover the normalised text")
        return origin[after - lengths], origin[after]

    def _with_unknown(self, normal: bytes, ids: np.ndarray) -> np.ndarray:
        """Piece lengths where some pieces are unknown: such a piece reaches to where the next known one fits."""
        surfaces = self.processor.encode(normal.decode().replace("▁", " ")[self.rules.add_space :], out_type=str)
        return np.array([1 if n == 1 else len(s.encode()) for n, s in zip(self.lengths[ids], surfaces, strict=True)])


@functools.cache
def encoder(model_file: str) -> Encoder:
    return Encoder(model_file)


def encode(text: Column, model_file: str) -> Column:
    """A struct for a text column: ids with begin and end, the bytes each covers, and the decoded text."""

    @F.pandas_udf(RESULT)
    def encoded(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(i, s, e, d) for i, s, e, d in _whole(texts, model_file)], columns=["ids", "starts", "ends", "decoded"])

    return encoded(text)


def digest(text: Column, model_file: str) -> Column:
    """A struct that stands for :func:`encode`'s result without carrying it: counts and SHA-256 digests.

    ``spans_sha256`` covers the start and end bytes of all pieces, in turn, as little-endian 64-bit numbers.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string, covered_bytes bigint, spans_sha256 string")
    def digested(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), _covered(starts, ends), hashlib.sha256(np.stack([starts, ends], axis=1).astype("<i8").tobytes()).hexdigest())
            for ids, starts, ends, decoded in _whole(texts, model_file)
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes", "spans_sha256"])

    return digested(text)


def _covered(starts: np.ndarray, ends: np.ndarray) -> int:
    """Bytes of the text that lie in a piece."""
    return int(np.maximum(ends - np.maximum(starts, np.maximum.accumulate(np.append(0, ends[:-1]))), 0).sum())


def _whole(texts: pd.Series, model_file: str):
    """(ids, starts, ends, decoded) of each text, with the begin and end ids."""
    model = encoder(model_file)
    begin, end = model.processor.bos_id(), model.processor.eos_id()
    for part in slices(texts, 1 << 22):
        for text, inner in zip(part, model.encode(part), strict=True):
            starts, ends = model.spans(text, inner)
            size = len(text.encode())
            ids = np.concatenate([[begin], inner, [end]]).astype(ID)
            yield ids, np.concatenate([[0], starts, [size]]), np.concatenate([[0], ends, [size]]), model.processor.decode(ids.tolist())
