"""Packing of documents into training sequences of one length (harmonic packing).

A piece of ``length`` tokens belongs to class ``capacity // length``, whose sequences take
exactly that many pieces. Every task fills the sequences of each class on its own, so nothing
is shuffled. To leave little padding, a document is cut at class boundaries: first into whole
sequences, then into halves, quarters and so on of a sequence down to ``smallest``; only the
last piece has another length. Pieces left over at the end of a task, fewer than one sequence
for each class, are packed together, longest first.

Each document ends with the token ``end_id``, so an empty or null text is one piece of one token.
Repeated rows are packed once for each row.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ridelens.llm.characters import slices
from ridelens.llm.word_cache import ID, WordCache

if TYPE_CHECKING:
    from tokenizers import Tokenizer

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


#: Most characters of the texts that are encoded at once.
SLICE = 1 << 20
#: Marks that a tokenizer splits off when they follow a letter or digit.
MARKS = ".,;:!?#$%&*|"


class WordTokenizer:
    """Encodes words for a cache, cut so that one that only differs by case or closing marks isn't encoded again."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        # A task has one core; threads of its own would only take more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        ending = "</w>"
        self.closes = np.array([x.endswith(ending) for x, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])])
        lower = self._each(["A", "a"])
        self.ignores_case = lower[0] == lower[1]
        # Lower-case ASCII words need no normalising, unless the tokenizer treats its own such words in another way.
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        own = [x for x in (x.removesuffix(ending) for x in self.tokenizer.get_vocab()) if _is_plain(x)]
        if self._joined(own, self.model) != self._joined(own, self.tokenizer):
            self.model = self.tokenizer

    def __call__(self, words: list[str]) -> list[bytes]:
        plain = [x for x in words if _is_plain(x)]
        ids = dict(zip(plain, self._joined(plain, self.model), strict=True))
        letters = [x for x in words if x not in ids and x.isalpha()]
        ids.update(zip(letters, self._joined(letters, self.tokenizer), strict=True))
        other = [x for x in words if x not in ids]
        ids.update(zip(other, self._each(other), strict=True))
        return [ids[x] for x in words]

    def cut(self, words: pa.Array) -> pa.Array:
        """Each word as two parts: up to its last ASCII letter or digit, and the marks after that, if nothing else follows."""
        stems = pc.utf8_rtrim(words, MARKS)
        if self.ignores_case:
            words = pc.if_else(pc.match_substring_regex(stems, "^[0-9A-Za-z]+$"), pc.ascii_lower(words), words)
        whole = pc.binary_length(words).to_numpy()
        size = np.where(pc.match_substring_regex(stems, "[0-9A-Za-z]$").to_numpy(zero_copy_only=False), pc.binary_length(stems).to_numpy(), whole)
        ends = np.cumsum(whole)
        bounds = np.append(0, np.column_stack((ends - whole + size, ends)))
        return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), words.buffers()[2])

    def _joined(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """Words of letters alone, some hundred in a text: each ends with the one token that closes a word."""
        out: list[bytes] = []
        groups = [words[i : i + 250] for i in range(0, len(words), 250)]
        for group, found in zip(groups, tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, ID)
            ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            held = ids.tobytes()
            out += [held[a:b] for a, b in pairwise([0, *ends])] if len(ends) == len(group) else self._each(group)
        return out

    def _each(self, words: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _is_plain(word: str) -> bool:
    return word.isascii() and word.isalpha() and word.islower()


@functools.cache
def _words(tokenizer_file: str) -> WordCache:
    tokenizer = WordTokenizer(tokenizer_file)
    return WordCache(tokenizer, cut=tokenizer.cut)


def cuts(tokens: int, capacity: int, smallest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document."""
    start, length = 0, capacity
    while start < tokens:
        while length > tokens - start and length > smallest:
            length //= 2
        yield start, min(length, tokens - start)
        start += length


def together(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Sequences for a few pieces of any length: longest first, each into the first sequence with room."""
    sequences: list[list[tuple]] = []
    room: list[int] = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        at = next((i for i, free in enumerate(room) if free >= piece[2]), len(room))
        if at == len(room):
            sequences.append([])
            room.append(capacity)
        sequences[at].append(piece)
        room[at] -= piece[2]
    return sequences


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, smallest: int = 128, end_id: int = 1) -> DataFrame:
    """A row for each piece of the documents (doc_id, text), with its token ids and its place in a sequence.

    The tokenizer must drop white space and must not merge across it.
    """

    def packed(frames):
        words = _words(tokenizer_file)
        task, made = TaskContext.get().partitionId() << 40, 0
        end = end_id.to_bytes(4, "little")
        waiting: dict[int, list[tuple]] = defaultdict(list)

        def rows(sequences: list[list[tuple]]) -> pd.DataFrame:
            nonlocal made
            out = []
            for sequence in sequences:
                offset = 0
                for doc, start, length, total, ids in sequence:
                    out.append((doc, start, length, zlib.crc32(ids), total, task + made, offset, ids))
                    offset += length
                made += 1
            return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        for frame in frames:
            doc_ids = iter(frame["doc_id"].tolist())
            for part in slices(frame["text"], SLICE):
                full = []
                for ids in words.ids([t.replace("\n", " ") for t in part]):
                    doc, ids = next(doc_ids), ids.tobytes() + end
                    total = len(ids) // 4
                    for start, length in cuts(total, capacity, smallest):
                        kind = capacity // length
                        waiting[kind].append((doc, start, length, total, ids[4 * start : 4 * (start + length)]))
                        if len(waiting[kind]) == kind:
                            full.append(waiting.pop(kind))
                yield rows(full)
        yield rows(together([piece for pieces in waiting.values() for piece in pieces], capacity))

    return docs.select("doc_id", "text").mapInPandas(packed, PIECES)
