"""Token ids of whole texts, encoding every distinct word once.

Natural text repeats its words, and a tokenizer that never merges across a space gives a
word the same ids wherever it stands. So the ids of a text are those of its words in order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID = np.dtype("<u4")


class WordCache:
    """Ids of the words that one Python worker has met.

    ``encode`` turns a list of words into the bytes of their ids. ``cut`` may first cut an array of words into
    parts, as many for each word, which are encoded in their place. Up to ``limit`` words or parts are held, and
    those of the latest texts; then the ones that were not met again for longest go, which changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 300_000, cut: Callable[[pa.Array], pa.Array] | None = None):
        self.encode, self.limit, self.cut = encode, limit, cut
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, split at single spaces."""
        if not texts:
            return []
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = words.values.dictionary_encode()
        ids, size = self._of_words(coded.dictionary)
        word = coded.indices.to_numpy()
        after = np.append(0, np.cumsum(size[word]))
        return np.split(_chosen(ids, size, word), after[words.offsets.to_numpy()][1:-1])

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words one after another, and how many each has."""
        if not self.cut:
            return self._encoded(words)
        coded = self.cut(words).dictionary_encode()
        ids, size = self._encoded(coded.dictionary)
        part = coded.indices.to_numpy()
        return _chosen(ids, size, part), size[part].reshape(len(words), -1).sum(axis=1)

    def _encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > self.limit // 2:
            self.known, self.older = {}, self.known
        distinct = words.to_numpy(zero_copy_only=False).tolist()
        new = []
        for word in distinct:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        self.known.update(zip(new, self.encode(new), strict=True))
        found = list(map(self.known.__getitem__, distinct))
        return np.frombuffer(b"".join(found), ID), np.fromiter(map(len, found), np.int64, len(found)) // ID.itemsize


def _chosen(ids: np.ndarray, size: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of ``words``, numbers of words of which ``ids`` holds ``size`` ids each, one word after another."""
    begin, n = np.cumsum(size) - size, size[words]
    # The ids of the word at i go to after[i] - n[i] .. after[i]; they lie from begin[words[i]] on.
    at = np.repeat(begin[words] - np.cumsum(n) + n, n)
    at += np.arange(len(at))
    return ids[at]
