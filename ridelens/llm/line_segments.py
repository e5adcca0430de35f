"""Near lines told apart in a task's memory, on numpy arrays of hashed words.

:func:`near` compares given pairs of texts. Which lines to compare, and which of them are connected, is found
by :mod:`ridelens.llm.near_lines` with Spark's own expressions.
"""

from __future__ import annotations

import functools
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ridelens.llm.characters import joined
from ridelens.llm import near_lines

#: Code points, first and last, of Han, kana, Thai, Lao, Khmer and Myanmar, which are written without spaces.
UNSPACED = """e01-e3a e40-e5b e81-e82 e84-e84 e86-e8a e8c-ea3 ea5-ea5 ea7-ebd ec0-ec4 ec6-ec6 ec8-ecd ed0-ed9 edc-edf 1000-109f
1780-17dd 17e0-17e9 17f0-17f9 19e0-19ff 2e80-2e99 2e9b-2ef3 2f00-2fd5 3005-3005 3007-3007 3021-3029 3038-303b 3041-3096 309d-309f
30a1-30fa 30fd-30ff 31f0-31ff 32d0-32fe 3300-3357 3400-4dbf 4e00-9ffc a9e0-a9fe aa60-aa7f f900-fa6d fa70-fad9 ff66-ff6f ff71-ff9d
16ff0-16ff1 1b000-1b11e 1b150-1b152 1b164-1b167 1f200-1f200 20000-2a6dd 2a700-2b734 2b740-2b81d 2b820-2cea1 2ceb0-2ebe0 2f800-2fa1d
30000-3134a"""
ODD = 0x9E3779B97F4A7C15
#: Characters of the pairs of lines that are compared at once.
PAIR_CHARS = 1 << 19


def connections(every: DataFrame, max_edits: int, min_chars: int, words_per_edit: int) -> DataFrame:
    """(a, b): links between keys of ``every`` (line, key) that connect the same lines as all links of near lines do."""
    return near_lines.connections(every, max_edits, min_chars, words_per_edit)


class Words(NamedTuple):
    """Texts as code points with running sums of their hashes, and the hashed words of all texts in order."""

    chars: np.ndarray
    starts: np.ndarray
    sums: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    n: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, different ones for different ``x``."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point a hash, and whether it is a word of a script without spaces."""
    alone = np.zeros(0x110000, bool)
    for span in UNSPACED.split():
        low, high = (int(x, 16) for x in span.split("-"))
        alone[low : high + 1] = True
    return mixed(np.arange(1, 0x110001, dtype=np.uint64)), alone


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd factor, and of its inverse."""
    both = []
    for factor in (ODD, pow(ODD, -1, 1 << 64)):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def _spans(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the characters from each ``start`` up to its ``end``."""
    return mixed((sums[end] - sums[start]) * _powers(1 << len(sums).bit_length())[1][start])


def hashed_words(texts: list[str]) -> Words:
    """Words of texts that aren't blank: what white space parts, and cut before each character of a script without spaces."""
    chars, starts = joined(texts)
    codes, alone = _characters()
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(codes[chars] * _powers(1 << len(sums).bit_length())[0][: len(chars)], out=sums[1:])
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    begins = ~space & (np.concatenate(([True], space[:-1])) | alone[chars])
    begin = np.flatnonzero(begins)
    end = np.flatnonzero(~space & np.concatenate((space[1:] | begins[1:], [True]))) + 1
    first = np.searchsorted(begin, starts)
    return Words(chars, starts, sums, _spans(sums, begin, end), first, np.diff(np.append(first, len(begin))))


def near(a: list[str], b: list[str], max_edits: int, words_per_edit: int) -> np.ndarray:
    """Whether the texts of each pair are few edits of characters, or of whole words, apart.

    Pairs are compared in parts of about ``PAIR_CHARS`` characters, so that arrays over their texts stay small.
    """
    size = np.cumsum([len(x) + len(y) for x, y in zip(a, b, strict=True)], dtype=np.int64)
    ends = np.flatnonzero(np.diff(size // PAIR_CHARS, append=-1)) + 1
    found = [_near(a[i:j], b[i:j], max_edits, words_per_edit) for i, j in pairwise([0, *ends.tolist()])]
    return np.concatenate([np.empty(0, bool), *found])


def _near(a: list[str], b: list[str], max_edits: int, words_per_edit: int) -> np.ndarray:
    place = {text: i for i, text in enumerate(dict.fromkeys([*a, *b]))}
    words = hashed_words(list(place))
    a, b = (np.fromiter(map(place.get, x), np.int64, len(x)) for x in (a, b))
    out = few_edits(words.hashes, words.first, words.n, a, b, np.minimum(words.n[a], words.n[b]) // words_per_edit)
    length = np.diff(np.append(words.starts, len(words.chars))) - 1
    # Where so many words may differ, edits of characters can't lead further.
    left = np.flatnonzero(~out & (np.minimum(words.n[a], words.n[b]) < 2 * words_per_edit * max_edits))
    out[left] = few_edits(words.chars, words.starts, length, a[left], b[left], np.full(len(left), max_edits))
    return out


def few_edits(items: np.ndarray, first: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Whether ``allowed`` edits turn sequence ``a`` into ``b``, for many pairs at once; ``items`` holds all sequences."""
    out = np.zeros(len(a), bool)
    possible = np.flatnonzero(np.abs(n[a] - n[b]) <= allowed)
    possible = possible[np.lexsort((n[a[possible]], allowed[possible]))]
    while len(possible):
        most = allowed[possible[0]]
        alike = possible[: np.searchsorted(allowed[possible], most, side="right")]
        fit = np.flatnonzero((n[a[alike]] + 2 * most + 1) * np.arange(1, len(alike) + 1) <= 1 << 20)
        some = alike[: max(len(fit), 1)]
        out[some] = _within_band(items, first, n, a[some], b[some], int(most))
        possible = possible[len(some) :]
    return out


def _within_band(items: np.ndarray, first: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """:func:`few_edits` for pairs in order of the length of ``a``: the edits so far for each shift up to ``most``."""
    rows = n[a].max()
    from_a = items[first[a] + np.minimum(np.arange(rows)[:, None], n[a] - 1)]
    from_b = items[first[b] + np.clip(np.arange(-most, rows + most)[:, None], 0, n[b] - 1)]
    shift = np.arange(-most, most + 1, dtype=np.int32)[:, None]
    edits = np.where(shift < 0, np.int32(1 << 29), shift) + np.zeros(len(a), np.int32)
    out, done = np.zeros(len(a), bool), 0
    ends = np.searchsorted(n[a], np.arange(rows + 1), side="right")
    for i in range(rows):
        new = edits + (from_a[i, done:] != from_b[i : i + 2 * most + 1, done:])
        new[:-1] = np.minimum(new[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(new - shift, axis=0) + shift
        if ends[i + 1] > done:
            last = np.arange(done, ends[i + 1])
            out[last] = edits[n[b[last]] - n[a[last]] + most, last - done] <= most
            edits, done = edits[:, len(last) :], ends[i + 1]
    return out
