"""Whole texts as numpy arrays of code points, with the kind of every character."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

OTHER, LOWER, UPPER, DIGIT, SPACE, SENTENCE, SYMBOL = range(7)
SENTENCE_MARKS = ".,;:'\"?!()-–—…«»“”‘’¿¡"


@functools.cache
def kinds() -> np.ndarray:
    """The kind of each Unicode code point, as a lookup table."""
    by_category = {"Lu": UPPER, "Lt": UPPER, "Nd": DIGIT, "Zs": SPACE, "Zl": SPACE, "Zp": SPACE, "Cc": SPACE}
    by_group = {"L": LOWER, "P": SYMBOL, "S": SYMBOL}
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        table[code] = by_category.get(category, by_group.get(category[0], OTHER))
    table[[ord(c) for c in SENTENCE_MARKS]] = SENTENCE
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def slices(texts: Sequence[str | None], chars: int = 1 << 20) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``chars`` characters, so that arrays over a list stay small.

    A null text counts as empty; a longer text is a list of its own, never cut.
    """
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each ended by a newline, and where each text starts."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return code_points("\n".join(texts) + "\n"), np.cumsum(lengths) - lengths
