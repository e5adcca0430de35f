"""Removal of passages that earlier documents hold already, by level-wise doubling of repeated windows.

A word goes if it lies in a window of ``words`` words that also starts in a document with a smaller id.
Windows are looked for at half that length first, and only what repeats there is extended to the double:

1. Of the half-length windows within a full one, the one with the smallest hash stands for it. Equal full
   windows have the same one, so a document files only these few, about one for every thirteen words at 50.
2. Full windows are hashed only where their half-length window is filed by another document too.

Of documents with the same text only the first is searched: nothing of the others stays, if they fill a window.

Words are parted by ASCII white space and compared unchanged. A null text has no words. A document with
fewer words than a window stays whole. Rows that repeat a doc_id hold the same text and are one document;
a row without a doc_id is neither searched nor changed. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.joins import broadcast_if_small
from ridelens.sources.workspace import checkpointed

#: Odd factors of the two polynomial hashes that together tell full windows apart.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Stands for a missing doc_id within a plan.
NO_ID = 2**63 - 1


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int, factor: int = FACTORS[0]) -> np.ndarray:
    """The hash of the ``size`` words from each place on, put together from windows of half the size."""
    if len(words) < size:
        return words[:0]
    out, length = words, 1
    for bit in f"{size:b}"[1:]:
        out = out[:-length] * np.uint64(pow(factor, length, 1 << 64)) + out[length:]
        length *= 2
        if bit == "1":
            out = out[:-1] * np.uint64(factor) + words[length:]
            length += 1
    return out


def smallest_halves(words: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words, the smallest hash of the windows of half the size in it."""
    half = (size + 1) // 2
    out, width, length = window_hashes(words, half), size - half + 1, 1
    if len(out) < width:
        return out[:0]
    while length < width:
        step = min(length, width - length)
        out = np.minimum(out[:-step], out[step:])
        length += step
    return out


def _each_document(rows: DataFrame, find: Callable[..., dict], schema: str) -> DataFrame:
    """Rows that ``find`` returns for the hashed words of each document, with its id as ``doc``."""

    def found(frames):
        for frame in frames:
            for doc, text, *more in frame.itertuples(index=False):
                out = find(word_hashes(text), *more)
                if len(next(iter(out.values()))):
                    yield pd.DataFrame({"doc": doc} | out)

    def in_batches(frames, rows_at_once: int = 1 << 16):
        held, n = [], 0
        for part in found(frames):
            held.append(part)
            n += len(part)
            if n >= rows_at_once:
                yield pd.concat(held, ignore_index=True)
                held, n = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return rows.mapInPandas(in_batches, schema)


def later_copies(docs: DataFrame) -> DataFrame:
    """(copy): ids of the documents whose whole text stands in one with a smaller id."""
    texts = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return texts.join(first, "digest").filter("doc_id > first").select(F.col("doc_id").alias("copy")).distinct()


def shared_halves(docs: DataFrame, copies: DataFrame, words: int) -> DataFrame:
    """(doc, halves): for each document the hashes of its half-length windows that other documents file as well.

    Of the documents with the same text only the first takes part.
    """

    def filed(hashed: np.ndarray) -> dict:
        halves = np.unique(smallest_halves(hashed, words)).view(np.int64)
        return {"halves": [halves] if len(halves) else []}

    found = _each_document(docs, filed, "doc bigint, halves array<bigint>")
    found = checkpointed(found.join(broadcast_if_small(copies), F.col("doc") == F.col("copy"), "left_anti"))
    each = found.select("doc", F.explode("halves").alias("half"))
    return each.join(_in_several(each, "half"), "half").groupBy("doc").agg(F.collect_list("half").alias("halves"))


def repeated_windows(docs: DataFrame, halves: DataFrame, words: int) -> DataFrame:
    """(doc, starts): where in each document (id, text) windows start that also start in one with a smaller id."""

    def extended(hashed: np.ndarray, halves: np.ndarray) -> dict:
        start = np.flatnonzero(np.isin(smallest_halves(hashed, words).view(np.int64), halves))
        a, b = (window_hashes(hashed, words, factor)[start].view(np.int64) for factor in FACTORS)
        return {"a": a, "b": b, "start": start.astype(np.int32)}

    full = docs.join(halves, docs["id"] == halves["doc"]).select("id", "text", "halves")
    full = _each_document(full, extended, "doc bigint, a bigint, b bigint, start int")
    later = full.join(_in_several(full, "a", "b"), ["a", "b"]).filter("doc > first_doc")
    return later.groupBy("doc").agg(F.collect_list("start").alias("starts"))


def _in_several(rows: DataFrame, *window: str) -> DataFrame:
    """The windows that stand in several documents, with the smallest id of these."""
    held = rows.groupBy(*window).agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    return held.filter("first_doc < last_doc").drop("last_doc")


def drop_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """(doc_id, text, n_words, n_removed) of every row: the words that stay, joined by single spaces, and the counts before."""

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.DataFrame:
        rows = zip(texts, starts, copies, strict=True)
        return pd.DataFrame([_without(text or "", at, copy, words) for text, at, copy in rows], columns=["text", "n_words", "n_removed"])

    docs = docs.select("doc_id", "text")
    known = docs.dropna()
    copies = checkpointed(later_copies(known))
    halves = checkpointed(shared_halves(known, copies, words))
    # Texts are dealt out by id once: extending windows and cutting texts read the same exchange, as
    # both use the same columns and no id is null.
    dealt = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text").repartition("id")
    found = repeated_windows(dealt, halves, words)
    out = dealt.join(found, F.col("id") == F.col("doc"), "left").join(copies, F.col("id") == F.col("copy"), "left")
    return out.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), cut("text", "starts", F.col("copy").isNotNull()).alias("left")).select("doc_id", "left.*")


def _without(text: str, starts: np.ndarray | None, copy: bool, size: int) -> tuple[str, int, int]:
    """What is left of a text without the windows from ``starts`` on, or without all windows if it is a copy."""
    words = text.encode().split()
    if copy and len(words) >= size:
        return "", len(words), len(words)
    if starts is None:
        return b" ".join(words).decode(), len(words), 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.asarray(starts) + size, -1)
    stays = np.cumsum(edges[:-1]) <= 0
    return b" ".join(w for w, s in zip(words, stays.tolist(), strict=True) if s).decode(), len(words), int((~stays).sum())
