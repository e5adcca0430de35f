"""Languages of a document as a mixture.

Each word's likelihood under every known language comes from hashed letter trigrams.
Expectation-maximisation estimates which share of a document's words each language
wrote; then the set of languages is chosen whose likelihood, less a penalty for each
language (half the logarithm of the number of words), is the highest.

How much of a text is in known languages at all is told by a background model for unknown ones. It
lies halfway between what a language's own trigrams reach on average and all trigrams being alike, and
a word counts as known if a language of the chosen set explains it better.

A null text, and one without any letter, has no language (``und``, score 0), as has every
text when no language was learned. On a tie the alphabetically first language wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm import characters as ch
from ridelens.operators.joins import broadcast_if_small
from ridelens.sources.workspace import checkpointed

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Labelled documents of each language used for fitting, at most.
MAX_PER_LANGUAGE = 2_000
#: Parts in which the documents of a language are ranked before the whole.
PARTS = 256
RESULT = "lang_pred string, score double, languages array<string>"


@dataclass(frozen=True)
class Languages:
    names: list[str]
    log_likelihood: np.ndarray  # by trigram bucket and language


def _trigrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the letters are, and the bucket of the trigram around each of them."""
    kind = ch.kinds()[codes]
    letter = (kind == ch.LOWER) | (kind == ch.UPPER)
    codes = np.where(letter, codes, 32).astype(np.uint32)
    around = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]])
    mixed = around[:-2] * np.uint32(0x9E3779B1) + around[1:-1] * np.uint32(0x85EBCA77) + around[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    at = np.flatnonzero(letter)
    return at, (mixed[at] * np.uint32(0x2C1B3C6D)) >> np.uint32(16)


def sample_labelled(docs: DataFrame, rows: int = MAX_PER_LANGUAGE) -> DataFrame:
    """(text, lang) of at most ``rows`` documents of each language, picked by the hash of their id.

    They are picked in parts of each language first, so that no task sorts all documents of a large one.
    """
    ids = docs.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).dropna()
    picked = ids.withColumn("part", F.pmod("hash", F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        first = Window.partitionBy(*group).orderBy("hash", "doc_id")
        picked = picked.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= rows)
    picked = broadcast_if_small(checkpointed(picked.select("doc_id", "lang")))
    return docs.select("doc_id", "text").join(picked, "doc_id").select("text", "lang")


def fit(labelled: DataFrame, smoothing: float = 0.1) -> Languages:
    """Learn trigram likelihoods from ``labelled`` (text, lang).

    Each task counts into one fixed-size table for each language; Spark adds the tables up.
    """

    def counted(frames):
        tables: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                table = tables.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for part in ch.slices(texts):
                    table += np.bincount(_trigrams(ch.joined([t.lower() for t in part])[0])[1], minlength=BUCKETS)
        for lang, table in tables.items():
            used = np.flatnonzero(table)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": table[used]})

    rows = labelled.select("text", "lang").dropna().mapInPandas(counted, "lang string, bucket int, n bigint")
    counts = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), smoothing)
    table[counts["bucket"], [names.index(x) for x in counts["lang"]]] += counts["n"]
    return Languages(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def mixtures(texts: list[str], model: Languages, rounds: int = 12, most: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the share of every language, whether the language is in the chosen set, and the share of known words.

    Rows of texts without letters are zero. At most ``most`` languages are put in a set.
    """
    shares = np.zeros((len(texts), len(model.names)))
    chosen, known = np.zeros(shares.shape, bool), np.zeros(len(texts))
    codes, starts = ch.joined([t.lower() for t in texts])
    at, bucket = _trigrams(codes)
    if not len(at) or not model.names:
        return shares, chosen, known
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    words = np.add.reduceat(model.log_likelihood[bucket], first, axis=0)
    likely = np.exp(words - words.max(axis=1, keepdims=True))
    text_of = np.searchsorted(starts, at[first], side="right") - 1
    begins = np.flatnonzero(np.diff(text_of, prepend=-1))
    n = np.diff(begins, append=len(text_of))
    row = np.repeat(np.arange(len(begins)), n)
    share = np.full((len(begins), len(model.names)), 1 / len(model.names), np.float32)
    for _ in range(rounds):
        part = likely * share[row]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, begins, axis=0) / n[:, None].astype(np.float32)
    ranked = np.argsort(-share, axis=1, kind="stable")
    best, best_set = np.full(len(begins), -np.inf), np.zeros(share.shape, bool)
    for size in range(1, min(most, len(model.names)) + 1):
        within = np.zeros(share.shape, bool)
        np.put_along_axis(within, ranked[:, :size], True, axis=1)
        kept = np.where(within, share, 0) + 1e-30 * within
        kept = (kept / kept.sum(axis=1, keepdims=True)).astype(np.float32)
        fit_ = np.add.reduceat(np.log((likely * kept[row]).sum(axis=1) + 1e-30), begins, dtype=np.float64)
        fit_ -= size * np.log(n + 1) / 2
        better = fit_ > best
        best, best_set = np.where(better, fit_, best), np.where(better[:, None], within, best_set)
    background = ((np.exp(model.log_likelihood) * model.log_likelihood).sum(axis=0) - np.log(BUCKETS)) / 2
    better = words > np.diff(first, append=len(at))[:, None] * background
    explained = np.add.reduceat((better & best_set[row]).any(axis=1), begins, dtype=np.int64) / n
    shares[text_of[begins]], chosen[text_of[begins]], known[text_of[begins]] = share, best_set, explained
    return shares, chosen, known


def _slices(texts: pd.Series, model: Languages):
    return ch.slices(texts, max(1 << 14, (1 << 22) // max(1, len(model.names))))


def known_share(text: Column, model: Languages) -> Column:
    """The share (0 to 1) of a text's words that are in known languages, whichever; 0 without letters."""

    @F.pandas_udf("double")
    def shared(texts: pd.Series) -> pd.Series:
        return pd.Series([share for part in _slices(texts, model) for share in mixtures(part, model)[2]], dtype=float)

    return shared(text)


def identify(text: Column, model: Languages) -> Column:
    """A struct for a text column: the main language, its share (0 to 1) and the chosen set of languages."""
    names = np.array([*model.names, UNKNOWN], object)

    @F.pandas_udf(RESULT)
    def identified(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in _slices(texts, model):
            shares, chosen, _ = mixtures(part, model)
            among = np.where(chosen, shares, 0)
            known = chosen.any(axis=1)
            top = np.where(known, among.argmax(axis=1), len(model.names)) if model.names else np.zeros(len(part), int)
            score = np.minimum(among.max(axis=1, initial=0), 1)
            sets = [list(names[:-1][x]) for x in chosen]
            rows.append(pd.DataFrame({"lang_pred": names[top], "score": score, "languages": sets}))
        return pd.concat(rows, ignore_index=True) if rows else pd.DataFrame(columns=["lang_pred", "score", "languages"])

    return identified(text)
