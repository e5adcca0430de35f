"""Document quality learned from preferences (Bradley-Terry ranking).

Every pair of a well and a badly rated document says which of the two is preferred.
A linear score is fitted so that the logistic function of the difference of two
documents' scores gives the chance that the first is preferred. The scores are then
cut at a quantile: the share of badly rated documents among the rated ones.

A null or empty text has zero features and is scored like any other. Without ratings of
both kinds there are no preferences, and every document passes with the cut's own score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm import characters as ch
from ridelens.sources.workspace import checkpointed

#: The score that the cut gets; documents at or above it pass.
PASS_SCORE = 0.7
N_FEATURES = 8
#: Documents whose scores differ by less are weighed together when the ranker is fitted.
SCORE_STEP = 1 / 8


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray
    cut: float


def features(texts) -> np.ndarray:
    """One row of shape and repetition measures for each whole text."""
    rows = []
    for part in ch.slices(texts):
        codes, starts = ch.joined(part)
        kind = ch.kinds()[codes]
        lower, upper, digit, sentence, symbol = (
            np.add.reduceat(kind == k, starts, dtype=np.int64) for k in (ch.LOWER, ch.UPPER, ch.DIGIT, ch.SENTENCE, ch.SYMBOL)
        )
        words = np.array([_word_counts(text.split()) for text in part], float)
        n, distinct, repeated = words.T
        letters, chars = np.maximum(lower + upper, 1), np.maximum(lower + upper + digit + sentence + symbol, 1)
        at_least_one = np.maximum(n, 1)
        rows.append(
            np.column_stack(
                [
                    np.log1p(n),
                    upper / letters,
                    digit / chars,
                    sentence / chars,
                    symbol / chars,
                    np.log1p(chars / at_least_one),
                    np.log1p(distinct) / np.log1p(at_least_one),
                    repeated / at_least_one,
                ]
            )
        )
    return np.concatenate(rows) if rows else np.zeros((0, N_FEATURES))


def _word_counts(words: list[str]) -> tuple[int, int, int]:
    """Words, distinct words, and words equal to the one before."""
    return len(words), len(set(words)), sum(map(eq, words, islice(words, 1, None)))


def measure(text: Column) -> Column:
    """The :func:`features` of a text column, as an array."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(features(texts)))

    return measured(text)


def fit(rated: DataFrame) -> Ranker:
    """Learn from all of ``rated`` (text, quality 0 or 1)."""
    return fit_measured(rated.select(measure(F.col("text")).alias("x"), "quality"))


def fit_measured(rated: DataFrame) -> Ranker:
    """Learn from all of ``rated`` (x as of :func:`measure`, quality 0 or 1), by Newton's method.

    Spark adds up the documents of each kind with about the same score. That is enough to weigh every
    pair of a well and a badly rated one, and only these sums reach the driver.
    """
    table = checkpointed(rated.select(F.col("quality").cast("int").alias("quality"), "x").filter("quality IN (0, 1)"))
    xs = [F.col("x")[i] for i in range(N_FEATURES)]
    good, bad, *spread = table.agg(*(F.count_if(F.col("quality") == kind) for kind in (1, 0)), *map(F.avg, xs), *map(F.stddev_pop, xs)).first()
    if not good or not bad:
        return Ranker(np.zeros(N_FEATURES), 0.0)
    mean, scale = np.array(spread, float).reshape(2, -1) + [[0], [1e-9]]
    weights = np.zeros(N_FEATURES)
    for _ in range(30):
        step = _newton_step(_sums(table, mean, scale, weights), weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    weights = weights / scale
    return Ranker(weights, _cut(table.select(sum(x * float(w) for x, w in zip(xs, weights, strict=True)).alias("score")), bad))


def _sums(table: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For well and badly rated documents: count, mean score, sums and sums of products of the scaled features, by score."""
    upper = np.triu_indices(N_FEATURES)
    columns = [f"s{i}" for i in range(2 + N_FEATURES + len(upper[0]))]

    def added(frames):
        for frame in frames:
            z = (np.array(frame["x"].tolist(), float).reshape(-1, N_FEATURES) - mean) / scale
            score = z @ weights
            values = pd.DataFrame(np.column_stack([np.ones(len(z)), score, z, z[:, upper[0]] * z[:, upper[1]]]), columns=columns)
            level = np.floor(score / SCORE_STEP).astype(np.int64)
            yield values.groupby([frame["quality"].to_numpy(), level]).sum().rename_axis(["quality", "level"]).reset_index()

    partial = table.mapInPandas(added, "quality int, level bigint, " + ", ".join(f"{c} double" for c in columns))
    found = partial.groupBy("quality", "level").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().sort_values("level")
    out = []
    for quality in (1, 0):
        kind = found.loc[found["quality"] == quality, columns].to_numpy()
        products = np.zeros((len(kind), N_FEATURES, N_FEATURES))
        products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = kind[:, 2 + N_FEATURES :]
        out.append((kind[:, 0], kind[:, 1] / kind[:, 0], kind[:, 2 : 2 + N_FEATURES], products))
    return out


def _newton_step(sums: list[tuple[np.ndarray, ...]], weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """The change of the weights that makes the preferred document of each pair likelier to win."""
    (n, score, x, xx), (m, other, y, yy) = sums
    pairs = n.sum() * m.sum()
    lost = 1 / (1 + np.exp(np.clip(score[:, None] - other, -50, 50)))
    gradient = ((lost @ m) @ x - (n @ lost) @ y) / pairs - ridge * weights
    close = lost * (1 - lost)
    mixed = x.T @ close @ y
    curve = (np.tensordot(close @ m, xx, 1) + np.tensordot(n @ close, yy, 1) - mixed - mixed.T) / pairs
    return np.linalg.solve(curve + ridge * np.eye(len(weights)), gradient)


def _cut(scores: DataFrame, below: int) -> float:
    """A value between two neighbouring scores that has, as nearly as can be, ``below`` of them under it."""
    scores = scores.withColumn("score", F.round("score", 9))
    total = scores.count()
    at = scores.agg(F.percentile_approx("score", (below - 0.5) / total, 100_000)).first()[0]
    less, more = F.col("score") < at, F.col("score") > at
    under, over, before, after = scores.agg(F.count_if(less), F.count_if(more), F.max(F.when(less, F.col("score"))), F.min(F.when(more, F.col("score")))).first()
    if after is None or before is not None and below - under < total - over - below:
        after = before
    return at if after is None else (at + after) / 2


def score(text: Column, ranker: Ranker) -> Column:
    """Quality from 0 to 1 of a text column; :data:`PASS_SCORE` lies at the ranker's cut."""
    at_cut = np.log(PASS_SCORE / (1 - PASS_SCORE))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        above = features(texts) @ ranker.weights - ranker.cut
        return pd.Series(1 / (1 + np.exp(-np.clip(above + at_cut, -50, 50))))

    return scored(text)
