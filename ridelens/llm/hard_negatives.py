"""Hard negatives for contrastive training, found with an inverted multi-index.

For chosen anchors, the positives are the most similar other vectors of the same label. A hard negative of a
positive has another label and a score within a window below the positive's: near enough to be hard, far enough
not to be a positive that was labelled wrongly. Scores are inner products of whole numbers, so they are exact.

Both halves of the vectors have a codebook, and a pair of codes is a cell. The score of an anchor with any vector of
a cell is at most the sum of two half-scores: with each half's centre, plus the anchor's length there times the
radius of the half's code. A heap visits cells by falling sum, and stops once no cell to come can change what is found.

Vectors are dealt into blocks by id, each with an index of its own, so no label, cell or group of copies can
overload a task; anchors pass through every block in batches. The codebooks are fitted on at most ``sample``
vectors; that concerns speed only, as every vector is indexed and the bounds hold for any codebook.

Rows with a null label or vector, or with a null or non-finite component, take no part. Rows that repeat a vec_id
count as one. Vectors of different lengths are never compared. Ties go to the smaller vec_id. An empty
table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.sources.workspace import checkpointed

CODES = 8
#: Whole numbers up to here are exact as doubles, which multiply much faster.
EXACT = 2**53


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def fit_codebook(vectors: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """Centres of the vectors by k-means."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    centres = np.random.default_rng(0).permutation(np.unique(vectors, axis=0))[:codes].astype(float)
    for _ in range(rounds):
        code = nearest(vectors, centres)
        for c in np.unique(code):
            centres[c] = vectors[code == c].mean(axis=0)
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def by_falling_sum(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(left[i] + right[j], i, j) for all i and j, largest sum first, without forming all sums."""
    i_order, j_order = np.argsort(-left).tolist(), np.argsort(-right).tolist()
    heap = [(-(left[i_order[0]] + right[j_order[0]]), 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, i_order[i], j_order[j]
        # (i, j) is reached from (i, j - 1), and in the first column from (i - 1, 0).
        if j + 1 < len(j_order):
            heapq.heappush(heap, (-(left[i_order[i]] + right[j_order[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(i_order):
            heapq.heappush(heap, (-(left[i_order[i + 1]] + right[j_order[0]]), i + 1, 0))


@dataclass
class Index:
    """The vectors of a block in the order of their cells."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    cells: dict[tuple[int, int], slice]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: tuple[np.ndarray, np.ndarray]) -> Index:
        parts = halves(vectors.astype(float))
        codes = [nearest(part, c) for part, c in zip(parts, centres, strict=True)]
        radii = []
        for part, c, code in zip(parts, centres, codes, strict=True):
            radius = np.zeros(len(c))
            np.maximum.at(radius, code, np.linalg.norm(part - c[code], axis=1))
            radii.append(radius)
        order = np.lexsort((ids, codes[1], codes[0]))
        cell = np.stack(codes, axis=1)[order]
        first = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]).any(axis=1)))
        cells = {tuple(cell[s].tolist()): slice(s, e) for s, e in zip(first, np.append(first[1:], len(ids)), strict=True)}
        return cls(ids[order], labels[order], vectors[order], centres, tuple(radii), cells)

    def scored(self, anchor: np.ndarray, at_once: int = 2048) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """(bound, places, scores) of about ``at_once`` vectors at a time; no vector to come scores above the bound."""
        exact = float(np.abs(anchor).max()) * self.largest * len(anchor) < EXACT
        q = anchor.astype(float)
        sums = [c @ part[0] + np.linalg.norm(part) * r for c, r, part in zip(self.centres, self.radii, halves(q[None]), strict=True)]
        slack = 1e-9 * (1 + sum(np.abs(s).max() for s in sums))
        rows = self.doubles if exact else self.vectors
        q = q if exact else anchor
        held, n = [], 0
        for bound, i, j in by_falling_sum(*sums):
            if (cell := self.cells.get((i, j))) is None:
                continue
            if n >= at_once:
                yield self._scores(held, rows, q, bound + slack)
                held, n = [], 0
            held.append(cell)
            n += cell.stop - cell.start
        if held:
            yield self._scores(held, rows, q, -np.inf)

    def __post_init__(self) -> None:
        self.doubles = self.vectors.astype(float)
        self.largest = float(np.abs(self.doubles).max())

    def _scores(self, cells: list[slice], rows: np.ndarray, anchor: np.ndarray, bound: float) -> tuple[float, np.ndarray, np.ndarray]:
        places = np.concatenate([np.arange(c.start, c.stop) for c in cells])
        return bound, places, np.concatenate([rows[c] @ anchor for c in cells]).astype(np.int64)


class Best:
    """The ``n`` highest scores met so far, ties by smaller id."""

    def __init__(self, n: int):
        self.n, self.ids, self.scores = n, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(self.ids) == self.n:
            able = scores >= self.scores[-1]
            ids, scores = ids[able], scores[able]
        if len(ids):
            ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
            order = np.lexsort((ids, -scores))[: self.n]
            self.ids, self.scores = ids[order], scores[order]

    def certain(self, bound: float) -> bool:
        """Whether no vector that scores up to the bound can take a place; at equal scores a smaller id could."""
        return len(self.ids) == self.n and self.scores[-1] > bound


def positives(index: Index, anchor_id: int, label: int, anchor: np.ndarray, n: int) -> list[tuple[int, int]]:
    """(vec_id, score) of the best other vectors with the anchor's label in a block."""
    best = Best(n)
    for bound, places, scores in index.scored(anchor):
        fits = (index.labels[places] == label) & (index.ids[places] != anchor_id)
        best.add(index.ids[places[fits]], scores[fits])
        if best.certain(bound):
            break
    return list(zip(best.ids.tolist(), best.scores.tolist(), strict=True))


def negatives(index: Index, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], n: int) -> list[list[tuple[int, int]]]:
    """For each window of scores (low, high), (vec_id, score) of the best vectors with another label in a block."""
    best = [Best(n) for _ in windows]
    for bound, places, scores in index.scored(anchor):
        other = index.labels[places] != label
        ids, scores = index.ids[places[other]], scores[other]
        for (low, high), found in zip(windows, best, strict=True):
            inside = (scores >= low) & (scores <= high)
            found.add(ids[inside], scores[inside])
        if all(low > min(high, bound) or found.certain(bound) for (low, high), found in zip(windows, best, strict=True)):
            break
    return [list(zip(found.ids.tolist(), found.scores.tolist(), strict=True)) for found in best]


def mine(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256, block_rows: int = 8192, sample: int = 20_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all rows (vec_id, embedding, label).

    ``is_anchor`` is a condition on ``vec_id``. A component x counts as floor(scale * x). A negative's score lies
    between the two percentages ``window`` of the positive's.
    """
    usable = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    once = rows.filter(usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    vectors = checkpointed(once.select("vec_id", F.col("row.label").cast("bigint").alias("label"), F.col("row.embedding").alias("embedding")).withColumn("vector", whole).drop("embedding"))
    sizes = {r["size"]: -(-r["count"] // block_rows) for r in vectors.groupBy(F.size("vector").alias("size")).count().collect()}
    fitted = {size: _codebooks(vectors.filter(F.size("vector") == size), size, sample) for size in sizes}
    blocks = F.element_at(F.create_map(*(F.lit(int(x)) for pair in sizes.items() for x in pair)), F.size("vector")) if sizes else F.lit(1)
    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    dealt = vectors.withColumn("block", F.expr("xxhash64(vec_id)")).withColumn("block", F.pmod("block", blocks)).withColumn("found", none)

    def search(anchors: DataFrame, answer, schema: str) -> DataFrame:
        everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), (blocks - 1).cast("bigint"))))
        both = dealt.withColumn("asks", F.lit(False)).unionByName(everywhere.withColumn("asks", F.lit(True))).withColumn("size", F.size("vector"))
        sorted_ = both.repartition("size", "block").sortWithinPartitions("size", "block", "asks")
        return sorted_.mapInPandas(lambda frames: _answers(frames, fitted, answer), schema)

    def find_positives(index: Index, anchor) -> list[tuple]:
        found = positives(index, anchor.vec_id, anchor.label, anchor.vector, n_positives)
        return [(anchor.vec_id, *pair) for pair in found]

    def find_negatives(index: Index, anchor) -> list[tuple]:
        low, high = window
        ranges = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor.found]
        found = negatives(index, anchor.label, anchor.vector, ranges, n_negatives)
        return [(anchor.vec_id, p["id"], p["score"], *pair) for p, pairs in zip(anchor.found, found, strict=True) for pair in pairs]

    anchors = vectors.filter(is_anchor)
    near = search(anchors.withColumn("found", none), find_positives, "anchor_id bigint, id bigint, score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n_positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("found"))
    asked = checkpointed(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "found"))
    hard = search(asked, find_negatives, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n_negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _codebooks(vectors: DataFrame, size: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks of both halves, from the vectors with the ``sample`` smallest hashes of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()["vector"]
    left, right = halves(np.array(rows.tolist(), float).reshape(-1, size))
    return fit_codebook(left), fit_codebook(right)


def _answers(frames, fitted: dict, answer) -> Iterator[pd.DataFrame]:
    """Answers to the anchors of each block, whose vectors come first; only these are held."""
    held, index, current = [], None, None
    for frame in frames:
        for key, part in frame.groupby(["size", "block"], sort=True):
            if key != current:
                held, index, current = [], None, key
            asks = part["asks"]
            if not asks.all():
                held.append(part[~asks])
            if asks.any() and held:
                if index is None:
                    rows = pd.concat(held)
                    index = Index.build(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.array(rows["vector"].tolist(), np.int64), fitted[key[0]])
                found = [row for anchor in part[asks].itertuples() for row in answer(index, anchor)]
                if found:
                    yield pd.DataFrame(found)
