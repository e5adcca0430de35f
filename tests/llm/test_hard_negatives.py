"""Mined negatives against a search through all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import hard_negatives


def expected(rows: list[tuple], every: int) -> set[tuple]:
    held = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in held if i % every == 0):
        label, q = held[a]
        score = {i: sum(x * y for x, y in zip(q, v, strict=True)) for i, (_, v) in held.items() if i != a and len(v) == len(q)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if held[i][0] == label][:5]:
            hard = [i for i in order if held[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out |= {(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(hard)}
    return out


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_mining_equals_a_full_search(spark, block_rows):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((12, 8))[rng.integers(0, 12, 400)] + 0.4 * rng.standard_normal((400, 8))
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(i, rows[10][1], i % 3) for i in range(400, 460)]  # copies of one vector, so scores tie
    rows += [(500, None, 1), (505, [1.0, None] * 4, 1), (510, [math.nan] * 8, 1), (515, [math.inf] * 8, 1), (520, rows[3][1], None), (525, [0.0] * 8, 1), (530, [], 1)]
    rows += [(i, [1.0, i / 9, 0.5], i % 2) for i in range(531, 551)]  # shorter ones are compared among themselves
    table = spark.createDataFrame([(*r, 1) for r in [*rows, rows[5], rows[5]]], "vec_id bigint, embedding array<double>, label int, rank int").repartition(3)
    got = hard_negatives.mine(table, F.col("vec_id") % 5 == 0, block_rows=block_rows).collect()
    assert {tuple(r) for r in got} == expected(rows, 5)
    assert len(got) == len({tuple(r) for r in got}) > 300
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_heap_visits_all_cells_by_falling_sum():
    left, right = np.random.default_rng(1).standard_normal((2, 9))
    visited = list(hard_negatives.by_falling_sum(left, right[:5]))
    assert [v[0] for v in visited] == sorted((v[0] for v in visited), reverse=True)
    assert {v[1:] for v in visited} == {(i, j) for i in range(9) for j in range(5)}


def test_search_stops_before_far_cells():
    rng = np.random.default_rng(2)
    vectors = (1000 * np.repeat(np.eye(4), 500, axis=0) + rng.integers(0, 20, (2000, 4))).astype(np.int64)
    centres = tuple(hard_negatives.fit_codebook(half.astype(float)) for half in hard_negatives.halves(vectors))
    index = hard_negatives.Index.build(np.arange(2000), np.arange(2000) % 2, vectors, centres)
    seen = []
    for bound, places, scores in index.scored(vectors[0], at_once=100):
        seen += places.tolist()
        if np.sort(scores)[-5:].min() > bound:
            break
    assert len(seen) < 1000
