"""Divergences and leading terms of sources against a plain count with Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ridelens.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str) -> list[str]:
    return ["".join(chr(ord(c) | 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text)]


def expected(docs: list[tuple], min_docs: int, top: int) -> set[tuple]:
    docs = [tuple(x or "" for x in d) for d in docs]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [(source, Counter(terms(text))) for la, source, text in docs if la == lang]
        found = Counter(t for _, c in own for t in c)
        kept = [t for t, n in found.items() if n >= min_docs]
        counts = {s: sum((c for source, c in own if source == s), Counter()) for s, _ in own}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, p = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s in counts:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in counts if o != s]
            above = [(t, p[s][t] - whole[t]) for t in kept if counts[s][t] and p[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", above, top)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items)}
    return out


@pytest.mark.parametrize("block_terms", [1, 7, 1024])
def test_divergence_equals_a_plain_count(spark, block_terms):
    rng = random.Random(1)
    vocabulary = ["The", "the", "été", "ÉTÉ", "x1y", "日本", "a b", *(f"w{c}" for c in "abcdefghijkl"), "don't"]
    docs = [(rng.choice(["en", "en", "fr", None]), rng.choice(["s0", "s0", "s1", "s2", None]), " ".join(rng.choices(vocabulary, k=rng.randrange(30)))) for _ in range(200)]
    docs += [("en", "s0", docs[0][2])] * 30 + [("xx", "only", "rare"), ("xx", "other", None), ("en", "empty", " 12 "), ("en", "long", "the cat " * 20_000)]
    rows = spark.createDataFrame([(*d, 5) for d in docs], "lang string, source string, text string, n int").repartition(3)
    got = source_divergence.divergence(rows, min_docs=8, top_terms=4, block_terms=block_terms).collect()
    assert {tuple(r) for r in got} == expected(docs, 8, 4)
    assert len(got) == len({tuple(r) for r in got})


def test_empty_table(spark):
    assert source_divergence.divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_equal_subtrees_are_one_node():
    counts = np.array([[3, 0, 0, 0, 0, 0, 0, 0], [3, 0, 0, 0, 1, 0, 0, 0]])
    leaves, roots, levels = source_divergence.grow(counts)
    assert leaves.tolist() == [0, 1, 3] and [level.shape[1] for level in levels] == [2, 3, 3]
    assert roots[0] != roots[1] and levels[0][0][roots[0]] == levels[0][0][roots[1]]
    assert source_divergence.shares(np.array([10**15, 0]), 10**15 + 5 * 10**6).tolist() == [1 + 10**9 * (10**15 + 5) // (10**15 + 5 * 10**6), 1]
