"""Removed passages against a plain search of every window in every earlier document."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ridelens.llm import passage_dedup


def expected(docs: dict[int, str | None], size: int) -> dict[int, tuple]:
    words = {i: (t or "").encode().split() for i, t in docs.items()}
    out = {}
    for i, own in words.items():
        earlier = {tuple(w[p : p + size]) for j, w in words.items() if j < i for p in range(len(w) - size + 1)}
        gone = {p + k for p in range(len(own) - size + 1) if tuple(own[p : p + size]) in earlier for k in range(size)}
        out[i] = (b" ".join(w for p, w in enumerate(own) if p not in gone).decode(), len(own), len(gone))
    return out


@pytest.mark.parametrize("size", [1, 2, 5, 8])
def test_windows_of_earlier_documents_go(spark, size):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("abcdé", k=rng.randrange(60))) for _ in range(40)]
    passage = " ".join(rng.choices("vwxyz", k=30))
    texts += [f"{t[:20]}\n{passage}\t {t[20:]}" for t in texts[:10]]
    texts += [None, "", " \n ", texts[3], texts[3], "same " * 3000, "same " * 50, "nb sp B b"]
    docs = dict(enumerate(texts))
    rows = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs.items()], "doc_id bigint, text string, starts string, doc int").repartition(3)
    got = passage_dedup.drop_repeated_passages(rows, size).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected(docs, size)
    assert len(got) == len(docs)


def test_repeated_rows_and_rows_without_an_id_stay(spark):
    text = "one two three four"
    rows = spark.createDataFrame([(2, text), (2, text), (None, text), (5, text)], "doc_id bigint, text string")
    got = [(r.doc_id, r.n_removed) for r in passage_dedup.drop_repeated_passages(rows, 3).collect()]
    assert sorted(got, key=str) == [(2, 0), (2, 0), (5, 4), (None, 0)]
    assert passage_dedup.drop_repeated_passages(rows.limit(0), 3).collect() == []


@pytest.mark.parametrize("size", range(1, 20))
def test_window_hashes_depend_on_their_words_alone(size):
    words = np.random.default_rng(0).integers(0, 2**63, 40).astype(np.uint64)
    hashes = passage_dedup.window_hashes(words, size)
    assert len(hashes) == 41 - size and len(set(hashes.tolist())) == len(hashes)
    assert passage_dedup.window_hashes(words[7 : 7 + size], size)[0] == hashes[7]
    halves = passage_dedup.window_hashes(words, (size + 1) // 2)
    lowest = [min(halves[p : p + size - (size + 1) // 2 + 1]) for p in range(41 - size)]
    assert passage_dedup.smallest_halves(words, size).tolist() == lowest
