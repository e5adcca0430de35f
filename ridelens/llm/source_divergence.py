"""How far the sources of a language are apart in the terms they use, by hash-consed segment trees.

A term is a run of letters A to Z and characters beyond ASCII, with A-Z in lower case. Each language keeps the
terms found in at least ``min_docs`` of its documents. In every group of a language and source, and in the
language as a whole, a kept term has the share ``1 + floor(10**9 * (count + 5) / (all counts + 5 * terms))``.
The divergence of two sources sums the differences of their shares over all kept terms.

Kept terms are dealt into blocks. Over the terms of a block, most frequent first, each source's counts are the
leaves of a segment tree. Equal subtrees are one node, whichever source they belong to. Two sources are compared by
going down both trees at once; a pair of nodes that is met several times is followed once, with its number.
So long stretches of terms that both sources lack or hardly use cost a few steps.

Null texts, languages and sources count as empty texts. Every group that occurs is reported, also one without
terms; a language without kept terms has divergences of 0. Repeated rows count as documents of their own.
An empty table gives an empty result. All arithmetic is done with whole numbers.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.characters import slices
from ridelens.operators.joins import broadcast_if_small
from ridelens.sources.workspace import checkpointed

SHARES = 10**9
#: Added to every count, so that a term unknown to a source has a share too.
ADDED = 5
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def count_terms(docs: DataFrame, min_docs: int = 1) -> DataFrame:
    """(lang, source, term, n, in_lang): how often each term occurs in each group and in its language.

    Only terms in at least ``min_docs`` documents of a language are returned.
    """

    def counted(batches):
        for batch in batches:
            lang, source = (batch[c].dictionary_encode() for c in ("lang", "source"))
            start = 0
            for texts in slices(batch["text"].to_pylist(), 1 << 24):
                part = slice(start, start + len(texts))
                start += len(texts)
                codes = (column.indices.to_numpy()[part].astype(np.int64) for column in (lang, source))
                if (found := _count(texts, *codes, lang.dictionary, source.dictionary)).num_rows:
                    yield found

    rows = docs.select("lang", "source", "text").mapInArrow(counted, "lang string, term string, docs bigint, sources array<struct<source:string,n:bigint>>")
    by_term = Window.partitionBy("lang", "term")
    kept = rows.withColumn("docs", F.sum("docs").over(by_term)).filter(F.col("docs") >= min_docs)
    kept = kept.select("lang", "term", F.explode("sources").alias("of")).groupBy("lang", "term", "of.source").agg(F.sum("of.n").alias("n"))
    return kept.select("lang", "source", "term", "n", F.sum("n").over(by_term).alias("in_lang"))


def _count(texts: list[str], lang: np.ndarray, source: np.ndarray, langs: pa.Array, sources: pa.Array) -> pa.RecordBatch:
    """A row for each term of each language, with its documents and its occurrences in each source."""
    split = pc.split_pattern(pa.array([t.encode().translate(LETTERS).strip().decode() for t in texts], pa.large_string()), " ")
    coded = split.values.dictionary_encode()
    terms, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    real = ids != pc.index(terms, "").as_py()
    in_doc, n = np.unique(doc[real] * len(terms) + ids[real], return_counts=True)
    doc, ids = in_doc // len(terms), in_doc % len(terms)
    keys, place = np.unique((lang[doc] * len(terms) + ids) * len(sources) + source[doc], return_inverse=True)
    n, docs, of_term = np.bincount(place, n).astype(np.int64), np.bincount(place), keys // len(sources)
    first = np.flatnonzero(np.diff(of_term, prepend=-1))
    counts = pa.StructArray.from_arrays([sources.take(pa.array(keys % len(sources))), pa.array(n)], ["source", "n"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)).astype(np.int32)), counts)
    columns = {
        "lang": langs.take(pa.array(of_term[first] // len(terms))),
        "term": terms.take(pa.array(of_term[first] % len(terms))).cast(pa.string()),
        "docs": pa.array(np.add.reduceat(docs, first) if len(first) else docs),
        "sources": lists,
    }
    return pa.RecordBatch.from_pydict(columns)


def divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, block_terms: int = 1024) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of ``docs`` (lang, source, text).

    Part ``pair`` holds the divergence from each other source of the language. Part ``term`` holds the
    terms that the group uses most above its language's share, up to ``top_terms``, with the difference.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = checkpointed(count_terms(docs, min_docs))
    terms = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0)
    groups = checkpointed(groups.withColumn("blocks", F.greatest(F.ceil(F.col("terms") / block_terms), F.lit(1))))

    # Each block gets its terms' counts and, as rows without a term, all groups of the language.
    in_block = kept.join(broadcast_if_small(groups.select("lang", "blocks").distinct()), "lang").withColumn("block", F.expr("pmod(xxhash64(term), blocks)"))
    in_block = in_block.select("lang", "block", "source", "term", "n", "in_lang", *(F.lit(0).cast("bigint").alias(c) for c in ("total", "terms", "lang_total")))
    everywhere = groups.select("lang", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), "source", F.lit(None).cast("string").alias("term"), *(F.lit(0).cast("bigint").alias(c) for c in ("n", "in_lang")), "total", "terms", "lang_total")
    priced = in_block.unionByName(everywhere).groupBy("lang", "block").applyInPandas(lambda block: _compare(block, top_terms), "lang string, source string, part string, item string, value bigint")

    found = checkpointed(priced)
    pairs = found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", both.alias("p"), "part", "value").select("lang", "p.source", "part", "p.item", "value")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    best = found.filter("part = 'term'").withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(best)


def _compare(block: pd.DataFrame, top_terms: int) -> pd.DataFrame:
    """Divergences over the terms of one block, each pair of sources once, and its leading terms of each source."""
    lang, heads, rows = block["lang"].iloc[0], block[block["term"].isna()], block[block["term"].notna()]
    heads = heads.sort_values("source", ignore_index=True)
    terms = rows.drop_duplicates("term").sort_values(["in_lang", "term"], ascending=[False, True], ignore_index=True)
    counts = np.zeros((len(heads), len(terms)), np.int64)
    counts[pd.Index(heads["source"]).get_indexer(rows["source"]), pd.Index(terms["term"]).get_indexer(rows["term"])] = rows["n"]
    denominators = (heads["total"] + ADDED * heads["terms"]).tolist()
    a, b, value = _pairs(counts, denominators)
    names = heads["source"].to_numpy(object)
    out = list(zip(names[a], ["pair"] * len(a), names[b], value.tolist(), strict=True))
    of_lang = shares(terms["in_lang"].to_numpy(), int(heads["lang_total"].iloc[0] + ADDED * heads["terms"].iloc[0]))
    words = terms["term"].to_numpy(object)
    for name, count, denominator in zip(names, counts, denominators, strict=True):
        above = shares(count, denominator) - of_lang
        found = np.flatnonzero((above > 0) & (count > 0))
        leading = heapq.nsmallest(top_terms, zip((-above[found]).tolist(), words[found], strict=True))
        out += [(name, "term", term, -value) for value, term in leading]
    return pd.DataFrame(out, columns=["source", "part", "item", "value"], dtype=object).assign(lang=lang)[["lang", "source", "part", "item", "value"]]


def shares(counts: np.ndarray, denominator: int) -> np.ndarray:
    """The share of each count; Python's whole numbers hold what a product of large counts needs."""
    different, place = np.unique(counts, return_inverse=True)
    return np.array([1 + SHARES * (n + ADDED) // denominator for n in different.tolist()], np.int64)[place]


def grow(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Segment trees over the rows of ``counts``, with equal subtrees as one node.

    Returns the different counts, which are the leaves, each row's root, and for each level from the
    root down the two children of every node.
    """
    width = 1 << max(counts.shape[1] - 1, 0).bit_length()
    leaves, nodes = np.unique(np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1), return_inverse=True)
    nodes, levels = nodes.reshape(len(counts), width), []
    while nodes.shape[1] > 1:
        size = int(nodes.max()) + 1
        different, place = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack([different // size, different % size]))
        nodes = place.reshape(len(counts), -1)
    return leaves, nodes[:, 0], levels[::-1]


def _pairs(counts: np.ndarray, denominators: list[int], at_once: int = 1 << 21) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, divergence) for all rows a < b of ``counts``."""
    a, b = np.triu_indices(len(counts), 1)
    value = np.zeros(len(a), np.int64)
    if not counts.shape[1]:
        return a, b, value
    leaves, roots, levels = grow(counts)
    real = leaves >= 0  # the others only fill up the last terms' tree
    share = np.array([np.where(real, shares(np.maximum(leaves, 0), d), 0) for d in denominators])
    step = max(at_once // counts.shape[1], 1)
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        pair, left, right, times = np.arange(len(a))[part], roots[a[part]], roots[b[part]], np.ones(len(a[part]), np.int64)
        for children in levels:
            size = int(children.max()) + 1
            keys = np.concatenate([(pair * size + children[side][left]) * size + children[side][right] for side in (0, 1)])
            keys, place = np.unique(keys, return_inverse=True)
            times = np.bincount(place, np.tile(times, 2), len(keys)).astype(np.int64)
            pair, left, right = keys // size**2, keys // size % size, keys % size
        np.add.at(value, pair, times * np.abs(share[a[pair], left] - share[b[pair], right]))
    return a, b, value
