"""Near-duplicate documents by SimHash fingerprints, joined in a binary trie.

A fingerprint has a bit set where over half of the hashes of a document's word shingles have it.
Two documents are linked if their fingerprints differ in few bits; linked documents form
groups, each named by its smallest id.

To find the links, the 64 bits are cut into one block more than bits may differ, so linked
fingerprints agree in a whole block. For each block the fingerprints are turned until it comes
first and dealt to tasks by it: a task then holds subtrees of the trie of turned fingerprints. It
goes down pairs of nodes together, adds up the differing bits and drops a pair once there are
too many. A subtree too large for a task is first opened by a few levels, and its pairs of nodes
are dealt out.

Equal fingerprints take part once. Texts without a word have fingerprint zero and are linked like
others; a null text counts as empty. Repeated rows are in the same group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import components, roots
from ridelens.operators.joins import broadcast_if_small
from ridelens.sources.workspace import checkpointed

BITS = 64
SEED = 42
#: Levels by which a large subtree is opened.
OPENED = 4


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text's word shingles as a long, with A-Z in lower case; words are parted by ASCII white space."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(text or "", shingle_words) for text in texts], dtype="int64")

    return hashed(text)


def _fingerprint(text: str, shingle_words: int, at_once: int = 1 << 18) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if n > 1 or len(words) == shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in shingles), np.uint64, n).view(np.uint8).reshape(n, 8)
    counts = sum(np.unpackbits(hashes[i : i + at_once], axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for i in range(0, n, at_once))
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def group_documents(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, largest_subtree: int = 1_000_000) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) of every document (doc_id, text)."""
    marked = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("code")))
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("node"))
    groups = components(trie_links(codes, max_bits, largest_subtree))
    named = codes.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def trie_links(codes: DataFrame, max_bits: int, largest_subtree: int) -> DataFrame:
    """Edges (a, b) that connect all rows of ``codes`` (node, code) with at most ``max_bits`` differing bits.

    The codes must be distinct. Of the links found in a task only a spanning forest is returned.
    """
    width = BITS // (max_bits + 1)
    turned = F.explode(F.expr(f"transform(sequence(0, {max_bits}), i -> struct(i AS block, shiftleft(code, i * {width}) | CASE WHEN i = 0 THEN 0L ELSE shiftrightunsigned(code, {BITS} - i * {width}) END AS code))"))
    rows = codes.select("node", turned.alias("t")).select("node", "t.*")
    rows = checkpointed(rows.withColumn("subtree", F.shiftrightunsigned("code", BITS - width)))
    large = rows.groupBy("block", "subtree").count().filter(F.col("count") > largest_subtree).select("block", "subtree", F.lit(True).alias("large"))
    child = f"shiftrightunsigned(code, {BITS - width - OPENED}) & {2**OPENED - 1}"
    others = f"filter(sequence(0, {2**OPENED - 1}), o -> bit_count(o ^ ({child})) <= {max_bits})"
    pairs = f"CASE WHEN large THEN transform({others}, o -> least(o, {child}) * {2**OPENED} + greatest(o, {child})) ELSE array(-1L) END"
    dealt = rows.join(large, ["block", "subtree"], "left").select("node", "code", "block", "subtree", F.explode(F.expr(pairs)).alias("pair"))

    def linked(frames):
        frames = list(frames)
        if frames and (held := pd.concat(frames, ignore_index=True)).size:
            yield _forest(held, width, max_bits)

    return dealt.repartition("block", "subtree", "pair").mapInPandas(linked, "a bigint, b bigint")


def _forest(held: pd.DataFrame, width: int, max_bits: int) -> pd.DataFrame:
    """Edges that connect what is linked within the subtrees that a task holds."""
    keys = held[["block", "subtree", "pair"]].to_numpy()
    code = held["code"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.lexsort((code, *keys.T[::-1]))
    keys, code, node = keys[order], code[order], held["node"].to_numpy()[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    last, pair = np.append(first[1:], len(code)), keys[first, 2]
    label = np.arange(len(code))
    whole = pair < 0
    own = first[whole], last[whole], first[whole], last[whole], np.zeros(whole.sum(), np.int64)
    opened = [np.array([], np.int64)] * 5
    if not whole.all():
        low, high = pair[~whole] >> OPENED, pair[~whole] & (2**OPENED - 1)
        begin, end = first[~whole], last[~whole]
        child = (code >> np.uint64(BITS - width - OPENED)).astype(np.int64) & (2**OPENED - 1)
        upper = np.concatenate([[0], np.cumsum(child == np.repeat(keys[first, 2] & (2**OPENED - 1), last - first))])
        middle = np.where(low == high, begin, end - (upper[end] - upper[begin]))
        opened = [begin, np.where(low == high, end, middle), middle, end, np.bitwise_count(low ^ high).astype(np.int64)]
    for depth, start in ((width, own), (width + OPENED, opened)):
        for a, b in walk(code, depth, start, max_bits):
            label = label[roots(len(code), np.concatenate([a, np.arange(len(code))]), np.concatenate([b, label]))]
    joined = np.flatnonzero(label != np.arange(len(code)))
    return pd.DataFrame({"a": node[joined], "b": node[label[joined]]})


def walk(code: np.ndarray, depth: int, start, max_bits: int, at_once: int = 1 << 21):
    """Pairs of positions in the sorted ``code`` that differ in at most ``max_bits`` bits.

    ``start`` holds pairs of trie nodes at ``depth``, as ranges (from, to, from, to) and their
    differing bits; a pair of a node with itself stands for all pairs within it.
    """
    waiting = [(depth, np.array(start))]
    while waiting:
        depth, pairs = waiting.pop()
        a0, a2, b0, b2, bits = pairs
        single = (a2 - a0 == 1) & (b2 - b0 == 1)
        a, b = a0[single], b0[single]
        near = np.bitwise_count(code[a] ^ code[b]) <= max_bits
        if (found := near & (a != b)).any():
            yield a[found], b[found]
        pairs = pairs[:, ~single]
        if pairs.shape[1] > at_once:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        if depth == BITS or not pairs.shape[1]:
            continue
        ones = np.concatenate([[0], np.cumsum(code >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)])
        a0, a2, b0, b2, bits = pairs
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        crossed = a0 != b0
        children = np.concatenate(
            [
                [a0, a1, b0, b1, bits],
                [a1, a2, b1, b2, bits],
                [a0, a1, b1, b2, bits + 1],
                np.array([a1, a2, b0, b1, bits + 1])[:, crossed],
            ],
            axis=1,
        )
        alive = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= max_bits)
        waiting.append((depth + 1, children[:, alive]))


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of every group, with all columns; rows that repeat a doc_id are one document."""
    first = checkpointed(group_documents(docs, shingle_words, max_bits).filter("doc_id = component_id").select("doc_id").distinct())
    return docs.join(broadcast_if_small(first), "doc_id", "left_semi")
