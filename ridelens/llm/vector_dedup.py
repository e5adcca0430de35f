"""Near-duplicate vectors by cosine, found with one-bit codes of randomly rotated vectors.

Random hyperplanes first put vectors into buckets, in several tables, so that vectors at the
threshold meet in a bucket with probability ``recall``. Within a bucket each rotated vector is
replaced by the signs of its components. With one stored correction factor for each vector the
signs give an unbiased estimate of its inner product with any other vector, and a bound on the
error. Only pairs whose estimate plus bound reaches the threshold are computed exactly.

Equal vectors take part once, with their number. A pair that meets in several tables counts in
the first of them. A bucket with more rows than ``largest_bucket`` is cut into blocks, and pairs
of blocks are dealt out. Vectors that are null, zero or hold a null, infinite or NaN component are
linked with nothing; vectors of different lengths are never linked. Repeated rows are vectors of
their own.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import components, roots
from ridelens.sources.workspace import checkpointed

#: Standard deviations that the error bound spans.
SURE = 5.0


@functools.cache
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every worker."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


@functools.cache
def planes(size: int, n: int) -> np.ndarray:
    return np.random.default_rng((size, n)).standard_normal((size, n))


def plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket's key, and the number of tables for the recall at the threshold."""
    bits = min(40, max(4, math.ceil(math.log2(max(vectors, 2))) - 4))
    meets = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meets)))


def link_vectors(rows: DataFrame, threshold: float = 0.9, recall: float = 0.98, largest_bucket: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row (vec_id, embedding)."""
    rows = rows.select("vec_id", "embedding")
    usable = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)")
    vectors = checkpointed(rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    bits, tables = plan(vectors.count(), threshold, recall)
    met = _buckets(vectors, bits, tables, largest_bucket)
    found = checkpointed(met.mapInPandas(lambda frames: _linked(frames, threshold), "a bigint, b bigint, links bigint"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.filter("a <> b").select("a", "b"))
    named = vectors.join(links, "node", "left").join(groups, "node", "left")
    named = named.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    out = rows.join(named, "embedding", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _buckets(vectors: DataFrame, bits: int, tables: int, largest: int) -> DataFrame:
    """Each vector once for each table, dealt out by table and bucket."""
    kind = "<f4" if "float" in dict(vectors.dtypes)["embedding"] else "<f8"

    def hashed(frames):
        power = 1 << np.arange(bits, dtype=np.int64)
        for frame in frames:
            for size, part in frame.groupby(frame["embedding"].map(len)):
                raw = np.array(part["embedding"].tolist(), kind)
                above = _unit(raw) @ planes(size, bits * tables) > 0
                keys = above.reshape(len(part), tables, bits) @ power
                yield pd.DataFrame({"node": part["node"], "copies": part["copies"], "size": size, "keys": [k.tobytes() for k in keys], "bucket": list(keys), "vector": [v.tobytes() for v in raw]})

    schema = "node bigint, copies bigint, size int, keys binary, bucket array<bigint>, vector binary"
    once = checkpointed(vectors.mapInPandas(hashed, schema))
    rows = once.select("node", "copies", "size", "keys", "vector", F.posexplode("bucket").alias("place", "bucket"))
    by = ["size", "place", "bucket"]
    counts = rows.groupBy(by).count()
    large = counts.filter(F.col("count") > largest).withColumn("blocks", F.ceil(F.col("count") / largest))
    own = "pmod(xxhash64(node), blocks)"
    blocks = f"CASE WHEN blocks IS NULL THEN array(struct(-1L AS low, -1L AS high)) ELSE transform(sequence(0L, blocks - 1), o -> struct(least(o, {own}) AS low, greatest(o, {own}) AS high)) END"
    dealt = rows.join(large.drop("count"), by, "left").withColumn("own", F.expr(own)).withColumn("block", F.explode(F.expr(blocks)))
    return dealt.select("node", "copies", *by, F.coalesce("own", F.lit(-1)).alias("own"), "keys", "vector", "block.low", "block.high", F.lit(kind).alias("kind")).repartition(*by, "low", "high")


def _unit(raw: np.ndarray) -> np.ndarray:
    """Vectors of length one, also where squares would overflow."""
    scaled = raw.astype(float) / np.abs(raw).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _linked(frames, threshold: float):
    held = [f for f in frames if len(f)]
    if not held:
        return
    frame = pd.concat(held, ignore_index=True)
    for (_, place, _, low, high), part in frame.groupby(["size", "place", "bucket", "low", "high"], sort=False):
        if len(part) > 1:
            yield from _bucket(part, place, low != high, threshold)


def _bucket(part: pd.DataFrame, place: int, crossed: bool, threshold: float, strip: int = 256):
    """Links of one bucket: (a, a, number of links) for each linked vector, and (a, b, 0) for edges that connect them."""
    n = len(part)
    unit = _unit(np.frombuffer(b"".join(part["vector"]), part["kind"].iloc[0]).reshape(n, -1))
    keys = np.frombuffer(b"".join(part["keys"]), np.int64).reshape(n, -1)[:, :place]
    node, copies, own = (part[c].to_numpy() for c in ("node", "copies", "own"))
    turned = unit @ rotation(unit.shape[1])
    signs = np.where(turned > 0, 1, -1) / math.sqrt(unit.shape[1])
    factor = (signs * turned).sum(axis=1)
    spread = np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(unit.shape[1] - 1, 1))
    # The error grows with the part of the other vector that is orthogonal to this one.
    bound = SURE * spread * math.sqrt(1 - threshold**2) + 1e-9
    links, label = np.zeros(n, np.int64), np.arange(n)
    for start in range(0, n, strip):
        rows = slice(start, min(start + strip, n))
        estimate = signs[rows] @ turned.T / factor[rows, None]
        likely = (estimate + bound[rows, None] >= threshold) & (np.arange(n) > np.arange(n)[rows, None])
        if crossed:
            likely &= own != own[rows, None]
        at, columns = likely.any(axis=1), likely.any(axis=0)
        if not at.any():
            continue
        exact = likely[np.ix_(at, columns)] & (unit[rows][at] @ unit[columns].T >= threshold)
        i, j = np.nonzero(exact)
        i, j = np.flatnonzero(at)[i] + start, np.flatnonzero(columns)[j]
        new = ~(keys[i] == keys[j]).any(axis=1)
        i, j = i[new], j[new]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        label = label[roots(n, np.concatenate([i, np.arange(n)]), np.concatenate([j, label]))]
    counted, joined = np.flatnonzero(links), np.flatnonzero(label != np.arange(n))
    if len(counted):
        yield pd.DataFrame({"a": node[counted], "b": node[counted], "links": links[counted]})
        yield pd.DataFrame({"a": node[joined], "b": node[label[joined]], "links": 0})
